"""Streaming jobs: late partners, repeated files and restarts between runs."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime, timedelta

from helpers import bag, block, feed, menu_payload, rule, rule_payload
from pyspark.sql import functions as F
from hoursync.operators.history import hours_changes
from hoursync.plans import report
from hoursync.sources import landing
from hoursync.streaming import jobs as streams

T = datetime(2026, 9, 1)


def _drop(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def _stage(spark, scratch):
    menu_dir, rule_dir = os.path.join(scratch, "menu_in"), os.path.join(scratch, "rule_in")
    os.makedirs(menu_dir)
    os.makedirs(rule_dir)
    return menu_dir, rule_dir


def _files(folder):
    return os.path.join(folder, "*")


def test_stream_pairing_pairs_late_partners_across_restarts(spark, scratch):
    menu_dir, rule_dir = _stage(spark, scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    m1 = feed(spark, [("k", "Brand", menu_payload([block()]), T, T), (None, "Loose", menu_payload([block()]), T, T)])
    r1 = feed(spark, [("j", "Other", rule_payload([rule()]), T, T)])
    _drop(m1, menu_dir, "f1")
    _drop(r1, rule_dir, "f1")
    first = streams.stream_hours_report(spark, _files(menu_dir), _files(rule_dir), out, ckpt, files_per_batch=1)
    assert Counter(r.is_out_of_range for r in first.collect()) == Counter({"Unknown": 3})
    late = T + timedelta(days=20)
    r2 = feed(spark, [("k", "BRAND", rule_payload([rule(start="09:03:00.000")]), T, late)])
    m2 = feed(spark, [("k", "brand", menu_payload([block()]), T, late)])
    _drop(r2, rule_dir, "f2")
    _drop(m2, menu_dir, "f2")
    final = streams.stream_hours_report(spark, _files(menu_dir), _files(rule_dir), out, ckpt, files_per_batch=1)
    all_menu = m1.unionByName(m2)
    all_rule = r1.unionByName(r2)
    assert bag(final) == bag(report.reconcile_windows(all_menu, all_rule))
    assert Counter(r.is_out_of_range for r in final.collect())["Out of Range with 5 mins difference"] == 2


def test_stream_loader_loads_each_line_once(spark, scratch):
    src = os.path.join(scratch, "landing_in")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    schema = "file_name string, line_no bigint, line string, landed_at timestamp"
    good = json.dumps({"b_name": "k", "vb_name": "V", "response": {"data": {}}})
    file_a = [("menu/a.jsonl", 1, good, T), ("menu/a.jsonl", 2, "{oops", T), ("rule/x.jsonl", 1, good, T)]
    file_b = [("menu/b.jsonl", 1, good, T + timedelta(hours=1))]
    _drop(spark.createDataFrame(file_a, schema), src, "f1")
    streams.stream_load_landing(spark, _files(src), "menu", out, ckpt)
    _drop(spark.createDataFrame(file_a, schema), src, "f2")
    _drop(spark.createDataFrame(file_b, schema), src, "f3")
    loaded, quarantine = streams.stream_load_landing(spark, _files(src), "menu", out, ckpt, files_per_batch=1)
    all_lines = spark.createDataFrame(file_a + file_a + file_b, schema)
    batch = landing.load_lines(all_lines, "menu")
    as_text = [F.to_json("response").alias("response")]
    assert bag(loaded.select("file_name", "line_no", "b_name", "vb_name", *as_text)) == bag(batch.loaded.select("file_name", "line_no", "b_name", "vb_name", *as_text))
    assert bag(quarantine) == bag(batch.quarantine) == Counter({("menu/a.jsonl", 2, "{oops"): 1})


def test_stream_hours_changes_splits_pairs_for_late_captures(spark, scratch):
    menu_dir, rule_dir = _stage(spark, scratch)
    table, ckpt = os.path.join(scratch, "history"), os.path.join(scratch, "ckpt")
    nine = menu_payload([block("09:00")])
    ten = menu_payload([block("10:00")])
    first = feed(spark, [("k", "B", nine, T, T), ("k", "B", ten, T + timedelta(days=2), T + timedelta(days=2))])
    rules = feed(spark, [("k", "B", rule_payload([rule()]), T, T), ("k", "B", rule_payload([]), T + timedelta(days=1), T + timedelta(days=1))])
    _drop(first, menu_dir, "f1")
    _drop(rules, rule_dir, "f1")
    streams.stream_hours_changes(spark, _files(menu_dir), _files(rule_dir), table, ckpt)
    # A capture fetched between the two known ones arrives late, and the
    # first file arrives again under a new name.
    late = feed(spark, [("k", "b", ten, T + timedelta(days=1), T + timedelta(days=9))])
    _drop(late, menu_dir, "f2")
    _drop(first, menu_dir, "f3")
    got = streams.stream_hours_changes(spark, _files(menu_dir), _files(rule_dir), table, ckpt)
    expected = hours_changes(first.unionByName(late), rules)
    assert bag(got) == bag(expected)
    menu_rows = sorted((r.fetched_at, r.previous_fetched_at, r.change) for r in got.collect() if r.feed == "menu")
    assert menu_rows == [
        (T + timedelta(days=1), T, "added"),
        (T + timedelta(days=1), T, "removed"),
    ]


def test_stream_loader_takes_late_files_and_files_that_land_again(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)

    def land(name, file_name, days, lines):
        rows = [(file_name, n, line, T + timedelta(days=days)) for n, line in enumerate(lines, 1)]
        _drop(spark.createDataFrame(rows, streams.LANDING_SCHEMA), src, name)

    def run():
        return streams.stream_load_landing(spark, _files(src), "menu", os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))

    good = json.dumps({"b_name": "k", "vb_name": "B", "response": {}})
    land("f1", "menu/new.jsonl", 30, [good])
    run()
    land("f2", "menu/late.jsonl", 0, [good, "broken"])
    land("f3", "menu/new.jsonl", 31, [good])
    for _ in range(2):
        loaded, quarantine = run()
        assert sorted((r.file_name, r.line_no) for r in loaded.collect()) == [("menu/late.jsonl", 1), ("menu/new.jsonl", 1)]
        assert [(r.file_name, r.line_no) for r in quarantine.collect()] == [("menu/late.jsonl", 2)]


def test_a_batch_writes_few_files_however_many_tasks_made_it(spark, scratch):
    path = os.path.join(scratch, "windows")
    rows = spark.range(0, 400, 1, 8).select("id", (F.col("id") % 4).cast("int").alias("bucket"))
    streams.write_batch(rows, path, 0, "bucket")
    files = [name for _, _, names in os.walk(path) for name in names if name.endswith(".parquet")]
    assert len(files) == 4
    assert spark.read.parquet(path).count() == 400
