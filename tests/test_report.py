"""The labelled report: hand-derived cases, laws, and the model on stored tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import model
import pytest
from helpers import bag, block, feed, menu_payload, rule, rule_payload
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hoursync import jobs
from hoursync.functions import labels
from hoursync.plans import report

NEAR = "Out of Range with 5 mins difference"


def small_feeds(spark):
    menu = feed(spark, [
        ("alpha", "Taco Lab", menu_payload([block("09:00", "21:00", [True, True, True, True, False, False, False])])),
        ("beta", "Night Owl", menu_payload([block("18:00", "23:59", [False, False, False, False, True, False, False])])),
        ("gamma", "No Hours", {"data": {}}),
    ])
    rule_feed = feed(spark, [
        ("alpha", "TACO LAB", rule_payload([
            rule(("MONDAY",), "09:00:00.000", "21:00:00.000"),
            rule(("TUESDAY",), "09:05:00.000", "20:55:00.000"),
            rule(("WEDNESDAY", "THURSDAY"), "09:00:00.000", "21:06:00.000"),
            rule(("SATURDAY",), "10:00:00.000", "14:00:00.000"),
        ])),
        ("beta", "Night Owl", rule_payload([rule(("FRIDAY",), "18:00:00.000", "00:00:00.000")])),
    ])
    return menu, rule_feed


def test_small_report_in_order(spark):
    got = [tuple(r) for r in report.hours_report(*small_feeds(spark)).collect()]
    assert got == [
        ("beta", "Night Owl", "beta", "friday", "18:00", "00:00", "18:00", "23:59", "Out of Range"),
        ("alpha", "TACO LAB", "alpha", "monday", "09:00", "21:00", "09:00", "21:00", "In Range"),
        ("alpha", "TACO LAB", "alpha", "saturday", "10:00", "14:00", None, None, "Unknown"),
        ("alpha", "TACO LAB", "alpha", "tuesday", "09:05", "20:55", "09:00", "21:00", NEAR),
        ("alpha", "TACO LAB", "alpha", "wednesday", "09:00", "21:06", "09:00", "21:00", "Out of Range"),
        ("alpha", "Taco Lab", "alpha", "thursday", None, None, "09:00", "21:00", "Unknown"),
    ]


LABEL_CASES = [
    ("09:00", "21:00", "09:00", "21:00", "In Range"),
    ("09:05", "20:55", "09:00", "21:00", NEAR),
    ("09:00", "21:06", "09:00", "21:00", "Out of Range"),
    ("08:54", "21:01", "09:00", "21:00", "Out of Range"),
    ("10:00", "20:00", "09:00", "21:00", "Out of Range"),
    ("9:00", "21:00", "09:00", "21:00", NEAR),
    ("18:00", "00:00", "18:00", "23:59", "Out of Range"),
    (None, None, "09:00", "21:00", "Unknown"),
    ("09:00", None, "09:00", "21:00", "Unknown"),
    ("09:01", None, "09:00", "21:00", "Out of Range"),
    ("09:00", "24:00", "09:00", "24:00", "In Range"),
    ("09:00", "24:00", "09:00", "23:59", "Out of Range"),
]


def test_label_cases(spark):
    df = spark.createDataFrame([c[:4] for c in LABEL_CASES], "ro string, rc string, mo string, mc string")
    got = [r.label for r in df.select(labels.agreement_label(*[F.col(c) for c in ("ro", "rc", "mo", "mc")]).alias("label")).collect()]
    assert got == [c[4] for c in LABEL_CASES]
    assert got == [model.label(*c[:4]) for c in LABEL_CASES]


def test_strict_label_stops_on_bad_open_clock(spark):
    df = spark.createDataFrame([("24:00", "21:00", "09:00", "21:00")], "ro string, rc string, mo string, mc string")
    strict = labels.agreement_label(*[F.col(c) for c in ("ro", "rc", "mo", "mc")], strict=True)
    with pytest.raises(PySparkException):
        df.select(strict).collect()


def test_strict_label_ignores_bad_clocks_in_equal_rows(spark):
    df = spark.createDataFrame([("09:00", "24:00", "09:00", "24:00"), ("x", None, None, None)], "ro string, rc string, mo string, mc string")
    strict = labels.agreement_label(*[F.col(c) for c in ("ro", "rc", "mo", "mc")], strict=True)
    assert [r[0] for r in df.select(strict).collect()] == ["In Range", "Unknown"]


def test_strict_report_stops_and_lenient_report_labels(spark):
    menu = feed(spark, [("k", "B", menu_payload([block("09:00", "21:00")]))])
    rule_feed = feed(spark, [("k", "B", rule_payload([rule(("MONDAY",), "9:00:00.000", "21:00:00.000")]))])
    assert [r.is_out_of_range for r in report.hours_report(menu, rule_feed).collect()] == ["Out of Range"]
    with pytest.raises(PySparkException):
        report.hours_report_strict(menu, rule_feed).collect()


def test_fan_out_laws(spark):
    menu = feed(spark, [
        ("k", "Brand", menu_payload([block("09:00", "14:00"), block("17:00", "22:00")])),
        ("k", "brand", menu_payload([block("09:00", "14:00")])),
    ])
    rule_feed = feed(spark, [("k", "BRAND", rule_payload([rule(("MONDAY",), "09:00:00.000", "14:00:00.000"), rule(("MONDAY",), "17:00:00.000", "22:00:00.000")]))])
    rows = report.reconcile_windows(menu, rule_feed).collect()
    assert len(rows) == 3 * 2
    assert Counter(r.is_out_of_range for r in rows) == Counter({"In Range": 3, "Out of Range": 3})
    assert all(r.rule_slug == r.menu_slug for r in rows)
    only_menu = report.reconcile_windows(menu, feed(spark, [("k", "Brand", rule_payload([]))])).collect()
    assert len(only_menu) == 3 and {r.is_out_of_range for r in only_menu} == {"Unknown"}


def test_large_multiplicity_expands_exactly(spark):
    blocks = [block("09:00", "21:00")] * 70
    menu = feed(spark, [("k", "B", menu_payload(blocks))] * 70)
    rule_feed = feed(spark, [("k", "B", rule_payload([rule()] * 3))])
    labelled = report.reconcile_compact(menu, rule_feed)
    assert labelled.count() == 1
    rows = report.hours_report(menu, rule_feed)
    assert rows.count() == 70 * 70 * 3


def test_null_keys_never_pair(spark):
    menu = feed(spark, [(None, "B", menu_payload([block()])), ("k", None, menu_payload([block()]))])
    rule_feed = feed(spark, [(None, "B", rule_payload([rule()])), ("k", None, rule_payload([rule()]))])
    rows = report.reconcile_windows(menu, rule_feed).collect()
    assert len(rows) == 4 and {r.is_out_of_range for r in rows} == {"Unknown"}


def _stored(data_root, sf):
    d = os.path.join(data_root, sf)
    menu = duckdb.sql(f"select b_name, vb_name, response from '{d}/menu_feed.parquet'").fetchall()
    rule_rows = duckdb.sql(f"select b_name, vb_name, response from '{d}/rule_feed.parquet'").fetchall()
    return d, menu, rule_rows


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_report_matches_model_on_stored_tables(spark, data_root, sf):
    d, menu, rule_rows = _stored(data_root, sf)
    df = jobs.hours_report(spark, d)
    got = [tuple(r) for r in df.collect()]
    assert Counter(got) == model.reconcile(menu, rule_rows)
    keys = [(r[1] is not None, r[1] or "", r[3] is not None, r[3] or "") for r in got]
    assert keys == sorted(keys)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_windows_match_model_on_stored_tables(spark, data_root, sf):
    d, menu, rule_rows = _stored(data_root, sf)
    assert bag(jobs.menu_windows(spark, d)) == Counter(model.menu_windows(menu))
    assert bag(jobs.rule_windows(spark, d)) == Counter(model.rule_windows(rule_rows))
    hours = {}
    for b, vb, resp in menu:
        hours.setdefault((b, vb), Counter()).update(model.regular_hours(resp))
    got = {}
    for r in jobs.regular_hours(spark, d).collect():
        got.setdefault((r.b_name, r.vb_name), Counter()).update((w.start_time, w.end_time, w.day) for w in r.windows)
    assert {k: v for k, v in got.items() if v} == {k: v for k, v in hours.items() if v}


def test_report_ignores_input_order_and_partitioning(spark, data_root):
    d = os.path.join(data_root, "odd")
    menu = spark.read.parquet(f"{d}/menu_feed.parquet")
    rule_feed = spark.read.parquet(f"{d}/rule_feed.parquet")
    base = bag(report.reconcile_windows(menu, rule_feed))
    shuffled = bag(report.reconcile_windows(menu.repartition(13).orderBy(F.rand(7)), rule_feed.repartition(3)))
    assert base == shuffled


def test_summaries_agree_with_report(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rows = jobs.hours_report(spark, d).collect()
    summary = {(r.day, r.is_out_of_range): r.rows for r in jobs.label_summary(spark, d).collect()}
    assert summary == dict(Counter((r.day, r.is_out_of_range) for r in rows))
    mismatches = [tuple(r) for r in jobs.hours_mismatches(spark, d).collect()]
    assert Counter(mismatches) == Counter(tuple(r) for r in rows if r.is_out_of_range != "In Range")
    exact = {}
    for r in rows:
        if r.rule_slug is not None and r.virtual_restaurant_name is not None and r.is_out_of_range != "In Range":
            exact.setdefault(r.day, set()).add((r.rule_slug, r.virtual_restaurant_name.lower()))
    approx = {r.day: r.listings for r in jobs.mismatched_listings_approx(spark, d).collect()}
    assert approx.keys() == exact.keys()
    for day, listings in exact.items():
        assert abs(approx[day] - len(listings)) <= 0.05 * len(listings)
