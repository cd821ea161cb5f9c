"""Columns of the caller's that are named like those that operators add or use inside."""

from __future__ import annotations

from hoursync.llm import common, packing, sharding

NAMES = ("row", "tie", "task", "id", "start", "count", "place", "at", "curve", "lang_step", "_place", "_curve")


def _rows(spark, extra=()):
    rows = [(n, n % 5 + 1, f"l{n % 3}", *[f"{c}{n}" for c in (*NAMES, *extra)]) for n in range(20)]
    return rows, spark.createDataFrame(rows, ["doc_id", "length", "lang", *NAMES, *extra])


def test_numbered_rows_keep_their_columns(spark):
    rows, df = _rows(spark)
    found = common.numbered(df, ["lang", "doc_id"]).collect()
    assert sorted(tuple(r)[:-1] for r in found) == rows
    assert [r.doc_id for r in sorted(found, key=lambda r: r.position)] == [r[0] for r in sorted(rows, key=lambda r: (r[2], r[0]))]


def test_packed_rows_keep_their_columns(spark):
    rows, df = _rows(spark, ["offset"])
    found = packing.pack(df, size=8)
    assert found.columns == ["doc_id", "length", "lang", *NAMES, "sequence_id", "offset"]
    assert sorted(tuple(r)[:-2] for r in found.collect()) == [r[:-1] for r in rows]


def test_sharded_rows_keep_their_columns(spark):
    rows, df = _rows(spark, ["shard"])
    found = sharding.shard_rows(df, ["lang", "length"], 4)
    assert found.columns == ["doc_id", "length", "lang", *NAMES, "shard", "slot"]
    assert sorted(tuple(r)[:-2] for r in found.collect()) == [r[:-1] for r in rows]
    assert sorted((r.shard, r.slot) for r in found.collect()) == [(s, n) for s in range(4) for n in range(5)]
