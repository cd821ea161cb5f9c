"""Benchmark items that share passages, or are listed more than once."""

from __future__ import annotations

from hoursync.llm import decontamination

ITEM = [f"w{n}" for n in range(100)]
NEAR = " ".join("other" if n in (30, 70) else w for n, w in enumerate(ITEM))


def _found(spark, items, text=NEAR):
    docs = spark.createDataFrame([(1, f"before it {text} and after")], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    return {r.item_id: r.similarity for r in decontamination.benchmark_matches(docs, bench).collect()}


def test_near_copies_of_repeated_items_are_found(spark):
    item = " ".join(ITEM)
    assert set(_found(spark, [item])) == {0}
    assert set(_found(spark, [item] * 4)) == {0, 1, 2, 3}


def test_matches_do_not_depend_on_how_items_are_dealt(spark, monkeypatch):
    # The items share their first 40 words, which the text has not.
    items = [" ".join([*ITEM[:40], *(f"v{i}-{n}" for n in range(140))]) for i in range(5)]
    text = " ".join([*(f"u{n}" for n in range(40)), *(f"v0-{n}" for n in range(140))])
    together = _found(spark, items, text)
    monkeypatch.setattr(decontamination, "ITEMS", 1)
    assert _found(spark, items, text) == together != {}
