"""Small helpers for building feed rows in tests and comparing results as bags."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

FEED_SCHEMA = "b_name string, vb_name string, response string, fetched_at timestamp, loaded_at timestamp"
T0 = datetime(2026, 9, 1, 12, 0, 0)


def feed(spark: SparkSession, rows) -> DataFrame:
    """A feed table from (b_name, vb_name, payload) rows; payloads that are not text are dumped as JSON."""
    out = []
    for r in rows:
        b, vb, resp = r[:3]
        fetched = r[3] if len(r) > 3 else T0
        loaded = r[4] if len(r) > 4 else fetched
        text = resp if resp is None or isinstance(resp, str) else json.dumps(resp)
        out.append((b, vb, text, fetched, loaded))
    return spark.createDataFrame(out, FEED_SCHEMA)


def bag(df: DataFrame) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def menu_payload(blocks, extra_menus=()):
    """A one-menu, one-section menu payload holding the given hour blocks."""
    menus = {"m1": {"sections": [{"regularHours": blocks}]}}
    for i, m in enumerate(extra_menus):
        menus[f"x{i}"] = m
    return {"data": {"menus": menus}}


def block(start="09:00", end="21:00", flags=(True, False, False, False, False, False, False)):
    b = {}
    if start is not ...:
        b["startTime"] = start
    if end is not ...:
        b["endTime"] = end
    if flags is not ...:
        b["daysBitArray"] = list(flags)
    return b


def rule_payload(rules, catalog="STANDARD_DELIVERY"):
    return {"availability_by_catalog": {catalog: {"schedule_rules": rules}}}


def rule(days=("MONDAY",), start="09:00:00.000", end="21:00:00.000"):
    r = {"days_of_week": list(days)}
    if start is not ...:
        r["from"] = start
    if end is not ...:
        r["to"] = end
    return r
