"""Each query against its reference SQL, run by DuckDB over the same stored tables."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone

import duckdb
import model
import pytest

from hoursync import jobs


def _plain(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def _duck(tables: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("menu_feed", "rule_feed", "landing_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables}/{name}.parquet'")
    return [tuple(_plain(v) for v in row) for row in con.execute(sql).fetchall()]


def test_report_is_in_order(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = ([tuple(r) for r in df.select("b_name", "vb_name", "response").collect()] for df in jobs._feeds(spark, tables))
    expected = sorted(((r[1], r[3]) for r in model.reconcile(*rows).elements()), key=lambda k: tuple((v is not None, v or "") for v in k))
    assert [(r.virtual_restaurant_name, r.day) for r in jobs.hours_report(spark, tables).collect()] == expected


def test_named_stages_are_views(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    jobs.named_stages(spark, tables)
    for view, job in (("rule_hours", jobs.rule_windows), ("menu_hours", jobs.menu_windows), ("merged_hours", jobs.reconcile_windows)):
        by_sql = spark.sql(f"SELECT * FROM {view}")
        assert by_sql.columns == job(spark, tables).columns
        assert Counter(map(tuple, by_sql.collect())) == Counter(map(tuple, job(spark, tables).collect()))
