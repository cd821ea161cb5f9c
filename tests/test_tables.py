"""Replaceable tables, current listings and the saved report."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from helpers import block, feed, rule

from hoursync import jobs
from hoursync.plans.tables import VersionedTable


def test_replace_keeps_old_contents_when_a_write_fails(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"))
    table.replace(spark.range(3))
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2]
    failing = spark.range(5).selectExpr("id", "raise_error('boom') as bad")
    with pytest.raises(Exception):
        table.replace(failing)
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2]
    table.replace(spark.range(2))
    assert sorted(r.id for r in table.read().collect()) == [0, 1]


def test_saved_report_replaces_on_rerun(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    path = os.path.join(scratch, "report")
    first = Counter(tuple(r) for r in jobs.save_hours_report(spark, d, table_path=path).collect())
    second = Counter(tuple(r) for r in jobs.save_hours_report(spark, d, table_path=path).collect())
    expected = Counter(tuple(r) for r in jobs.hours_report(spark, d).collect())
    assert first == second == expected
    assert Counter(tuple(r) for r in spark.table("hours_report").collect()) == expected
