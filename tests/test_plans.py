"""Plan shapes: the report parses once per feed, runs no Python and joins once; the history moves only light rows."""

from __future__ import annotations

import os

from hoursync import jobs


def _plan(df) -> str:
    """The executed physical plan; for adaptive plans only the final one."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_report_plan(spark, data_root):
    df = jobs.hours_report(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    plan = _plan(df)
    assert plan.count("parseJson") == 2
    assert "SortMergeJoin" in plan and plan.count("SortMergeJoin") == 1
    assert "FullOuter" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    df = jobs.rule_windows(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<b_name:string,vb_name:string,response:string>" in plan
    assert "fetched_at" not in plan
    assert "loaded_at" not in plan


def test_preview_is_a_limit_without_shuffle(spark, data_root):
    df = jobs.preview_feed(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "Exchange" not in plan
    assert "Limit" in plan


def test_history_plan_moves_only_light_rows(spark, data_root):
    df = jobs.hours_changes(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    plan = _plan(df)
    # Payloads are parsed once, before the checkpoints; what remains reads the
    # checkpointed capture rows, which hold no payload.
    assert "parseJson" not in plan
    assert "response" not in plan and "payload" not in plan
    # The only exchange left is the small step across task boundaries.
    assert plan.count("Exchange") == 1 and "SinglePartition" in plan
