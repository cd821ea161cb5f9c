"""Opt-in report variants that change the original report's rules.

* :func:`overnight_hours_report` reads clocks on a 24-hour dial: ``23:59``
  against ``00:00`` is one minute apart, and ``24:00`` reads as midnight.
* :func:`shift_paired_report` pairs the i-th distinct shift of one platform
  with the i-th of the other on the same listing and day, instead of every
  combination, so lunch and dinner shifts are compared with their
  counterparts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoursync.functions import labels
from hoursync.functions.clock import minute_of_day
from hoursync.operators.align import COUNT, MENU_COLUMNS, RULE_COLUMNS, align_compact, compact, join_condition
from hoursync.operators.classify import label_compact
from hoursync.operators.menus import menu_windows
from hoursync.operators.rules import rule_windows
from hoursync.plans.report import sort_report


def overnight_hours_report(menu_feed: DataFrame, rule_feed: DataFrame, tolerance: int = labels.DEFAULT_TOLERANCE) -> DataFrame:
    """The report with clock differences measured around midnight."""
    aligned = align_compact(menu_windows(menu_feed), rule_windows(rule_feed))
    return sort_report(label_compact(aligned, tolerance=tolerance, wrap=True))


def _ranked(windows: DataFrame, prefix: str) -> DataFrame:
    """Distinct shifts per key, numbered by open then close time of day.

    Spellings of a name that differ in case share their shifts; the first one
    in text order is shown.
    """
    name, opens, closes = (F.col(f"{prefix}_{c}") for c in ("name", "open_time", "close_time"))
    key = [F.lower(name), F.col(f"{prefix}_slug"), F.col(f"{prefix}_day")]
    order = [minute_of_day(opens).asc_nulls_last(), minute_of_day(closes).asc_nulls_last(), opens, closes]
    same = Window.partitionBy(*key, F.coalesce(minute_of_day(opens).cast("string"), opens), F.coalesce(minute_of_day(closes).cast("string"), closes))
    c = compact(windows, prefix).withColumn("_first", F.row_number().over(same.orderBy(name, opens, closes)))
    return c.where("_first = 1").drop("_first").withColumn(f"{prefix}_shift", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))


def shift_paired_report(menu_feed: DataFrame, rule_feed: DataFrame, tolerance: int = labels.DEFAULT_TOLERANCE) -> DataFrame:
    """The report pairing each menu shift with the rule shift of the same rank.

    Shifts are the distinct (open, close) windows of a listing and day on each
    platform, counted once however often they repeat.  A shift without a
    counterpart of the same rank is reported unmatched, as ``Unknown``.
    """
    m = _ranked(menu_windows(menu_feed), "menu")
    r = _ranked(rule_windows(rule_feed), "rule")
    cond = join_condition(m, r) & (m["menu_shift"] == r["rule_shift"])
    joined = m.join(r, cond, "full_outer").select(*MENU_COLUMNS, *RULE_COLUMNS, F.lit(1).cast("long").alias(COUNT))
    return sort_report(label_compact(joined, tolerance=tolerance))
