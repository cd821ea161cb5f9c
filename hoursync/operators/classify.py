"""Labelling aligned window pairs.

All functions take the compact aligned rows of
:func:`hoursync.operators.align.align_compact` and compute their columns once
per distinct pair, before the rows are expanded to their multiplicity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursync.functions import labels
from hoursync.functions.clock import is_unreadable, minute_diff
from hoursync.operators.align import COUNT, coalesced_keys, expand

REPORT_COLUMNS = (
    "rule_slug", "virtual_restaurant_name", "menu_slug", "day",
    "rule_open_time", "rule_close_time", "menu_open_time", "menu_close_time",
    "is_out_of_range",
)
CLOCKS = ("rule_open_time", "rule_close_time", "menu_open_time", "menu_close_time")


def _clocks() -> tuple[Column, Column, Column, Column]:
    return tuple(F.col(c) for c in CLOCKS)


def label_compact(
    aligned_compact: DataFrame,
    tolerance: int = labels.DEFAULT_TOLERANCE,
    strict: bool = False,
    wrap: bool = False,
) -> DataFrame:
    """The nine report columns plus ``_rows``, one row per distinct aligned pair."""
    label = labels.agreement_label(*_clocks(), tolerance=tolerance, strict=strict, wrap=wrap)
    keys = coalesced_keys()
    return aligned_compact.select(
        keys[0], keys[1], keys[2], keys[3], *CLOCKS, label.alias("is_out_of_range"), COUNT,
    )


def differing(labelled: DataFrame) -> DataFrame:
    """Compact rows whose opens or closes are known to differ."""
    return labelled.where(labels.any_differs(*_clocks()))


def exact_match(labelled: DataFrame) -> DataFrame:
    """Every aligned row with ``both_equal`` and ``any_differs`` in three-valued logic."""
    rows = labelled.select(
        "rule_slug", "virtual_restaurant_name", "day", *CLOCKS,
        labels.both_equal(*_clocks()).alias("both_equal"),
        labels.any_differs(*_clocks()).alias("any_differs"),
        COUNT,
    )
    return expand(rows)


def minute_diffs(labelled: DataFrame, absolute: bool = False) -> DataFrame:
    """Open and close minute differences, rule minus menu, for differing pairs."""
    ro, rc, mo, mc = _clocks()
    d_open, d_close = minute_diff(ro, mo), minute_diff(rc, mc)
    if absolute:
        d_open, d_close = F.abs(d_open), F.abs(d_close)
    rows = differing(labelled).select(
        "rule_slug", "virtual_restaurant_name", "day", *CLOCKS,
        d_open.cast("int").alias("open_diff"), d_close.cast("int").alias("close_diff"), COUNT,
    )
    return expand(rows)


def within_tolerance(labelled: DataFrame, tolerance: int = labels.DEFAULT_TOLERANCE) -> DataFrame:
    """Absolute differences of differing pairs and whether both lie within the tolerance."""
    ro, rc, mo, mc = _clocks()
    d_open, d_close = labels.abs_diffs(ro, rc, mo, mc)
    rows = differing(labelled).select(
        "rule_slug", "virtual_restaurant_name", "day", *CLOCKS,
        d_open.cast("int").alias("open_diff"), d_close.cast("int").alias("close_diff"),
        labels.within(ro, rc, mo, mc, tolerance).alias("within"), COUNT,
    )
    return expand(rows)


def classify_windows(labelled: DataFrame) -> DataFrame:
    """Day, four clocks and the agreement label of every aligned row."""
    return expand(labelled.select("day", *CLOCKS, "is_out_of_range", COUNT))


def bad_clock_pairs(labelled: DataFrame) -> DataFrame:
    """Differing pairs holding a non-NULL clock that cannot be read as a time of day."""
    bad = F.lit(False)
    for c in CLOCKS:
        bad = bad | is_unreadable(F.col(c))
    return expand(differing(labelled).where(bad).select(*REPORT_COLUMNS, COUNT))
