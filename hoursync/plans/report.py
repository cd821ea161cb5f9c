"""The reconciliation report and the views built on it.

Plan shape, per feed: Parquet scan of three columns -> one JSON parse ->
generators for the windows -> partial aggregation of identical windows ->
shuffle.  Then one sort-merge full outer join on compact rows, the labels
(computed once per distinct pair), and a range-partitioned sort for the
report.  No Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursync.functions import labels
from hoursync.operators.align import COUNT, align_compact, chunked, expand, expand_chunks
from hoursync.operators.classify import REPORT_COLUMNS, label_compact
from hoursync.operators.menus import menu_windows
from hoursync.operators.rules import DEFAULT_CATALOG, rule_windows


def reconcile_compact(
    menu_feed: DataFrame,
    rule_feed: DataFrame,
    tolerance: int = labels.DEFAULT_TOLERANCE,
    strict: bool = False,
    catalog: str = DEFAULT_CATALOG,
) -> DataFrame:
    """Labelled distinct pairs of both feeds' windows, with their multiplicity ``_rows``."""
    aligned = align_compact(menu_windows(menu_feed), rule_windows(rule_feed, catalog))
    return label_compact(aligned, tolerance=tolerance, strict=strict)


def reconcile_windows(menu_feed: DataFrame, rule_feed: DataFrame, tolerance: int = labels.DEFAULT_TOLERANCE) -> DataFrame:
    """Every pair and unpaired window of both feeds with its agreement label, unordered."""
    return expand(reconcile_compact(menu_feed, rule_feed, tolerance)).select(*REPORT_COLUMNS)


def sort_report(labelled: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Expand labelled compact rows in report order: name, then day, NULLs first.

    Strings compare by code point, so names sort case-sensitively and days
    alphabetically.  The sort runs on chunk rows, each standing for up to a few
    thousand equal result rows, and a hash of the row and chunk breaks ties so
    that range partitioning can split a popular name across many tasks.  The
    rows are expanded after the sort, which keeps them in order.  ``extra``
    columns are carried after those of the report.
    """
    chunks = chunked(labelled.select(*REPORT_COLUMNS, *extra, COUNT))
    tiebreak = F.xxhash64(*REPORT_COLUMNS, "_chunk")
    ordered = chunks.orderBy(F.col("virtual_restaurant_name").asc_nulls_first(), F.col("day").asc_nulls_first(), tiebreak)
    return expand_chunks(ordered).select(*REPORT_COLUMNS, *extra)


def hours_report(
    menu_feed: DataFrame,
    rule_feed: DataFrame,
    tolerance: int = labels.DEFAULT_TOLERANCE,
    catalog: str = DEFAULT_CATALOG,
) -> DataFrame:
    """The sorted report comparing both platforms' windows per listing and day.

    ``In Range`` rows are kept.  A differing pair with an unreadable clock is
    labelled ``Out of Range`` and unreadable payloads give no windows, so one
    bad capture never fails the job.  ``catalog`` picks the rule feed's
    catalog; the delivery catalog by default.
    """
    return sort_report(reconcile_compact(menu_feed, rule_feed, tolerance, catalog=catalog))


def hours_report_strict(menu_feed: DataFrame, rule_feed: DataFrame, tolerance: int = labels.DEFAULT_TOLERANCE) -> DataFrame:
    """The report that stops with an error when a differing pair holds an unparsable clock."""
    return sort_report(reconcile_compact(menu_feed, rule_feed, tolerance, strict=True))


def hours_mismatches(menu_feed: DataFrame, rule_feed: DataFrame, tolerance: int = labels.DEFAULT_TOLERANCE) -> DataFrame:
    """The report without its ``In Range`` rows, in the same order."""
    labelled = reconcile_compact(menu_feed, rule_feed, tolerance)
    return sort_report(labelled.where(F.col("is_out_of_range") != F.lit(labels.IN_RANGE)))


def label_summary(menu_feed: DataFrame, rule_feed: DataFrame, tolerance: int = labels.DEFAULT_TOLERANCE) -> DataFrame:
    """Report rows per day and label, counted on compact rows without expanding them."""
    labelled = reconcile_compact(menu_feed, rule_feed, tolerance)
    return labelled.groupBy("day", "is_out_of_range").agg(F.sum(COUNT).cast("long").alias("rows"))


def mismatched_listings_approx(menu_feed: DataFrame, rule_feed: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct listings per day with at least one row not ``In Range``.

    A listing is the rule slug with the lower-cased name, both non-NULL.  The
    HyperLogLog++ sketch keeps memory fixed per day however many listings
    there are; the default relative error of 1% stays well inside 5%.
    """
    labelled = reconcile_compact(menu_feed, rule_feed)
    listing = F.struct(F.col("rule_slug"), F.lower("virtual_restaurant_name"))
    rows = labelled.where(
        (F.col("is_out_of_range") != F.lit(labels.IN_RANGE))
        & F.col("rule_slug").isNotNull()
        & F.col("virtual_restaurant_name").isNotNull()
    )
    return rows.groupBy("day").agg(F.approx_count_distinct(listing, rsd=relative_error).cast("double").alias("listings"))


STAGE_NAMES = ("rule_hours", "menu_hours", "merged_hours")


def named_stages(spark: SparkSession, menu_feed: DataFrame, rule_feed: DataFrame) -> DataFrame:
    """Register the three stages as temporary views and return ``merged_hours``.

    ``rule_hours`` holds the rule windows, ``menu_hours`` the menu windows and
    ``merged_hours`` the labelled pairing, so SQL users can query each stage.
    Views are lazy: nothing is computed or cached until a query reads them.
    """
    rule_windows(rule_feed).createOrReplaceTempView("rule_hours")
    menu_windows(menu_feed).createOrReplaceTempView("menu_hours")
    reconcile_windows(menu_feed, rule_feed).createOrReplaceTempView("merged_hours")
    return spark.table("merged_hours")
