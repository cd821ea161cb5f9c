"""Ready-made jobs over a folder of feed tables.

Each job takes a ``SparkSession`` and the folder holding ``menu_feed.parquet``,
``rule_feed.parquet`` and ``landing_lines.parquet``, and returns a lazy
``DataFrame``.  They wire the library's operators to the stored tables; use
the operators directly to run on other inputs.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursync.functions.clock import cut_clock, minute_of_day
from hoursync.operators import align, classify, coverage, links, menus, mismatches, planned_hours, rules, weeks
from hoursync.operators import history
from hoursync.operators import listings as listing_ops
from hoursync.plans import report, variants
from hoursync.plans.tables import VersionedTable, work_root
from hoursync.sources import feeds, landing, shapes, sql_tables
from hoursync.sources.feeds import MENU, RULE


def _feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return feeds.read_feeds(spark, tables_dir)


def _menu(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.read_feed(spark, feeds.feed_table_path(tables_dir, MENU))


def _rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.read_feed(spark, feeds.feed_table_path(tables_dir, RULE))


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "landing_lines.parquet"))


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.reconcile_compact(*_feeds(spark, tables_dir))


def _aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    menu, rule = _feeds(spark, tables_dir)
    return align.align_compact(menus.menu_windows(menu), rules.rule_windows(rule))


# The report and its variants.

def hours_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted comparison of both platforms' opening windows."""
    return report.hours_report(*_feeds(spark, tables_dir))


def pickup_hours_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted report against the rule feed's pickup catalog instead of delivery."""
    return report.hours_report(*_feeds(spark, tables_dir), catalog=rules.PICKUP_CATALOG)


def hours_report_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report that stops on an unparsable clock in a differing pair."""
    return report.hours_report_strict(*_feeds(spark, tables_dir))


def reconcile_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled pairing of both feeds' windows, unordered."""
    return report.reconcile_windows(*_feeds(spark, tables_dir))


def sort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows in report order."""
    return report.sort_report(_labelled(spark, tables_dir))


def hours_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report without rows known to agree."""
    return report.hours_mismatches(*_feeds(spark, tables_dir))


def label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows per day and label."""
    return report.label_summary(*_feeds(spark, tables_dir))


def mismatched_listings_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct listings per day with a mismatch."""
    return report.mismatched_listings_approx(*_feeds(spark, tables_dir))


def named_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the stages as views and return the merged stage."""
    return report.named_stages(spark, *_feeds(spark, tables_dir))


def shift_paired_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report pairing the i-th shift of each side per listing and day."""
    return variants.shift_paired_report(*_feeds(spark, tables_dir))


def overnight_hours_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report judging clock differences on a 24-hour dial."""
    return variants.overnight_hours_report(*_feeds(spark, tables_dir))


# Windows of each feed.

def rule_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One window per standard-delivery schedule rule."""
    return rules.rule_windows(_rule(spark, tables_dir))


def rule_windows_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One window per listed day of each rule."""
    return rules.rule_windows_all_days(_rule(spark, tables_dir))


def menu_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One window per complete hour block and active day."""
    return menus.menu_windows(_menu(spark, tables_dir))


def regular_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each menu capture with its array of windows."""
    return menus.regular_hours(_menu(spark, tables_dir))


def build_window_structs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of windows per menu capture."""
    return menus.window_counts(_menu(spark, tables_dir))


def unnest_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of each menu capture's windows array."""
    return menus.unnest_windows(_menu(spark, tables_dir))


def unnest_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per schedule-rule element."""
    return rules.unnest_rules(_rule(spark, tables_dir))


def json_array_at_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule-rule count per rule capture."""
    return rules.rule_counts(_rule(spark, tables_dir))


def json_scalar_at_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncut from/to texts of every rule."""
    return rules.rule_clock_scalars(_rule(spark, tables_dir))


def json_first_element(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First listed day and day count of every rule."""
    return rules.rule_first_days(_rule(spark, tables_dir))


def explode_menus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every menu of each capture with its section count."""
    return menus.menu_section_counts(_menu(spark, tables_dir))


def flatten_hour_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hour block."""
    return menus.block_summary(_menu(spark, tables_dir))


def complete_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour blocks with truthy start, end and flags."""
    return menus.complete_block_summary(_menu(spark, tables_dir))


def expand_day_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags of complete blocks with positions and truthiness."""
    return menus.day_flags(_menu(spark, tables_dir))


def active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of truthy flags of complete blocks."""
    return menus.active_days(_menu(spark, tables_dir))


def weekday_from_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday names of active flag positions."""
    return menus.weekday_positions(_menu(spark, tables_dir))


def skip_missing_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Menu captures that reach at least one hour block."""
    return menus.skip_missing_branches(_menu(spark, tables_dir))


# Keys, clocks and labels of the pairing.

def _window_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncut clocks of every window of both feeds, with the feed."""
    menu, rule = _feeds(spark, tables_dir)
    m = menus.menu_clock_texts(menu).select(F.lit(MENU).alias("feed"), F.col("b_name").alias("slug"), F.col("vb_name").alias("name"), "day", "raw_open", "raw_close")
    r = rules.rule_clock_texts(rule).select(F.lit(RULE).alias("feed"), F.col("b_name").alias("slug"), F.col("vb_name").alias("name"), F.lower("first_day").alias("day"), "raw_open", "raw_close")
    return m.unionByName(r)


def lower_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased name and day keys of every window."""
    return _window_texts(spark, tables_dir).select("feed", "slug", F.lower("name").alias("name_key"), F.lower("day").alias("day_key"))


def truncate_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and cut clocks of every window."""
    w = _window_texts(spark, tables_dir)
    return w.select("feed", "slug", "raw_open", "raw_close", cut_clock(F.col("raw_open")).alias("open_time"), cut_clock(F.col("raw_close")).alias("close_time"))


def parse_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute of day of every distinct cut clock text."""
    w = _window_texts(spark, tables_dir)
    clocks = w.select(F.explode(F.array(cut_clock(F.col("raw_open")), cut_clock(F.col("raw_close")))).alias("clock"))
    distinct = clocks.where(F.col("clock").isNotNull()).distinct()
    return distinct.select("clock", minute_of_day(F.col("clock")).cast("int").alias("minute_of_day"))


def align_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full outer pairing of windows before labelling."""
    menu, rule = _feeds(spark, tables_dir)
    return align.align_windows(menus.menu_windows(menu), rules.rule_windows(rule))


def coalesce_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key columns of each aligned row."""
    return align.coalesce_keys(_aligned(spark, tables_dir))


def unmatched_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows present on one platform only."""
    return align.unmatched_windows(_aligned(spark, tables_dir))


def exact_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equality tests of every aligned row."""
    return classify.exact_match(_labelled(spark, tables_dir))


def minute_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed minute differences of differing pairs."""
    return classify.minute_diffs(_labelled(spark, tables_dir))


def abs_minute_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute minute differences of differing pairs."""
    return classify.minute_diffs(_labelled(spark, tables_dir), absolute=True)


def within_tolerance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether differing pairs lie within five minutes at both ends."""
    return classify.within_tolerance(_labelled(spark, tables_dir))


def classify_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement label of every aligned row."""
    return classify.classify_windows(_labelled(spark, tables_dir))


def bad_clock_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differing pairs with an unreadable clock."""
    return classify.bad_clock_pairs(_labelled(spark, tables_dir))


def listing_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows per platform and pairs per listing."""
    menu, rule = _feeds(spark, tables_dir)
    return coverage.listing_coverage(menus.menu_windows(menu), rules.rule_windows(rule))


def join_fanout_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows per side and pairs per join key."""
    menu, rule = _feeds(spark, tables_dir)
    return coverage.join_fanout_keys(menus.menu_windows(menu), rules.rule_windows(rule))


# Sources.

def scan_menu_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The menu feed with its payload as a JSON value."""
    return feeds.scan_feed(feeds.read_feed(spark, feeds.feed_table_path(tables_dir, MENU)))


def scan_rule_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule feed with its payload as a JSON value."""
    return feeds.scan_feed(feeds.read_feed(spark, feeds.feed_table_path(tables_dir, RULE)))


def preview_feed(spark: SparkSession, tables_dir: str, feed: str = MENU) -> DataFrame:
    """Up to 1,000 stored rows of one feed."""
    return feeds.preview_feed(feeds.read_feed(spark, feeds.feed_table_path(tables_dir, feed)))


def project_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing identity of every capture of both feeds."""
    return feeds.project_listing(*_feeds(spark, tables_dir))


def unreadable_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the captures whose payload cannot be read, with the reason, as a side table; return it."""
    table = VersionedTable(spark, os.path.join(work_root(spark), "unreadable", _scope(tables_dir)))
    table.replace(feeds.unreadable_payloads(*_feeds(spark, tables_dir)))
    return table.read()


def payload_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The members and value types in each platform's payloads, and when they were seen."""
    menu, rule = _feeds(spark, tables_dir)
    return shapes.payload_shapes(menu, MENU).unionByName(shapes.payload_shapes(rule, RULE))


def load_json_feed(spark: SparkSession, tables_dir: str, feed: str = MENU) -> DataFrame:
    """Write one platform's landed JSON Lines as a feed table and a quarantine; return the feed table.

    A rerun replaces both.
    """
    return _store_landed(spark, tables_dir, feed)[0].loaded


def _store_landed(spark: SparkSession, tables_dir: str, feed: str) -> tuple[landing.LoadResult, str]:
    table = VersionedTable(spark, os.path.join(work_root(spark), "landed", _scope(tables_dir), feed))
    return landing.store_lines(_landing(spark, tables_dir), feed, table)


def sql_landed_hours(spark: SparkSession, tables_dir: str, menu_table: str = "landed_menu", rule_table: str = "landed_rule") -> DataFrame:
    """Leave both platforms' landed listings as SQL tables, with the SQL function ``regular_hours``.

    Returns what a SQL statement with that function gives for the menu table:
    one row per opening window.  A rerun replaces the tables' contents.
    """
    for feed, name in ((MENU, menu_table), (RULE, rule_table)):
        sql_tables.publish(spark, name, _store_landed(spark, tables_dir, feed)[1])
    spark.sql(sql_tables.regular_hours_sql())
    return sql_tables.landed_hours(spark, menu_table)


def landing_quarantine(spark: SparkSession, tables_dir: str, feed: str = MENU) -> DataFrame:
    """Landed JSON Lines of one platform that cannot be loaded."""
    return landing.load_lines(_landing(spark, tables_dir), feed).quarantine


# Current listings and saved reports.

def latest_listings(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge both feeds into the current-listings table and return its contents."""
    path = table_path or os.path.join(work_root(spark), "listing_captures", _scope(tables_dir))
    return listing_ops.merge_captures(*_feeds(spark, tables_dir), path)


def current_hours_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over each listing's latest capture."""
    menu, rule = _feeds(spark, tables_dir)
    return listing_ops.current_hours_report(menu, rule)


def _sweeps(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The captures of both platforms taken just before a week with holidays."""
    return tuple(feeds.read_feed(spark, os.path.join(tables_dir, f"{feed}_sweep.parquet")) for feed in (MENU, RULE))


def schedule_overrides_report(spark: SparkSession, tables_dir: str, week: date = date(2026, 11, 23)) -> DataFrame:
    """The report for one week, with the rule platform's planned closures and special hours applied."""
    return planned_hours.schedule_overrides_report(*_sweeps(spark, tables_dir), week)


def timezone_normalised_report(spark: SparkSession, tables_dir: str, day: date = date(2026, 11, 23)) -> DataFrame:
    """The report with both platforms' clocks in one time zone."""
    return planned_hours.timezone_normalised_report(*_sweeps(spark, tables_dir), day)


def listing_link_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that fail to pair only because the platforms spell slug or name differently."""
    return links.listing_link_candidates(*_feeds(spark, tables_dir))


def hours_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows added or removed at each capture of a listing, against its previous capture."""
    return history.hours_changes(*_feeds(spark, tables_dir))


def open_time_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When in the week a listing takes orders on one platform only."""
    return weeks.latest_time_gaps(*_feeds(spark, tables_dir))


def brand_schedule_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose week strays from what is usual for their brand on the same platform."""
    menu, rule = _feeds(spark, tables_dir)
    return weeks.brand_outliers(menu, MENU).unionByName(weeks.brand_outliers(rule, RULE))


def mismatch_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since when, and for how long, the platforms have disagreed about a listing's weekday."""
    return mismatches.mismatch_durations(*_feeds(spark, tables_dir))


def rule_hours_corrections(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The schedule rules that would bring the rule platform in line, where the two disagree.

    Writes them to ``corrected_rules`` in ``out_dir``, and the payloads that hold
    them as JSON Lines to ``landing/rule``, from which they load like any landed
    listings.  Neither folder may exist yet.
    """
    menu, rule = _feeds(spark, tables_dir)
    folder = out_dir or os.path.join(work_root(spark), "corrections", uuid.uuid4().hex)
    path = os.path.join(folder, "corrected_rules")
    mismatches.corrected_rules(menu, rule).write.parquet(path)
    rules_found = spark.read.parquet(path)
    mismatches.as_json_lines(mismatches.corrected_captures(rule, rules_found)).write.text(os.path.join(folder, "landing", RULE))
    return rules_found


def save_hours_report(spark: SparkSession, tables_dir: str, table_path: str | None = None, name: str = "hours_report") -> DataFrame:
    """Write the report to a table that a rerun replaces, and return its contents."""
    path = table_path or os.path.join(work_root(spark), "reports", _scope(tables_dir))
    table = VersionedTable(spark, path)
    table.replace(reconcile_windows(spark, tables_dir))
    current = table.read()
    current.createOrReplaceTempView(name)
    return current


def _scope(tables_dir: str) -> str:
    """A folder name that keeps tables built from different inputs apart."""
    return hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:16]
