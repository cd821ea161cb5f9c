"""Streaming versions of the loader, the current-listings table, the pairing and the hours history.

Each job reads its input folders as Structured Streaming file sources and
handles every micro-batch in ``foreachBatch``.  Output is written per batch
into a ``batch_id=<n>`` partition with dynamic partition overwrite, so a batch
that is replayed after a crash rewrites its own partition instead of adding a
second copy: together with the stream checkpoint this gives exactly-once
results across stops and restarts.  ``trigger(availableNow=True)`` processes
what has arrived, in as many batches as the source options allow, and stops.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursync.functions.labels import DEFAULT_TOLERANCE, agreement_label
from hoursync.operators import history, listings
from hoursync.operators.align import COUNT, align_counted, coalesced_keys, compact, expand
from hoursync.operators.classify import CLOCKS, REPORT_COLUMNS
from hoursync.operators.menus import menu_windows
from hoursync.operators.rules import rule_windows
from hoursync.sources.feeds import FEED_SCHEMA, MENU, RULE
from hoursync.sources.landing import LOADED_COLUMNS, distinct_lines, judge_lines

LANDING_SCHEMA = "file_name string, line_no bigint, line string, landed_at timestamp"
BATCH = "batch_id"


def read_stream(spark: SparkSession, source_dir: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder (or glob of folders) as a stream; files are taken oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def write_batch(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Write one micro-batch into its own partitions, replacing an earlier attempt.

    Rows of a partition are brought together first.  Otherwise every task would
    write a file into every partition, and their number would grow with both.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH)
        .parquet(path)
    )


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every batch partition written so far; empty before the first batch."""
    full = f"{schema}, {BATCH} long"
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def _read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return _read_batches(spark, path, schema).drop(BATCH)


# Landing lines -> feed table.

def stream_load_landing(
    spark: SparkSession,
    landing_dir: str,
    feed: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load landed JSON Lines continuously; returns the loaded rows and the quarantine.

    A line is known by (file_name, line_no).  Each batch leaves out the lines
    that earlier batches wrote, so a file that lands again, at whatever time,
    is loaded once, and a late file is loaded like any other.
    """
    lines = read_stream(spark, landing_dir, LANDING_SCHEMA, files_per_batch)
    loaded_path = os.path.join(out_dir, "loaded")
    quarantine_path = os.path.join(out_dir, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = ["file_name", "line_no"]
        stored = [_read_batches(spark, p, "file_name string, line_no bigint") for p in (loaded_path, quarantine_path)]
        known = stored[0].union(stored[1]).where(F.col(BATCH) != batch_id).select(*key)
        judged = judge_lines(distinct_lines(batch, feed).join(known, key, "left_anti")).persist()
        try:
            write_batch(judged.where("valid").select(*LOADED_COLUMNS), loaded_path, batch_id)
            write_batch(judged.where(~F.col("valid")).select("file_name", "line_no", "line"), quarantine_path, batch_id)
        finally:
            judged.unpersist()

    _run(lines, handle, checkpoint)
    loaded = _read_partitioned(spark, loaded_path, "file_name string, line_no bigint, b_name string, vb_name string, response variant")
    quarantine = _read_partitioned(spark, quarantine_path, "file_name string, line_no bigint, line string")
    return loaded, quarantine


# Feed captures -> current-listings table.

def _tagged_feeds(spark: SparkSession, menu_dir: str, rule_dir: str, files_per_batch: int | None) -> DataFrame:
    menu = read_stream(spark, menu_dir, FEED_SCHEMA, files_per_batch).withColumn("feed", F.lit(MENU))
    rule = read_stream(spark, rule_dir, FEED_SCHEMA, files_per_batch).withColumn("feed", F.lit(RULE))
    return menu.unionByName(rule)


def stream_latest_listings(
    spark: SparkSession,
    menu_dir: str,
    rule_dir: str,
    table_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the current-listings table up to date while captures of both feeds arrive.

    Each batch appends its listings' latest captures.  The table's readers choose
    among those by the same rule as the batch job, so a capture fetched earlier
    never overrides a later one however late it arrives, and replaying a batch
    changes nothing.
    """
    arrivals = _tagged_feeds(spark, menu_dir, rule_dir, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        menu = listings.listing_captures(batch.where(F.col("feed") == MENU), MENU)
        rule = listings.listing_captures(batch.where(F.col("feed") == RULE), RULE)
        listings.append_captures(menu.unionByName(rule), table_root)

    _run(arrivals, handle, checkpoint)
    return listings.current_listings(spark, table_root)


# Feed captures -> labelled pairing.

WINDOW_STORE_SCHEMA = (
    "side string, k_name string, slug string, name string, day string, "
    "open_time string, close_time string, n long, bucket int"
)
KEY_BUCKETS = 64
PAIR_STORE_SCHEMA = (
    "k_name string, k_slug string, k_day string, keyless boolean, "
    "rule_slug string, virtual_restaurant_name string, menu_slug string, day string, "
    "rule_open_time string, rule_close_time string, menu_open_time string, menu_close_time string, "
    "is_out_of_range string, _rows long"
)
KEY = ("k_name", "k_slug", "k_day")


def _store_rows(counted: DataFrame, side: str) -> DataFrame:
    p = side
    return counted.select(
        F.lit(side).alias("side"), F.lower(f"{p}_name").alias("k_name"),
        F.col(f"{p}_slug").alias("slug"), F.col(f"{p}_name").alias("name"), F.col(f"{p}_day").alias("day"),
        F.col(f"{p}_open_time").alias("open_time"), F.col(f"{p}_close_time").alias("close_time"),
        F.col(f"{p}_n").alias("n"),
    )


def _side_counts(store: DataFrame, side: str) -> DataFrame:
    rows = store.where(F.col("side") == side)
    p = side
    summed = rows.groupBy("slug", "name", "day", "open_time", "close_time").agg(F.sum("n").alias("n"))
    return summed.select(
        F.col("slug").alias(f"{p}_slug"), F.col("name").alias(f"{p}_name"), F.col("day").alias(f"{p}_day"),
        F.col("open_time").alias(f"{p}_open_time"), F.col("close_time").alias(f"{p}_close_time"),
        F.col("n").alias(f"{p}_n"),
    )


def stream_hours_report(
    spark: SparkSession,
    menu_dir: str,
    rule_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    tolerance: int = DEFAULT_TOLERANCE,
    key_buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Keep the labelled pairing of both feeds current while captures arrive.

    Every batch appends its windows, counted, to a window store partitioned by
    a hash bucket of the join key.  For each join key the batch touches, the
    key's pairs are recomputed from the stored windows of the touched buckets
    only, and written as the key's newest version in a pair store; windows
    with a NULL key part never pair and are written once.  The current pairing
    takes, per key, the version of the latest batch, so a window whose partner
    arrives weeks later ends up paired with no unmatched row left behind.
    """
    windows_path = os.path.join(out_dir, "windows")
    pairs_path = os.path.join(out_dir, "pairs")
    arrivals = _tagged_feeds(spark, menu_dir, rule_dir, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        menu_rows = batch.where(F.col("feed") == MENU).select("b_name", "vb_name", "response")
        rule_rows = batch.where(F.col("feed") == RULE).select("b_name", "vb_name", "response")
        rows = _store_rows(compact(menu_windows(menu_rows), "menu"), "menu").unionByName(
            _store_rows(compact(rule_windows(rule_rows), "rule"), "rule")
        )
        bucket = F.pmod(F.xxhash64("k_name", "slug", "day"), F.lit(key_buckets)).cast("int")
        fresh = rows.withColumn("bucket", bucket).persist()
        try:
            write_batch(fresh, windows_path, batch_id, "bucket")
            keyed = fresh.where(F.col("k_name").isNotNull() & F.col("slug").isNotNull() & F.col("day").isNotNull())
            touched = keyed.select(F.col("k_name"), F.col("slug").alias("k_slug"), F.col("day").alias("k_day")).distinct()
            # At most key_buckets values, so this list is bounded however large the batch.
            buckets = [r.bucket for r in keyed.select("bucket").distinct().collect()]
            store = _read_partitioned(spark, windows_path, WINDOW_STORE_SCHEMA).where(F.col("bucket").isin(buckets))
            affected = store.join(
                touched,
                (store["k_name"] == touched["k_name"]) & (store["slug"] == touched["k_slug"]) & (store["day"] == touched["k_day"]),
                "left_semi",
            )
            paired = align_counted(_side_counts(affected, "menu"), _side_counts(affected, "rule"))
            keyed_rows = _pair_rows(paired, tolerance, keyless=False)
            loose = fresh.where(~(F.col("k_name").isNotNull() & F.col("slug").isNotNull() & F.col("day").isNotNull())).drop("bucket")
            loose_pairs = align_counted(_side_counts(loose, "menu"), _side_counts(loose, "rule"))
            write_batch(keyed_rows.unionByName(_pair_rows(loose_pairs, tolerance, keyless=True)), pairs_path, batch_id)
        finally:
            fresh.unpersist()

    _run(arrivals, handle, checkpoint)
    return current_pairing(spark, pairs_path)


def _pair_rows(aligned: DataFrame, tolerance: int, keyless: bool) -> DataFrame:
    """Labelled compact pairs with their join key, in the pair-store layout."""
    ro, rc, mo, mc = (F.col(c) for c in CLOCKS)
    return aligned.select(
        F.coalesce(F.lower("rule_name"), F.lower("menu_name")).alias("k_name"),
        F.coalesce("rule_slug", "menu_slug").alias("k_slug"),
        F.coalesce("rule_day", "menu_day").alias("k_day"),
        F.lit(keyless).alias("keyless"),
        *coalesced_keys(), *CLOCKS,
        agreement_label(ro, rc, mo, mc, tolerance=tolerance).alias("is_out_of_range"),
        COUNT,
    )


def current_pairing(spark: SparkSession, pairs_path: str) -> DataFrame:
    """The labelled pairing as of the latest batch: each key's newest version."""
    pairs = _read_batches(spark, pairs_path, PAIR_STORE_SCHEMA)
    keyed = pairs.where(~F.col("keyless"))
    newest = keyed.groupBy(*KEY).agg(F.max(BATCH).alias("_newest"))
    current = keyed.join(newest, list(KEY)).where(F.col(BATCH) == F.col("_newest"))
    rows = current.select(*REPORT_COLUMNS, COUNT).unionByName(pairs.where("keyless").select(*REPORT_COLUMNS, COUNT))
    return expand(rows).select(*REPORT_COLUMNS)


# Feed captures -> history of each listing's hours.

def stream_hours_changes(
    spark: SparkSession,
    menu_dir: str,
    rule_dir: str,
    table_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The window changes between consecutive captures, kept current while captures arrive.

    Each batch parses its captures once and appends them as light rows: identity
    and window array.  Changes are derived from all light rows when they are
    read, so a batch costs what arrives, however long the history is, a late
    capture splits the pair that it falls into, and a capture that is stored
    again changes nothing.  The result equals
    :func:`hoursync.operators.history.hours_changes` over every capture
    received so far.
    """
    hours_path = os.path.join(table_root, "capture_hours")
    arrivals = _tagged_feeds(spark, menu_dir, rule_dir, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        menu = history.capture_hours(batch.where(F.col("feed") == MENU), MENU)
        rule = history.capture_hours(batch.where(F.col("feed") == RULE), RULE)
        menu.unionByName(rule).write.mode("append").partitionBy("feed").parquet(hours_path)

    _run(arrivals, handle, checkpoint)
    # The schema is that of no captures at all, as no batch may have arrived yet.
    nothing = spark.createDataFrame([], FEED_SCHEMA)
    schema = history.capture_hours(nothing, MENU).schema
    try:
        hours = spark.read.schema(schema).parquet(hours_path)
    except AnalysisException:
        hours = spark.createDataFrame([], schema)
    return history.changes_between_captures(hours)
