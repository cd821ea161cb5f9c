"""Pairing menu windows with rule windows.

A menu window and a rule window pair when their lower-cased names, exact
slugs and days are equal and all non-NULL.  Every pair is one row (m x n rows
for m and n windows on a key) and every window without a partner is one row
with the other side NULL: a full outer equi-join.

Windows are tiny and heavily repeated (captures are taken up to three times,
hours are often copied onto every section and menu), and one brand can hold a
large share of all rows.  So each side is first reduced to its distinct
windows with a count, which Spark pre-aggregates map-side before any shuffle.
The full outer join then runs on those compact rows, where a hot key is only
as large as its number of distinct clock combinations, and the counts are
expanded back to exact multiplicities at the end: ``m x n`` rows for a pair,
``m`` or ``n`` for an unpaired window.  Expansion is emitted in chunks of at
most :data:`EXPAND_CHUNK` rows, so a huge product is never built as one array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MENU_COLUMNS = ("menu_slug", "menu_name", "menu_day", "menu_open_time", "menu_close_time")
RULE_COLUMNS = ("rule_slug", "rule_name", "rule_day", "rule_open_time", "rule_close_time")
EXPAND_CHUNK = 4096
COUNT = "_rows"


def _side(windows: DataFrame, prefix: str) -> DataFrame:
    """Rename a window table's five columns to ``<prefix>_slug, _name, _day, _open_time, _close_time``."""
    slug, name, day, open_, close = windows.columns[:5]
    return windows.select(
        F.col(slug).alias(f"{prefix}_slug"),
        F.col(name).alias(f"{prefix}_name"),
        F.col(day).alias(f"{prefix}_day"),
        F.col(open_).alias(f"{prefix}_open_time"),
        F.col(close).alias(f"{prefix}_close_time"),
    )


def compact(windows: DataFrame, prefix: str) -> DataFrame:
    """Distinct windows of one side with how often each occurs, as ``<prefix>_n``."""
    side = _side(windows, prefix)
    return side.groupBy(*side.columns).agg(F.count(F.lit(1)).alias(f"{prefix}_n"))


def join_condition(menu: DataFrame, rule: DataFrame) -> Column:
    """Lower-cased names, exact slugs and days equal; NULL never equals anything."""
    return (
        (F.lower(menu["menu_name"]) == F.lower(rule["rule_name"]))
        & (menu["menu_slug"] == rule["rule_slug"])
        & (menu["menu_day"] == rule["rule_day"])
    )


def align_counted(menu_counted: DataFrame, rule_counted: DataFrame) -> DataFrame:
    """Full outer pairing of already counted sides (five prefixed columns plus ``<prefix>_n``).

    Columns: the five menu columns, the five rule columns, ``menu_n`` and
    ``rule_n`` (how often each side's window occurs, NULL for a missing side)
    and ``_rows``, the number of result rows this compact row stands for.
    """
    m, r = menu_counted, rule_counted
    joined = m.join(r, join_condition(m, r), "full_outer")
    rows = F.coalesce(F.col("menu_n"), F.lit(1)) * F.coalesce(F.col("rule_n"), F.lit(1))
    return joined.select(*MENU_COLUMNS, *RULE_COLUMNS, "menu_n", "rule_n", rows.alias(COUNT))


def align_compact(menu_windows: DataFrame, rule_windows: DataFrame) -> DataFrame:
    """Full outer pairing of both sides' windows, one row per distinct pair (see :func:`align_counted`)."""
    return align_counted(compact(menu_windows, "menu"), compact(rule_windows, "rule"))


def chunked(df: DataFrame, count: str = COUNT, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One row per chunk of at most ``chunk`` result rows, with its length in ``_len``."""
    n_chunks = F.ceil(F.col(count) / F.lit(chunk)).cast("long")
    with_chunk = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)))
    length = F.least(F.lit(chunk).cast("long"), F.col(count) - F.col("_chunk") * chunk).cast("int")
    return with_chunk.withColumn("_len", length).drop(count)


def expand_chunks(df: DataFrame) -> DataFrame:
    """Turn chunk rows back into their result rows, in the rows' current order."""
    cols = [c for c in df.columns if c not in ("_chunk", "_len")]
    return df.select(*cols, F.explode(F.array_repeat(F.lit(True), F.col("_len"))).alias("_one")).drop("_one")


def expand(df: DataFrame, count: str = COUNT) -> DataFrame:
    """Repeat each compact row as many times as it stands for.

    The light chunk rows are rebalanced first, so that one heavily repeated
    pair is written out by many tasks.
    """
    return expand_chunks(chunked(df, count).hint("rebalance"))


def align_windows(menu_windows: DataFrame, rule_windows: DataFrame) -> DataFrame:
    """Full outer pairing before any labelling, one row per pair or unpaired window.

    Columns: ``menu_slug, menu_name, menu_day, menu_open_time,
    menu_close_time, rule_slug, rule_name, rule_day, rule_open_time,
    rule_close_time``; the side without a window is NULL.
    """
    return expand(align_compact(menu_windows, rule_windows).select(*MENU_COLUMNS, *RULE_COLUMNS, COUNT))


def coalesced_keys() -> list[Column]:
    """Key columns filled from whichever window exists; names prefer the rule side."""
    return [
        F.coalesce("rule_slug", "menu_slug").alias("rule_slug"),
        F.coalesce("rule_name", "menu_name").alias("virtual_restaurant_name"),
        F.coalesce("menu_slug", "rule_slug").alias("menu_slug"),
        F.coalesce("rule_day", "menu_day").alias("day"),
    ]


def coalesce_keys(aligned_compact: DataFrame) -> DataFrame:
    """Key columns of each aligned row: ``rule_slug, virtual_restaurant_name, menu_slug, day``."""
    return expand(aligned_compact.select(*coalesced_keys(), COUNT))


def unmatched_windows(aligned_compact: DataFrame) -> DataFrame:
    """Windows present on one platform only, with the platform that has them."""
    only_menu = F.col("rule_n").isNull()
    only_rule = F.col("menu_n").isNull()
    present = F.when(only_menu, F.lit("menu")).when(only_rule, F.lit("rule"))
    picked = aligned_compact.select(
        present.alias("present_on"),
        F.when(only_menu, F.col("menu_slug")).otherwise(F.col("rule_slug")).alias("slug"),
        F.when(only_menu, F.col("menu_name")).otherwise(F.col("rule_name")).alias("virtual_restaurant_name"),
        F.when(only_menu, F.col("menu_day")).otherwise(F.col("rule_day")).alias("day"),
        F.when(only_menu, F.col("menu_open_time")).otherwise(F.col("rule_open_time")).alias("open_time"),
        F.when(only_menu, F.col("menu_close_time")).otherwise(F.col("rule_close_time")).alias("close_time"),
        COUNT,
    )
    return expand(picked.where(F.col("present_on").isNotNull()))
