"""Per-listing and per-key window counts, to show coverage gaps and join fan-out.

Both are computed from counts alone: the windows of each side are reduced to
one count per join key with map-side partial aggregation, and the two sides
are combined with a union and a second aggregation instead of a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_counts(menu_windows: DataFrame, rule_windows: DataFrame) -> DataFrame:
    """Windows per (slug, name_key, day) on each side; NULL parts form their own groups."""

    def side(windows: DataFrame, is_menu: bool) -> DataFrame:
        slug, name, day = windows.columns[:3]
        return windows.select(
            F.col(slug).alias("slug"),
            F.lower(F.col(name)).alias("name_key"),
            F.col(day).alias("day"),
            F.lit(1 if is_menu else 0).cast("long").alias("m"),
            F.lit(0 if is_menu else 1).cast("long").alias("r"),
        )

    both = side(menu_windows, True).unionByName(side(rule_windows, False))
    return both.groupBy("slug", "name_key", "day").agg(F.sum("m").alias("menu_windows"), F.sum("r").alias("rule_windows"))


def listing_coverage(menu_windows: DataFrame, rule_windows: DataFrame) -> DataFrame:
    """Per listing (slug, lower-cased name): windows on each platform and the pairs they form.

    Windows with a NULL day belong to their listing but never pair.
    """
    keys = key_counts(menu_windows, rule_windows).where(F.col("slug").isNotNull() & F.col("name_key").isNotNull())
    pairs = F.when(F.col("day").isNotNull(), F.col("menu_windows") * F.col("rule_windows")).otherwise(F.lit(0))
    return keys.groupBy("slug", "name_key").agg(
        F.sum("menu_windows").cast("long").alias("menu_windows"),
        F.sum("rule_windows").cast("long").alias("rule_windows"),
        F.sum(pairs).cast("long").alias("pairs"),
    )


def join_fanout_keys(menu_windows: DataFrame, rule_windows: DataFrame) -> DataFrame:
    """Per join key (name_key, slug, day), all non-NULL: windows per side and m x n pairs."""
    keys = key_counts(menu_windows, rule_windows).where(
        F.col("slug").isNotNull() & F.col("name_key").isNotNull() & F.col("day").isNotNull()
    )
    return keys.select(
        "name_key", "slug", "day",
        F.col("menu_windows").cast("long").alias("menu_windows"),
        F.col("rule_windows").cast("long").alias("rule_windows"),
        (F.col("menu_windows") * F.col("rule_windows")).cast("long").alias("pairs"),
    )
