"""Opening windows of the rule platform.

Each capture's payload lists schedule rules per catalog::

    availability_by_catalog.STANDARD_DELIVERY.schedule_rules[*]
        {days_of_week: [...], from: "HH:MM:SS.sss", to: "HH:MM:SS.sss"}

One window is produced per rule of the chosen catalog.  Only the first listed
day of a rule counts, so a Monday-to-Friday rule gives one Monday window; the
opt-in :func:`rule_windows_all_days` expands every listed day instead.  An
incomplete rule is kept with NULL fields, and a stray scalar among the rules
gives a window whose day and clocks are NULL.

The payload is parsed once in a projection of its own, and the rule list is
passed straight to ``explode`` rather than projected first, so Spark infers
no extra filter that would extract it twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursync.functions.clock import cut_clock
from hoursync.functions.json import json_array, scalar_text
from hoursync.sources.feeds import PAYLOAD, parsed

DEFAULT_CATALOG = "STANDARD_DELIVERY"
PICKUP_CATALOG = "STANDARD_PICKUP"


def rule_list(payload: Column, catalog: str = DEFAULT_CATALOG) -> Column:
    """The schedule-rule array of a payload as ``array<variant>``; NULL unless an array."""
    return json_array(payload, "availability_by_catalog", catalog, "schedule_rules")


def unnest_rules(df: DataFrame, catalog: str = DEFAULT_CATALOG, keep=("b_name", "vb_name", "fetched_at")) -> DataFrame:
    """One row per element of each capture's schedule rules, of any type.

    A JSON null element stays a JSON null.  A missing, empty or non-array rule
    list gives no row, so that capture is absent.
    """
    p = parsed(df, *keep)
    return p.select(*keep, F.explode(rule_list(F.col(PAYLOAD), catalog)).alias("rule"))


def rule_clock_texts(df: DataFrame, catalog: str = DEFAULT_CATALOG, extra=()) -> DataFrame:
    """Uncut ``from``/``to`` texts and the first day of every rule, with the listing and ``extra`` columns."""
    rules = unnest_rules(df, catalog, keep=("b_name", "vb_name", *extra))
    r = F.col("rule")
    return rules.select(
        "b_name", "vb_name",
        scalar_text(r, "days_of_week", 0).alias("first_day"),
        scalar_text(r, "from").alias("raw_open"),
        scalar_text(r, "to").alias("raw_close"),
        *extra,
    )


def rule_windows(df: DataFrame, catalog: str = DEFAULT_CATALOG, extra=()) -> DataFrame:
    """One opening window per schedule rule of the catalog.

    Columns: ``rule_slug, virtual_restaurant_name, day, rule_open_time,
    rule_close_time``.  ``day`` is the lower-cased first listed day; clocks are
    cut to their first five characters.  ``extra`` input columns are carried
    after the five.
    """
    texts = rule_clock_texts(df, catalog, extra)
    return texts.select(
        F.col("b_name").alias("rule_slug"),
        F.col("vb_name").alias("virtual_restaurant_name"),
        F.lower("first_day").alias("day"),
        cut_clock(F.col("raw_open")).alias("rule_open_time"),
        cut_clock(F.col("raw_close")).alias("rule_close_time"),
        *extra,
    )


def rule_windows_all_days(df: DataFrame, catalog: str = DEFAULT_CATALOG) -> DataFrame:
    """Opt-in: one window for every day a rule lists, not only the first.

    A rule whose ``days_of_week`` is a non-empty array gives one row per entry;
    any other rule gives one row with a NULL day, as :func:`rule_windows` does.
    """
    rules = unnest_rules(df, catalog, keep=("b_name", "vb_name"))
    r = F.col("rule")
    days = json_array(r, "days_of_week")
    listed = F.when(F.size(days) > 0, days).otherwise(F.array(F.lit(None).cast("variant")))
    per_day = rules.select(
        "b_name", "vb_name",
        F.explode(listed).alias("day_value"),
        scalar_text(r, "from").alias("raw_open"),
        scalar_text(r, "to").alias("raw_close"),
    )
    return per_day.select(
        F.col("b_name").alias("rule_slug"),
        F.col("vb_name").alias("virtual_restaurant_name"),
        F.lower(scalar_text(F.col("day_value"))).alias("day"),
        cut_clock(F.col("raw_open")).alias("rule_open_time"),
        cut_clock(F.col("raw_close")).alias("rule_close_time"),
    )


def rule_counts(df: DataFrame, catalog: str = DEFAULT_CATALOG) -> DataFrame:
    """Number of schedule rules per capture, scalars and nulls included.

    NULL when the payload is unreadable, a member on the path is missing or
    null, or the value is not an array.
    """
    p = parsed(df, "b_name", "vb_name", "fetched_at")
    n = F.size(rule_list(F.col(PAYLOAD), catalog))
    return p.select("b_name", "vb_name", "fetched_at", F.when(n >= 0, n).cast("int").alias("n_rules"))


def rule_clock_scalars(df: DataFrame, catalog: str = DEFAULT_CATALOG) -> DataFrame:
    """The uncut ``from`` and ``to`` scalar texts of every rule."""
    rules = unnest_rules(df, catalog, keep=("b_name", "vb_name"))
    r = F.col("rule")
    return rules.select("b_name", "vb_name", scalar_text(r, "from").alias("from_text"), scalar_text(r, "to").alias("to_text"))


def rule_first_days(df: DataFrame, catalog: str = DEFAULT_CATALOG) -> DataFrame:
    """The first listed day of every rule, case kept, and how many days it lists."""
    rules = unnest_rules(df, catalog, keep=("b_name", "vb_name"))
    r = F.col("rule")
    n_days = F.size(json_array(r, "days_of_week"))
    return rules.select(
        "b_name", "vb_name",
        scalar_text(r, "days_of_week", 0).alias("first_day"),
        F.when(n_days >= 0, n_days).cast("int").alias("n_days"),
    )
