"""How long two platforms have disagreed about a listing's hours, and the rules that would end it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoursync.functions.json import json_object
from hoursync.operators.listings import listing_captures
from hoursync.operators.rules import DEFAULT_CATALOG
from hoursync.operators.weeks import DAYS, LISTING, TOLERANCE, capture_hours, clock_text, latest_hours, open_time_gaps
from hoursync.sources.feeds import MENU, PAYLOAD, RULE, parsed

MOMENT = (*LISTING, "at")


def _captures(df: DataFrame, feed: str) -> DataFrame:
    """One readable capture for each listing and time; of several, the one loaded last."""
    best = F.max_by("hours", F.struct("loaded_at", "mark")).alias("hours")
    return capture_hours(df, feed).where("readable").groupBy(*LISTING, F.col("fetched_at").alias(f"{feed}_at")).agg(best)


def mismatch_durations(menu: DataFrame, rule: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """Every unbroken period in which a listing's platforms disagree about a weekday.

    At any moment the latest readable capture of each feed is in force.  They
    disagree on the weekdays on which a stretch of :func:`open_time_gaps` starts.
    A period runs from the capture that begins it to the one that ends it.
    Columns: slug, name_key, day, since, until (NULL if nothing ended it) and hours.
    """
    captures = {MENU: _captures(menu, MENU), RULE: _captures(rule, RULE)}
    times = [c.select(*LISTING, F.col(f"{feed}_at").alias("at"), F.lit(feed).alias("feed")) for feed, c in captures.items()]
    moments = times[0].unionByName(times[1]).groupBy(*MOMENT).agg(
        *(F.max(F.when(F.col("feed") == feed, F.col("at"))).alias(f"{feed}_at") for feed in captures)
    )
    history = Window.partitionBy(*LISTING).orderBy("at")
    in_force = moments.select(
        *MOMENT, *(F.last(f"{feed}_at", ignorenulls=True).over(history).alias(f"{feed}_at") for feed in captures),
        F.row_number().over(history).alias("n"), F.lead("at").over(history).alias("next_at"),
    ).where("menu_at IS NOT NULL AND rule_at IS NOT NULL")
    sides = (in_force.join(c, [*LISTING, f"{feed}_at"]).select(*MOMENT, "hours") for feed, c in captures.items())
    days = open_time_gaps(*sides, keys=MOMENT, tolerance=tolerance).select(*MOMENT, F.col("start_day").alias("day")).distinct()
    by_day = Window.partitionBy(*LISTING, "day").orderBy("n")
    # Moments that follow each other without a break keep the same distance to their rank.
    periods = days.join(in_force, [*MOMENT]).withColumn("period", F.col("n") - F.row_number().over(by_day))
    found = periods.groupBy(*LISTING, "day", "period").agg(F.min("at").alias("since"), F.max_by("next_at", "n").alias("until"))
    hours = (F.unix_micros("until") - F.unix_micros("since")) / 3.6e9
    return found.select(*LISTING, "day", "since", "until", hours.alias("hours"))


def corrected_rules(menu: DataFrame, rule: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """The schedule rules that bring a listing in line with its menu hours, where the two disagree.

    One row for each distinct window of the menu platform: slug, name_key,
    day_of_week, from_time and to_time, as the rule platform writes them.
    """
    hours = latest_hours(menu, MENU)
    differing = open_time_gaps(hours, latest_hours(rule, RULE), tolerance=tolerance).select(*LISTING).distinct()
    windows = hours.join(differing, [*LISTING]).select(*LISTING, F.explode("hours").alias("w"))
    day = F.element_at(F.array(*(F.lit(d.upper()) for d in DAYS)), F.col("w.day") + 1)
    times = (F.concat(clock_text(F.col(f"w.{name}")), F.lit(":00.000")).alias(to) for name, to in (("open", "from_time"), ("close", "to_time")))
    return windows.select(*LISTING, day.alias("day_of_week"), *times)


def corrected_captures(rule: DataFrame, rules: DataFrame) -> DataFrame:
    """The latest rule capture of every listing in ``rules``, with its delivery rules replaced by those.

    Columns: b_name, vb_name and response, as JSON text.  Everything else in a
    payload keeps its value.
    """
    new_rule = F.struct(F.array("day_of_week").alias("days_of_week"), F.col("from_time").alias("from"), F.col("to_time").alias("to"))
    new_rules = rules.groupBy(*LISTING).agg(F.sort_array(F.collect_list(new_rule)).alias("new_rules"))
    captures = listing_captures(rule, RULE).withColumnRenamed("b_name", "slug").join(new_rules.select(*LISTING), [*LISTING], "left_semi")
    newest = F.struct("fetched_at", "loaded_at", F.xxhash64("response"))
    latest = captures.groupBy(*LISTING).agg(F.max_by(F.struct("vb_name", "response"), newest).alias("latest"))
    payloads = parsed(latest.select(*LISTING, "latest.*"), *LISTING, "vb_name").join(new_rules, [*LISTING])
    catalogs = "availability_by_catalog"

    def replaced(members, name, value):
        return F.map_concat(F.map_filter(members, lambda k, _: k != name), F.create_map(F.lit(name), F.to_variant_object(value)))

    payload = F.col(PAYLOAD)
    catalog = replaced(json_object(payload, catalogs, DEFAULT_CATALOG), "schedule_rules", F.col("new_rules"))
    response = replaced(json_object(payload), catalogs, replaced(json_object(payload, catalogs), DEFAULT_CATALOG, catalog))
    return payloads.select(F.col("slug").alias("b_name"), "vb_name", F.to_json(F.to_variant_object(response)).alias("response"))


def as_json_lines(captures: DataFrame) -> DataFrame:
    """Captures as one column of JSON text, the form in which listings land."""
    line = F.struct("b_name", "vb_name", F.parse_json("response").alias("response"))
    return captures.select(F.to_json(line).alias("value"))
