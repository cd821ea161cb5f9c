"""Reading the two platform feeds.

A feed table has one row per capture of a listing: ``b_name`` (host kitchen
slug), ``vb_name`` (virtual brand name), ``response`` (the platform's JSON
payload, as text or VARIANT), ``fetched_at`` and ``loaded_at``.  Only the
columns a job needs are selected, so the Parquet scan reads nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from hoursync.functions.json import starts_object, text_mark, unwrap, wrap_and_parse

MENU = "menu"
RULE = "rule"
FEEDS = (MENU, RULE)
FEED_COLUMNS = ("b_name", "vb_name", "response", "fetched_at", "loaded_at")
FEED_SCHEMA = "b_name string, vb_name string, response string, fetched_at timestamp, loaded_at timestamp"
PREVIEW_ROWS = 1000


def feed_table_path(tables_dir: str, feed: str) -> str:
    """Location of a feed's Parquet table inside a folder of tables."""
    if feed not in FEEDS:
        raise ValueError(f"feed must be one of {FEEDS}, not {feed!r}")
    return os.path.join(tables_dir, f"{feed}_feed.parquet")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored feed table with its five declared columns."""
    return spark.read.parquet(path).select(*FEED_COLUMNS)


def read_feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The menu feed and the rule feed of a folder of tables."""
    return (
        read_feed(spark, feed_table_path(tables_dir, MENU)),
        read_feed(spark, feed_table_path(tables_dir, RULE)),
    )


PAYLOAD = "payload"


def parsed(df: DataFrame, *keep: str, column: str = "response") -> DataFrame:
    """``keep`` columns plus the payload as a VARIANT column named ``payload``.

    JSON text is parsed exactly once per row, in a projection of its own, so
    that later generators and filters read the parsed value instead of
    re-parsing the text.  Text that is not one valid JSON value, or repeats a
    member name, gives NULL.  A VARIANT column is passed through.
    """
    data_type = df.schema[column].dataType
    if isinstance(data_type, VariantType):
        return df.select(*keep, F.col(column).alias(PAYLOAD))
    if not isinstance(data_type, StringType):
        raise TypeError(f"payload column must be string or variant, not {data_type.simpleString()}")
    text = F.col(column)
    wrapped = df.select(*keep, wrap_and_parse(text).alias("_wrapped"), text_mark(text).alias("_mark"))
    return wrapped.select(*keep, unwrap(F.col("_wrapped"), F.col("_mark")).alias(PAYLOAD))


def where_parsed(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows where ``condition`` holds, for conditions over parsed values.

    Spark pushes a plain ``where`` below the projections it depends on,
    substituting their expressions, so a filter on the parsed payload would
    parse every row a second time.  Emitting each kept row from a generator
    keeps the condition above the one parse.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(condition, F.array(row))))


def scan_feed(df: DataFrame) -> DataFrame:
    """The feed with ``response`` held as a JSON value.

    Valid JSON without repeated member names becomes a VARIANT; anything else,
    and NULL, becomes NULL.
    """
    p = parsed(df, "b_name", "vb_name", "fetched_at", "loaded_at")
    return p.select("b_name", "vb_name", F.col(PAYLOAD).alias("response"), "fetched_at", "loaded_at")


def preview_feed(df: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``rows`` stored rows as they are, for a first look at the data.

    The limit is the feature: Spark stops reading once it has enough rows,
    with no shuffle and no sort.
    """
    return df.select(*FEED_COLUMNS).limit(rows)


def project_listing(menu: DataFrame, rule: DataFrame) -> DataFrame:
    """The listing identity of every capture of both feeds, renamed for later stages."""

    def side(df: DataFrame, feed: str) -> DataFrame:
        return df.select(
            F.lit(feed).alias("feed"),
            F.col("b_name").alias("slug"),
            F.col("vb_name").alias("virtual_restaurant_name"),
            "fetched_at",
        )

    return side(menu, MENU).unionByName(side(rule, RULE))


# The listing identity of every capture of both feeds, as SQL over views named menu_feed and rule_feed.
PROJECT_LISTING_SQL = """
SELECT 'menu' AS feed, b_name AS slug, vb_name AS virtual_restaurant_name, fetched_at FROM menu_feed
UNION ALL
SELECT 'rule' AS feed, b_name AS slug, vb_name AS virtual_restaurant_name, fetched_at FROM rule_feed
"""


def unreadable_payloads(menu: DataFrame, rule: DataFrame) -> DataFrame:
    """Captures whose payload cannot be read, with the reason.

    ``missing`` for a NULL payload, ``invalid`` for text that is not valid JSON
    or repeats a member name, ``not_object`` for valid JSON whose top level is
    not an object.  Readable payloads without hours are not listed.
    """

    def side(df: DataFrame, feed: str) -> DataFrame:
        p = parsed(df, "b_name", "vb_name", "response", "fetched_at")
        text, doc = F.col("response"), F.col(PAYLOAD)
        reason = (
            F.when(text.isNull(), F.lit("missing"))
            .when(doc.isNull(), F.lit("invalid"))
            .when(~starts_object(text), F.lit("not_object"))
        )
        flagged = p.select(F.lit(feed).alias("feed"), "b_name", "vb_name", "response", "fetched_at", reason.alias("reason"))
        return where_parsed(flagged, F.col("reason").isNotNull())

    return side(menu, MENU).unionByName(side(rule, RULE))
