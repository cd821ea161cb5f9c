"""Loading landed JSON Lines into a feed table, with a quarantine for bad lines.

Input is one row per landed line (``file_name``, ``line_no``, ``line``,
``landed_at``); the first segment of ``file_name`` names the platform.  A file
that landed twice holds the same lines with the same numbers, so lines are
de-duplicated on their position before anything is parsed.

A line is cleaned by dropping one leading byte-order mark and surrounding
white space; an empty result is ignored.  It is valid when it is one JSON
object without repeated member names, ``b_name`` and ``vb_name`` are strings,
null or absent, and ``response`` is absent, null, a non-string value, or a
string that itself holds valid JSON (which then replaces it).  Every other
non-blank line goes to the quarantine with its file, line number and raw text.
"""

from __future__ import annotations

from typing import NamedTuple
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursync.functions.json import is_json_null, is_string, member, starts_object, text_mark, unwrap, wrap_and_parse
from hoursync.plans.tables import VersionedTable
from hoursync.sources.feeds import where_parsed

LOADED_COLUMNS = ("file_name", "line_no", "b_name", "vb_name", "response")


class LoadResult(NamedTuple):
    loaded: DataFrame
    quarantine: DataFrame


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON Lines files as rows of ``file_name, line_no, line, landed_at``.

    Each file is read as one text value and split into numbered lines, so line
    numbers are exact; ``landed_at`` is the file's modification time.  JSON
    Lines drops arrive as many modest files, each read by one task.
    ``file_name`` is the path below ``path``, so its first segment names the
    platform.
    """
    root = urlparse(path).path.rstrip("/")
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.split(F.col("value"), "\n").alias("lines"),
    )
    lines = files.select("file_path", "landed_at", F.posexplode("lines").alias("pos", "line"))
    below_root = F.regexp_extract(F.col("file_path"), "^.*?\\Q" + root + "\\E/(.*)$", 1)
    return lines.select(
        below_root.alias("file_name"),
        (F.col("pos") + 1).cast("long").alias("line_no"),
        "line",
        "landed_at",
    )


def read_feed_json(spark: SparkSession, path: str) -> DataFrame:
    """Feed captures stored as JSON Lines of ``b_name``, ``vb_name`` and a ``response`` object.

    Spark's JSON reader fills the declared columns and keeps ``response`` as
    a VARIANT; lines it cannot read give NULL columns.  Use
    :func:`read_landing_files` with :func:`load_lines` where bad lines must be
    quarantined instead.
    """
    reader = spark.read.schema("b_name string, vb_name string, response variant").option("recursiveFileLookup", "true")
    return reader.json(path)


def feed_of(file_name: Column) -> Column:
    """Platform named by the first path segment of a landed file."""
    return F.substring_index(file_name, "/", 1)


def clean_text(line: Column) -> Column:
    """The line without one leading byte-order mark and surrounding white space."""
    no_bom = F.regexp_replace(line, "^﻿", "")
    return F.regexp_replace(no_bom, r"^\s+|\s+\z", "")


def distinct_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Lines of one platform, each (file_name, line_no) once."""
    mine = lines.where(feed_of(F.col("file_name")) == F.lit(feed))
    return mine.select("file_name", "line_no", "line").distinct()


def _name_ok(x: Column) -> Column:
    return x.isNull() | is_json_null(x) | is_string(x)


def _name_text(x: Column) -> Column:
    return F.when(is_string(x), F.try_variant_get(x, "$", "string"))


def judge_lines(lines: DataFrame) -> DataFrame:
    """Each non-blank line with its loaded values and a validity flag.

    Columns: ``file_name, line_no, line, valid, b_name, vb_name, response``.
    Each parse sits in a projection of its own, so a line, and a response
    shipped as JSON text, are each parsed once.
    """
    keep = ("file_name", "line_no", "line")
    cleaned = lines.select(*keep, clean_text(F.col("line")).alias("text")).where(F.col("text") != F.lit(""))
    wrapped = cleaned.select(*keep, "text", wrap_and_parse(F.col("text")).alias("_wrapped"), text_mark(F.col("text")).alias("_mark"))
    docs = wrapped.select(*keep, F.when(starts_object(F.col("text")), unwrap(F.col("_wrapped"), F.col("_mark"))).alias("doc"))
    doc = F.col("doc")
    staged = docs.select(
        *keep, doc.isNotNull().alias("is_object"),
        member(doc, "b_name").alias("b"), member(doc, "vb_name").alias("vb"), member(doc, "response").alias("resp"),
    )
    r = F.col("resp")
    inner_text = F.try_variant_get(r, "$", "string")
    with_inner = staged.select(
        *keep, "is_object", "b", "vb", "resp", is_string(r).alias("resp_is_text"),
        F.when(is_string(r), wrap_and_parse(inner_text)).alias("_inner"), text_mark(inner_text).alias("_inner_mark"),
    )
    judged = with_inner.select(*keep, "is_object", "b", "vb", "resp", "resp_is_text", unwrap(F.col("_inner"), F.col("_inner_mark")).alias("inner"))
    resp_ok = F.col("resp").isNull() | ~F.col("resp_is_text") | F.col("inner").isNotNull()
    valid = F.col("is_object") & _name_ok(F.col("b")) & _name_ok(F.col("vb")) & resp_ok
    response = (
        F.when(F.col("resp").isNull() | is_json_null(F.col("resp")), F.lit(None).cast("variant"))
        .when(F.col("resp_is_text"), F.when(~is_json_null(F.col("inner")), F.col("inner")))
        .otherwise(F.col("resp"))
    )
    return judged.select(
        *keep, F.coalesce(valid, F.lit(False)).alias("valid"),
        _name_text(F.col("b")).alias("b_name"), _name_text(F.col("vb")).alias("vb_name"),
        response.alias("response"),
    )


def load_lines(lines: DataFrame, feed: str) -> LoadResult:
    """Loaded rows and quarantined lines of one platform."""
    judged = judge_lines(distinct_lines(lines, feed))
    loaded = where_parsed(judged, F.col("valid")).select(*LOADED_COLUMNS)
    quarantine = where_parsed(judged, ~F.col("valid")).select("file_name", "line_no", "line")
    return LoadResult(loaded, quarantine)


def store_lines(lines: DataFrame, feed: str, table: VersionedTable) -> tuple[LoadResult, str]:
    """Parse one platform's lines once, into a table that holds loaded and quarantined ones apart.

    The table's earlier contents are replaced.  Also returns the folder of the
    loaded rows.
    """
    judged = judge_lines(distinct_lines(lines, feed))
    kept = judged.withColumn("line", F.when(~F.col("valid"), F.col("line")))
    path = table.replace(kept, partition_by=["valid"])
    stored = table.read()
    loaded = stored.where("valid").select(*LOADED_COLUMNS)
    return LoadResult(loaded, stored.where("NOT valid").select("file_name", "line_no", "line")), f"{path}/valid=true"
