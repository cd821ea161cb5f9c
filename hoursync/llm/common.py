"""Building blocks shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoursync.plans.tables import work_root

#: ASCII white space, the only characters that separate words.
BLANKS = r"[\x20\x09-\x0D]"
NOT_BLANK = r"[^\x20\x09-\x0D]"
#: Rows up to which a narrow table of ids may be sent to every executor (about 50 MB).
BROADCAST_ROWS = 1_000_000
#: How much of a table is handed to Python at once while it is staged, unless the session says.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once as a table in the session's shared work folder, and read from there.

    That cuts its lineage, survives lost executors and gives the planner its
    real size, which matters in loops: estimates would otherwise multiply with
    every join.  The table goes when the session's driver ends.

    Python steps of ``df`` get its rows in small batches.  Spark's own are 64 MB,
    which both sides hold several times over where rows have whole texts.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/staged-{uuid.uuid4().hex}"
    own_batches = spark.conf.get(BATCH_SETTING, None) is None
    if own_batches:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        df.write.parquet(path)
    finally:
        if own_batches:
            spark.conf.unset(BATCH_SETTING)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, numbers: Column | None = None) -> DataFrame:
    """A staged table of ids, marked for broadcast only when it is counted to be small.

    ``numbers`` is how many values a row holds, where that isn't one.
    """
    held = df.count() if numbers is None else df.agg(F.sum(numbers)).first()[0] or 0
    return F.broadcast(df) if held <= BROADCAST_ROWS else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``dropped``; rows without one stay."""
    return docs.join(small_side(staged(dropped.select("doc_id").distinct())), "doc_id", "left_anti").select(*docs.columns)


def words(text: Column) -> Column:
    """The words of a text in order; NULL has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")


def numbered(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """``df`` with each row's 0-based place in the given order, ties in any but one fixed order.

    Rows are range-partitioned and sorted, so no task sees more than its own
    run, however often one value occurs.  A task's first place is the number of
    rows in the tasks before it, from one count per task.  Columns of ``df``
    may have any names but ``name``.
    """
    keys = [F.col("row")[c] for c in order] + [F.col("tie")]
    runs = staged(
        df.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("tie"))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("row", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("id"))
    )
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.groupBy("task").count().select("task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    return runs.join(F.broadcast(starts), "task").select("row.*", place.alias(name))


def components(links: DataFrame) -> DataFrame:
    """The connected components of an undirected graph.

    ``links`` has two columns of one orderable type.  Returns (node,
    component) for every linked node, the component being its least node.
    Links with NULL and links from a node to itself count for nothing.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its least neighbour, then its smaller ones are.  Both are a
    pre-aggregated minimum and a join back, so a node with very many links is
    never gathered in one task.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = staged(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    )
    seen = None
    while seen != (seen := _fingerprint(stars)):
        both = stars.union(stars.select("component", "node"))
        least = both.groupBy("node").agg(F.min(F.least("node", "component")).alias("_least"))
        larger = both.join(least, "node").where("component > node").select(
            F.col("component").alias("node"), F.col("_least").alias("component")
        ).distinct()
        least = larger.groupBy("node").agg(F.min("component").alias("_least"))
        smaller = larger.join(least, "node").where("component != _least").select(
            F.col("component").alias("node"), F.col("_least").alias("component")
        )
        stars = staged(smaller.union(least).distinct())
    roots = stars.select(F.col("component").alias("node"), "component").distinct()
    return stars.union(roots)


def _fingerprint(df: DataFrame) -> tuple:
    """A value that differs, but for chance, between different sets of rows."""
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())
