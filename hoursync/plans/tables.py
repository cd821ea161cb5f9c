"""Tables that a rerun replaces atomically, on plain Parquet.

A :class:`VersionedTable` keeps every write in its own version folder and a
small append-only log of committed versions.  Readers take the newest logged
version.  A version is logged only after its data is fully written, so a
failed or interrupted write is never seen and the previous contents stay
whole and readable.  Nothing is deleted: earlier versions remain on disk for
readers that are still using them.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG_SCHEMA = "version string, path string, schema string"


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints: the session's checkpoint folder.

    A session that runs in one process may leave it unset and gets a temporary
    folder.  On a cluster an unset folder is an error, as executors do not
    share their local disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hoursync-"))
    return spark.sparkContext.getCheckpointDir()


class VersionedTable:
    """A Parquet table whose contents are replaced as a whole, atomically for readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log_path = os.path.join(root, "log")

    def _latest(self):
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
            return log.orderBy(F.col("version").desc()).limit(1).first()
        except AnalysisException:
            return None

    def exists(self) -> bool:
        return self._latest() is not None

    def read(self) -> DataFrame:
        """The newest committed contents."""
        latest = self._latest()
        if latest is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        schema = StructType.fromJson(json.loads(latest["schema"]))
        return self.spark.read.schema(schema).parquet(latest["path"])

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """The newest contents, or an empty frame of ``schema`` before the first commit."""
        if self.exists():
            return self.read()
        return self.spark.createDataFrame([], schema)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as a new version, then commit it to the log; returns the version's folder."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        path = os.path.join(self.root, "versions", version)
        df.write.partitionBy(*partition_by).parquet(path)
        entry = self.spark.createDataFrame([(version, path, df.schema.json())], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return path
