"""Turns a document table into packed training sequences, stage by stage.

Every stage works on all documents that the one before it kept, and its result
is written before the next one reads it.  All but the last return the columns
of the document table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursync.llm import decontamination, line_dedup, near_dedup, packing, quality_rules
from hoursync.llm.common import without
from hoursync.llm.queries import word_tokenizer
from hoursync.plans.tables import work_root


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that fixed limits or learned quality rules reject."""
    judged = quality_rules.judged_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return without(docs, judged.where("NOT kept"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every line stays only where it first occurs; documents with nothing left go."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays, in one row."""
    docs = near_dedup.single_rows(docs)
    return without(docs, near_dedup.near_duplicates(docs).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that contain an item of the benchmark.

    Matches of fewer than five words don't count: such phrases are common in clean text.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.benchmark_matches(docs, benchmark)
    return without(docs, found.where(F.col("words") >= decontamination.WORDS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every token piece of the documents with its training sequence and place there."""
    return packing.pack(packing.pieces(docs, word_tokenizer()))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result stays in the session's work folder."""
    folder = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
