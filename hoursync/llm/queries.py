"""One function for each corpus job, taking a session and the folder of its tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursync.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    line_dedup,
    near_dedup,
    packing,
    personal_data,
    quality_rules,
    sharding,
    token_counts,
    url_filter,
)
from hoursync.llm.tokens import read_definition
from hoursync.plans.tables import work_root

#: The number of shards that the document table is published in.
SHARDS = 40


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The definition of the tokenizer that documents are packed and counted with."""
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every token piece of every document with its training sequence and place there."""
    return packing.pack(packing.pieces(_table(spark, sf_dir, "documents"), word_tokenizer()))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard and slot along a curve over language, source and size.

    ``size`` is the UTF-8 bytes of the text plus 16 for the row's other columns.
    Shards differ by at most one row, so ``law`` is ``rows``; ``grown_shard``,
    the shard if there were one more, only has a meaning for key-based sharding.
    """
    text = F.coalesce("text", F.lit(""))
    light = _table(spark, sf_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shard_rows(light, ["lang", "source", "size"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, all documents committed as one batch."""
    definition = word_tokenizer()
    totals = token_counts.TokenTotals(spark, f"{work_root(spark)}/token_totals/{uuid.uuid4().hex}")
    counts = token_counts.count_tokens(_table(spark, sf_dir, "documents"), definition)
    totals.commit("documents", token_counts.signed_sums(counts))
    return totals.totals()


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and where it stands."""
    return decontamination.benchmark_matches(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data of every document: counts by kind, all spans, and a digest of the common kinds.

    A span reads kind:start:end.  ``base_sha256`` covers emails, network
    addresses, cards and telephones only.
    """
    found = personal_data.personal_data(_table(spark, sf_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS),
        F.sha2(joined(of(*personal_data.BASE_KINDS)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near copies, by two-word shingles that are 80 percent alike."""
    return near_dedup.near_duplicates(_table(spark, sf_dir, "documents"), words=2)


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's links to near-equal ones and the group that they form."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, sf_dir, "embeddings"))


def repeated_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The lines of every document that repeat an earlier line of the corpus, with the class they share."""
    return line_dedup.line_report(_table(spark, sf_dir, "documents"))


def judged_page_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether every page's address is allowed or blocked, and by which rule."""
    return url_filter.judged_pages(_table(spark, sf_dir, "pages"))


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text counts and whether quality rules keep it."""
    judged = quality_rules.judged_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every page, with the text model trained on the documents of known language."""
    languages, table = language_id.train(_table(spark, sf_dir, "documents"))
    return language_id.page_languages(_table(spark, sf_dir, "pages"), languages, table)
