"""Token totals by source, language and tokenizer, kept up to date from changes alone.

Every batch of changes is reduced to signed sums before it is stored: a new
document adds its tokens, a deleted one takes them away, a revised one does
both.  Totals are the sum over all batches, so a batch never reads the corpus.
A batch is stored under its own name and replaces what an earlier run of the
same batch left, so a repeated or restarted commit counts once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursync.llm.tokens import word_tokens
from hoursync.plans.tables import VersionedTable

GROUP = ("source", "lang", "tokenizer")
COUNTS = "doc_id long, source string, lang string, tokenizer string, tokens long"
#: The name under which merged batches are kept.
MERGED = "merged"


def tokenizer_version(definition: str) -> str:
    """A short name that changes whenever the tokenizer's definition does."""
    return hashlib.sha256(definition.encode()).hexdigest()[:12]


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """The number of tokens of every row of ``docs``; NULL and empty texts have none."""
    version = tokenizer_version(definition)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = word_tokens(definition)
        for batch in batches:
            batch["tokens"] = [len(table.encode(text)) // 4 for text in batch["text"]]
            yield batch.assign(tokenizer=version, doc_id=batch["doc_id"].astype("Int64"))[
                ["doc_id", "source", "lang", "tokenizer", "tokens"]
            ]

    return docs.select("doc_id", "source", "lang", "text").mapInPandas(count, COUNTS)


def signed_sums(added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """What a batch changes in each group: documents and tokens added less those removed.

    Both inputs hold counts as ``count_tokens`` gives them.  For a revised
    document put its old counts in ``removed`` and its new ones in ``added``.
    Groups that come out even are left out.
    """
    rows = added.select(*GROUP, F.lit(1).alias("documents"), "tokens")
    if removed is not None:
        rows = rows.union(removed.select(*GROUP, F.lit(-1), -F.col("tokens")))
    return _summed(rows)


def _summed(rows: DataFrame) -> DataFrame:
    sums = rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0 OR tokens != 0")


class TokenTotals:
    """The stored totals under one folder.  One writer at a time; readers see whole batches only."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)

    def commit(self, batch: str, sums: DataFrame) -> None:
        """Store a batch's signed sums under its name, in place of an earlier run of it."""
        named = sums.select(F.lit(batch).alias("batch"), *GROUP, "documents", "tokens")
        if self.table.exists():
            named = self.table.read().where(F.col("batch") != batch).union(named)
        self.table.replace(named)

    def merge(self) -> None:
        """Fold all stored batches into one, once none of them can be run again."""
        self.table.replace(self.totals().select(F.lit(MERGED).alias("batch"), *GROUP, "documents", "tokens"))

    def totals(self) -> DataFrame:
        """Documents and tokens of every group that holds any."""
        return _summed(self.table.read())
