"""Names the language of web pages from their text and from what surrounds it.

Four kinds of evidence are combined by Bayes' rule: how likely the page's
letter triples are in each language, which language its markup declares, the
last part of its host name, and which languages the other pages of its host
are in.  How far declarations and hosts can be trusted is counted over all
pages.  A host with few pages leans on its domain, and that on all pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursync.llm.common import staged

BUCKETS = 1 << 14
#: Triples overlap, so each counts for a third of independent evidence.
OVERLAP = 3
#: Pages that a group's parent counts for when its own languages are estimated.
PARENT_PAGES = 5.0
#: What is never closed runs to the end of the page, so no part of a page is read twice.
TAGS = r"(?is)<(script|style)\b(?:.*?</\1\s*>|.*+)|<!--(?:.*?-->|.*+)|<[a-z/!?][^>]*+>?"
DECLARED = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]{2,3})"""


def _triples(text: str | None) -> np.ndarray:
    """How often each bucket of three adjacent bytes occurs in a lower-cased text."""
    raw = np.frombuffer((text or "").lower().encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    keys = (raw[:-2] * np.uint32(7919) + raw[1:-1] * np.uint32(104_729) + raw[2:] * np.uint32(1_299_709)) % np.uint32(BUCKETS)
    return np.bincount(keys, minlength=BUCKETS) if len(raw) > 2 else np.zeros(BUCKETS, dtype=np.int64)


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order and the log-probability of every bucket in each, from ``text`` and ``lang``.

    All rows with a language count.  What comes back is one number for each
    language and bucket.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                sums = sum(map(_triples, texts))
                seen = np.flatnonzero(sums)
                yield pd.DataFrame({"lang": lang, "bucket": seen, "n": sums[seen]})

    counted = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text").mapInPandas(
        count, "lang string, bucket int, n long"
    )
    rows = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.ones((len(languages), BUCKETS))
    np.add.at(table, (np.searchsorted(languages, rows["lang"]), rows["bucket"]), rows["n"])
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def _normalised(scores: Column) -> Column:
    """Probabilities from log scores."""
    raised = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
    return F.transform(F.array(raised), lambda r: F.transform(r, lambda x: x / F.aggregate(r, F.lit(0.0), lambda a, b: a + b)))[0]


def _shares(pages: DataFrame, by: str, n: int) -> DataFrame:
    """The expected number of pages in each language for every value of ``by``."""
    return pages.groupBy(by).agg(F.array(*(F.sum(F.col("own")[i]) for i in range(n))).alias(f"{by}_pages"))


def page_languages(pages: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """``page_id, language, probability, text_language, declared, host`` for every row of ``pages``.

    ``languages`` and ``table`` come from :func:`train`.  A page without text is
    judged by its address and declaration alone, and one without anything by
    the languages of all pages.  Without languages every answer is NULL.
    """
    url, n = F.coalesce("url", F.lit("")), len(languages)
    host = F.lower(F.regexp_extract(url, r"://([^/?#:]*)", 1))
    read = pages.select(
        "page_id",
        host.alias("host"),
        F.regexp_extract(host, r"([^.]*\.[^.]*)$", 1).alias("domain"),
        F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), DECLARED, 1)).alias("declared"),
        F.regexp_replace(F.coalesce("html", F.lit("")), TAGS, " ").alias("text"),
    )
    if not n:
        empty = F.lit(None).cast("string")
        return read.select("page_id", empty.alias("language"), F.lit(None).cast("double").alias("probability"), empty.alias("text_language"), "declared", "host")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["scores"] = [table @ _triples(text) / OVERLAP for text in batch["text"]]
            yield batch.drop(columns="text")

    schema = "page_id long, host string, domain string, suffix string, declared string, scores array<double>"
    scored = staged(read.mapInPandas(score, schema).withColumn("own", _normalised(F.col("scores"))))
    overall = [x or 0.0 for x in scored.agg(*(F.sum(F.col("own")[i]) for i in range(n))).first()]
    total = sum(overall) or 1.0
    every = F.array(*(F.lit((x + 1) / (total + n)) for x in overall))
    for by in ("host", "domain", "suffix", "declared"):
        scored = scored.join(_shares(scored.select(by, "own"), by, n), by, "left")

    def leaning(pages_: Column, own: Column, parent: Column) -> Column:
        """Language shares of a group without the page itself, leaning on its parent's."""
        rest = F.zip_with(pages_, own, lambda a, b: F.greatest(a - b, F.lit(0.0)))
        size = F.aggregate(rest, F.lit(PARENT_PAGES), lambda a, b: a + b)
        return F.zip_with(rest, parent, lambda a, p: (a + PARENT_PAGES * p) / size)

    own = F.col("own")
    steps = scored.withColumn("of_domain", leaning(F.col("domain_pages"), own, every)).withColumn(
        "prior", leaning(F.col("host_pages"), own, F.col("of_domain"))
    )
    for by in ("suffix", "declared"):
        # By Bayes' rule, what a value says is its pages' shares over those of all pages.
        steps = steps.withColumn(f"says_{by}", F.zip_with(leaning(F.col(f"{by}_pages"), own, every), every, lambda a, p: F.log(a / p)))
    steps = steps.withColumn("sum", F.zip_with("scores", "prior", lambda s, p: s + F.log(p)))
    for by in ("suffix", "declared"):
        steps = steps.withColumn("sum", F.zip_with("sum", f"says_{by}", lambda a, b: a + b))
    names = F.array(*map(F.lit, languages))
    steps = steps.withColumn("all", _normalised(F.col("sum")))

    def best(values: str) -> Column:
        return F.get(names, (F.array_position(values, F.array_max(values)) - 1).cast("int"))

    return steps.select(
        "page_id", best("all").alias("language"), F.array_max("all").alias("probability"), best("own").alias("text_language"), "declared", "host"
    )
