"""Rejects poor documents by fixed limits and by a decision list learned from labels.

The list is an ordered set of rules such as "few different words and many
signs".  Sequential covering finds them one at a time: a rule grows by the
condition that best separates the bad from the good among labelled documents
not covered yet, is cut back on documents held out from growing, and is only
taken if it is precise there.  Growing needs counts by quantile step alone, so
any number of labels is reduced by Spark and a few hundred sums come back.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursync.llm.common import BLANKS, NOT_BLANK, staged, words

SYMBOLS = r"[#*$%&|<>]"
#: Words in the windows whose repeats are counted.
WINDOW = 8
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30

#: What conditions may be put on, from the counts of a document.
FEATURES: dict[str, str] = {
    "words": "n_words",
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "different_words": "n_different_words / n_words",
}
#: Quantile steps of a feature, conditions of a rule and rules of a list, at most.
STEPS, CONDITIONS, RULES = 32, 3, 8
#: A rule must be right this often, and cover this many bad documents, among those held out.
PRECISION, SUPPORT = 0.95, 5


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    bound: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return F.coalesce(value > self.bound if self.above else value <= self.bound, F.lit(False))

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.bound:.4g}"


Rule = tuple[Condition, ...]


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(found: Column) -> Column:
    """Words in windows of ``WINDOW`` words that occur more than once, the first one included.

    Windows are sorted by hash, so that equal ones are neighbours, and the
    words under repeated ones are counted from left to right.
    """
    windows = F.transform(F.sequence(F.lit(1), F.size(found) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(found, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _named(
            ordered,
            lambda s: F.filter(
                s, lambda x, n: (F.get(s, n - 1)["h"].eqNullSafe(x["h"])) | (F.get(s, n + 1)["h"].eqNullSafe(x["h"]))
            ),
        )
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda x: x["i"])),
            start,
            lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"), (i + WINDOW).alias("end")),
        )["n"]

    none = F.lit(0)
    counted = _named(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(covered(h)))
    return F.when(F.size(found) <= WINDOW, none).otherwise(counted)


def text_counts(docs: DataFrame) -> DataFrame:
    """The counts of every text that rules are made of, one row for each row of ``docs``.

    Words are split at ASCII white space.  A NULL text has none of anything.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_BLANK))
    split = docs.select("doc_id", text.alias("text"), words(text).alias("found"), lines.alias("lines"))
    counts = {
        "n_words": F.size("found"),
        "word_chars": F.length("text") - F.regexp_count("text", F.lit(BLANKS)),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("found")),
        "n_lines": F.size("lines"),
        "n_different_words": F.size(F.array_distinct("found")),
    }
    return split.select("doc_id", *(count.cast("long").alias(name) for name, count in counts.items()))


def with_features(counts: DataFrame) -> DataFrame:
    """``counts`` with every feature; one that would divide by zero is NULL and meets no condition."""
    ratios = {name: F.expr(f"try_divide({e.split(' / ')[0]}, {e.split(' / ')[1]})" if "/" in e else f"double({e})") for name, e in FEATURES.items()}
    return counts.withColumns(ratios)


def all_of(rule: Rule) -> Column:
    return reduce(Column.__and__, (c.column() for c in rule), F.lit(True))


def _step(feature: str, bounds: list[float]) -> Column:
    """How many of the bounds are below the feature; -1 if it is NULL."""
    value = F.col(feature)
    return F.when(value.isNull(), -1).otherwise(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < value)))


def _grow(rows: DataFrame, bounds: dict[str, list[float]]) -> Rule:
    """Add the condition with the most gain in telling bad from good, until none gains."""
    rule: Rule = ()
    bad, good = rows.agg(F.sum("bad"), F.sum(1 - F.col("bad"))).first()
    while bad and good and len(rule) < CONDITIONS:
        steps = F.array(*(F.struct(F.lit(f).alias("feature"), _step(f, b).alias("step")) for f, b in bounds.items()))
        sums = rows.where(all_of(rule)).select("bad", F.explode(steps).alias("s")).groupBy("s.feature", "s.step").agg(
            F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")
        ).collect()
        best, most = None, 0.0
        for feature, cuts in bounds.items():
            own = {r["step"]: (r["bad"], r["good"]) for r in sums if r["feature"] == feature and r["step"] >= 0}
            total = [sum(x[i] for x in own.values()) for i in (0, 1)]
            below = [0, 0]
            for step, bound in enumerate(cuts):
                below = [below[i] + own.get(step, (0, 0))[i] for i in (0, 1)]
                for above, (b, g) in ((False, below), (True, [total[0] - below[0], total[1] - below[1]])):
                    gain = b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good))) if b else 0.0
                    if gain > most + 1e-9:
                        best, most, left = Condition(feature, above, bound), gain, (b, g)
        if best is None:
            break
        rule, (bad, good) = (*rule, best), left
    return rule


def _pruned(rule: Rule, held_out: DataFrame) -> Rule:
    """The shortest beginning of the rule that is precise enough on rows held out, or no rule."""
    sums = held_out.agg(*(
        F.sum(F.when(all_of(rule[: n + 1]), value)) for n in range(len(rule)) for value in (F.col("bad"), 1 - F.col("bad"))
    )).first()
    for n in range(len(rule)):
        bad, good = sums[2 * n] or 0, sums[2 * n + 1] or 0
        if bad >= SUPPORT and bad >= PRECISION * (bad + good):
            return rule[: n + 1]
    return ()


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """An ordered list of rules that tell bad documents, from features and a column ``bad`` of 0 or 1.

    Every third row is held out from growing.  Without labels of both kinds,
    or when nothing is precise enough, the list is empty.
    """
    cuts = [i / STEPS for i in range(1, STEPS)]
    found = labelled.agg(*(F.percentile_approx(f, cuts).alias(f) for f in FEATURES)).first()
    # Bounds lie halfway between values, so that they don't hug the labelled rows.
    bounds = {f: [(a + b) / 2 for a, b in pairwise(sorted(set(found[f])))] for f in FEATURES if found[f]}
    bounds = {f: b for f, b in bounds.items() if b}
    left, rules = labelled, []
    while bounds and len(rules) < RULES:
        out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
        grown = _grow(left.where(~out), bounds)
        rule = _pruned(grown, left.where(out)) if grown else ()
        if not rule:
            break
        rules.append(rule)
        left = left.where(~all_of(rule))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The text of the first rule that fits, as one ordered conditional expression; NULL if none does."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(all_of(rule), F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every document: ``base_failed``, the learned ``rule`` that rejects it, ``kept``.

    ``labels`` has doc_id and quality, 0 for bad and 1 for good; others are
    ignored.  ``base_failed`` is for texts of fewer than ``LEAST_WORDS`` words or
    with over ``MOST_REPEATED_PERCENT`` percent of their words repeated.
    """
    counts = staged(with_features(text_counts(docs)))
    known = labels.where("quality IN (0, 1)").select("doc_id", (1 - F.col("quality")).alias("bad")).dropDuplicates(["doc_id"])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = counts.withColumn("base_failed", failed)
    rules = learn_rules(staged(judged.where("NOT base_failed").join(known, "doc_id").select("doc_id", "bad", *FEATURES)))
    return judged.withColumn("rule", verdict(rules)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
