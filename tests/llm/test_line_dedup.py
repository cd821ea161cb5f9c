"""Which lines count as repeated, and which documents go with them."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from hoursync.llm import line_dedup

LONG = "a line that is long enough to be compared"


def test_documents_with_short_lines_of_their_own_stay(spark):
    docs = spark.createDataFrame([(1, LONG), (2, f"{LONG}\nmilk\n\n春眠"), (3, f"{LONG}\n \t")], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert kept == {1: LONG, 2: "milk\n\n春眠"}


def test_short_lines_repeat_only_equal_ones(spark):
    rows = [(1, "Read more\none\n\n"), (2, "Read more\nRead mere\n\ntwo"), (3, "Read more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    report = {r.doc_id: r.repeated_lines for r in line_dedup.line_report(docs).collect()}
    assert report == {1: [], 2: [0], 3: [0]}
    kept = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert kept == {1: rows[0][1], 2: "Read mere\n\ntwo"}


def distance(a, b):
    """Insertions, deletions and replacements between two lines."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("crowd", [50, 1])
def test_repeats_match_brute_force(spark, monkeypatch, crowd):
    # A small crowd makes shared segments take the way of very common ones.
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    rng = random.Random(crowd)
    start = "once upon a time "
    lines = []
    for _ in range(12):
        base = start[: rng.choice([0, 9, 17])] + "".join(rng.choices("abcdef ghi", k=rng.randint(20, 40)))
        for _ in range(8):
            line = list(base)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(line))
                line[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
            lines.append("".join(line))
    rng.shuffle(lines)
    group = list(range(len(lines)))
    near = [(a, b) for a in range(len(lines)) for b in range(a) if lines[a] == lines[b] or (min(len(lines[a]), len(lines[b])) >= 24 and distance(lines[a], lines[b]) <= 2)]
    for _ in lines:
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame([(n, line) for n, line in enumerate(lines)], "doc_id long, text string")
    found = {r.doc_id for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {n for n, g in enumerate(group) if n != g}


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_lines_within_the_edits_agree_in_two_segments(spark, edits):
    rng = random.Random(edits)
    pairs = []
    for _ in range(4000):
        line = "".join(rng.choices("ab", k=rng.randint(24, 30)))
        other = list(line)
        for _ in range(edits):
            # Ends and borders of segments are where an edit is easily put in the wrong one.
            at = rng.choice([0, len(other), rng.randrange(len(other))])
            other[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "a"])
        pairs.append((line, "".join(other)))
    df = spark.createDataFrame(pairs, "a string, b string")
    (stored_a, looked_up_a), (stored_b, looked_up_b) = (line_dedup._pair_keys(F.col(c), edits) for c in "ab")
    met = F.arrays_overlap(stored_a, looked_up_b) & F.arrays_overlap(stored_b, looked_up_a)
    assert df.where(~met).collect() == []


def test_rows_that_share_a_doc_id_lose_only_repeated_lines(spark):
    rows = [(1, f"{LONG}\nfirst", 1), (2, f"{LONG}\nsecond", 2), (2, "my own line\nthird", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long").withColumn("_repeated", F.lit(7)).withColumn("marks", F.lit(None).cast("int"))
    kept = line_dedup.without_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(1, f"{LONG}\nfirst", 1, 7, None), (2, "second", 2, 7, None), (2, "my own line\nthird", 3, 7, None)}


def test_texts_of_many_repeated_lines_take_time_in_proportion(spark):
    text = "\n".join(f"line {n}" for n in range(100_000))
    docs = spark.createDataFrame([(1, text), (2, text + "\nown")], "doc_id long, text string")
    started = time.time()
    assert {r.doc_id: len(r.text) for r in line_dedup.without_repeated_lines(docs).collect()} == {1: len(text), 2: 3}
    assert time.time() - started < 120


def test_lines_that_change_different_words_of_a_passage_do_not_all_meet(spark, monkeypatch):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 8))) for _ in range(60)]
    lines = []
    for _ in range(300):
        new = "".join(rng.choices("abcdefghijklmnoprstuvwxyz", k=6))
        at = rng.randrange(len(words))
        lines.append(" ".join([*words[:at], new, *words[at:]]))
    # These differ from one of the others in two characters only.
    lines += [f"{line[:200]}{line[201:]}!" for line in lines[:20]]
    compared = []

    def counted(pairs, texts, edits, close=line_dedup._close):
        compared.append(pairs.count())
        return close(pairs, texts, edits)

    monkeypatch.setattr(line_dedup, "_close", counted)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).collect()} == set(range(300, 320))
    assert sum(compared) < 10 * len(lines)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_lines_within_the_edits_add_something_in_common(spark, edits):
    rng = random.Random(edits)
    rows = []
    for _ in range(4000):
        line, pivot = ("".join(rng.choices("abc", k=rng.randint(0, 30))) for _ in range(2))
        other = line
        for _ in range(edits):
            at = rng.randint(0, len(other))
            other = other[:at] + rng.choice(["", "x", "a"]) + other[at + rng.randint(0, 1) :]
        rows.append((line, other, pivot))
    df = spark.createDataFrame(rows, "a string, b string, pivot string")
    pairs = df.select("*", *(line_dedup._numbered_pairs(F.col(c)).alias(f"{c}_pairs") for c in df.columns), *(line_dedup._counts(F.col(c)).alias(f"{c}_counts") for c in "ab"))
    added = [line_dedup._additions(F.col(f"{c}_pairs"), F.col("pivot_pairs"), edits) for c in "ab"]
    few = line_dedup._few_lacking("a_counts", "b_counts", edits) & line_dedup._few_lacking("b_counts", "a_counts", edits)
    assert pairs.where(F.arrays_overlap(*added) & few).count() == len(rows)
