"""Words hash alike wherever they stand."""

from __future__ import annotations

import pytest

from hoursync.llm import decontamination, near_dedup
from hoursync.llm.shingles import PUNCTUATION, word_hashes


@pytest.mark.parametrize("before", [" ", "\n\t ", '"', ' ("'])
def test_what_stands_before_the_first_word_does_not_count(before):
    plain = word_hashes("one two one", PUNCTUATION).tolist()
    assert word_hashes(f"{before}one two one", PUNCTUATION).tolist() == plain
    assert plain[0] == plain[2] != plain[1]


def test_texts_are_linked_despite_leading_blanks(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, " one two"), (3, "\n one two one two")], "doc_id long, text string")
    rows = {r.doc_id: (r.component_id, r.n_shingles) for r in near_dedup.near_duplicates(docs, words=2).collect()}
    assert rows == {1: (1, 1), 2: (1, 1), 3: (3, 2)}


def test_short_quoted_items_are_found_inside_documents(spark):
    docs = spark.createDataFrame([(1, "he asked who wrote the first of these books and left")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, '"Who wrote the first of these books?"')], "item_id long, text string")
    assert [r.item_id for r in decontamination.benchmark_matches(docs, bench).collect()] == [7]
