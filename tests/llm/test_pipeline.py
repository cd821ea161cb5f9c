"""Rows that were loaded more than once."""

from __future__ import annotations

import os
import sys
from collections import Counter

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_rows_loaded_twice_stay_once(spark):
    rows = [(1, "one two"), (1, "one two"), (2, "three"), (2, "three four"), (2, None), (3, "five"), (None, "six"), (None, "six"), (None, "seven"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter(tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect())
    assert kept == Counter([(1, "one two"), (2, "three four"), (3, "five"), (None, "six"), (None, "seven"), (None, None)])
