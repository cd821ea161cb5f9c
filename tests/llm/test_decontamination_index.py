"""The benchmark index against plain comparisons, on made-up fingerprints and words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hoursync.llm import decontamination
from hoursync.llm.decontamination import RADIUS, BenchmarkIndex

NONE_SHARED = (np.zeros(0, np.uint64), np.zeros(0, np.int64))


@pytest.mark.parametrize("pairs", [1, 1 << 20])
def test_all_fingerprints_within_the_radius_are_found(monkeypatch, pairs):
    monkeypatch.setattr(decontamination, "PAIRS", pairs)
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(60)]
    prints += prints[:3]
    windows = [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 20))) for p in prints for _ in range(5)]
    starts = np.arange(100, 100 + len(windows))
    expected = {
        (100 + w, i) for w, a in enumerate(windows) for i, b in enumerate(prints) if (a ^ b).bit_count() <= RADIUS
    }
    index = BenchmarkIndex([], *NONE_SHARED)
    assert index._close(np.array(windows, np.uint64), starts, index.table(prints)) == expected


def test_short_items_are_found_inside_texts():
    index = BenchmarkIndex([(1, "Two words"), (2, "one"), (3, "not there"), (4, "two, words!")], *NONE_SHARED)
    found = index.search("Here are (two) words, and two words again, but only ONE one.")
    assert found == {1: (1.0, 2, 2), 4: (1.0, 2, 2), 2: (1.0, 10, 1)}
    assert index.search("two") == index.search("") == index.search(None) == {}


def test_near_copies_are_found_as_often_as_promised():
    """At least 97 of 100 copies that are 0.8 to 0.9 alike, in the midst of other words."""
    rng = random.Random(5)
    items = [[f"w{rng.randrange(5000)}" for _ in range(rng.randint(60, 140))] for _ in range(200)]
    index = BenchmarkIndex([(i, " ".join(words)) for i, words in enumerate(items)], *NONE_SHARED)
    near = caught = 0
    for i, words in enumerate(items):
        copy = list(words)
        for at in rng.sample(range(len(copy)), 2):
            copy[at] = "changed"
        shingles = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in (words, copy)]
        if len(shingles[0] & shingles[1]) >= 0.8 * len(shingles[0] | shingles[1]):
            near += 1
            caught += i in index.search(" ".join(["before", *copy, "after"]))
    assert near > 50
    assert caught >= 0.97 * near
