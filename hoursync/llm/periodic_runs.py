"""Finds passages that repeat themselves without a break, such as a line printed over and over.

A run is a stretch of words in which words one period apart are identical.  In
a run, the text from one word on and the text from one period later on share
everything up to the run's end.  So runs show in a text's suffixes: all
suffixes are sorted, and classes of them are united in the order of the words
that they share, longest first.  Each class keeps its positions in order.  When
two classes unite, positions that become neighbours at a distance no longer
than the words they share start a run of that period, which ends where the
shared words do.

Documents are independent, so Spark deals them over tasks and nothing is
shuffled.  Suffixes are only sorted for texts in which some short sequence of
words occurs twice, as every run does.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hoursync.llm.shingles import shingle_hashes

#: The fewest words of a run, and the fewest periods that it holds.
LEAST_WORDS = 6
LEAST_PERIODS = 4

Run = tuple[int, int, int]


def _prefix_ranks(ids: np.ndarray) -> list[np.ndarray]:
    """Ranks of the 1, 2, 4, ... words from each position on, until all of them differ.

    Words past the end rank lowest; each array has one more place for the end.
    """
    n = len(ids)
    levels, size = [np.append(ids.astype(np.int64) + 1, 0)], 1
    while True:
        ranks = levels[-1]
        ahead = np.zeros(n, dtype=np.int64)
        ahead[: max(n - size, 0)] = ranks[size:n]
        different, codes = np.unique(ranks[:n] * (n + 2) + ahead, return_inverse=True)
        levels.append(np.append(codes + 1, 0))
        if len(different) == n:
            return levels
        size *= 2


def _shared_words(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the order of all suffixes, and how many words each two begin alike with."""
    order = np.argsort(levels[-1][:-1])
    a, b = order[:-1], order[1:]
    x, y, shared = a.copy(), b.copy(), np.zeros(len(a), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        step = np.where(levels[k][x] == levels[k][y], 1 << k, 0)
        x, y, shared = x + step, y + step, shared + step
    return a, b, shared


def _seeds(a: np.ndarray, b: np.ndarray, shared: np.ndarray) -> dict[tuple[int, int], int]:
    """The first position of every (period, end) that neighbouring positions start."""
    first: dict[tuple[int, int], int] = {}
    root: dict[int, int] = {}
    members: dict[int, list[int]] = {}

    def find(position: int) -> int:
        while (up := root.setdefault(position, position)) != position:
            root[position] = root[up]
            position = up
        return position

    def meet(left: int, right: int, words: int) -> None:
        if right - left <= words:
            key = (right - left, right + words)
            first[key] = min(left, first.get(key, left))

    order = np.argsort(-shared, kind="stable")
    for x, y, words in zip(a[order].tolist(), b[order].tolist(), shared[order].tolist(), strict=True):
        x, y = find(x), find(y)
        small, large = members.pop(x, [x]), members.pop(y, [y])
        if len(small) > len(large):
            small, large, x, y = large, small, y, x
        for position in small:
            insort(large, position)
        for n, position in enumerate(small):
            at = bisect_left(large, position)
            # Neighbours from the same class met before, when they shared more.
            if at > 0 and (n == 0 or large[at - 1] != small[n - 1]):
                meet(large[at - 1], position, words)
            if at + 1 < len(large) and (n + 1 == len(small) or large[at + 1] != small[n + 1]):
                meet(position, large[at + 1], words)
        root[x] = y
        members[y] = large
    return first


def find_runs(words: list, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[Run]:
    """Every run of a list of words as (start, length, period), by start and then period.

    A run has its smallest period, at least ``least_words`` words and
    ``least_periods`` (two or more) periods, and no neighbouring word extends it.
    """
    if least_periods < 2:
        raise ValueError("a run has at least two periods")
    if len(words) < max(least_words, least_periods):
        return []
    # The fewest words that the suffixes one period apart share, over all periods.
    least = min(max(least_words - q, (least_periods - 1) * q) for q in range(1, max(least_words, 2)))
    ids = pd.factorize(np.array([*words, None], dtype=object)[:-1])[0]
    windows = np.sort(shingle_hashes(ids.astype(np.uint64), least))
    if not (windows[1:] == windows[:-1]).any():
        return []
    a, b, shared = _shared_words(_prefix_ranks(ids))
    long_enough = shared >= least
    seeds = _seeds(a[long_enough], b[long_enough], shared[long_enough])
    runs = ((start, end - start, period) for (period, end), start in seeds.items())
    return sorted(r for r in runs if r[1] >= max(least_words, least_periods * r[2]))


def collapse(words: list, runs: list[Run]) -> list:
    """The words without those that a run repeats: its first period stays, unless another run drops it."""
    dropped = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [w for w, n in zip(words, np.cumsum(dropped).tolist()) if n == 0]


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """The runs of every text, and the text without their repeats.

    One row for each row of ``docs``, which needs doc_id and text: doc_id,
    n_words, ``runs`` as an array of (start, length, period) in words from 0, and
    ``collapsed``, the words that stay with one space between them.  Words are
    split at ASCII white space and compared exactly.  A NULL text has no words.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                # Bytes split at ASCII white space only.
                words = (text or "").encode("utf-8", "replace").split()
                runs = find_runs(words, least_words, least_periods)
                kept = collapse(words, runs) if runs else words
                rows.append((doc_id, len(words), [dict(zip(("start", "length", "period"), r)) for r in runs], b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "runs", "collapsed"]).astype({"doc_id": "Int64"})

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInPandas(search, schema)
