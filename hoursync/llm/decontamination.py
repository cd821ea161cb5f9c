"""Finds documents that contain items of a benchmark, word for word or nearly so.

Every window of a document as long as an item gets a 64-bit SimHash of its
five-word shingles.  Fingerprints are cut into four blocks.  Any two that differ
in at most 15 bits differ in at most three bits of some block, so a table for
each block, which lists every item under all values that are near its own, finds
all of them.  Windows found are then compared by exact similarity of their
shingle sets.

That is done twice: with all shingles alike, and with those that several items
share weighing less, so that an item is also found by what only it says.
Either similarity is enough.  Weights are counted over the whole benchmark.

Windows without any shingle of the benchmark have a similarity of zero and are
passed over.  Of a long document only the hashes are held as a whole; windows
are fingerprinted and looked up in stretches.

Items of fewer than five words have no shingle; they are found word for word.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoursync.llm.shingles import PUNCTUATION, shingle_hashes, word_hashes

WORDS = 5
SIMILARITY = 0.8
#: Bits in which fingerprints may differ: sets this similar differ in 9 to 10 of 64 on average.
RADIUS = 15
BLOCK_BITS = 16
BLOCKS = 64 // BLOCK_BITS
#: Items that are searched for in one pass over the documents: at most 350 MB of tables per worker.
ITEMS = 10_000
#: Pairs of a window and an item whose fingerprints are compared at once.
PAIRS = 1 << 20
#: Shingles of a document that are held at once.
STRETCH = 1 << 15
MATCHES = "doc_id long, item_id long, similarity double, first_word long, words int"

_BITS = np.arange(64, dtype=np.uint64)
_CHANGES = np.arange(1 << BLOCK_BITS, dtype=np.uint16)
#: Changes of a block by as many bits as some block of two near fingerprints differs in at most.
_CHANGES = _CHANGES[np.bitwise_count(_CHANGES) <= RADIUS // BLOCKS]
#: A table of fingerprints: all of them, and for each block the sorted values near them with their items.
Table = tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]


class BenchmarkIndex:
    """Fingerprints and shingle sets of a bounded number of items, by their length.

    ``shared`` has the sorted shingles that several items of the whole benchmark
    hold, and ``holders`` how many do.
    """

    def __init__(self, items: list[tuple[int, str | None]], shared: np.ndarray, holders: np.ndarray):
        self.shared, self.weight = shared, 1.0 / holders
        #: Items of few words: {words: {hash of them all: item ids}}.
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        hashed = []
        for i, text in items:
            words = word_hashes(text, PUNCTUATION)
            if len(words) >= WORDS:
                hashed.append((i, shingle_hashes(words, WORDS)))
            elif len(words):
                self.short[len(words)][int(shingle_hashes(words, WORDS)[0])].append(i)
        distinct = [np.unique(h) for _, h in hashed]
        self.known = np.unique(np.concatenate([*distinct, np.zeros(0, np.uint64)]))
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.known >> np.uint64(44)] = True
        self.by_length: dict[int, tuple] = {}
        for length in sorted({len(h) for _, h in hashed}):
            own = [(i, h) for i, h in hashed if len(h) == length]
            weights = [self.weights(h) for _, h in own]
            plain = self.table([self.fingerprint(h, np.ones(length)) for _, h in own])
            shares = any((w < 1).any() for w in weights)
            weighted = self.table([self.fingerprint(h, w) for (_, h), w in zip(own, weights, strict=True)]) if shares else plain
            self.by_length[length] = (own, plain, weighted, shares)
        self.longest = max(self.by_length, default=0)

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        """One over the number of items with the shingle; 1 for shingles of no item."""
        if not len(self.shared):
            return np.ones(len(shingles))
        at = np.minimum(np.searchsorted(self.shared, shingles), len(self.shared) - 1)
        return np.where(self.shared[at] == shingles, self.weight[at], 1.0)

    def contains(self, shingles: np.ndarray) -> np.ndarray:
        """Which of the shingles occur in any item."""
        out = self.maybe[shingles >> np.uint64(44)]
        likely = shingles[out]
        out[out] = self.known[np.minimum(np.searchsorted(self.known, likely), len(self.known) - 1)] == likely
        return out

    @classmethod
    def fingerprint(cls, shingles: np.ndarray, weights: np.ndarray) -> int:
        """The SimHash of all the shingles."""
        return cls.of_sums(cls.sums(shingles, weights), len(shingles), np.zeros(1, np.int64))[0]

    @classmethod
    def table(cls, prints: list[int]) -> Table:
        """The fingerprints, and for each block which of them are near each value."""
        prints = np.array(prints, dtype=np.uint64)
        blocks = []
        for b in range(BLOCKS):
            near = (cls.block(prints, b)[:, None] ^ _CHANGES).ravel()
            order = np.argsort(near, kind="stable")
            blocks.append((near[order], (order // len(_CHANGES)).astype(np.int32)))
        return prints, blocks

    @staticmethod
    def sums(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        signs = ((shingles[:, None] >> _BITS) & np.uint64(1)).astype(np.float64) * 2 - 1
        return np.concatenate([np.zeros((1, 64)), np.cumsum(signs * weights[:, None], axis=0)])

    @staticmethod
    def of_sums(sums: np.ndarray, length: int, starts: np.ndarray) -> np.ndarray:
        """SimHashes of the windows of ``length`` shingles, from differences of one running sum."""
        above = (sums[starts + length] - sums[starts]) > 1e-9
        return np.packbits(above, axis=1, bitorder="little").view("<u8")[:, 0]

    @staticmethod
    def block(prints: np.ndarray, b: int) -> np.ndarray:
        return (prints >> np.uint64(b * BLOCK_BITS)).astype(np.uint16)

    def similarity(self, a: np.ndarray, b: np.ndarray) -> float:
        """Jaccard similarity of two shingle sets, plain or weighted, whichever is greater."""
        a, b = np.unique(a), np.unique(b)
        both = np.intersect1d(a, b, assume_unique=True)
        weight = self.weights(both).sum()
        weighted = weight / (self.weights(a).sum() + self.weights(b).sum() - weight)
        return float(max(weighted, len(both) / (len(a) + len(b) - len(both))))

    def search(self, text: str | None) -> dict[int, tuple[float, int, int]]:
        """The items in a text: {item_id: (similarity, first word, words)}, the best window of each."""
        words = word_hashes(text, PUNCTUATION)
        best: dict[int, tuple[float, int, int]] = {}
        for size, items in self.short.items():
            if len(words) >= size:
                runs = shingle_hashes(words, size)
                at = np.flatnonzero(np.isin(runs, np.array([*items], dtype=np.uint64)))
                for start in at[::-1].tolist():
                    best |= dict.fromkeys(items[int(runs[start])], (1.0, start, size))
        shingles = shingle_hashes(words, WORDS)
        if not len(shingles) or not self.longest:
            return best
        hits = self.contains(shingles)
        for at in range(0, len(shingles), STRETCH):
            near = np.flatnonzero(hits[at : at + STRETCH + self.longest])
            if len(near):
                # Windows with a shingle of the benchmark lie within an item's length of one.
                first, last = max(0, at + int(near[0]) - self.longest + 1), at + int(near[-1]) + self.longest
                self._search_stretch(shingles[first:last], hits[first:last], first, best)
        return best

    def _search_stretch(self, shingles: np.ndarray, hits: np.ndarray, at: int, best: dict) -> None:
        near = np.concatenate([[0], np.cumsum(hits)])
        weights = self.weights(shingles)
        light = np.concatenate([[0], np.cumsum(weights < 1)])
        plain_sums = self.sums(shingles, np.ones(len(shingles)))
        weighted_sums = self.sums(shingles, weights) if light[-1] else plain_sums
        for length, (own, plain, weighted, shares) in self.by_length.items():
            size = min(length, len(shingles))
            if size < SIMILARITY * length / 2:
                continue
            starts = np.flatnonzero(near[size:] > near[: len(near) - size])
            met = self._close(self.of_sums(plain_sums, size, starts), starts, plain)
            # Without shared shingles on either side, both fingerprints are the same.
            other = starts if shares else starts[light[starts + size] > light[starts]]
            if len(other):
                met |= self._close(self.of_sums(weighted_sums, size, other), other, weighted)
            for start, i in sorted(met):
                item_id, theirs = own[i]
                alike = self.similarity(shingles[start : start + size], theirs)
                if alike >= SIMILARITY and alike > best.get(item_id, (0.0,))[0]:
                    best[item_id] = (alike, at + start, size + WORDS - 1)

    def _close(self, windows: np.ndarray, starts: np.ndarray, table: Table) -> set[tuple[int, int]]:
        """(start, item) of all windows whose fingerprints are within the radius of an item's."""
        prints, blocks = table
        met: set[tuple[int, int]] = set()
        for b, (near, items) in enumerate(blocks):
            values = self.block(windows, b)
            first = np.searchsorted(near, values)
            number = np.searchsorted(near, values, side="right") - first
            total = np.cumsum(number)
            at = 0
            while at < len(windows):
                before = total[at] - number[at]
                end = max(at + 1, int(np.searchsorted(total, before + PAIRS, side="right")))
                n = number[at:end]
                window = np.repeat(np.arange(at, end), n)
                place = np.arange(len(window)) - np.repeat(total[at:end] - n - before, n)
                item = items[first[window] + place]
                close = np.bitwise_count(windows[window] ^ prints[item]) <= RADIUS
                met.update(zip(starts[window[close]].tolist(), item[close].tolist(), strict=True))
                at = end
        return met


def shared_shingles(items: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The sorted shingles that several of the items hold, and how many do."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                found = np.unique(shingle_hashes(word_hashes(text, PUNCTUATION), WORDS))
                yield pd.DataFrame({"shingle": found.view(np.int64)})

    held = items.select("text").mapInPandas(hashed, "shingle long").groupBy("shingle").agg(F.count("*").alias("holders"))
    rows = held.where("holders > 1").toPandas()
    shingles = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows["holders"].to_numpy(np.int64)[order]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    Case, white space and ASCII punctuation don't count.  An item of fewer
    than five words is found wherever its words stand in a row; ``words`` tells
    such matches, which may be chance, from longer ones.  NULL and empty texts,
    on either side, match nothing; equal rows of ``docs`` each give their rows.
    The benchmark is searched for in blocks of ``ITEMS`` items, one pass each.
    """
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL").distinct()
    shared = shared_shingles(items)
    found = [_search(docs, [tuple(r) for r in block], shared) for block in batched(items.toLocalIterator(), ITEMS)]
    return reduce(DataFrame.union, found or [_search(docs, [], shared)])


_HELD: dict[str, BenchmarkIndex] = {}


def _index(name: str, items: list[tuple[int, str | None]], shared: tuple[np.ndarray, np.ndarray]) -> BenchmarkIndex:
    """The worker's one index, shared by the tasks that it runs for the same items."""
    if name not in _HELD:
        _HELD.clear()
        _HELD[name] = BenchmarkIndex(items, *shared)
    return _HELD[name]


def _search(docs: DataFrame, items: list[tuple[int, str | None]], shared: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    name = uuid.uuid4().hex

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = _index(name, items, shared)
        for batch in batches:
            rows = [
                (doc_id, item_id, *match)
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                for item_id, match in index.search(text).items()
            ]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in MATCHES.split(", ")]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(search, MATCHES)
