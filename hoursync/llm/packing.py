"""Packs tokenized documents into as few fixed-size training sequences as possible.

Only the number of pieces of each length matters to the packing, and a
sequence of ``size`` tokens has at most ``size`` different lengths.  So the
search runs on a histogram of at most ``size`` entries, whatever the corpus
holds, and yields filling patterns with the number of times each is used.
Every piece then finds its sequence from its place among the pieces of its
length, without being gathered with others.

The search is bin completion: the largest piece left opens a sequence, and
undominated fillings of the room beside it are tried in order of waste.  A
branch ends when the waste so far rules out beating the best packing known,
which starts as the best-fit one.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoursync.llm.common import free_name, numbered, staged
from hoursync.llm.tokens import word_tokens

SIZE = 4096
END_OF_DOCUMENT = 1
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Patterns and how often each is used: [((length, ...), times), ...].
Packing = list[tuple[tuple[int, ...], int]]


def pieces(docs: DataFrame, tokenizer: str, size: int = SIZE, with_ids: bool = False) -> DataFrame:
    """The token pieces of every document: its ids, then an end mark, cut every ``size`` tokens.

    ``tokenizer`` is the definition text of a tokenizer as ``word_tokens``
    takes it.  A NULL or empty text is the end mark alone.  ``with_ids`` adds the
    ids themselves.  Needs only doc_id and text; equal rows give equal pieces.
    """
    schema = PIECES + (", ids array<int>" if with_ids else "")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = word_tokens(tokenizer)
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = table.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<i4")) if with_ids else row)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, schema)


class _Room:
    """Counts of pieces by length, and fillings of a given room from them."""

    def __init__(self, counts: Counter, size: int):
        self.count = np.zeros(size + 1, dtype=np.int64)
        for length, n in counts.items():
            self.count[length] = n
        self._refresh()

    def _refresh(self) -> None:
        """For each room, the longest piece that fits; 0 if none does."""
        at = np.arange(len(self.count))
        self.fits = np.maximum.accumulate(np.where(self.count > 0, at, 0))

    def take(self, pattern: tuple[int, ...], times: int) -> None:
        for length, n in Counter(pattern).items():
            before = self.count[length]
            self.count[length] -= n * times
            if (before > 0) != (self.count[length] > 0):
                self._refresh()

    def times(self, pattern: tuple[int, ...]) -> int:
        """How often the pattern can be used with the pieces that are left."""
        return int(min(self.count[length] // n for length, n in Counter(pattern).items()))

    def fillings(self, first: int, room: int, width: int, steps: int = 100) -> list[tuple[int, ...]]:
        """Up to ``width`` undominated fillings of ``room`` beside ``first``, least waste first."""
        found: dict[tuple[int, ...], int] = {}
        budget = [steps]

        def grow(chosen: tuple[int, ...], left: int, most: int) -> None:
            length = int(self.fits[min(left, most)])
            while length and self.count[length] <= (first, *chosen).count(length):
                length = int(self.fits[length - 1])
            if not length:
                found[chosen] = left
                return
            while length and budget[0] > 0 and sum(not w for w in found.values()) < width:
                budget[0] -= 1
                if self.count[length] > (first, *chosen).count(length):
                    grow((*chosen, length), left - length, length)
                # A shorter piece here is only worth trying if more of them can still fill the room.
                length = int(self.fits[length - 1])

        grow((), room, room)
        ranked = sorted(found.items(), key=lambda x: (x[1], len(x[0])))
        return [f for f, waste in ranked if not self._dominated(first, f, waste)][:width]

    def _dominated(self, first: int, filling: tuple[int, ...], waste: int) -> bool:
        """Whether one longer unused piece could stand for one or two pieces of the filling."""
        singles = set(filling)
        pairs = {a + b for i, a in enumerate(filling) for b in filling[i + 1 :]}
        for total in singles | pairs:
            length = int(self.fits[min(total + waste, len(self.fits) - 1)])
            if length >= total and length not in singles and self.count[length] > (length == first):
                return True
        return False


def best_fit(counts: Counter, size: int) -> Packing:
    """Each sequence takes the longest piece left, then again and again the longest that fits."""
    room, packing = _Room(counts, size), []
    while length := int(room.fits[size]):
        pattern, left = (length,), size - length
        while left:
            nxt = int(room.fits[left])
            while nxt and room.count[nxt] <= pattern.count(nxt):
                nxt = int(room.fits[nxt - 1])
            if not nxt:
                break
            pattern, left = (*pattern, nxt), left - nxt
        times = room.times(pattern)
        room.take(pattern, times)
        packing.append((pattern, times))
    return packing


def sequences(packing: Packing) -> int:
    return sum(times for _, times in packing)


def least_sequences(counts: Counter, size: int) -> int:
    """A bound no packing can beat: all tokens, or pieces over half a sequence, which need one each.

    For each ``small``, pieces that leave less than ``small`` stand alone, and the
    room beside the others over half a sequence is all that shorter pieces may use.
    """
    total = np.zeros(size + 2, dtype=np.int64)
    number = np.zeros(size + 2, dtype=np.int64)
    for length, n in counts.items():
        total[length], number[length] = n * length, n
    tokens, pieces_ = np.cumsum(total), np.cumsum(number)
    best = -(-int(tokens[-1]) // size)
    for small in range(1, size // 2 + 1):
        alone = pieces_[size] - pieces_[size - small]
        halves = pieces_[size - small] - pieces_[size // 2]
        room = halves * size - (tokens[size - small] - tokens[size // 2])
        rest = tokens[size // 2] - tokens[small - 1]
        best = max(best, int(alone + halves + max(0, -(-int(rest - room) // size))))
    return best


def complete(counts: Counter, size: int = SIZE, width: int = 3, nodes: int = 6_000) -> Packing:
    """The best packing that bin completion finds within ``nodes`` steps, never worse than best fit.

    A filling is used as often as the counts allow before the next is chosen,
    so one step may settle millions of sequences.
    """
    best = best_fit(counts, size)
    bound = least_sequences(counts, size)
    tokens = sum(length * n for length, n in counts.items())
    room = _Room(counts, size)
    chosen: Packing = []
    wasted = 0
    open_: list[list[tuple[int, ...]]] = []
    while nodes > 0 and sequences(best) > bound:
        nodes -= 1
        allowed = (sequences(best) - 1) * size - tokens
        length = int(room.fits[size])
        if not length and wasted <= allowed:
            best = list(chosen)
            allowed -= size
        if length and wasted <= allowed:
            options = [(length, *f) for f in room.fillings(length, size - length, width)]
            open_.append(options[::-1])
        else:
            open_.append([])
        while open_ and not open_[-1]:
            open_.pop()
            if chosen and len(chosen) > len(open_) - 1 and open_:
                pattern, times = chosen.pop()
                room.take(pattern, -times)
                wasted -= (size - sum(pattern)) * times
        if not open_:
            break
        pattern = open_[-1].pop()
        times = room.times(pattern)
        room.take(pattern, times)
        wasted += (size - sum(pattern)) * times
        chosen.append((pattern, times))
    return best


def _places(counts: Counter, packing: Packing):
    """Where the pieces go, by their place when sorted by length.

    Returns arrays (first place, first sequence, copies of the length in the
    pattern, offset of the first copy), sorted by first place.
    """
    lengths = sorted(counts)
    nxt = dict(zip(lengths, np.cumsum([0, *(counts[x] for x in lengths[:-1])]).tolist(), strict=True))
    rows, sequence = [], 0
    for pattern, times in packing:
        offset = 0
        for length, n in sorted(Counter(pattern).items()):
            rows.append((nxt[length], sequence, n, offset))
            nxt[length] += n * times
            offset += n * length
        sequence += times
    return [np.array(x, dtype=np.int64) for x in zip(*sorted(rows), strict=True)]


def pack(cut: DataFrame, size: int = SIZE) -> DataFrame:
    """``cut`` with the ``sequence_id`` and the ``offset`` of every piece.

    ``cut`` has a ``length`` from 1 to ``size`` and any other columns, which
    pass through; columns named ``sequence_id`` or ``offset`` are replaced.
    Every row is placed once, equal rows too; no rows give none.  Offsets within
    a sequence start at 0 and leave no gaps.
    """
    cut = cut.drop("sequence_id", "offset")
    place = free_name(cut, "place")
    ordered = numbered(staged(cut), ["length"], place)
    counts = Counter({r["length"]: r["count"] for r in ordered.groupBy("length").count().collect()})
    names = [*cut.columns, "sequence_id", "offset"]
    if not counts:
        return ordered.select(*cut.columns, F.col(place).alias("sequence_id"), F.col(place).alias("offset"))
    places, firsts, copies, offsets = _places(counts, complete(counts, size))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.searchsorted(places, batch[place], side="right") - 1
            rank = batch[place].to_numpy() - places[at]
            batch["sequence_id"] = firsts[at] + rank // copies[at]
            batch["offset"] = offsets[at] + rank % copies[at] * batch["length"]
            yield batch[names]

    schema = ordered.drop(place).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ordered.mapInPandas(find, schema)


def sequences_of_ids(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: one row of token ids for each, from pieces with ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
