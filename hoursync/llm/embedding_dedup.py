"""Groups vectors that point in nearly the same direction, with an inverted multi-index.

Each vector is cut into two halves, and each half has a codebook of its own.  A
pair of codewords is a cell, so two small codebooks make a fine grid.  A vector
lives in the cell of its nearest codewords.  It also visits other cells, nearest
first, until the chance that a vector just similar enough lives further away is
small.  That limit is measured on a sample.  A pair is found if either of the
two visits the other's cell.

Cells are compared by matrix products in blocks of bounded size.  A block
returns how many links each vector has in it and one link from each vector to
the least of those that it is connected with.  So a dense cluster returns a few
rows for each of its vectors, not all of its pairs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursync.llm.common import components, small_side, staged

SIMILARITY = 0.95
#: Share of the pairs just at the similarity whose cells are to meet.
RECALL = 0.999
#: Vectors that the codebooks are trained on, and the vectors for each codeword of them.
SAMPLE, PER_WORD = 20_000, 40
#: Vectors that a cell holds on average, while the codebooks can still grow.
CELL = 500
#: Vectors that one comparison takes from either side.
BLOCK = 2000


class Grid(NamedTuple):
    """The codebooks of both halves, and how much further than the nearest cell a visited one may be."""

    first: np.ndarray
    second: np.ndarray
    reach: float

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of each half to its codewords, above that to the nearest."""
        half = self.first.shape[1]
        return tuple(_above_least(v, book) for v, book in ((vectors[:, :half], self.first), (vectors[:, half:], self.second)))

    def cells(self, vectors: np.ndarray) -> list[list[int]]:
        """The cells that each vector visits, its own first."""
        return [self._nearest(a, b) for a, b in zip(*self.distances(vectors), strict=True)]

    def _nearest(self, first: np.ndarray, second: np.ndarray) -> list[int]:
        """Cells by rising distance: each is reached from the one before it in one of the halves."""
        rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        found, heap = [], [(0.0, 0, 0)]
        while heap:
            distance, r, c = heapq.heappop(heap)
            if found and distance > self.reach:
                break
            found.append(int(rows[r]) * len(second) + int(columns[c]))
            if c + 1 < len(second):
                heapq.heappush(heap, (first[rows[r]] + second[columns[c + 1]], r, c + 1))
            if c == 0 and r + 1 < len(first):
                heapq.heappush(heap, (first[rows[r + 1]] + second[columns[0]], r + 1, 0))
        return found


def _above_least(vectors: np.ndarray, book: np.ndarray) -> np.ndarray:
    squared = (book**2).sum(axis=1) - 2 * vectors @ book.T
    return squared - squared.min(axis=1, keepdims=True)


def unit_vectors(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of length one in double precision; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _codebook(vectors: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """``size`` means that the vectors gather around."""
    book = vectors[rng.choice(len(vectors), size, replace=False)]
    for _ in range(10):
        nearest = _above_least(vectors, book).argmin(axis=1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, vectors)
        book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
    return book


def fit_grid(sample: np.ndarray, vectors: int, similarity: float = SIMILARITY, recall: float = RECALL) -> Grid:
    """A grid for that many vectors, from a sample of them.

    The reach is measured on made neighbours of the sample: vectors just at the
    similarity, in random directions.
    """
    rng = np.random.default_rng(11)
    size = max(1, min(round((vectors / CELL) ** 0.5), len(sample) // PER_WORD))
    half = sample.shape[1] // 2
    grid = Grid(_codebook(sample[:, :half], size, rng), _codebook(sample[:, half:], size, rng), 0.0)
    near = np.repeat(sample[: SAMPLE // 10], 10, axis=0)
    away = rng.normal(size=near.shape)
    away -= (away * near).sum(axis=1, keepdims=True) * near
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    sides = grid.distances(near), grid.distances(similarity * near + (1 - similarity**2) ** 0.5 * away)

    def to_home(own: tuple, other: tuple) -> np.ndarray:
        return sum(np.take_along_axis(d, o.argmin(axis=1)[:, None], axis=1)[:, 0] for d, o in zip(own, other, strict=True))

    return grid._replace(reach=float(np.quantile(np.minimum(to_home(*sides), to_home(*sides[::-1])), recall)))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _roots(hits: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least id that each row and column is connected with through ``hits``."""
    most = np.iinfo(np.int64).max
    while True:
        new_rows = np.minimum(rows, np.where(hits, columns, most).min(axis=1, initial=most))
        new_columns = np.minimum(columns, np.where(hits, new_rows[:, None], most).min(axis=0, initial=most))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def _compare(group: pd.DataFrame, width: int, similarity: float) -> pd.DataFrame:
    """(vec_id, n, root) for the vectors with links between a cell's inhabitants and its visitors."""
    at_home, visitors = group[group["home"]], group[~group["home"]]
    ids, others = at_home["vec_id"].to_numpy(), visitors["vec_id"].to_numpy()
    cosines = unit_vectors(visitors["embedding"], width) @ unit_vectors(at_home["embedding"], width).T
    hits = (cosines >= similarity) & (others[:, None] != ids)
    if not hits.any():
        return pd.DataFrame({"vec_id": [], "n": [], "root": []}, dtype="int64")
    linked, met = hits.any(axis=1), hits.any(axis=0)
    hits, ids, others = hits[linked][:, met], ids[met], others[linked]
    at_home, visitors = at_home[met], visitors[linked]
    # A visitor counts what it finds.  An inhabitant only counts those whose own cell it does not visit.
    homes, place = np.unique([c[0] for c in visitors["cells"]], return_inverse=True)
    visits = np.array([np.isin(homes, c) for c in at_home["cells"]])
    found = hits @ at_home["copies"].to_numpy()
    found_by = (hits & ~visits.T[place]).T @ visitors["copies"].to_numpy()
    other_roots, roots = _roots(hits, others, ids)
    return pd.DataFrame({"vec_id": np.r_[others, ids], "n": np.r_[found, found_by], "root": np.r_[other_roots, roots]})


def _links(distinct: DataFrame, similarity: float, recall: float) -> DataFrame:
    """(vec_id, n, root) of every comparison of ``distinct`` (vec_id, embedding, copies) that found links."""
    vectors, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample = distinct.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toPandas()
    grid = fit_grid(unit_vectors(sample["embedding"], width), vectors, similarity, recall)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cells=grid.cells(unit_vectors(batch["embedding"], width)))

    kind = distinct.schema["embedding"].dataType.simpleString()
    placed = staged(distinct.mapInPandas(visit, f"vec_id long, embedding {kind}, copies long, cells array<int>"))
    visits = placed.select("*", F.explode("cells").alias("cell"))
    # One row for each cell, of which there are at most (SAMPLE / PER_WORD) squared.
    blocks = visits.groupBy("cell").agg(
        F.ceil(F.count_if(F.col("cells")[0] == F.col("cell")) / BLOCK).cast("int").alias("home_blocks"),
        F.ceil(F.count("*") / BLOCK).cast("int").alias("visitor_blocks"),
    ).where("home_blocks > 0")
    blocked = visits.join(F.broadcast(blocks), "cell")

    def dealt(rows: DataFrame, home: bool, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), own).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return rows.select("cell", "vec_id", "embedding", "copies", "cells", F.lit(home).alias("home"), block, every)

    both = dealt(blocked.where("cells[0] = cell"), True, "home_blocks", "visitor_blocks").unionByName(
        dealt(blocked, False, "visitor_blocks", "home_blocks")
    )
    compare = both.groupBy("cell", "home_blocks", "visitor_blocks")
    return compare.applyInPandas(lambda group: _compare(group, width, similarity), "vec_id long, n long, root long")


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """How many vectors each vector is linked with, and the group that links connect it with.

    ``vectors`` has vec_id and embedding, an array of numbers.  Two vectors are
    linked if their cosine, in double precision, is at least ``similarity``.  A
    shorter vector counts as if it ended in zeros.  One that is NULL, empty or
    zero, or holds NULL or a number that isn't finite, is linked with nothing.

    One row for each row of ``vectors``: vec_id, n_links, component_id (the
    least vec_id of the group) and ``kept``, true for the vector that has it.
    Rows that repeat a vec_id count as copies; one without a vec_id is kept and
    belongs to no group.
    """
    usable = F.col("vec_id").isNotNull() & _usable(F.col("embedding"))
    # Equal vectors are compared once; 128 bits tell different ones apart.
    keys = [F.when(usable, F.xxhash64(F.lit(n), "embedding")).alias(f"key{n}") for n in (1, 2)]
    keyed = vectors.select("vec_id", "embedding", *keys)
    names = ["key1", "key2"]
    distinct = staged(
        keyed.where("key1 IS NOT NULL").groupBy(*names).agg(
            F.min("vec_id").cast("long").alias("vec_id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")
        )
    )
    none = F.lit(None).cast("long")
    if distinct.isEmpty():
        found = keyed.select("vec_id", F.lit(0).cast("long").alias("n_links"), none.alias("component"))
    else:
        links = staged(_links(distinct.select("vec_id", "embedding", "copies"), similarity, recall))
        groups = components(links.select("vec_id", "root"))
        counts = links.groupBy("vec_id").agg(F.sum("n").alias("n"))
        grouped = distinct.select(*names, "vec_id", "copies").join(counts, "vec_id", "left").join(
            groups, F.col("vec_id") == F.col("node"), "left"
        )
        linked = grouped.where("copies > 1 OR n > 0").select(
            *names, (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("component")
        )
        found = keyed.drop("embedding").join(small_side(staged(linked)), names, "left")
    group = F.coalesce("component", F.col("vec_id").cast("long"))
    return found.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), group.alias("component_id"),
        F.coalesce(F.col("vec_id") == group, F.lit(True)).alias("kept"),
    )
