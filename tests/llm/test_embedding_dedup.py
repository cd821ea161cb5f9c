"""Groups of near-equal vectors against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from hoursync.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, copies int, cell string"


def brute(rows, similarity):
    """n_links and component of every usable vector, from all cosines."""
    ok = [(i, np.array(v, dtype=float)) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    width = max(len(v) for _, v in ok)
    matrix = np.array([np.pad(v, (0, width - len(v))) / np.linalg.norm(v) for _, v in ok])
    hits = matrix @ matrix.T >= similarity
    group = np.array([i for i, _ in ok])
    for _ in range(len(ok)):
        group = np.array([group[h].min() for h in hits])
    return {i: (int(h.sum()) - 1, int(g)) for (i, _), h, g in zip(ok, hits, group, strict=True)}


def _rows(rng, clusters, spread, width=16):
    rows = []
    for size in clusters:
        centre = rng.normal(size=width)
        rows += [(centre + spread * rng.normal(size=width)).astype("float32").tolist() for _ in range(size)]
    order = rng.permutation(len(rows))
    return [(int(i), rows[n]) for i, n in enumerate(order)]


@pytest.mark.parametrize("block", [2000, 50])
def test_links_match_all_pairs(spark, monkeypatch, block):
    # Small cells and blocks, so that links cross both.
    monkeypatch.setattr(embedding_dedup, "CELL", 40)
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(3)
    rows = _rows(rng, [150, 40, 10, *[3] * 40, *[1] * 300], 0.2)
    rows += [(1000 + n, rows[7][1]) for n in range(30)]
    odd = [(2000, None), (2001, []), (2002, [0.0, 0.0]), (2003, [1.0, None]), (2004, [float("nan")]), (2005, [float("inf"), 1.0]), (2006, [5.0]), (2007, [1.0, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in [*rows, *odd, (None, rows[0][1])]], SCHEMA)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    links = brute([*rows, *odd], 0.95)
    assert len(found) == len(rows) + len(odd) + 1
    expected = {i: (*links.get(i, (0, i)),) for i, _ in [*rows, *odd]}
    wrong = {i for i, e in expected.items() if found[i][:2] != e}
    # The search is to meet 0.999 of the pairs just similar enough, and nearly all closer ones.
    assert len(wrong) <= len(rows) // 100
    assert all(found[i][2] == (found[i][1] == i) for i in expected)
    assert found[None] == (0, None, True)
    assert found[2006][:2] == found[2007][:2] == (1, 2006)


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None, 1, "x")], SCHEMA)
    assert [tuple(r) for r in embedding_dedup.near_duplicate_vectors(table).collect()] == [(1, 0, 1, True)]
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).collect() == []


def test_search_reaches_its_recall():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(20_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    grid = embedding_dedup.fit_grid(vectors[:10_000], 200_000)
    near = vectors[10_000:13_000]
    away = rng.normal(size=near.shape)
    away -= (away * near).sum(axis=1, keepdims=True) * near
    other = 0.95 * near + (1 - 0.95**2) ** 0.5 * away / np.linalg.norm(away, axis=1, keepdims=True)
    met = [a[0] in b or b[0] in a for a, b in zip(grid.cells(near), grid.cells(other), strict=True)]
    assert np.mean(met) > 0.995
    assert np.mean([len(c) for c in grid.cells(near)]) < 0.2 * len(grid.first) ** 2
