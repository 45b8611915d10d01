"""Nearest vectors against all inner products, with ties and odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelbeam.llm import jobs
from panelbeam.llm.vector_search import best_in_tile, nearest_vectors


def expected(rows, queries, k=5):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in queries:
        if q in usable:
            scores = [(-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_neighbours_of_the_embeddings(spark, mid_dir):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{mid_dir}/embeddings.parquet").collect()]
    found = sorted(map(tuple, jobs.nearest_neighbours(spark, mid_dir).collect()))
    assert found == expected(rows, [i for i, _ in rows if i % 50 == 0])


def test_ties_odd_vectors_and_few_rows(spark):
    rows = [(i, [0.5, -0.25]) for i in range(9)] + [(20, None), (21, [None, 1.0]), (22, [math.nan, 1.0]), (23, [math.inf, 0.0]), (24, []), (25, [1.0]), (26, [2.0]), (27, [9.0, 9.0, 9.0])]
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, score int")
    assert sorted(map(tuple, nearest_vectors(frame, frame).collect())) == expected(rows, [i for i, _ in rows])
    assert nearest_vectors(frame.limit(0), frame.limit(0)).count() == 0


def clipped(one, two):
    return max(-(2**63) + 1, min(2**63 - 1, sum(int(a) * int(b) for a, b in zip(one, two))))


@pytest.mark.parametrize("size, dims, n", [(2**20, 9000, 50), (2**24, 2048, 1000), (2**31, 5, 3000), (2**62, 3, 200)])
def test_large_components_stay_exact(size, dims, n):
    rng = np.random.default_rng(0)
    queries, vectors = rng.integers(-size, size, (3, dims)), rng.integers(-size, size, (n, dims))
    vectors[::2] //= 1000  # some long, some short
    vectors[n // 2] = vectors[1]  # a tie
    ids, found, scores = best_in_tile(np.array([100, 7, 5]), queries, np.arange(n), vectors, 4)
    for i, own in enumerate((100, 7, 5)):
        want = sorted((-clipped(queries[i], v), j) for j, v in enumerate(vectors) if j != own)[:4]
        assert sorted(zip((-scores[ids == own]).tolist(), found[ids == own].tolist())) == want


def test_huge_finite_components_take_part(spark):
    rows = [(0, [3e38, 1.0]), (1, [3e38, 0.0]), (2, [-3e38, 5.0]), (3, [1.0, 1.0]), (4, [2.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = sorted(map(tuple, nearest_vectors(frame.where("vec_id = 3"), frame).collect()))
    assert [f[2] for f in found] == [0, 1, 4, 2] and found[2][3] == 2 * 256 * 256
