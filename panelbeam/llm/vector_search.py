"""Exact nearest vectors by inner product, in tiles.

Queries and candidates are dealt into tiles of bounded size. Each pair of tiles
is one matrix product, of which only the best scores of each query leave the
task; these short lists are then merged by query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_TILE, SHARD = 2048, 8192
#: Scores that are held at a time.
HELD = 1 << 21
LONG = 2**63 - 1


def _matrix(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in vectors.chunks])
    return flat.reshape(-1, dims)


def inner_products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Exact products of all rows of ``one`` with all of ``two``; those beyond a long are its limits."""
    dims = max(1, one.shape[1])
    sizes = [np.maximum(x.max(1, initial=0), -np.maximum(x.min(1, initial=0), -LONG)) for x in (one, two)]
    bound = int(sizes[0].max(initial=0)) * int(sizes[1].max(initial=0)) * dims
    if bound < 2**63:  # sums of integers are exact in doubles while they stay under 2**53
        kind = np.float64 if bound < 2**53 else np.int64
        return (one.astype(kind) @ two.astype(kind).T).astype(np.int64)
    # Few vectors are this long; only their products need integers of any size.
    far = [x > math.isqrt(LONG // dims) for x in sizes]
    scores = np.empty((len(one), len(two)), np.int64)
    for rows, columns in ((far[0], far[1] | True), (~far[0], far[1])):
        exact = one[rows].astype(object) @ two[columns].astype(object).T
        scores[np.ix_(rows, columns)] = np.clip(exact, -LONG, LONG).astype(np.int64)
    scores[np.ix_(~far[0], ~far[1])] = inner_products(one[~far[0]], two[~far[1]])
    return scores


def best_in_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, candidate id and score of the ``k`` best candidates of each query.

    Ties go to the smaller id; candidates with the query's own id take no part.
    """
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    n, found = len(ids), []
    for at in range(0, len(queries), max(1, HELD // n)):
        own = query_ids[at : at + max(1, HELD // n)]
        scores = inner_products(queries[at : at + len(own)], vectors)
        other = own[:, None] != ids[None, :]
        if np.abs(scores).max(initial=0) < 2**62 // n:
            rank = scores * n + np.arange(n - 1, -1, -1)  # all different, so the selection is exact
            rank[~other] = np.iinfo(np.int64).min
            top = np.argpartition(rank, -min(k, n), axis=1)[:, -min(k, n) :]
        else:
            top = np.lexsort((np.broadcast_to(ids, scores.shape), -scores, ~other))[:, :k]
        rows = np.repeat(np.arange(len(own)), top.shape[1])
        top = top.ravel()
        real = other[rows, top]
        rows, top = rows[real], top[real]
        found.append((own[rows], ids[top], scores[rows, top]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` (long, unique) and ``embedding`` (array of
    numbers). Components are turned into ``floor(scale * x)``, so scores are
    exact integers. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id. A vector isn't compared with its own
    id, nor with vectors of another length. Vectors that are null or empty, or
    hold null or non-finite components, take no part. Scaled components and
    scores beyond the range of a long count as its limits. Empty tables give no
    rows, and other columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))

    def tiled(df: DataFrame, tile: str, size: int) -> tuple[DataFrame, int]:
        kept = df.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
        tiles = max(1, -(-kept.count() // size))
        return kept.select(
            "vec_id", whole.alias("v"), F.size("embedding").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int").alias(tile)
        ), tiles

    left, query_tiles = tiled(queries, "tile", QUERY_TILE)
    right, shards = tiled(vectors, "shard", SHARD)
    left = left.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    right = right.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(query_tiles - 1))))

    def compare(one: pa.Table, two: pa.Table) -> pa.Table:
        if not (one.num_rows and two.num_rows):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        dims = one["dims"][0].as_py()
        found = best_in_tile(
            one["vec_id"].to_numpy(), _matrix(one["v"], dims), two["vec_id"].to_numpy(), _matrix(two["v"], dims), k
        )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    cell = ["tile", "shard", "dims"]
    best = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(compare, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
