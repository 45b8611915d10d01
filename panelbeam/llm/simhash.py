"""Near-duplicate documents by SimHash fingerprints, found exactly.

Fingerprints with equal population counts in each of their four 16-bit parts
form tiles. The parts' counts of two fingerprints differ by no more, in sum,
than their bits do, so only tiles whose counts differ by at most the radius are
compared, by exclusive-or and bit counts in numpy. No link can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbeam.llm.components import connected_components
from panelbeam.session import materialize

#: Shingles that are hashed and counted at a time, and fingerprints in a tile.
BLOCK_SHINGLES, TILE = 1 << 16, 4096
ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of ``text``; 0 for a text without words.

    Words are runs without ASCII white space, A-Z in lower case. Each shingle of
    ``shingle_words`` words (or the whole text, if shorter) counts as often as it
    occurs. A bit is set if it is set in over half of the shingles' XXH64.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().translate(ASCII_LOWER).split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, BLOCK_SHINGLES):
        size = min(BLOCK_SHINGLES, count - at)
        runs = (words[at + k : at + k + size] for k in range(min(shingle_words, len(words))))
        hashes = np.fromiter((xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*runs))), "<u8", size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, for every row."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), "<u8", batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view("<i8"))], names=["doc_id", "bits"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(make, "doc_id long, bits long")


def forest(left: np.ndarray, right: np.ndarray, radius: int, same: bool) -> list[tuple[int, int]]:
    """Links that join the same fingerprints as all pairs within ``radius`` bits do.

    Compares ``left`` with ``right`` (or with itself, if ``same``) in blocks and
    keeps only links between parts that aren't joined yet.
    """
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = x = root.get(up, up)
        return x

    links = []
    for at in range(0, len(left), 512):
        i, j = np.nonzero(np.bitwise_count(left[at : at + 512, None] ^ right[None, :]) <= radius)
        if same:
            i, j = i[i + at < j], j[i + at < j]
        for a, b in zip(left[i + at].tolist(), right[j].tolist()):
            x, y = find(a), find(b)
            if x != y:
                root[x] = y
                links.append((a, b))
    return links


def _part_counts(bits: str) -> list:
    return [F.bit_count(F.shiftrightunsigned(bits, 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(4)]


def near_links(distinct_bits: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``radius`` bits apart.

    ``distinct_bits`` has each fingerprint once, in column ``bits``.
    """
    # A tile has equal counts in all parts; large ones are cut by a hash.
    counted = distinct_bits.withColumn("counts", sum(c.cast("long") * 32**k for k, c in enumerate(_part_counts("bits"))))
    sizes = counted.groupBy("counts").agg(F.ceil(F.count("*") / TILE).alias("cuts"))
    tiles = materialize(
        counted.join(sizes, "counts")
        .groupBy("counts", F.pmod(F.xxhash64("bits"), "cuts").alias("cut"))
        .agg(F.collect_list("bits").alias("members")),
        "tiles",
    )
    steps = [d for d in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius and d >= (0, 0, 0, 0)]
    moves = [sum(x * 32**k for k, x in enumerate(reversed(d))) for d in steps]
    left = tiles.select(
        F.col("counts").alias("own"), F.col("cut").alias("own_cut"), F.col("members").alias("left"),
        F.explode(F.array(*[F.col("counts") + m for m in moves])).alias("counts"),
    )
    pairs = left.join(tiles, "counts").where("own <> counts or own_cut <= cut")
    pairs = pairs.select("left", F.col("members").alias("right"), F.expr("own = counts and own_cut = cut").alias("same"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for one, two, same in zip(*batch.columns):
                sides = [x.values.to_numpy().view("<u8") for x in (one, two)]
                links += forest(*sides, radius, same.as_py())
            ends = np.array(links, "<u8").reshape(-1, 2).view("<i8")
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The near-duplicate group of every document.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; a group holds all that are reachable. Returns ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    id in the group, for every row of ``docs``. A null text has no words, like
    an empty one; those texts share fingerprint 0. Repeated rows fall in one
    group, a null id is never the smallest unless all are null, an empty table
    gives no rows, and other columns are ignored.
    """
    marked = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    smallest = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = materialize(connected_components(near_links(smallest.select("bits"), radius)), "roots")
    joined = smallest.join(roots, smallest["bits"] == roots["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    component = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = joined.join(component, "root").select("bits", "component_id")
    return marked.join(labels, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
