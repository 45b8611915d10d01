"""How far the sources of a language differ in the words they use.

The word counts of a source form a segment tree over the terms of a block.
Trees are hash-consed: equal parts, in one tree or in many, are one node. Two
trees are compared by walking them together from the top, and nodes that meet
again are priced once, so long stretches of rare terms cost next to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelbeam.llm.terms import count_terms, run_sums, term_bytes
from panelbeam.operators.joins import lookup_join
from panelbeam.session import materialize

#: Counts that a task holds (terms times sources), and pairs of sources that it compares.
BLOCK_COUNTS, BLOCK_PAIRS = 1 << 16, 1 << 12
#: Prices are shares in billionths, smoothed by this count.
SCALE, SMOOTHING = 1_000_000_000, 5


def share(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * terms)), exact for totals below 2**53."""
    whole, rest, size = np.zeros(len(counts), np.int64), counts + SMOOTHING, total + SMOOTHING * terms
    for _ in range(3):  # long division by thousands, as the product may exceed 64 bits
        whole, rest = whole * 1000 + rest * 1000 // size, rest * 1000 % size
    return 1 + whole


class SegmentTrees:
    """The trees of many sources over the same terms, with equal nodes shared.

    ``counts`` has a row for each source. ``levels`` holds, from the top, the
    left and right node below each node; ``leaves`` the distinct counts.
    """

    def __init__(self, counts: np.ndarray):
        width = 1 << max(0, counts.shape[1] - 1).bit_length()
        counts = np.pad(counts, ((0, 0), (0, width - counts.shape[1])), constant_values=-1)  # -1: no term
        self.leaves, nodes = np.unique(counts, return_inverse=True)
        nodes, self.levels = nodes.reshape(counts.shape), []
        while nodes.shape[1] > 1:
            size = int(nodes.max()) + 1
            pairs, nodes = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            nodes = nodes.reshape(len(counts), -1)
            self.levels.insert(0, np.stack([pairs // size, pairs % size]))
        self.roots = nodes[:, 0]

    def compare(self, one: int, other: int, shares: list[np.ndarray], top: int = 0) -> tuple[int, np.ndarray, np.ndarray]:
        """Distance of two sources, and the ``top`` terms in which the first exceeds the other.

        ``shares`` gives both sources' price for each of ``leaves``. The distance
        sums the absolute differences. Terms come as places and differences; all
        that tie with the last one are included.
        """
        met, below = np.array([[self.roots[one]], [self.roots[other]]]), []
        for children in self.levels:
            size = children.max() + 1
            left, right = children[:, met[0]], children[:, met[1]]
            pairs, place = np.unique((left * size + right).ravel(), return_inverse=True)
            below.append(place.reshape(2, -1))
            met = np.stack([pairs // size, pairs % size])
        excess = shares[0][met[0]] - shares[1][met[1]]
        excess[self.leaves[met[0]] < 0] = 0
        sums, best = [np.abs(excess)], [np.where(self.leaves[met[0]] > 0, excess, 0)]
        for place in reversed(below):
            sums.append(sums[-1][place].sum(0))
            best.append(best[-1][place].max(0))
        # From the top down, only parts that can hold one of the best terms are opened.
        nodes, terms = np.zeros(min(top, 1), np.int64), np.zeros(min(top, 1), np.int64)
        for place, value in zip([*below, None], best[::-1]):
            least = np.partition(value[nodes], -top)[-top] if len(nodes) > top > 0 else 1
            kept = value[nodes] >= max(1, least)
            nodes, terms = nodes[kept], terms[kept]
            if place is not None:
                nodes, terms = place[:, nodes].ravel(), np.concatenate([2 * terms, 2 * terms + 1])
        return int(sums[-1][0]), terms, best[0][nodes]


def source_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` and ``n_docs``: term counts of many small parts of ``docs``, to be summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = term_bytes(digits=False)
        for batch in batches:
            groups: dict[tuple[str, str], int] = {}
            group = np.array([groups.setdefault(g, len(groups)) for g in zip(*(batch.column(i).to_pylist() for i in (1, 2)))])
            langs, sources = (pa.array([g[i] for g in groups], pa.string()) for i in (0, 1))
            for part in count_terms(batch.column(0), table):
                size = max(1, len(part.terms))
                keys = group[part.docs + part.first] * size + part.ids
                order = np.argsort(keys, kind="stable")
                keys, n, n_docs = run_sums(keys[order], part.counts[order], np.ones(len(keys), np.int64))
                own = pa.array(keys // size)
                yield pa.RecordBatch.from_arrays(
                    [langs.take(own), sources.take(own), part.terms.take(pa.array(keys % size)).cast(pa.string()), pa.array(n), pa.array(n_docs)],
                    names=["lang", "source", "term", "n", "n_docs"],
                )

    return docs.select("text", "lang", "source").mapInArrow(count, "lang string, source string, term string, n long, n_docs long")


def _compare_block(table: pa.Table, top: int) -> pa.Table:
    """Distances and leading terms of some sources over one block of a language's terms."""
    rows = table.to_pandas()
    groups = rows[rows["term"].isna()].sort_values("source")
    counted = rows[rows["term"].notna()]
    names = np.sort(counted["term"].unique())
    sources = groups["source"].to_numpy()
    counts = np.zeros((len(groups) + 1, len(names)), np.int64)
    at = np.searchsorted(sources, counted["source"].to_numpy()), np.searchsorted(names, counted["term"].to_numpy())
    counts[at] = counted["n"].to_numpy()
    counts[-1] = counts[:-1].sum(0)
    order = np.argsort(-counts[-1], kind="stable")  # terms of like frequency share nodes
    names, trees = names[order], SegmentTrees(counts[:, order])
    deal, deals, terms = (int(rows[c].iloc[0]) for c in ("deal", "deals", "terms"))
    totals = [*groups["n"].tolist(), int(groups["lang_n"].iloc[0])]
    shares = [share(trees.leaves, total, terms) if terms else trees.leaves for total in totals]
    found = []
    for i in range(len(sources)):
        for j in range(i + 1, len(sources)):
            if (i + j) % deals == deal:
                value = trees.compare(i, j, [shares[i], shares[j]])[0]
                found += [(sources[i], "pair", sources[j], value), (sources[j], "pair", sources[i], value)]
        if i % deals == deal:
            _, places, values = trees.compare(i, -1, [shares[i], shares[-1]], top)
            found += [(sources[i], "term", name, value) for name, value in zip(names[places], values.tolist())]
    lang = rows["lang"].iloc[0]
    columns = zip(*found) if found else ([], [], [], [])
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64()]
    source, kind, item, value = (pa.array(list(c), t) for c, t in zip(columns, kinds))
    return pa.table({"lang": pa.array([lang] * len(source), pa.string()), "source": source, "part": kind, "item": item, "value": value})


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """How far each source lies from the others of its language, and by which terms it stands out.

    Terms are runs of letters and characters beyond ASCII, with A-Z in lower
    case; those in at least ``min_docs`` documents of a language count. Shares
    are in billionths and smoothed. Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``. Part ``pair`` has every other source of
    the language with the summed difference of all shares; part ``term`` the
    ``top`` terms whose share exceeds that in the whole language most.

    A null text, language or source counts as empty. Repeated rows count each
    time. A source without terms is still compared, an empty table gives no
    rows, and other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counted = materialize(source_terms(docs), "source-terms")
    kept = counted.groupBy("lang", "term").agg(F.sum("n_docs").alias("n")).where(F.col("n") >= min_docs)
    kept = materialize(kept.select("lang", "term"), "kept-terms")
    counts = lookup_join(counted, kept, ["lang", "term"], "inner").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "source-counts")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["n"])
    langs = groups.groupBy("lang").agg(F.count("*").alias("sources"), F.sum("n").alias("lang_n"))
    langs = langs.join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").fillna(0, ["terms"])
    blocks = F.ceil(F.greatest(F.col("terms"), F.lit(1)) * F.col("sources") / BLOCK_COUNTS)
    langs = langs.withColumns({"blocks": blocks, "deals": F.ceil(F.col("sources") * F.col("sources") / (2 * BLOCK_PAIRS))})
    langs = materialize(langs, "languages")
    # Each block of terms knows all sources, also those without a term in it.
    every = groups.join(langs, "lang").withColumn("term", F.lit(None).cast("string"))
    every = every.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    counts = lookup_join(counts, langs, ["lang"], "inner").withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
    rows = every.unionByName(counts).withColumn("deal", F.explode(F.sequence(F.lit(0).cast("long"), F.col("deals") - 1)))
    compared = rows.groupBy("lang", "block", "deal").applyInArrow(
        lambda table: _compare_block(table, top), "lang string, source string, part string, item string, value long"
    )
    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", place).where((F.col("part") == "pair") | (F.col("rank") <= top))
