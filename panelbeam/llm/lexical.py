"""Ranked search by words, with the best documents first and none missed.

Documents are indexed in shards. A shard is a grid with a row for each term and
a column for each document, stored as a K2-treap: a quadtree without its empty
cells, in which every cell holds the highest impact below it. To search, the
rows of all terms of an item are followed together from large ranges of
documents to small ones. The cells bound what a range can score, so the most
promising ranges are opened first and those that can't reach the list never.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelbeam.llm import storage
from panelbeam.llm.terms import TermCounts, count_terms, term_bytes
from panelbeam.session import materialize

#: Terms as a pattern, for counting them in Spark.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Halvings from all documents of a shard to one.
LEVELS = 12
#: Ranges of documents that are opened together.
OPENED = 64
#: Terms of items that are sent to every task together.
TILE_TERMS = 1 << 17
#: Files of the index that a task reads, where there are many.
FILES = 16
#: How many of a cell's quarters are filled before each one, and in all.
BEFORE = np.array([[(filled & (1 << q) - 1).bit_count() for q in range(5)] for filled in range(16)])


def impact(count: np.ndarray, length: np.ndarray, total_docs: int, total_terms: int) -> np.ndarray:
    """What a term adds to a document's score, before the term's weight.

    ``count`` is how often the document holds it, ``length`` how many terms the
    document has.
    """
    norm = 50 + 50 * length * total_docs // total_terms
    return 1_000_000_000 * count // (1000 * count + 20 * norm)


@dataclass
class Treap:
    """A K2-treap: its cells level by level, the filled quarters of each in a row.

    The roots are squares as wide as the shard, one for every 2**LEVELS terms.
    ``cells`` has a bit for each filled quarter, ``impacts`` the highest impact
    in the cell.
    """

    cells: np.ndarray
    impacts: np.ndarray

    @classmethod
    def build(cls, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> Treap:
        """From points in distinct places; every row up to the last must have one."""
        place = rows >> LEVELS << 2 * LEVELS
        for bit in range(LEVELS):
            place |= (columns >> bit & 1) << 2 * bit | (rows >> bit & 1) << 2 * bit + 1
        order = np.argsort(place)
        place, best = place[order], impacts[order]
        levels = [(np.zeros(len(place), np.uint8), best)]
        for _ in range(LEVELS):
            starts = np.flatnonzero(np.diff(place >> 2, prepend=-1))
            best = np.maximum.reduceat(best, starts)
            levels.append((np.bitwise_or.reduceat(1 << (place & 3), starts), best))
            place = place[starts] >> 2
        cells, impacts = (np.concatenate(x) for x in zip(*levels[::-1]))
        return cls(cells.astype(np.uint8), impacts.astype(np.uint32))

    def open(self, terms: int) -> None:
        """Prepare the search of a grid with ``terms`` rows."""
        # Quarters lie in the order of their cells. One empty cell, at the end, stands for all that don't exist.
        filled = BEFORE[self.cells, 4]
        self.first = np.append((terms - 1 >> LEVELS) + 1 + np.cumsum(filled) - filled, 0).astype(np.int32)
        self.cells, self.impacts = np.append(self.cells, np.uint8(0)), np.append(self.impacts, np.uint32(0))

    def search(
        self, rows: np.ndarray, weights: np.ndarray, ids: np.ndarray, k: int, found: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of ``found`` and of this shard's columns: scores and ids, best first.

        A column scores the sum of weight times impact over ``rows``. ``ids``
        names the columns, in ascending order; ties go to the smaller id.
        """
        scores, names = found
        nodes, levels, columns = (rows >> LEVELS)[None, :], np.array([LEVELS]), np.array([0])
        bounds = self.impacts[nodes] @ weights
        while len(bounds):
            hopeful = bounds > 0
            if len(scores) == k:
                hopeful &= bounds >= scores[-1]
                tied = hopeful & (bounds == scores[-1])
                hopeful[tied] = ids[columns[tied] << levels[tied]] < names[-1]
            order = np.flatnonzero(hopeful)
            if len(order) > OPENED:
                order = order[np.argpartition(-bounds[order], OPENED)]
            now, later = order[:OPENED], order[OPENED:]
            lower, cells, first = levels[now] - 1, self.cells[nodes[now]], self.first[nodes[now]]
            upper_quarter = 2 * (rows >> lower[:, None] & 1)
            halves = [
                np.where(cells >> quarter & 1, first + BEFORE[cells, quarter], len(self.cells) - 1)
                for quarter in (upper_quarter, upper_quarter + 1)
            ]
            opened = np.concatenate(halves)
            reached = self.impacts[opened] @ weights
            lower, columns_now = np.tile(lower, 2), np.concatenate([2 * columns[now], 2 * columns[now] + 1])
            single = (lower == 0) & (reached > 0)
            if single.any():
                scores, names = np.append(scores, reached[single]), np.append(names, ids[columns_now[single]])
                best = np.lexsort((names, -scores))[:k]
                scores, names = scores[best], names[best]
            wide = lower > 0
            nodes = np.concatenate([nodes[later], opened[wide]])
            levels, columns = np.append(levels[later], lower[wide]), np.append(columns[later], columns_now[wide])
            bounds = np.append(bounds[later], reached[wide])
        return scores, names


def _stored(part: TermCounts, ids: np.ndarray, total_docs: int, total_terms: int) -> pa.RecordBatch:
    """One row with a shard: its documents' ids, its terms with their number of documents, and its treap."""
    by_id, n_docs = np.argsort(ids, kind="stable"), np.bincount(part.ids)
    # Terms with equally many documents are neighbours, so that rare ones share cells with rare ones.
    by_docs = np.argsort(-n_docs, kind="stable")
    columns, rows = np.argsort(by_id)[part.docs], np.argsort(by_docs)[part.ids]
    lengths = np.bincount(part.docs, part.counts).astype(np.int64)[part.docs]
    treap = Treap.build(rows, columns, impact(part.counts, lengths, total_docs, total_terms))
    lists = {"ids": pa.array(ids[by_id]), "terms": part.terms.take(pa.array(by_docs)).cast(pa.string()), "n_docs": pa.array(n_docs[by_docs])}
    lists |= {"cells": pa.array(treap.cells), "impacts": pa.array(treap.impacts)}
    return pa.RecordBatch.from_pydict({name: pa.ListArray.from_arrays([0, len(x)], x) for name, x in lists.items()})


def _open(uri: str, names: list[str]) -> list[pa.Array]:
    """The named parts of a stored shard."""
    with storage.open_random(uri) as file:
        row = pa.ipc.open_file(file).get_batch(0)
        return [row[name].values for name in names]


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index all documents for ``search``, in files of up to 4,096 documents.

    Returns a stored table with one row for each ``file`` and ``total_docs``, the
    documents with terms in all files. Terms are runs of digits, letters and
    characters beyond ASCII, with A-Z in lower case. Rows without an id are left
    out; rows that share an id are separate documents. A null or empty text has
    no terms and is never found. An empty table gives an empty index. Other
    columns are ignored.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col)
    lengths = docs.select(F.regexp_count(text_col, F.lit(TERM)).cast("long").alias("n")).where("n > 0")
    total_docs, total_terms = lengths.agg(F.count("*"), F.sum("n")).first()
    folder = storage.new_folder(docs.sparkSession, "lexical-index")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = term_bytes(digits=True)
        for batch in batches:
            for part in count_terms(batch.column(1), table):
                if len(part.ids):
                    shard = _stored(part, batch.column(0)[part.first : part.last].to_numpy(), total_docs, total_terms)
                    uri, out = storage.create(folder, ".arrow")
                    with out, pa.ipc.new_file(out, shard.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as file:
                        file.write(shard)
                    yield pa.RecordBatch.from_pydict({"file": [uri]})

    return materialize(docs.mapInArrow(write, "file string").withColumn("total_docs", F.lit(total_docs)), "lexical-index")


def _tasks(index: DataFrame) -> DataFrame:
    """The files of ``index``, dealt so that a task reads a few."""
    files, cores = index.count(), index.sparkSession.sparkContext.defaultParallelism
    return index.select("file").repartitionByRange(max(1, files // FILES, min(files, cores)), "file")


def weigh_terms(index: DataFrame, terms: DataFrame) -> DataFrame:
    """``term`` and ``weight`` for those ``terms`` that documents hold; rarer terms weigh more."""
    found = None
    blocks = -(-terms.count() // TILE_TERMS)
    for block in range(max(1, blocks)):  # terms go to all files in blocks of bounded size
        own = terms.where(F.pmod(F.xxhash64("term"), F.lit(max(1, blocks))) == block).collect()
        shared = index.sparkSession.sparkContext.broadcast(pa.array([r["term"] for r in own], pa.string()))

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value), np.int64)
            for batch in batches:
                for uri in batch.column(0).to_pylist():
                    held, n_docs = _open(uri, ["terms", "n_docs"])
                    total += pc.fill_null(n_docs.take(pc.index_in(shared.value, value_set=held)), 0).to_numpy()
            yield pa.RecordBatch.from_pydict({"term": shared.value, "n_docs": pa.array(total)})

        counted = _tasks(index).mapInArrow(count, "term string, n_docs long").where("n_docs > 0")
        found = counted if found is None else found.union(counted)
    n_docs = found.groupBy("term").agg(F.sum("n_docs").alias("n_docs"))
    total = index.agg(F.coalesce(F.max("total_docs"), F.lit(0))).first()[0]
    return n_docs.select("term", F.floor(1000 * F.ln((2 * total + 2) / (2 * F.col("n_docs") + 1))).alias("weight"))


def search(index: DataFrame, items: DataFrame, k: int = 50, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` documents of ``index`` that fit each item best.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, for scores
    above 0; ties go to the smaller id. An item without text finds nothing, and
    rows that share an id (or have none) are one item with the terms of all.
    """
    lower = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0)))
    wanted = materialize(items.select(F.col(id_col).alias("item_id"), found.alias("term")).distinct(), "item-terms")
    weights = weigh_terms(index, wanted.select("term").distinct()).where("weight > 0")
    weighted = wanted.join(weights, "term").groupBy("item_id").agg(
        F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")
    )
    weighted = materialize(weighted, "weighted-items")
    tiles = -(-(weighted.agg(F.sum(F.size("terms"))).first()[0] or 1) // TILE_TERMS)
    best = None
    for tile in range(tiles):  # the items go to all shards in blocks of bounded size
        rows = weighted.where(F.pmod(F.xxhash64("item_id"), F.lit(tiles)) == tile).collect()
        found = _tasks(index).mapInArrow(_searcher(index, rows, k), "item_id long, doc_id long, score long")
        best = found if best is None else best.union(found)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _searcher(index: DataFrame, items: list, k: int):
    """A function for ``mapInArrow`` that finds the best documents of many shards for each of ``items``."""
    shared = index.sparkSession.sparkContext.broadcast(
        ([r["item_id"] for r in items], [r["terms"] for r in items], [r["weights"] for r in items])
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, terms, weights = shared.value
        ends = np.cumsum([0, *map(len, terms)])
        terms = pa.array([t for part in terms for t in part], pa.string())
        weights = np.array([w for part in weights for w in part], np.int64)
        nothing = np.zeros(0, np.int64)
        found = [(nothing, nothing)] * len(item_ids)
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                ids, held, cells, impacts = _open(uri, ["ids", "terms", "cells", "impacts"])
                treap, ids = Treap(cells.to_numpy(), impacts.to_numpy()), ids.to_numpy()
                treap.open(len(held))
                rows = pc.index_in(terms, value_set=held).fill_null(-1).to_numpy().astype(np.int64)
                for i, (start, end) in enumerate(zip(ends, ends[1:])):
                    own = rows[start:end]
                    if (own >= 0).any():
                        found[i] = treap.search(own[own >= 0], weights[start:end][own >= 0], ids, k, found[i])
        yield pa.RecordBatch.from_pydict(
            {
                "item_id": pa.array([i for i, (s, _) in zip(item_ids, found) for _ in s], pa.int64()),
                "doc_id": pa.array(np.concatenate([nothing, *(n for _, n in found)])),
                "score": pa.array(np.concatenate([nothing, *(s for s, _ in found)])),
            }
        )

    return run
