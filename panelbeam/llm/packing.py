"""Packing of documents into fixed-length training sequences, in reading order.

The tokens of consecutive documents form one stream. A window of the stream
becomes a sequence, and windows may end after a document, after a sentence or,
at a higher price, inside a sentence. Dynamic programming picks the cuts that
minimise padding plus truncation penalties; a monotone queue over the last
``length`` tokens makes each step constant on average.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelbeam.llm.tokenizing import shared_tokenizer

#: Price of a cut, in padding tokens, after a sentence and inside one.
SENTENCE_CUT, INNER_CUT = 4.0, 16.0
#: Longest run of tokens without a possible cut.
MAX_GAP = 16
#: Tokens that are planned at a time; bounds the memory of a task.
PLANNED = 1 << 19
SENTENCE_ENDS = (".</w>", "!</w>", "?</w>")

PIECES = pa.schema(
    [(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    + [("padded_to", pa.int32())]
)


def choose_cuts(ends: np.ndarray, prices: np.ndarray, length: int) -> list[int]:
    """Positions where windows end, in ascending order, the first window starting at 0.

    ``ends`` are the possible cuts, ascending and at most ``length`` apart, and
    ``prices`` what each costs. The last cut lies less than ``length`` before
    the last possible one: what follows it is left for the next call.
    """
    places, costs = [0, *ends.tolist()], [0.0, *prices.tolist()]
    best, back = [0.0] * len(places), [0] * len(places)
    queue = deque([0])
    for j in range(1, len(places)):
        at = places[j]
        while places[queue[0]] < at - length:
            queue.popleft()
        i = queue[0]
        best[j], back[j] = best[i] + length - (at - places[i]) + costs[j], i
        own = best[j] + at
        while queue and best[queue[-1]] + places[queue[-1]] >= own:
            queue.pop()
        queue.append(j)
    first = int(np.searchsorted(ends, ends[-1] - length, side="right")) + 1
    j = min(range(first, len(places)), key=best.__getitem__)
    cuts = []
    while j:
        cuts.append(places[j])
        j = back[j]
    return cuts[::-1]


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places where a window of ``ids`` may end, with the price of each."""
    natural = np.union1d(np.flatnonzero(np.isin(ids, sentence_ids)) + 1, doc_ends)
    gaps = np.diff(natural, prepend=0)
    inner = (gaps - 1) // MAX_GAP
    step = np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner) + 1
    between = np.repeat(natural - gaps, inner) + step * MAX_GAP
    ends = np.concatenate([natural, between])
    prices = np.concatenate([np.where(np.isin(natural, doc_ends), 0.0, SENTENCE_CUT), np.full(len(between), INNER_CUT)])
    order = np.argsort(ends)
    return ends[order], prices[order]


class _Packer:
    """Turns a stream of documents into rows, one for each piece of a document."""

    def __init__(self, length: int, sentence_ids: np.ndarray, first_sequence: int):
        self.length, self.sentence_ids = length, sentence_ids
        self.sequence = first_sequence
        self.docs: deque[list] = deque()  # [doc_id, next start, ids left, tokens in all]
        self.waiting = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append([doc_id, 0, ids, len(ids)])
        self.waiting += len(ids)
        if self.waiting >= PLANNED:
            self.plan()

    def plan(self) -> None:
        if self.waiting <= self.length:
            return
        stream = np.concatenate([d[2] for d in self.docs])
        doc_ends = np.cumsum([len(d[2]) for d in self.docs])
        done = 0
        for cut in choose_cuts(*possible_cuts(stream, doc_ends, self.sentence_ids), self.length):
            self.emit(cut - done, self.length)
            done = cut

    def close(self) -> None:
        """Sequences for what is left: powers of two, which need no padding."""
        self.plan()
        while self.waiting:
            size = min(self.length, 1 << (self.waiting.bit_length() - 1))
            self.emit(size, size)

    def emit(self, size: int, padded_to: int) -> None:
        offset = 0
        while offset < size:
            doc = self.docs[0]
            taken = doc[2][: size - offset]
            self.rows.append(
                (doc[0], doc[1], len(taken), zlib.crc32(taken.tobytes()), doc[3], self.sequence, offset, padded_to)
            )
            doc[1] += len(taken)
            doc[2] = doc[2][len(taken) :]
            offset += len(taken)
            if not len(doc[2]):
                self.docs.popleft()
        self.waiting -= size
        self.sequence += 1


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens.

    A document is its token ids followed by ``end_id``; a null or empty text is
    the end id alone. Every id lies in exactly one piece. Returns one row for
    each piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of the little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``padded_to``, the length to which the sequence is padded.

    Documents keep their order within a partition of ``docs``, and no rows are
    shuffled. The last, short window of a partition is split into sequences
    whose lengths are powers of two. Repeated rows and ids are packed as often
    as they occur, a null id stays null, an empty table gives no rows, and
    other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_path)
        stops = np.array(tokenizer.ids_of(SENTENCE_ENDS), dtype="<u4")
        packer = _Packer(length, stops, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], dtype="<u4")

        def taken() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * len(PIECES)
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

        for batch in batches:
            found = tokenizer.encode_all(text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0), found):
                packer.add(doc_id.as_py(), np.concatenate([ids, end]))
            if packer.rows:
                yield taken()
        packer.close()
        yield taken()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, from_arrow_schema(PIECES))
