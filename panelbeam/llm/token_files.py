"""Token ids in files of fixed-width bit-packed blocks.

Layout of a file, all integers little-endian: the blocks, then the offset of
each block, the id of each document (with a byte for each that tells nulls) and
the first token of each document, all as 64-bit integers, then a footer of six
64-bit integers: number of blocks, documents and tokens, bits for each id, ids
in a block, and the magic number. Each id takes the fewest bits that hold the
vocabulary, most significant bit first, so any document can be unpacked with
numpy from the blocks that hold it.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelbeam.llm import storage
from panelbeam.llm.tokenizing import shared_tokenizer
from panelbeam.session import materialize

BLOCK_IDS = 1 << 16
MAGIC = 0x314B4F5442504250
FOOTER = struct.Struct("<6q")


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each."""
    if bits in (8, 16, 32):
        return ids.astype(f">u{bits // 8}").tobytes()
    planes = (ids[:, None] >> np.arange(bits - 1, -1, -1, dtype=np.uint32)) & 1
    return np.packbits(planes.astype(np.uint8).ravel()).tobytes()


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of ``data``."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f">u{bits // 8}", count).astype("<u4")
    planes = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    return planes @ (1 << np.arange(bits - 1, -1, -1, dtype=np.uint32))


class TokenFileWriter:
    """Writes documents one after another; holds one block and the index."""

    def __init__(self, out: BinaryIO, vocab_size: int, block_ids: int = BLOCK_IDS):
        self.out, self.bits, self.block_ids = out, max(1, (vocab_size - 1).bit_length()), block_ids
        self.doc_ids: list[int | None] = []
        self.starts: list[int] = []
        self.offsets: list[int] = []
        self.tokens = self.written = self.held = 0
        self.parts: list[np.ndarray] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.starts.append(self.tokens)
        self.tokens += len(ids)
        self.parts.append(ids)
        self.held += len(ids)
        if self.held >= self.block_ids:
            self._flush(self.held // self.block_ids * self.block_ids)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.parts) if self.parts else np.zeros(0, "<u4")
        for at in range(0, count, self.block_ids):
            self.offsets.append(self.written)
            block = pack_bits(ids[at : min(at + self.block_ids, count)], self.bits)
            self.written += len(block)
            self.out.write(block)
        self.parts, self.held = [ids[count:]], self.held - count

    def close(self) -> None:
        self._flush(self.held)
        self.out.write(np.array(self.offsets, "<i8").tobytes())
        self.out.write(np.array([i or 0 for i in self.doc_ids], "<i8").tobytes())
        self.out.write(bytes(i is None for i in self.doc_ids))
        self.out.write(np.array(self.starts, "<i8").tobytes())
        self.out.write(FOOTER.pack(len(self.offsets), len(self.starts), self.tokens, self.bits, self.block_ids, MAGIC))
        self.out.close()


class TokenFile:
    """Random access to the documents of one file; keeps the last block read."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        size = file.size()
        blocks, docs, self.tokens, self.bits, self.block_ids, magic = FOOTER.unpack(
            self._read(size - FOOTER.size, FOOTER.size)
        )
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = size - FOOTER.size - 8 * blocks - 17 * docs
        index = self._read(at, size - FOOTER.size - at)
        self.offsets = np.append(np.frombuffer(index, "<i8", blocks), at)
        self.doc_ids = np.frombuffer(index, "<i8", docs, 8 * blocks)
        self.is_null = np.frombuffer(index, np.bool_, docs, 8 * blocks + 8 * docs)
        self.starts = np.append(np.frombuffer(index, "<i8", docs, 8 * blocks + 9 * docs), self.tokens)
        self._last: tuple[int, np.ndarray] = (-1, np.zeros(0, "<u4"))

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def block(self, k: int) -> np.ndarray:
        if self._last[0] != k:
            data = self._read(int(self.offsets[k]), int(self.offsets[k + 1] - self.offsets[k]))
            self._last = k, unpack_bits(data, self.bits, min(self.block_ids, self.tokens - k * self.block_ids))
        return self._last[1]

    def document(self, i: int) -> np.ndarray:
        """All ids of the ``i``-th document."""
        start, stop = int(self.starts[i]), int(self.starts[i + 1])
        parts = [
            self.block(k)[max(0, start - k * self.block_ids) : stop - k * self.block_ids]
            for k in range(start // self.block_ids, -(-stop // self.block_ids))
        ]
        return np.concatenate(parts) if parts else np.zeros(0, "<u4")


def write_token_files(
    docs: DataFrame, tokenizer_path: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write the ids of all documents, each followed by ``end_id``, in ascending id order.

    Returns one row for each file: ``part`` (files in ascending order hold
    ascending documents), ``file``, ``n_docs`` and ``start``, the number of ids
    in all earlier files. Null ids come first; rows with one id are ordered by
    a hash of the text. A null text counts as empty, an empty table gives no files, and other
    columns are ignored.
    """
    folder = storage.new_folder(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = shared_tokenizer(tokenizer_path), np.array([end_id], "<u4")
        writer, uri = None, ""
        for batch in batches:
            found = tokenizer.encode_all(text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0), found):
                if writer is None:
                    uri, out = storage.create(folder, ".tokens")
                    writer = TokenFileWriter(out, tokenizer.vocab_size)
                writer.add(doc_id.as_py(), np.concatenate([ids, end]))
        if writer:
            writer.close()
            row = {"part": TaskContext.get().partitionId(), "file": uri, "n_docs": len(writer.starts), "n_tokens": writer.tokens}
            yield pa.RecordBatch.from_pylist([row])

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # The ranges are found from the ids alone, without reading the texts.
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = materialize(ordered.mapInArrow(write, "part long, file string, n_docs long, n_tokens long"), "token-index")
    # One row for each file: this window runs over the index, not over documents.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return files.select("part", "file", "n_docs", F.coalesce(before, F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row for each document of the given files, from the files alone.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` of its little-endian unsigned 32-bit ids.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with storage.open_random(row["file"]) as file:
                    tokens = TokenFile(file)
                    sums = [zlib.crc32(tokens.document(i).tobytes()) for i in range(len(tokens.doc_ids))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(tokens.doc_ids, pa.int64(), mask=tokens.is_null),
                        pa.array(tokens.starts[:-1] + row["start"], pa.int64()),
                        pa.array(np.diff(tokens.starts), pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = files.repartitionByRange(max(1, files.count()), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
