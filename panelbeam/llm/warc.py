"""Web archives (WARC 1.1) as chunked record tables.

Payloads travel between Spark and the archive files as rows of (record, chunk
number, bytes), so neither writer nor reader holds more than a chunk of a record
in Python. Reading carries the SHA-1 of the payload from chunk to chunk: each
row has the digest of all bytes up to its end, the last row that of the whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelbeam.llm import storage
from panelbeam.session import materialize

CHUNK_BYTES = 1 << 16
#: Repeated payloads (60 bytes each) that are broadcast at most; beyond it the join shuffles.
BROADCAST_PAYLOADS = 200_000
RECORD_URN = "urn:record:"

CHUNKS = pa.schema(
    [
        ("record_id", pa.int64()), ("chunk_no", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
        ("refers_to", pa.int64()), ("data", pa.binary()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("is_last", pa.bool_()),
    ]
)


def _digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _record_head(row: dict, written: str) -> bytes:
    """WARC and HTTP headers; a revisit keeps the HTTP headers without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    body = 0 if row["record_type"] == "revisit" else row["payload_bytes"]
    name = lambda i: f"<{RECORD_URN}{'' if i is None else i}>"
    head = [
        "WARC/1.1",
        f"WARC-Type: {row['record_type']}",
        f"WARC-Record-ID: {name(row['record_id'])}",
        f"WARC-Date: {written}",
        f"WARC-Payload-Digest: sha1:{_digest(row['sha1'])}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + body}",
    ]
    if row["url"] is not None:
        head.append("WARC-Target-URI: " + quote(row["url"], safe="!#$%&'()*+,/:;=?@[]~"))
    if row["record_type"] == "revisit":
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: {name(row['refers_to'])}")
    return ("\r\n".join(head) + "\r\n\r\n" + http).encode()


def write_archives(records: DataFrame, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write ``record_id`` (long), ``url`` and ``payload`` (binary) as compressed WARC files.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes the
    one with the largest id is the response, and the others are revisits that
    refer to it; all other records are responses. Rows that repeat an id with
    the same payload are treated alike. A null payload counts as empty, a null
    id or url stays null, an empty table gives no archives, and other columns
    are ignored. Returns one row for each file: ``archive`` and ``n_records``.
    """
    folder = storage.new_folder(records.sparkSession, "archives")
    payload = F.coalesce("payload", F.lit(b""))
    keyed = records.select("record_id", "url", payload.alias("payload")).withColumn(
        "same", F.unhex(F.sha2("payload", 256))
    )
    repeated = materialize(
        keyed.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("same")
        .agg(F.max("record_id").alias("refers_to"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("same", "refers_to"),
        "repeated-payloads",
    )
    if repeated.count() <= BROADCAST_PAYLOADS:
        repeated = F.broadcast(repeated)
    is_revisit = F.col("refers_to").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("refers_to"))
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    last = F.floor((F.greatest(F.octet_length("body"), F.lit(1)) - 1) / chunk_bytes)
    chunks = (
        keyed.join(repeated, "same", "left")
        .withColumn("record_type", F.when(is_revisit, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(is_revisit, F.col("refers_to")))
        .withColumn("body", body)
        .select(
            "record_id", "url", "record_type", "refers_to",
            F.unhex(F.sha1("payload")).alias("sha1"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.posexplode(
                F.transform(F.sequence(F.lit(0), last.cast("int")), lambda i: F.substring("body", i * chunk_bytes + 1, F.lit(chunk_bytes)))
            ).alias("chunk_no", "data"),
        )
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        uri, out, member, left, count = "", None, None, 0, 0
        for batch in batches:
            for values in zip(*batch.columns):
                row = dict(zip(batch.schema.names, (v.as_py() for v in values)))
                if out is None:
                    uri, out = storage.create(folder, ".warc.gz")
                if row["chunk_no"] == 0:
                    member = zlib.compressobj(3, wbits=31)
                    out.write(member.compress(_record_head(row, written)))
                    left = 0 if row["record_type"] == "revisit" else row["payload_bytes"]
                    count += 1
                out.write(member.compress(row["data"]))
                left -= len(row["data"])
                if not left:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{"archive": uri, "n_records": count}])

    return materialize(chunks.mapInArrow(write, "archive string, n_records long"), "archive-index")


def _headers(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Header fields by lower-case name up to the empty line, and the bytes read."""
    fields, size = {}, 0
    while (line := stream.readline()) not in (b"\r\n", b""):
        size += len(line)
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size + len(line)


def _record_number(uri: str | None) -> int | None:
    digits = (uri or "").strip("<>").removeprefix(RECORD_URN)
    return int(digits) if digits else None


def read_records(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Chunk rows of an uncompressed archive stream, record after record.

    Raises ``ValueError`` where a payload doesn't match its recorded digest.
    """
    while first := stream.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"no WARC record here: {first[:40]!r}")
        head, _ = _headers(stream)
        http, size = _headers(stream)
        left, digest, count = int(head["content-length"]) - size, hashlib.sha1(), 0
        row = {
            "record_id": _record_number(head["warc-record-id"]), "url": head.get("warc-target-uri"),
            "record_type": head["warc-type"], "refers_to": _record_number(head.get("warc-refers-to")),
        }
        recorded = head["warc-payload-digest"].removeprefix("sha1:")
        if row["record_type"] == "revisit":
            yield row | {
                "chunk_no": 0, "data": b"", "payload_bytes": int(http["content-length"]),
                "payload_digest": recorded, "is_last": True,
            }
        else:
            done = 0
            while True:
                data = stream.read(min(chunk_bytes, left))
                if left and not data:
                    raise ValueError("the archive ends inside a record")
                left, done = left - len(data), done + len(data)
                digest.update(data)
                so_far = _digest(digest.digest())
                if not left and so_far != recorded:
                    raise ValueError(f"record {row['record_id']} has digest {so_far}, recorded is {recorded}")
                yield row | {
                    "chunk_no": count, "data": data, "payload_bytes": done,
                    "payload_digest": so_far, "is_last": not left,
                }
                count += 1
                if not left:
                    break
        stream.read(4)


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunked record table of the files in column ``archive``.

    One row for each chunk: ``record_id``, ``chunk_no`` from 0, ``url``,
    ``record_type``, ``refers_to``, ``data``, and size and base32 SHA-1 of the
    payload up to the end of the chunk; ``is_last`` marks the row that has them
    for the whole payload. A revisit has one row without data, with size and
    digest of the payload that it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                rows, held = [], 0
                with storage.open_stream(uri) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 16) as stream:
                    for row in read_records(stream, chunk_bytes):
                        rows.append(row)
                        held += len(row["data"]) + 300
                        if held > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema=CHUNKS)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=CHUNKS)

    spread = archives.select("archive").repartitionByRange(max(1, archives.count()), "archive")
    return spread.mapInArrow(read, from_arrow_schema(CHUNKS))
