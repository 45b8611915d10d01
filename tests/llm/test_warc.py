"""Archives give back what was written, in chunks of any size."""

from __future__ import annotations

import base64
import gzip
import hashlib

from panelbeam.llm import jobs, warc
from panelbeam.llm.storage import open_stream


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def expected(rows):
    last = {}
    for i, payload in rows:
        last[payload] = max(last.get(payload, i), i)
    return sorted((i, len(p), sha1(p), "response" if last[p] == i else "revisit", None if last[p] == i else last[p]) for i, p in rows)


def test_archives_of_the_pages(spark, mid_dir):
    rows = [(r["page_id"], (r["html"] or "").encode()) for r in spark.read.parquet(f"{mid_dir}/pages.parquet").collect()]
    assert sorted(map(tuple, jobs.archive_pages(spark, mid_dir).collect())) == expected(rows)


def test_chunks_carry_running_digests(spark):
    long = bytes(range(256)) * 40
    rows = [(1, long), (2, b""), (3, b"ab\r\n\r\nWARC/1.1\r\n"), (4, long), (5, b""), (6, "é".encode())]
    urls = {1: "http://a.example/x y\r\nz", 2: None, 3: ""}
    frame = spark.createDataFrame([(i, urls.get(i, "http://b.example/"), bytearray(p), "x") for i, p in rows], "record_id long, url string, payload binary, same string")
    archives = warc.write_archives(frame, chunk_bytes=1000)
    chunks = warc.read_chunks(archives, chunk_bytes=777).collect()
    whole = sorted(tuple(c[k] for k in ("record_id", "payload_bytes", "payload_digest", "record_type", "refers_to")) for c in chunks if c["is_last"])
    assert whole == expected(rows)
    parts = sorted((c for c in chunks if c["record_id"] == 4), key=lambda c: c["chunk_no"])
    assert len(parts) == 14 and b"".join(bytes(p["data"]) for p in parts) == long
    for p in parts:
        assert p["payload_digest"] == sha1(long[: p["payload_bytes"]])
    # Each record is a gzip member of its own, as archive tools expect.
    for row in archives.collect():
        with open_stream(row["archive"]) as raw:
            assert gzip.decompress(raw.read()).startswith(b"WARC/1.1\r\n")


def test_nulls_small_payloads_and_empty_tables(spark):
    schema = "record_id long, url string, payload binary"
    frame = spark.createDataFrame([(None, None, None), (1, "u", bytearray(b"abc")), (2, "u", bytearray(b"abc")), (3, "u", None)], schema)
    found = warc.read_chunks(warc.write_archives(frame, min_revisit_bytes=4)).collect()
    assert {c["record_type"] for c in found} == {"response"} and len(found) == 4
    assert warc.read_chunks(warc.write_archives(frame.limit(0))).count() == 0
