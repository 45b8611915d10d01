"""Packing and token files hold every id of the plain tokenizer, once and in order."""

from __future__ import annotations

import io
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from panelbeam.llm import jobs
from panelbeam.llm.packing import choose_cuts, pack_documents
from panelbeam.llm.token_files import TokenFile, TokenFileWriter, pack_bits, read_token_files, unpack_bits, write_token_files
from panelbeam.llm.tokenizing import WordTokenizer


@pytest.fixture(scope="module")
def plain(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_word_tokenizer_equals_whole_text(plain, tokenizer_file, odd_rows):
    tokenizer = WordTokenizer(tokenizer_file, cache_chars=2000)
    for _, text in odd_rows:
        assert [*tokenizer.encode(text), 1] == plain(text)


def test_choose_cuts_is_optimal():
    rng = np.random.default_rng(1)
    for _ in range(60):
        ends = np.sort(rng.choice(np.arange(1, 40), 11, replace=False))
        prices, length = rng.integers(0, 5, 11).astype(float), int(np.diff(ends, prepend=0).max()) + int(rng.integers(0, 9))
        if ends[-1] <= length:
            continue
        price = dict(zip(ends.tolist(), prices))

        def cost(cuts):
            steps = np.diff(cuts, prepend=0)
            return np.inf if steps.max() > length else sum(length - s for s in steps) + sum(price[c] for c in cuts)

        every = (c for n in range(1, 12) for c in combinations(ends.tolist(), n) if c[-1] > ends[-1] - length)
        assert cost(choose_cuts(ends, prices, length)) == min(map(cost, every))


def check_pieces(pieces, texts, plain):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for doc_id, text in texts.items():
        ids, at = plain(text), 0
        for p in sorted(by_doc.pop(doc_id), key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids)
            at += p["length"]
            assert p["ids_crc32"] == crc(ids[p["start"] : at])
        assert at == len(ids)
    assert not by_doc
    padding = total = 0
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= parts[0]["padded_to"] <= 2048
        padding, total = padding + parts[0]["padded_to"] - at, total + at
    return padding / total


def test_packing_of_the_documents(spark, mid_dir, plain):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert check_pieces(jobs.packed_sequences(spark, mid_dir).collect(), texts, plain) < 0.01


def test_packing_of_odd_rows(odd_docs, no_docs, odd_rows, plain, tokenizer_file):
    pieces = pack_documents(odd_docs, tokenizer_file).collect()
    assert sum(p["length"] for p in pieces) == sum(len(plain(t)) for _, t in odd_rows)
    single = {i: t for i, t in odd_rows if i not in (10, None)}
    check_pieces([p for p in pack_documents(odd_docs.where("doc_id <> 10"), tokenizer_file).collect()], single, plain)
    assert pack_documents(no_docs, tokenizer_file).count() == 0


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 32])
def test_bits_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001).astype(np.uint32)
    data = pack_bits(ids, bits)
    assert len(data) == -(-1001 * bits // 8)
    assert (unpack_bits(data, bits, 1001) == ids).all()


def test_random_access_across_blocks():
    out = io.BytesIO()
    out.close, close = lambda: None, out.close
    writer = TokenFileWriter(out, vocab_size=1000, block_ids=64)
    docs = [np.arange(n, dtype="<u4") % 1000 for n in (0, 10, 64, 200, 1, 0, 63)]
    for i, ids in enumerate(docs):
        writer.add(i if i else None, ids)
    writer.close()
    file = TokenFile(pa.BufferReader(out.getvalue()))
    close()
    for i in (3, 0, 6, 2, 5, 1, 4):
        assert (file.document(i) == docs[i]).all()
    assert file.is_null.tolist() == [True] + [False] * 6


def test_token_files_hold_all_documents(spark, mid_dir, plain):
    found = jobs.token_index(spark, mid_dir).orderBy("doc_id").collect()
    docs, at = spark.read.parquet(f"{mid_dir}/documents.parquet").orderBy("doc_id").collect(), 0
    assert len(found) == len(docs)
    for row, doc in zip(found, docs):
        ids = plain(doc["text"])
        assert tuple(row) == (doc["doc_id"], at, len(ids), crc(ids))
        at += len(ids)


def test_token_files_of_odd_rows(odd_docs, no_docs, odd_rows, plain, tokenizer_file):
    found = read_token_files(write_token_files(odd_docs, tokenizer_file)).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    expected = sorted(((i, crc(plain(t))) for i, t in odd_rows), key=key)
    assert sorted(((r["doc_id"], r["ids_crc32"]) for r in found), key=key) == expected
    assert read_token_files(write_token_files(no_docs, tokenizer_file)).count() == 0
