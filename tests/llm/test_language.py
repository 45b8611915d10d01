"""Phrases against a plain search in the sample, and accuracy on documents that gave no sample."""

from __future__ import annotations

import numpy as np

from panelbeam.llm import jobs, language


def plain_phrases(symbols: bytes, sample: bytes) -> int:
    """Phrases found by searching the whole sample for each one."""
    at = count = 0
    while at < len(symbols):
        size = 1
        while at + size < len(symbols) and symbols[at : at + size + 1] in sample:
            size += 1
        at, count = at + size, count + 1
    return count


def test_phrases_are_the_longest_that_occur():
    rng = np.random.default_rng(3)
    for letters in (2, 3, 8):
        sample = rng.integers(2, 2 + letters, 400).astype(np.uint8)
        text = rng.integers(1, 3 + letters, (language.STRETCH, 20)).astype(np.uint8)
        found = language.CrossParser(sample).phrases(text)
        assert found.tolist() == [plain_phrases(column.tobytes(), sample.tobytes()) for column in text.T]


def test_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, mid_dir).where("held_out").join(docs, "doc_id").collect()
    assert len(rows) > 200
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_texts(spark, odd_docs, no_docs):
    samples = {"en": ["The cat sat on the mat and it was warm."], "de": ["Die Katze saß auf der Matte, und es war warm."]}
    texts = [None, "", "12 %!", "the mat was warm " * 30_000, "und die Katze war warm", "中文", "😀"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, lang_pred string")
    found = language.identify_languages(docs, samples)
    assert found.columns == ["doc_id", "text", "lang_pred", "lang_score"]
    by_id = {r["doc_id"]: (r["lang_pred"], r["lang_score"]) for r in found.collect()}
    assert [by_id[i][0] for i in (0, 1, 2, 3, 4, 6)] == ["und", "und", "und", "en", "de", "und"]
    assert by_id[5][0] in samples and by_id[5][1] < 0.2  # no sample has such letters
    assert language.sample_languages(no_docs) == {}
    assert {r["lang_pred"] for r in language.identify_languages(odd_docs, {}).collect()} == {"und"}
    assert language.identify_languages(odd_docs, samples).count() == odd_docs.count()


def test_samples_are_bounded_and_skip_copies(spark):
    docs = spark.createDataFrame([(i, f"text {'abcdefghij'[i % 10]} " * 90, "en") for i in range(50)], "doc_id int, text string, lang string")
    pieces = language.sample_languages(docs, excerpts=7, chars=20)["en"]
    assert len(set(pieces)) == len(pieces) == 7 and all(len(p) == 20 for p in pieces)
