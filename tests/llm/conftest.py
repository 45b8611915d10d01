"""Small tables with odd rows, all made up for the tests."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, bits long, kept string, tokens string, rank int"


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple[int | None, str | None]]:
    """Ids and texts: null, empty, blank, repeated, very long and unusual ones."""
    long_text = " ".join(f"w{i % 977} and so on." for i in range(6000))
    return [
        (3, "The cat sat on the mat.  It was warm."), (1, "The cat sat on the mat. It\twas warm."),
        (4, None), (5, ""), (6, "  \n "), (7, long_text), (8, "x" * 30_000), (9, "one"), (10, "one"),
        (10, "one"), (None, "no id here"), (None, None), (11, "Ünïcode space é ́x \x1c 中文 <|endoftext|> it's"),
        (12, "　wide\rreturn\x85next"), (-2, "negative id"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    rows = [(i, t, None if k % 4 == 0 else "en", f"s{k % 3}", None, 7, "x", "y", 1) for k, (i, t) in enumerate(odd_rows)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
