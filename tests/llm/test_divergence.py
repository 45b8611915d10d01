"""Distances between sources against a plain count of their words."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelbeam.llm import divergence, jobs

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_docs=30, top=50):
    in_docs, words, out = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter)), []
    for text, lang, source in rows:
        found = TERM.findall((text or "").translate(LOWER))
        in_docs[lang or ""].update(set(found))
        words[lang or ""][source or ""].update(found)
    for lang, groups in words.items():
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        priced, whole = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for source, p in priced.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), s.encode(), s) for s, q in priced.items() if s != source]
            leading = [(whole[t] - p[t], t.encode(), t) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(leading)[:top])):
                out += [(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found)]
    return sorted(out)


def found(docs, **options):
    rows = divergence.source_divergence(docs, **options).select("lang", "source", "part", "item", "value", "rank").collect()
    return sorted(map(tuple, rows))


def test_all_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = docs.select("text", "lang", "source").collect()
    assert sorted(map(tuple, jobs.source_differences(spark, small_dir).collect())) == expected(rows)


@pytest.mark.parametrize("blocks", [1, 40])
def test_odd_rows_in_any_number_of_blocks(odd_docs, no_docs, blocks, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", 5000 // blocks)
    monkeypatch.setattr(divergence, "BLOCK_PAIRS", 2)
    rows = odd_docs.select("text", "lang", "source").collect()
    assert found(odd_docs, min_docs=2, top=3) == expected(rows, 2, 3)
    assert found(odd_docs, min_docs=1, top=50) == expected(rows, 1, 50)
    assert found(odd_docs, min_docs=99) == expected(rows, 99)  # no word is that common
    assert found(no_docs) == []


def test_shares_of_large_counts_are_exact():
    counts = np.array([0, 1, 10**14, 3 * 10**15])
    total, terms = 4 * 10**15, 10**6
    assert divergence.share(counts, total, terms).tolist() == [1 + 10**9 * (int(c) + 5) // (total + 5 * terms) for c in counts]


def test_equal_parts_share_nodes():
    trees = divergence.SegmentTrees(np.array([[7, 7] + [0] * 1022, [0] * 1024]))
    assert sum(level.shape[1] for level in trees.levels) == 2 * 10
