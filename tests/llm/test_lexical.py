"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from panelbeam.llm import jobs, lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, items, k=50):
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n_docs, total = len(counted), sum(sum(c.values()) for _, c in counted)
    held, wanted, out = Counter(t for _, c in counted for t in c), defaultdict(set), []
    for item, text in items:
        wanted[item].update(terms(text))
    for item, own in wanted.items():
        scores = []
        for i, c in counted:
            norm = 50 + 50 * sum(c.values()) * n_docs // total
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in own if t in c}
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t, w in weight.items()), i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k]) if s < 0]
    return sorted(out, key=str)


def found(index, items, **options):
    return sorted(map(tuple, lexical.search(index, items, **options).collect()), key=str)


def test_benchmark_items(spark, small_dir):
    docs, items = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    want = expected(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert sorted(map(tuple, jobs.benchmark_matches(spark, small_dir).collect()), key=str) == want


@pytest.mark.parametrize("shard, tile", [(4096, 1 << 17), (3, 4)])
def test_odd_rows_in_shards_of_any_size(spark, odd_rows, odd_docs, no_docs, shard, tile, monkeypatch):
    monkeypatch.setattr("panelbeam.llm.terms.GROUP_DOCS", shard)
    monkeypatch.setattr(lexical, "TILE_TERMS", tile)
    rows = [(1, "The cat, and one mat"), (2, None), (3, ""), (4, "w1 w2 so on"), (4, "warm"), (None, "中文 IT"), (5, "nothing like it zzz"), (6, "x" * 30_000)]
    items = spark.createDataFrame([(i, t, 0) for i, t in rows], "item_id long, text string, rank int")
    index = lexical.build_index(odd_docs)
    for k in (1, 3, 50):
        assert found(index, items, k=k) == expected(odd_rows, rows, k)
    assert found(index, items.limit(0)) == found(lexical.build_index(no_docs), items) == []


def test_ties_go_to_the_smaller_id(spark):
    docs = [(i, "same words here" if i % 3 else "other words") for i in range(600)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    items = spark.createDataFrame([(0, "same words"), (1, "other")], "item_id long, text string")
    assert found(lexical.build_index(frame), items, k=20) == expected(docs, [(0, "same words"), (1, "other")], 20)
