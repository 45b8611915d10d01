"""Exact and near duplicates against plain loops over all pairs."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelbeam.llm import jobs
from panelbeam.llm.components import connected_components
from panelbeam.llm.exact_dedup import advance_state, exact_duplicates
from panelbeam.llm.simhash import near_duplicates, near_links
from panelbeam.llm.storage import new_folder


def plain_text(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


def expected_copies(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[plain_text(t)].append(i)
    out = []
    for i, t in rows:
        same = groups[plain_text(t)]
        keep = min((x for x in same if x is not None), default=None)
        out.append((i, keep, len(same), i == keep, hashlib.sha256(plain_text(t).encode()).hexdigest()))
    return sorted(out, key=str)


def test_exact_copies_of_the_documents(spark, mid_dir):
    rows = [(r[0], r[1]) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, jobs.exact_duplicate_groups(spark, mid_dir).collect()), key=str) == expected_copies(rows)


def test_exact_copies_of_odd_rows(odd_docs, no_docs, odd_rows):
    assert sorted(map(tuple, exact_duplicates(odd_docs).collect()), key=str) == expected_copies(odd_rows)
    assert exact_duplicates(no_docs).count() == 0


def test_colliding_digests_are_split_by_their_bytes(odd_docs, odd_rows):
    weak = lambda text: F.concat(F.lit("0"), F.substring(F.sha2(text, 256), 1, 1))
    assert sorted(map(tuple, exact_duplicates(odd_docs, digest=weak).collect()), key=str) == expected_copies(odd_rows)


def test_state_remembers_earlier_arrivals(spark):
    folder = new_folder(spark, "arrivals")
    for ids in ([5, 6], [3, 9]):
        rows = [(bytearray(b"a" if i != 9 else b"b"), i, i * 10) for i in ids]
        spark.createDataFrame(rows, "digest binary, doc_id long, locator long").write.mode("append").parquet(f"{folder}/in")
        state = {bytes(r["digest"]): r for r in advance_state(spark, f"{folder}/in", f"{folder}/state").collect()}
    assert (state[b"a"]["kept"]["doc_id"], state[b"a"]["kept"]["locator"], state[b"a"]["group_size"]) == (3, 30, 3)
    assert state[b"b"]["group_size"] == 1


def test_later_calls_compare_with_earlier_texts(spark, odd_rows):
    weak = lambda text: F.concat(F.lit("0"), F.substring(F.sha2(text, 256), 1, 1))
    calls = [odd_rows[:8], [], odd_rows[8:], [(2, "one"), (99, "x" * 30_000), (98, "new")]]
    for digest in ({}, {"digest": weak}):
        state, rows = new_folder(spark, "kept state"), []
        for call in calls:
            rows += call
            frame = spark.createDataFrame(call, "doc_id long, text string")
            want = expected_copies(rows)
            for i, t in rows[: len(rows) - len(call)]:
                want.remove(next(w for w in want if w[0] == i and w[4] == hashlib.sha256(plain_text(t).encode()).hexdigest()))
            assert sorted(map(tuple, exact_duplicates(frame, state=state, **digest).collect()), key=str) == want


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_groups(rows):
    marks = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 2 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = defaultdict(list)
    for (i, _), g in zip(rows, group):
        first[g] += [i] if i is not None else []
    return sorted(((i, f"{m:016x}", min(first[g], default=None)) for (i, _), m, g in zip(rows, marks, group)), key=str)


def test_near_copies_of_the_documents(spark, mid_dir):
    rows = [(r[0], r[1]) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()]
    found = sorted(map(tuple, jobs.near_duplicate_groups(spark, mid_dir).collect()), key=str)
    assert found == expected_groups(rows)
    assert any(i != c for i, _, c in found)


def test_near_copies_of_odd_rows(odd_docs, no_docs, odd_rows):
    assert sorted(map(tuple, near_duplicates(odd_docs).collect()), key=str) == expected_groups(odd_rows)
    assert near_duplicates(no_docs).count() == 0


def test_tiles_lose_no_link(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 60)
    bits = {int(b) ^ (1 << int(x)) ^ (1 << int(y)) for b in base for x, y in rng.integers(0, 63, (6, 2))} | {0, 1, -1}
    frame = spark.createDataFrame([(b,) for b in bits], "bits long")
    found = {r["node"]: r["root"] for r in connected_components(near_links(frame)).collect()}
    for a in bits:
        for b in bits:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                assert found.get(a, a) == found.get(b, b)


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200), (201, 200), (3, 2)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}
