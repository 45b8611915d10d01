"""Comparisons of every pair, and spells of growth, against plain loops."""

from __future__ import annotations

import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest
from panelbeam.plans import jobs

CELLS = "country_name string, indicator_code string, year int, value double"


def plain_correlations(rows):
    ranks = defaultdict(dict)
    for r in rows:
        if r["growth_rank"] is not None:
            ranks[r["indicator_code"]][r["country_name"]] = r["growth_rank"]
    out = {}
    for a, b in combinations(sorted(ranks), 2):
        shared = ranks[a].keys() & ranks[b].keys()
        if len(shared) >= 3:
            x, y = [ranks[a][n] for n in shared], [ranks[b][n] for n in shared]
            flat = len(set(x)) == 1 or len(set(y)) == 1
            out[a, b] = len(shared), None if flat else statistics.correlation(x, y)
    return out


def check_correlations(found, want):
    assert len(found) == len(want)
    for r in found:
        n, value = want[r["indicator_a"], r["indicator_b"]]
        assert r["entities"] == n
        assert r["rank_correlation"] == (None if value is None else pytest.approx(value, abs=1e-6))


def test_comovement_of_the_extract(spark, small_dir):
    want = plain_correlations(jobs.growth_ranking_all_indicators(spark, small_dir).collect())
    check_correlations(jobs.indicator_comovement(spark, small_dir).collect(), want)


def plain_peers(cells, names, peers=5):
    levels = defaultdict(dict)
    for name, code, _, value in sorted(cells, key=lambda r: r[2]):
        if name in names:
            levels[code][name] = value
    standing = defaultdict(dict)
    for code, field in levels.items():
        for name, value in field.items():
            standing[name][code] = sum(v < value for v in field.values()) / len(field)
    out = []
    for name in standing:
        found = []
        for peer in standing.keys() - {name}:
            shared = standing[name].keys() & standing[peer].keys()
            if len(shared) >= 3:
                gap = statistics.median(abs(standing[name][c] - standing[peer][c]) for c in shared)
                found.append((float(Decimal(repr(gap)).quantize(Decimal("0.000001"), ROUND_HALF_UP)), -len(shared), peer))
        out += [(name, k + 1, peer, -n, gap) for k, (gap, n, peer) in enumerate(sorted(found)[:peers])]
    return sorted(out)


def test_spells_of_the_extract_share_at_most_an_end_year(spark, small_dir):
    spells = defaultdict(list)
    for r in jobs.growth_spells(spark, small_dir).collect():
        spells[r["country_name"], r["indicator_code"]].append((r["from_year"], r["to_year"]))
    assert spells
    for own in spells.values():
        assert all(a[1] <= b[0] for a, b in zip(sorted(own), sorted(own)[1:]))
