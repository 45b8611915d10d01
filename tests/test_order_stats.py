"""Exact medians and competition ranks against brute force on small groups."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from panelbeam.operators import order_stats
from panelbeam.operators.order_stats import competition_rank, exact_median


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    for g in range(12):
        n = rnd.choice([1, 2, 3, 4, 7, 50, 300])
        for _ in range(n):
            v = rnd.choice([None, 0.0, -0.0, 1.5, 2.5, rnd.uniform(-100, 100), round(rnd.uniform(0, 10), 1)])
            rows.append((f"k{g % 5}", g, v))
    # a group that is all null and one heavy group of copies
    rows += [("k9", 99, None)] * 3
    rows += [("k0", 100, 7.25)] * 500 + [("k0", 100, 1.0)] * 3
    return rows


def test_exact_median_matches_pandas(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "a string, b int, v double")
    got = {(r.a, r.b): (r.n_values, r.median) for r in exact_median(df, ["a", "b"], "v").collect()}
    pdf = pd.DataFrame(rows, columns=["a", "b", "v"])
    want = pdf.dropna().groupby(["a", "b"])["v"].agg(["count", "median"])
    assert set(got) == set(want.index)
    for key, row in want.iterrows():
        n, med = got[key]
        assert n == row["count"]
        assert abs(med - row["median"]) <= 1e-12 * max(1.0, abs(row["median"]))


def test_exact_median_bucketed_groups(spark):
    # Groups above max_block distinct values are cut into value ranges.
    rows = [("x", i % 2, float(i % 37)) for i in range(2000)] + [("y", 0, float(i) / 7) for i in range(333)]
    df = spark.createDataFrame(rows, "a string, b int, v double")
    got = {(r.a, r.b): r.median for r in exact_median(df, ["a", "b"], "v", max_block=5, buckets=6).collect()}
    pdf = pd.DataFrame(rows, columns=["a", "b", "v"])
    want = pdf.groupby(["a", "b"])["v"].median().to_dict()
    assert got == want


def test_competition_rank_matches_pandas(spark):
    rows = _rows(2)
    df = spark.createDataFrame(rows, "a string, b int, v double").withColumn("id", F.monotonically_increasing_id())
    ranked = competition_rank(df, ["a"], "v", out="r", max_block=4, buckets=5).toPandas()
    assert len(ranked) == len(rows)
    pdf = df.toPandas()
    pdf["want"] = pdf.groupby("a")["v"].rank(method="min", ascending=False)
    merged = ranked.merge(pdf[["id", "want"]], on="id")
    for r, w in zip(merged["r"], merged["want"]):
        if pd.isna(w):
            assert pd.isna(r)
        else:
            assert r == int(w)


def test_common_scores_are_no_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(order_stats, "BROADCAST_ROWS", 5)
    monkeypatch.setattr(order_stats, "COMMON_SCORES", 2)
    rows = [("a", 0.0, i) for i in range(3000)] + [("a", i / 7, i) for i in range(1, 40)] + [("b", None, 0), ("b", -0.0, 1), ("b", 2.0, 2)]
    df = spark.createDataFrame(rows, "a string, v double, id int").repartition(6)
    ranked = competition_rank(df, ["a"], "v", out="r")
    groups = {g: [v for a, v, _ in rows if a == g and v is not None] for g in "ab"}
    want = sorted((a, i, None if v is None else 1 + sum(x > v for x in groups[a])) for a, v, i in rows)
    assert sorted((r.a, r.id, r.r) for r in ranked.collect()) == want
    # Rows with the common score never reach the shuffle of the other ranks.
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and plan.count("BroadcastHashJoin") >= 2
