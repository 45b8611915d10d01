"""The revision report against a row-by-row count of made-up deliveries."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from math import isfinite
from statistics import median

from panelbeam.operators.revisions import release_revisions
from panelbeam.plans import jobs

SCHEMA = "country_name string, indicator_code string, year int, value double, loaded_at timestamp, _ord long"


def counted_by_hand(rows: list[tuple]) -> dict:
    """Counts and revision sizes for each release and indicator, one row at a time."""
    counts, sizes, last = defaultdict(Counter), defaultdict(list), {}
    for name, code, year, value, loaded, _ in sorted(rows, key=lambda r: (r[4], r[5])):
        key, cell = (loaded.strftime("%Y-%m"), code), (name, code, year)
        if cell not in last:
            late = any(r[:2] == (name, code) and r[2] > year and r[4] < loaded for r in rows)
            counts[key]["late" if late else "new"] += 1
        elif last[cell] == value:
            counts[key]["repeated"] += 1
        else:
            counts[key]["revised"] += 1
            counts[key]["withdrawn"] += value is None
            old = last[cell]
            if old and value is not None and isfinite(old) and isfinite(value):
                sizes[key].append(abs(value - old) / abs(old) * 100)
        last[cell] = value
    kinds = ("new", "late", "revised", "repeated", "withdrawn")
    return {k: (*[c[x] for x in kinds], median(sizes[k]) if sizes[k] else None) for k, c in counts.items()}


def test_each_row_counts_once(spark):
    draw = random.Random(5)
    values = [None, 0.0, 1.0, 2.0, -4.0, float("inf")]
    rows = [
        (draw.choice("ab"), draw.choice("IJ"), draw.randint(2000, 2006), draw.choice(values),
         datetime(2017, 1, 31, 23, 59) + timedelta(days=draw.randint(0, 5) * 20), i)
        for i in range(400)
    ]
    rows += [("c", "K", 2000, 1.0, datetime(2017, 1, 1), 500 + i) for i in range(3)]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in release_revisions(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = counted_by_hand(rows)
    assert found.keys() == expected.keys()
    for key, (*counts, size) in expected.items():
        assert list(found[key][:5]) == counts, key
        assert found[key][5] == size or abs(found[key][5] - size) < 1e-9
    assert found["2017-01", "K"] == (1, 0, 0, 2, 0, None)


def test_an_empty_feed_has_no_releases(spark):
    assert release_revisions(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counts_add_up_to_the_feed(spark, small_dir):
    report = jobs.release_revision_report(spark, small_dir)
    total = report.selectExpr("sum(new_rows + late_rows + revised_rows + repeated_rows)").first()[0]
    assert total == jobs._typed_long(spark, small_dir).count()
