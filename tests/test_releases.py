"""Trends, disparities, versions, rank movements and scorecards on made-up rows."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from panelbeam.operators import releases

CELLS = "country_name string, country_code string, indicator_code string, year int, value double, _ord long"


def month(m: int) -> datetime:
    return datetime(2017, m, 1)


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        ("a", 2000, 1.0, 1, 0), ("a", 2000, 9.0, 1, 1), ("a", 2000, 9.0, 2, 2), ("a", 2000, None, 3, 3), ("a", 2000, None, 4, 4),
        ("a", 2000, 2.0, 5, 5), ("a", 2001, 4.0, 1, 6), ("b", 2000, 1.0, 1, 7), ("b", 2001, 1.5, 1, 8), ("c", 2001, 1.0, 5, 9),
    ]
    schema = "country_name string, indicator_code string, year int, value double, loaded_at timestamp, _ord long, " \
        "country_code string, indicator_name string, source string"
    return spark.createDataFrame([(n, "I", y, v, month(m), o, n, "i", f"f{o}") for n, y, v, m, o in rows], schema)


def test_versions_start_where_the_value_changes(feed):
    found = releases.cell_history(feed).where("country_name = 'a' and year = 2000").orderBy("valid_from").collect()
    assert [(r["value"], r["source"], r["valid_from"], r["valid_to"]) for r in found] == [
        (9.0, "f1", month(1), month(3)), (None, "f3", month(3), month(5)), (2.0, "f5", month(5), None)
    ]


def test_ranks_move_between_releases(feed):
    found = {r["country_name"]: r for r in releases.rank_movement(feed, datetime(2017, 2, 1, tzinfo=timezone.utc)).collect()}
    # Before February "a" falls from 9 to 4 and "b" leads; then "a" doubles and leads.
    assert [(found[n]["old_rank"], found[n]["new_rank"], found[n]["rank_change"]) for n in "ab"] == [(2, 1, 1), (1, 2, -1)]
    assert (found["c"]["in_old"], found["c"]["in_new"], found["c"]["rank_change"]) == (False, True, None)
    same = releases.rank_movement(feed, datetime(2030, 1, 1, tzinfo=timezone.utc)).where("rank_change <> 0")
    assert same.count() == 0
