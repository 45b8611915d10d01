"""Jobs on the wide extract store and exchange rows, never every cell."""

from __future__ import annotations

import glob
import random

import pytest

from panelbeam.plans import cleaning, jobs
from panelbeam.operators.clean import typed_wide_panel
from panelbeam.operators.order_stats import exact_median, narrowed_median
from panelbeam.session import checkpoint_dir
from panelbeam.sources.tables import read_table
from panelbeam.spec import ID_COLUMNS

YEARS = range(1970, 2018)
ROWS = 300


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory) -> str:
    """Made-up values of 100 areas for three indicators; some series repeat, some are empty."""
    rnd = random.Random(5)
    texts = lambda: [str(rnd.randint(0, 900) / 10) if rnd.random() < 0.3 else rnd.choice([None, None, "..", " 7.5 "]) for _ in YEARS]
    rows = [(f"Area {i // 3}", "ARE", "Made up", f"SE.{i % 3}", *texts()) for i in range(ROWS - 20)]
    rows += [(*rows[i][:1], "LATER", *rows[i][2:4], *texts()) for i in range(10)]
    rows += [(f"Empty {i}", None, None, f"SE.{i % 4}", *[None] * len(YEARS)) for i in range(9)]
    rows += [(None, "NUL", "Made up", "SE.1", *texts())]
    folder = str(tmp_path_factory.mktemp("extract"))
    schema = ", ".join(f"{c} string" for c in (*ID_COLUMNS, *[f"y{y}" for y in YEARS]))
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/indicator_wide.parquet")
    return folder


def stored_rows(spark, run) -> int:
    """Rows of the largest table that ``run`` stores on its way."""
    pattern = f"{checkpoint_dir(spark).removeprefix('file:')}/panelbeam-*"
    before = set(glob.glob(pattern))
    run()
    return max(spark.read.parquet(p).count() for p in set(glob.glob(pattern)) - before)


def test_filled_values_are_not_stored_beside_observed_ones(spark, extract):
    pattern = f"{checkpoint_dir(spark).removeprefix('file:')}/panelbeam-*"
    before = set(glob.glob(pattern))
    jobs.growth_ranking_all_indicators(spark, extract).collect()
    stored = [spark.read.parquet(p).dtypes for p in set(glob.glob(pattern)) - before]
    assert max(sum(kind == "array<double>" for _, kind in columns) for columns in stored) == 1


@pytest.mark.parametrize("null_text", [None, "nan"])
def test_cleaning_by_rows_equals_cleaning_by_cells(spark, extract, null_text):
    raw = read_table(spark, extract, "indicator_wide", with_order=True)
    by_cells = cleaning.clean_typed(typed_wide_panel(raw, null_text)).select(*ID_COLUMNS, "year", "value")
    assert sorted(map(repr, cleaning.clean_wide_panel(raw, null_text).collect())) == sorted(map(repr, by_cells.collect()))


@pytest.mark.parametrize("max_block", [1, 100_000])
def test_narrowed_median_equals_exact_median(spark, max_block):
    values = [1.0, 2.0, float("inf"), float("-inf"), -3.5, 2.0, 1e300, 0.0, None, 40.0]
    rows = [(g, v) for g in range(10) for v in values[g:]] + [(10, float("inf")), (10, float("-inf"))]
    df = spark.createDataFrame(rows, "g int, v double")
    narrowed = narrowed_median(df, ["g"], "v", max_block=max_block, buckets=4)
    assert sorted(narrowed.collect()) == sorted(exact_median(df, ["g"], "v").collect())


BY_ROWS = [
    "clean_wide_panel",
    "growth_ranking_all_indicators",
    "absolute_growth",
    "align_on_keys",
    "cleaning_rejects",
    "cross_section_medians",
    "fill_gaps",
    "percent_growth",
    "period_bounds",
    "pivot_periods",
    "series_endpoints",
    "series_fill_profile",
    "sort_rows",
    "entity_fill_report",
    "endpoint_rows",
    "gap_fill_report",
    "impute_cross_section_median",
    "impute_series_median",
    "approx_cross_section_median",
]


@pytest.mark.parametrize("name", BY_ROWS)
def test_no_table_of_cells_is_stored(spark, extract, name):
    assert stored_rows(spark, lambda: getattr(jobs, name)(spark, extract).collect()) <= 4 * ROWS
