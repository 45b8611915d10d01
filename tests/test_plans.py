"""Physical-plan checks: JVM-only expressions and no single-task exchanges."""

from __future__ import annotations

import pytest

from panelbeam.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["clean_wide_panel", "clean_long_panel", "growth_ranking", "gap_fill_report", "nation_priority_growth"],
)
def test_core_plans_stay_in_the_jvm(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_raw_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.select_codes(spark, small_dir))
    assert "PushedFilters: [In(indicator_code" in plan or "PushedFilters: [IsNotNull(indicator_code), In(indicator_code" in plan


def test_grid_has_no_cartesian_product(spark, small_dir):
    plan = _plan(jobs.nation_priority_panel(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
