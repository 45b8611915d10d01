"""Series endpoints, growth, ranks and ordering of a cleaned panel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelbeam.functions.growth import absolute_growth, label_of, percent_growth
from panelbeam.operators.order_stats import competition_rank
from panelbeam.operators.reshape import WidePanel
from panelbeam.session import materialize
from panelbeam.spec import CATALOGUE, EDUCATION, PanelSpec


def period_bounds(df: DataFrame | WidePanel, spec: PanelSpec = EDUCATION) -> DataFrame:
    """Attach each series' earliest and latest period to every one of its rows.

    A cleaned series has one row per period, so the window partition of a
    series is bounded by the number of periods. Clean wide rows need no window.
    """
    if isinstance(df, WidePanel):
        cells = df.with_bounds().long()
        bounds = ["first_period", "last_period"]
        return cells.select(*[c for c in cells.columns if c not in bounds], *bounds)
    w = Window.partitionBy(*spec.series)
    return df.withColumns(
        {"first_period": F.min(spec.period).over(w), "last_period": F.max(spec.period).over(w)}
    )


def endpoint_rows(df: DataFrame | WidePanel, spec: PanelSpec = EDUCATION) -> DataFrame:
    """Rows at a series' first or last period, flagged ``is_first`` / ``is_last``.

    A one-period series gives one row with both flags set.
    """
    p = F.col(spec.period)
    bounded = period_bounds(df, spec)
    return (
        bounded.where((p == F.col("first_period")) | (p == F.col("last_period")))
        .withColumns({"is_first": p == F.col("first_period"), "is_last": p == F.col("last_period")})
        .drop("first_period", "last_period")
    )


def series_endpoints(df: DataFrame | WidePanel, spec: PanelSpec = EDUCATION) -> DataFrame:
    """One row per series: first and last period and the value at each.

    One aggregate computes all four columns (``min_by``/``max_by`` pick the
    value at the extreme period), so no sort or self-join is needed. Expects
    cleaned input with unique periods per series; imputed values count like
    observed ones. Clean wide rows hold all four already.
    """
    if isinstance(df, WidePanel):
        return df.endpoints()
    p, v = F.col(spec.period), F.col(spec.value)
    return df.groupBy(*spec.series).agg(
        F.min(p).alias("first_period"),
        F.max(p).alias("last_period"),
        F.min_by(v, p).alias("first_value"),
        F.max_by(v, p).alias("last_value"),
    )


def align_on_keys(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Put per-key partial results side by side; keys from either side are kept.

    A full outer join folded over the frames; columns of a side without the
    key are null.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, list(keys), "full")
    return out


def add_growth(df: DataFrame, null_infinite: bool = False) -> DataFrame:
    """Add ``abs_growth`` and ``pct_growth`` from ``first_value`` and ``last_value``."""
    first, last = F.col("first_value"), F.col("last_value")
    return df.withColumns(
        {
            "abs_growth": absolute_growth(first, last),
            "pct_growth": percent_growth(first, last, null_infinite),
        }
    )


def rank_within(df: DataFrame, group: Sequence[str], score: str = "pct_growth", out: str = "growth_rank") -> DataFrame:
    """Descending competition rank of ``score`` within ``group``; null scores get null.

    Ranks come from exact cumulative counts over the distinct scores of each
    group (cut into value ranges when a group is very large), so a group
    holding most rows is still spread over many tasks.
    """
    return competition_rank(df, list(group), score, out)


def sort_rows(df: DataFrame | WidePanel, keys: Sequence[str]) -> DataFrame:
    """Ascending sort on several keys with nulls last (a global range sort).

    Clean wide rows are sorted before they become cells; the period must be the last key.
    """
    if isinstance(df, WidePanel):
        s = df.spec
        if keys[-1] != s.period or set(keys[:-1]) != set(s.series):
            raise ValueError(f"wide rows are sorted by {s.series} and then {s.period}, not by {list(keys)}")
        return replace(df, rows=sort_rows(df.rows, keys[:-1])).long()
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def summary_order(spec: PanelSpec = EDUCATION, rank: str = "growth_rank") -> list:
    """Summary order: indicator, rank with nulls last, then entity."""
    return [F.col(spec.indicator).asc(), F.col(rank).asc_nulls_last(), F.col(spec.entity).asc()]


def growth_summary(
    clean: DataFrame | WidePanel,
    spec: PanelSpec = EDUCATION,
    catalogue: Mapping[str, str] | None = CATALOGUE,
    ordered: bool = True,
) -> DataFrame:
    """First-to-last growth per series, ranked within its indicator.

    Columns: the series keys, first/last period and value, ``abs_growth``,
    ``pct_growth`` (null on a zero baseline; never NaN), ``indicator_label``
    when a catalogue is given, and ``growth_rank`` (competition rank of
    ``pct_growth`` within the indicator, null when it is null).

    On sparse panels many series have both endpoints imputed from one median,
    which gives zero growth; that is the documented result of the two-step
    fill, not an error.
    """
    summary = add_growth(series_endpoints(clean, spec))
    summary = summary.withColumn("abs_growth", F.nullif("abs_growth", F.lit(float("nan"))))
    if catalogue is not None:
        summary = summary.withColumn("indicator_label", label_of(F.col(spec.indicator), catalogue))
    # One row per series: stored once so ranking and output read it, not the panel.
    summary = materialize(summary, "summary")
    ranked = rank_within(summary, [spec.indicator], "pct_growth", "growth_rank")
    cols = [*spec.series, "first_period", "last_period", "first_value", "last_value", "abs_growth", "pct_growth"]
    if catalogue is not None:
        cols.append("indicator_label")
    cols.append("growth_rank")
    ranked = ranked.select(*cols)
    return ranked.orderBy(*summary_order(spec)) if ordered else ranked


def growth_between(clean: DataFrame, start_year: int, end_year: int, spec: PanelSpec = EDUCATION) -> DataFrame:
    """Growth of each series between two years, ranked within its indicator.

    ``clean`` has one row for each cell, with ``indicator_label``. Series
    without a value in both years are left out; a change that is not a number is
    null, an infinite one stays.
    """
    at = lambda year: F.max(F.when(F.col(spec.period) == year, F.col(spec.value)))
    ends = clean.where(F.col(spec.period).isin(start_year, end_year)).groupBy(*spec.series).agg(
        at(start_year).alias("first_value"), at(end_year).alias("last_value"), F.max("indicator_label").alias("indicator_label")
    )
    grown = add_growth(ends.where("first_value is not null and last_value is not null"))
    grown = grown.withColumn("abs_growth", F.nullif("abs_growth", F.lit(float("nan"))))
    ranked = rank_within(materialize(grown, "window-growth"), [spec.indicator])
    return ranked.select(
        *spec.series, F.lit(start_year).alias("start_year"), F.lit(end_year).alias("end_year"),
        F.col("first_value").alias("start_value"), F.col("last_value").alias("end_value"),
        "abs_growth", "pct_growth", "indicator_label", "growth_rank",
    ).orderBy(*summary_order(spec))


def top_ranked(summary: DataFrame, k: int = 10, spec: PanelSpec = EDUCATION) -> DataFrame:
    """Rows ranked ``k`` or better in their indicator; ties at the boundary stay."""
    return summary.where(F.col("growth_rank") <= k).orderBy(*summary_order(spec))


def preview(summary: DataFrame, n: int = 10, spec: PanelSpec = EDUCATION) -> DataFrame:
    """The first ``n`` rows of the summary overall (a global top-n, not per group)."""
    return summary.orderBy(*summary_order(spec)).limit(n)
