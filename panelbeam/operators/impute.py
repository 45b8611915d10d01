"""Two-step median imputation of panel gaps.

Step A fills a missing value with the exact median of its own series; step B
fills what is left with the exact median of its cross-section (indicator and
period) computed after step A. Medians count duplicate rows and earlier fills.

Two forms are provided. The row-level operators (``impute_series_median``,
``impute_cross_section_median``, ``fill_gaps``) return every input row and
join medians onto the null rows only. ``TwoStepFill`` is what cleaning uses:
it reduces the panel once to counts per (cell, value), computes both
medians from those counts, and fills only the rows that cleaning keeps.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbeam.operators.joins import BROADCAST_ROWS, lookup_join
from panelbeam.operators.order_stats import exact_median
from panelbeam.operators.reshape import WidePanel
from panelbeam.operators.wide import fill_from_cross_sections, fill_from_series
from panelbeam.session import materialize
from panelbeam.sources.tables import ORDER_COL
from panelbeam.spec import EDUCATION, PanelSpec

OBSERVED = "observed"
FILLED_SERIES = "series"
FILLED_CROSS = "cross"


def _fill_nulls(
    df: DataFrame,
    medians: DataFrame,
    keys: list[str],
    value: str,
    track: str | None,
    label: str,
) -> DataFrame:
    """Fill null ``value`` rows from ``medians`` (keys, _med); others pass through.

    Medians that are few enough are broadcast to all rows, so ``df`` is read
    once. Otherwise only null rows take part in the join, so that observed rows
    are not shuffled.
    """
    medians = medians.select(*keys, "_med")
    if medians.count() <= BROADCAST_ROWS:
        joined = df.join(F.broadcast(medians), keys, "left")
        if track:
            before = F.col(track) if track in df.columns else F.when(F.col(value).isNotNull(), F.lit(OBSERVED))
            filled = F.col(value).isNull() & F.col("_med").isNotNull()
            joined = joined.withColumn(track, F.when(filled, F.lit(label)).otherwise(before))
        names = df.columns if not track or track in df.columns else [*df.columns, track]
        return joined.withColumn(value, F.coalesce(value, "_med")).select(*names)
    present = df.where(F.col(value).isNotNull())
    missing = df.where(F.col(value).isNull())
    filled = (
        lookup_join(missing, medians, keys)
        .withColumn(value, F.col("_med"))
        .drop("_med")
    )
    if track:
        if track not in df.columns:
            present = present.withColumn(track, F.lit(OBSERVED))
            filled = filled.withColumn(track, F.lit(None).cast("string"))
        filled = filled.withColumn(track, F.when(F.col(value).isNotNull(), F.lit(label)).otherwise(F.col(track)))
    return present.unionByName(filled.select(*present.columns))


def impute_series_median(
    df: DataFrame | WidePanel, spec: PanelSpec = EDUCATION, track: str | None = None
) -> DataFrame | WidePanel:
    """Step A: fill each null value with the exact median of its series.

    The median covers all non-null rows of the series, duplicates included.
    A series without any value keeps its nulls; row count is unchanged.
    ``track`` names an optional column recording how each value was obtained.
    Wide rows stay wide.
    """
    if isinstance(df, WidePanel):
        return fill_from_series(df)
    med = exact_median(df, spec.series, spec.value, out="_med", count_out="_nv").drop("_nv")
    return _fill_nulls(df, med, spec.series, spec.value, track, FILLED_SERIES)


def impute_cross_section_median(
    df: DataFrame | WidePanel, spec: PanelSpec = EDUCATION, track: str | None = None
) -> DataFrame | WidePanel:
    """Step B: fill nulls left by step A with the median of their cross-section.

    The median covers every non-null row of the (indicator, period) group,
    step-A fills and duplicates included. A group without values keeps its
    nulls; row count is unchanged. Wide rows stay wide.
    """
    if isinstance(df, WidePanel):
        return fill_from_cross_sections(df)
    med = exact_median(df, spec.cross_section, spec.value, out="_med", count_out="_nv").drop("_nv")
    return _fill_nulls(df, med, spec.cross_section, spec.value, track, FILLED_CROSS)


def fill_gaps(df: DataFrame | WidePanel, spec: PanelSpec = EDUCATION, track: str | None = None) -> DataFrame:
    """Step A, then step B, then drop rows neither step could fill.

    Duplicate rows remain; every non-null input value is unchanged.
    """
    filled = impute_cross_section_median(impute_series_median(df, spec, track), spec, track)
    if isinstance(filled, WidePanel):
        return filled.long()
    return filled.where(F.col(spec.value).isNotNull())


@dataclass
class TwoStepFill:
    """Both median steps, and keep-first, from one aggregate of the panel.

    ``cell_values`` groups the typed rows once by (entity, indicator, period,
    value), the value possibly null, keeping the row count and the first row
    by ``order_by`` of every group. That table is written once to the shared
    checkpoint folder; everything else reads it: the step-A medians per
    series, the step-B medians per cross-section (observed values plus step-A
    fills, each with its row count), the first row per cell, and fill counts
    for reports. The raw panel is read a single time, and copies of a row are
    reduced by the map-side partial aggregate before any shuffle.
    """

    typed: DataFrame
    spec: PanelSpec = EDUCATION
    order_by: str | None = ORDER_COL

    @cached_property
    def carried(self) -> list[str]:
        s = self.spec
        return [c for c in self.typed.columns if c not in (*s.cell, s.value, self.order_by)]

    def count_cells(self) -> DataFrame:
        """Row count and first row for each cell and value."""
        s = self.spec
        row = F.struct(*[F.col(c) for c in self.carried])
        aggs = [F.count(F.lit(1)).alias("_n")]
        if self.order_by and self.order_by in self.typed.columns:
            aggs.append(F.min(self.order_by).alias("_ord"))
            if self.carried:
                aggs.append(F.min_by(row, F.col(self.order_by)).alias("_first"))
        elif self.carried:
            aggs.append(F.min(row).alias("_first"))
        return self.typed.groupBy(*s.cell, s.value).agg(*aggs)

    @cached_property
    def cell_values(self) -> DataFrame:
        return materialize(self.count_cells(), "cells")

    @cached_property
    def cell_counts(self) -> DataFrame:
        s = self.spec
        return self.cell_values.select(*s.cell, s.value, "_n")

    def first_rows(self) -> DataFrame:
        """The first row per cell (by ``order_by``), with the typed columns.

        Without an order column the smallest row is kept, which is still
        deterministic.
        """
        s = self.spec
        cv = self.cell_values
        row = F.struct(F.col(s.value), F.col("_first")) if self.carried else F.struct(F.col(s.value))
        pick = F.min_by(row, F.col("_ord")) if "_ord" in cv.columns else F.min(row)
        kept = cv.groupBy(*s.cell).agg(pick.alias("_r"))
        cols = []
        for c in self.typed.columns:
            if c in s.cell:
                cols.append(F.col(c))
            elif c == s.value:
                cols.append(F.col("_r").getField(s.value).alias(c))
            elif c in self.carried:
                cols.append(F.col("_r").getField("_first").getField(c).alias(c))
        return kept.select(*cols)

    @cached_property
    def series_medians(self) -> DataFrame:
        """(entity, indicator, n_values, median) for series with a value."""
        return exact_median(self.cell_counts, self.spec.series, self.spec.value, weight="_n")

    @cached_property
    def null_cells(self) -> DataFrame:
        """Null rows per cell with the step-A median of their series (or null)."""
        s = self.spec
        nulls = self.cell_counts.where(F.col(s.value).isNull()).drop(s.value)
        meds = self.series_medians.select(*s.series, F.col("median").alias("_med_a"))
        return lookup_join(nulls, meds, s.series)

    @cached_property
    def cross_section_medians(self) -> DataFrame:
        """(indicator, period, n_values, median) after step A, for groups with a value."""
        s = self.spec
        observed = self.cell_counts.where(F.col(s.value).isNotNull()).select(
            *s.cross_section, s.value, "_n"
        )
        filled = self.null_cells.where(F.col("_med_a").isNotNull()).select(
            *s.cross_section, F.col("_med_a").alias(s.value), "_n"
        )
        # Each input row of the median is one row of the cell table, so the
        # cell table bounds the group sizes without repeating the join.
        return exact_median(
            observed.unionByName(filled), s.cross_section, s.value, weight="_n", size_bound=self.cell_counts
        )

    def fill(self, rows: DataFrame, track: str | None = None) -> DataFrame:
        """Fill null values of ``rows`` (a subset of the panel's rows).

        Null rows get the series median, else the cross-section median, else
        stay null. Observed rows are never shuffled.
        """
        s = self.spec
        if self.series_medians.count() <= BROADCAST_ROWS:
            steps = (self.series_medians, s.series, FILLED_SERIES), (self.cross_section_medians, s.cross_section, FILLED_CROSS)
            for medians, keys, label in steps:
                rows = _fill_nulls(rows, medians.select(*keys, F.col("median").alias("_med")), keys, s.value, track, label)
            return rows
        present = rows.where(F.col(s.value).isNotNull())
        missing = rows.where(F.col(s.value).isNull())
        sm = self.series_medians.select(*s.series, F.col("median").alias("_med_a"))
        cm = self.cross_section_medians.select(*s.cross_section, F.col("median").alias("_med_b"))
        filled = lookup_join(lookup_join(missing, sm, s.series), cm, s.cross_section).withColumn(
            s.value, F.coalesce("_med_a", "_med_b")
        )
        if track:
            present = present.withColumn(track, F.lit(OBSERVED))
            filled = filled.withColumn(
                track,
                F.when(F.col("_med_a").isNotNull(), F.lit(FILLED_SERIES)).when(
                    F.col("_med_b").isNotNull(), F.lit(FILLED_CROSS)
                ),
            )
        return present.unionByName(filled.select(*present.columns))

    def fill_counts(self, keys: list[str]) -> DataFrame:
        """Rows observed, filled by step A, filled only by step B and dropped, per ``keys``.

        Duplicate rows count as rows; ``cells`` is the sum of the four.
        """
        s = self.spec
        cm = self.cross_section_medians.select(*s.cross_section, F.col("median").alias("_med_b"))
        observed = self.cell_counts.where(F.col(s.value).isNotNull()).select(
            *s.cell, F.col("_n").alias("_obs"), F.lit(0).alias("_a"), F.lit(0).alias("_b"), F.lit(0).alias("_d")
        )
        nulls = lookup_join(self.null_cells, cm, s.cross_section).select(
            *s.cell,
            F.lit(0).alias("_obs"),
            F.when(F.col("_med_a").isNotNull(), F.col("_n")).otherwise(0).alias("_a"),
            F.when(F.col("_med_a").isNull() & F.col("_med_b").isNotNull(), F.col("_n")).otherwise(0).alias("_b"),
            F.when(F.col("_med_a").isNull() & F.col("_med_b").isNull(), F.col("_n")).otherwise(0).alias("_d"),
        )
        both = observed.unionByName(nulls)
        return both.groupBy(*keys).agg(
            F.sum(F.col("_obs") + F.col("_a") + F.col("_b") + F.col("_d")).cast("long").alias("cells"),
            F.sum("_obs").cast("long").alias("observed"),
            F.sum("_a").cast("long").alias("filled_series"),
            F.sum("_b").cast("long").alias("filled_cross"),
            F.sum("_d").cast("long").alias("dropped"),
        )
