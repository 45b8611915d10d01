"""A clean panel kept up to date as rows arrive, without cleaning everything again.

New rows change the medians of their own series. Those change the fills of the
series' empty cells, and with them the medians of some cross-sections, which in
turn fill cells of series that have no value at all. Only these series,
cross-sections and cells are computed again.

All state is kept by batch: counts per cell and value, medians, and clean rows.
Nothing written for an earlier batch is changed, the latest batch wins, and a
repeated batch overwrites what it wrote and reads only what came before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbeam.operators.impute import TwoStepFill
from panelbeam.operators.joins import lookup_join
from panelbeam.session import materialize
from panelbeam.spec import EDUCATION, PanelSpec


def latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest ``batch`` for each key, without that column."""
    others = [c for c in rows.columns if c not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("_r")).select(*keys, "_r.*")


@dataclass
class PanelState:
    """State of a growing panel under ``root``."""

    spark: SparkSession
    root: str
    spec: PanelSpec = EDUCATION

    def _store(self, name: str, batch: int, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as this batch's part; returns all parts up to it, with ``batch``."""
        folder = f"{self.root.rstrip('/')}/{name}"
        rows.write.mode("overwrite").parquet(f"{folder}/batch={batch}")
        return self.spark.read.parquet(folder).where(F.col("batch") <= batch)

    def _filled(self, typed: DataFrame, cells: DataFrame) -> TwoStepFill:
        fill = TwoStepFill(typed, self.spec)
        fill.cell_values = cells
        return fill

    def add(self, typed: DataFrame, batch: int) -> None:
        """Take in ``typed`` rows with their file order and bring the clean panel up to date."""
        s = self.spec
        cells = self._store("cells", batch, TwoStepFill(typed, s).count_cells())
        new = cells.where(F.col("batch") == batch).drop("batch")
        series = materialize(new.select(*s.series).distinct(), "touched-series")
        first = cells.where(F.col("batch") < batch).isEmpty()

        def cells_of(keys: DataFrame) -> DataFrame:
            if first:
                return new
            found = lookup_join(cells, keys, keys.columns, "left_semi").groupBy(*s.cell, s.value)
            carried = [F.min_by("_first", "_ord").alias("_first")] if "_first" in cells.columns else []
            return materialize(found.agg(F.sum("_n").alias("_n"), F.min("_ord").alias("_ord"), *carried), "touched-cells")

        own = self._filled(typed, cells_of(series))
        medians = materialize(latest(self._store("medians", batch, own.series_medians), s.series), "medians")
        sections = new.unionByName(own.cell_values.where(F.col(s.value).isNull())).select(*s.cross_section).distinct()
        around = self._filled(typed, cells_of(materialize(sections, "touched-sections")))
        around.series_medians = medians

        rows = own.first_rows()
        if not first:
            # Cells of other series that only their cross-section can fill.
            others = around.first_rows().where(F.col(s.value).isNull())
            for keys in (series, medians.select(*s.series)):
                others = lookup_join(others, keys, s.series, "left_anti")
            rows = rows.unionByName(others)
        self._store("clean", batch, around.fill(rows).where(F.col(s.value).isNotNull()))

    def clean(self) -> DataFrame:
        """The clean panel of all rows taken in so far: one row for each cell."""
        return latest(self.spark.read.parquet(f"{self.root.rstrip('/')}/clean"), self.spec.cell)
