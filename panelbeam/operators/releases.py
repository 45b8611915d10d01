"""What changed between releases of the feed: versions of cells and movements of ranks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelbeam.operators.growth import growth_summary
from panelbeam.plans.cleaning import clean_typed
from panelbeam.sources.tables import ORDER_COL
from panelbeam.spec import EDUCATION
from panelbeam.streaming.upsert import latest_wins


def cell_history(typed: DataFrame) -> DataFrame:
    """Every version of each cell with the time span in which it was current.

    ``typed`` is the typed feed with its file order. Within one load the last
    row of a cell counts. A load that repeats the value starts no version; null
    is a value like any other. ``valid_to`` is null for the current version.
    The rows of a cell are reduced to one for each load before the window, so
    even a cell that is delivered very often stays small there.
    """
    loads = typed.groupBy(*EDUCATION.cell, "loaded_at").agg(
        F.max_by(F.struct("value", "source"), F.col(ORDER_COL)).alias("r")
    )
    in_time = Window.partitionBy(*EDUCATION.cell).orderBy("loaded_at")
    before = F.lag(F.struct("r.value")).over(in_time)
    versions = loads.withColumn("before", before).where("before is null or not (before.value <=> r.value)")
    return versions.select(
        *EDUCATION.cell, "r.value", "r.source", F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_time).alias("valid_to"),
    )


def rank_movement(typed: DataFrame, cutoff: datetime) -> DataFrame:
    """How each series' growth rank moved from the release before ``cutoff`` to the latest.

    Each release holds the latest row of every cell loaded by then, filled by
    the two-step median. A positive ``rank_change`` means that the series rose;
    it is null where a release lacks the series or its rank.
    """

    def ranking(rows: DataFrame, name: str) -> DataFrame:
        cells = latest_wins(rows).select(*EDUCATION.cell, EDUCATION.value)
        summary = growth_summary(clean_typed(cells, order_by=None), EDUCATION, None, ordered=False)
        return summary.select(
            *EDUCATION.series, F.lit(True).alias(f"in_{name}"),
            F.col("pct_growth").alias(f"{name}_pct_growth"), F.col("growth_rank").alias(f"{name}_rank"),
        )

    old = ranking(typed.where(F.col("loaded_at") < F.lit(cutoff)), "old")
    return old.join(ranking(typed, "new"), EDUCATION.series, "full").select(
        *EDUCATION.series, *[F.coalesce(c, F.lit(False)).alias(c) for c in ("in_old", "in_new")],
        "old_pct_growth", "new_pct_growth", "old_rank", "new_rank",
        (F.col("old_rank") - F.col("new_rank")).alias("rank_change"),
    )
