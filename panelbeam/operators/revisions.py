"""What each release of the feed added, delivered late, revised or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelbeam.operators.order_stats import exact_median
from panelbeam.session import materialize
from panelbeam.sources.tables import ORDER_COL
from panelbeam.spec import EDUCATION

RELEASE = ["release", "indicator_code"]


def _utc_month(time: Column) -> Column:
    """Year and month in UTC, whatever the session's time zone."""
    return F.date_format(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int")), "yyyy-MM")


def _delivered_rows(typed: DataFrame) -> DataFrame:
    """Rows of each release and indicator, counted by ``kind`` and by the size of the revision."""
    delivered = Window.partitionBy(*EDUCATION.cell).orderBy("loaded_at", ORDER_COL)
    rows = typed.select(
        *EDUCATION.cell, "value", "loaded_at", F.lag(F.struct("value")).over(delivered).alias("before")
    )
    # The earliest load of any later year of the series, from one row for each cell.
    later_years = Window.partitionBy(*EDUCATION.series).orderBy(F.desc("year")).rowsBetween(Window.unboundedPreceding, -1)
    cells = typed.groupBy(*EDUCATION.cell).agg(F.min("loaded_at").alias("first_load"))
    cells = cells.select(*EDUCATION.cell, F.min("first_load").over(later_years).alias("later_year_load"))

    old, new = F.col("before.value"), F.col("value")
    kind = (
        F.when(F.col("before").isNull(), F.when(F.col("later_year_load") < F.col("loaded_at"), "late").otherwise("new"))
        .when(old.eqNullSafe(new), "repeated")
        .otherwise("revised")
    )
    infinity = F.lit(float("inf"))
    comparable = (F.col("kind") == "revised") & (F.abs(old) < infinity) & (F.abs(new) < infinity) & (old != 0)
    return (
        rows.join(cells, EDUCATION.cell)
        .withColumn("kind", kind)
        .withColumn("revision_pct", F.when(comparable, F.abs(new - old) / F.abs(old) * 100))
        .groupBy(_utc_month(F.col("loaded_at")).alias("release"), "indicator_code", "kind", new.isNull().alias("no_value"), "revision_pct")
        .agg(F.count("*").alias("n"))
    )


def release_revisions(typed: DataFrame) -> DataFrame:
    """Per release (month of loading, in UTC) and indicator, what its rows did to the data.

    ``typed`` is the typed feed with its file order, copies included. A row of a
    cell delivered before is ``repeated`` if the value is the same as the last
    time (null equals null), else ``revised``. The first row of a cell is
    ``late`` if an earlier load had a later year of its series, else ``new``.
    These four counts add up to the rows. ``withdrawn_rows`` are revisions to
    null, and ``median_revision_pct`` is the exact median change of the
    revisions between finite values, in percent of the old one.
    """
    counted = materialize(_delivered_rows(typed), "revisions")

    def rows(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0))

    kinds = {f"{k}_rows": rows(f"kind = '{k}'") for k in ("new", "late", "revised", "repeated")}
    kinds["withdrawn_rows"] = rows("kind = 'revised' and no_value")
    report = counted.groupBy(*RELEASE).agg(*[c.alias(n) for n, c in kinds.items()])
    medians = exact_median(counted, RELEASE, "revision_pct", out="median_revision_pct", weight="n")
    return report.join(medians, RELEASE, "left").select(*RELEASE, *kinds, "median_revision_pct")
