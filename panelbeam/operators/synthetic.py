"""Seeded synthetic panels for tests and demonstrations.

Values are drawn from the md5 of the cell's keys rather than from ``rand``,
so a panel is the same under any partitioning and can be reproduced by any
engine that has md5.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbeam.spec import CATALOGUE, EDUCATION, PanelSpec

LITERACY = "SE.ADT.LITR.ZS"


def uniform_draw(seed: int, *keys: Column) -> Column:
    """A number in [0, 1): the first eight hex digits of md5("seed|k1|k2|...") over 2^32."""
    text = F.concat_ws("|", F.lit(str(seed)), *[k.cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(float(2**32))


def synthetic_panel(
    country_meta: DataFrame,
    series_meta: DataFrame,
    seed: int = 42,
    years: Sequence[int] = (2010, 2015),
    codes: Iterable[str] = tuple(CATALOGUE),
) -> DataFrame:
    """Long panel over the listed countries, the given indicators and years.

    Entities are the rows of ``country_meta`` with a region (aggregates have
    none); indicator names come from ``series_meta``. Each cell draws
    u = ``uniform_draw(seed, country_code, code, year)``. Literacy trends
    upward and stops at 100: ``min(100, b + (0.5 + u) * (year - first year))``
    with b = 70 for low-income countries, else 90. Other indicators are flat
    with noise: ``b - 0.2 + 0.6 * u`` with b = 4 for high-income members,
    else 5. The grid is built by exploding arrays per entity, not by a join.
    """
    wanted = list(codes)
    indicators = (
        series_meta.where(F.col("series_code").isin(*wanted))
        .select(
            F.array_sort(
                F.collect_list(F.struct(F.col("series_code").alias("code"), F.col("indicator_name").alias("name")))
            )
        )
        .scalar()
    )
    entities = country_meta.where(F.col("region").isNotNull()).select(
        F.col("table_name").alias("country_name"), "country_code", "income_group"
    )
    grid = entities.select("*", F.explode(indicators).alias("ind")).select(
        "*", F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("year")
    )
    code, year = F.col("ind.code"), F.col("year")
    u = uniform_draw(seed, F.col("country_code"), code, year)
    literacy_base = F.when(F.col("income_group") == "Low income", F.lit(70.0)).otherwise(F.lit(90.0))
    spending_base = F.when(F.col("income_group") == "High income: member", F.lit(4.0)).otherwise(F.lit(5.0))
    trend = F.least(F.lit(100.0), literacy_base + (F.lit(0.5) + u) * (year - F.lit(years[0])).cast("double"))
    flat = spending_base - F.lit(0.2) + F.lit(0.6) * u
    return grid.select(
        "country_name",
        "country_code",
        F.col("ind.name").alias("indicator_name"),
        code.alias("indicator_code"),
        year,
        F.when(code == LITERACY, trend).otherwise(flat).alias("value"),
    )


def mask_periods(df: DataFrame, periods: Iterable[int] = (2012,), spec: PanelSpec = EDUCATION) -> DataFrame:
    """Blank the value in the chosen periods; every row and other column is kept."""
    return df.withColumn(
        spec.value,
        F.when(~F.col(spec.period).isin(*list(periods)), F.col(spec.value)).otherwise(F.lit(None).cast("double")),
    )
