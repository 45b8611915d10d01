"""Approximate aggregates for very large groups: bounded state, mergeable partials."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of percentile_approx is 1 / accuracy.
MEDIAN_ACCURACY = 10_000


def approx_medians(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str = "approx_median",
    accuracy: int = MEDIAN_ACCURACY,
) -> DataFrame:
    """Sketch median per group with an exact count of non-null values.

    ``percentile_approx`` keeps a quantile summary of bounded size per group
    and merges partial summaries from every map task, so a group of any size
    costs the same memory. Its rank error is at most ``n / accuracy``. Only
    groups with at least one value are returned.
    """
    v = F.col(value)
    return (
        df.groupBy(*keys)
        .agg(
            F.count(v).cast("long").alias("n_values"),
            F.percentile_approx(F.when(~F.isnan(v), v), 0.5, accuracy).alias(out),
        )
        .where(F.col("n_values") > 0)
    )
