"""Keep-first deduplication by an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbeam.sources.tables import ORDER_COL


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: str | None = ORDER_COL) -> DataFrame:
    """Keep, per ``keys``, the row that comes first by ``order_by``.

    A distributed table has no row order, and ``dropDuplicates`` keeps an
    arbitrary row, so the order is a column (file order from the scan). The
    choice is a ``min_by`` aggregate: partial aggregation keeps one candidate
    per key in each map task, so a key repeated many times is reduced before
    the shuffle. Without an order column (or when it is absent) the smallest
    row by its other columns is kept, which is still deterministic. The order
    column is dropped from the result.
    """
    others = [c for c in df.columns if c not in keys and c != order_by]
    row = F.struct(*[F.col(c) for c in others])
    if order_by and order_by in df.columns:
        pick = F.min_by(row, F.col(order_by))
    else:
        pick = F.min(row)
    kept = df.groupBy(*keys).agg(pick.alias("_row"))
    return kept.select(
        *[(F.col(c) if c in keys else F.col("_row").getField(c).alias(c)) for c in df.columns if c != order_by]
    )
