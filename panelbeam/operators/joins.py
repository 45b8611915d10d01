"""Joins against small result tables, broadcast only when their size is known."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table (in rows) that is broadcast to every executor. The
# tables joined here are narrow (keys and one or two numbers), so this stays
# well below a hundred megabytes.
BROADCAST_ROWS = 500_000


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str] | Sequence[Column],
    how: str = "left",
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to a small stored table, broadcasting it when it is small enough.

    ``small`` is counted first; a stored Parquet table answers the count from
    its file footers. Up to ``max_rows`` it is broadcast, so ``big`` is not
    shuffled and a key shared by many rows of ``big`` costs nothing extra.
    Beyond that the join is a regular shuffle join, where adaptive execution
    splits skewed partitions.
    """
    side = F.broadcast(small) if small.count() <= max_rows else small
    return big.join(side, list(on), how)
