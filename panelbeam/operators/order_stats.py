"""Exact medians and competition ranks that stay balanced on skewed groups.

A window such as ``median(v).over(Window.partitionBy(g))`` sends every row of
a group to one task. In an indicator panel one cross-section (a widely
reported indicator in one year) or one series repeated many times can hold a
large share of all rows, so both operators here follow one plan instead:

1. Compact: ``groupBy(g, v)`` with a summed count. Copies collapse in the
   map-side partial aggregate; each (group, value) becomes one row, and the
   shuffle is keyed by the value too, so a hot group spreads over tasks.
2. Bucket: a group with more than ``max_block`` distinct values is cut into
   value ranges at ``percentile_approx`` bounds computed over its distinct
   values (a mergeable sketch of bounded size). Smaller groups are one
   bucket. Buckets are derived from the data, not from partition numbers,
   so every stage and every retry sees the same blocks.
3. Within each (group, bucket), a window computes running counts over at
   most about one bucket of distinct values.
4. Per group, bucket totals are prefix-summed (one row per bucket) to give
   each bucket its offset.

Offset plus running count is the exact number of rows ordered at or before
each distinct value, from which the median or a rank follows directly. The
sketch only decides where buckets are cut, never a result.

The result tables (one row per group, or per distinct score) are small
next to their input and are written to the shared checkpoint folder.
Plans that nest medians (step B reads step A, ranks read both) then refer to
stored leaves instead of repeating every branch of the input plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelbeam.operators.joins import BROADCAST_ROWS, lookup_join
from panelbeam.session import materialize

_V = "_v"
_C = "_c"
_B = "_b"

# Groups with more distinct values than this are cut into buckets.
MAX_BLOCK = 100_000
# Most frequent scores whose ranks are broadcast when there are too many ranks to broadcast all.
COMMON_SCORES = 10_000
# Number of value ranges a large group is cut into.
BUCKETS = 1024


def _compact(df: DataFrame, keys: Sequence[str], value: Column, weight: Column | None = None) -> DataFrame:
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    return (
        df.select(*[F.col(k) for k in keys], value.alias(_V), w.alias(_C))
        .where(F.col(_V).isNotNull() & ~F.isnan(F.col(_V)) & (F.col(_C) > 0))
        .groupBy(*keys, _V)
        .agg(F.sum(_C).alias(_C))
    )


def _large_groups(
    source: DataFrame, comp: DataFrame, keys: Sequence[str], max_block: int
) -> DataFrame | None:
    """Groups with more than ``max_block`` distinct values, or None if there are none.

    Most panels have no such group and then take the plan without bucketing
    joins. The first check counts input rows per group, an upper bound on
    its distinct values, in one partially aggregated pass; only if some group
    exceeds it are the compacted rows (its distinct values) counted.
    """
    rows = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_r"))
    if rows.where(F.col("_r") > max_block).isEmpty():
        return None
    large = comp.groupBy(*keys).agg(F.count(F.lit(1)).alias("_d")).where(F.col("_d") > max_block).select(*keys)
    return None if large.isEmpty() else large


def _bucketed(comp: DataFrame, large: DataFrame, keys: Sequence[str], descending: bool, buckets: int) -> DataFrame:
    """Add ``_b``, the value range of each row within its group; groups that aren't ``large`` are one range."""
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = (
        comp.join(large, list(keys), "left_semi")
        .groupBy(*keys)
        .agg(F.percentile_approx(_V, cuts, 10 * buckets).alias("_bounds"))
    )
    tagged = comp.join(bounds, list(keys), "left")
    v = F.col(_V)
    if descending:
        bucket = F.size(F.filter("_bounds", lambda b: b > v))
    else:
        bucket = F.size(F.filter("_bounds", lambda b: b < v))
    return tagged.select(*keys, _V, _C, F.when(F.col("_bounds").isNull(), F.lit(0)).otherwise(bucket).alias(_B))


def _cumulative_counts(
    comp: DataFrame, large: DataFrame | None, keys: Sequence[str], descending: bool, buckets: int
) -> DataFrame:
    """Add ``_cum`` (rows of the group ordered at or before each value) and ``_n``."""
    order: Column = F.col(_V).desc() if descending else F.col(_V).asc()
    if large is None:
        # Every group fits one block: one window per group, no offsets needed.
        running = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        return comp.withColumns(
            {"_cum": F.sum(_C).over(running), "_n": F.sum(_C).over(Window.partitionBy(*keys))}
        )
    blocks = _bucketed(comp, large, keys, descending, buckets)
    within = Window.partitionBy(*keys, _B).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = blocks.withColumn("_local", F.sum(_C).over(within))
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        blocks.groupBy(*keys, _B)
        .agg(F.sum(_C).alias("_bc"))
        .withColumn("_off", F.coalesce(F.sum("_bc").over(earlier), F.lit(0)))
        .withColumn("_n", F.sum("_bc").over(Window.partitionBy(*keys)))
        .drop("_bc")
    )
    return local.join(offsets, [*keys, _B]).withColumn("_cum", F.col("_off") + F.col("_local"))


def _middle() -> Column:
    """Mean of the one or two middle values of a group; null for opposite infinities."""
    return F.nullif(F.lit(0.5) * F.min(_V) + F.lit(0.5) * F.max(_V), F.lit(float("nan")))


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    out: str = "median",
    count_out: str = "n_values",
    weight: str | None = None,
    max_block: int = MAX_BLOCK,
    buckets: int = BUCKETS,
    size_bound: DataFrame | None = None,
) -> DataFrame:
    """Exact interpolated median of ``value`` per group of ``keys``.

    Returns one row per group with at least one non-null value: the key
    columns, ``count_out`` (non-null values, duplicates counted) and ``out``.
    Nulls and NaN are skipped; an even count takes the mean of the two middle
    values (null for opposite infinities, which have no mean), computed as ``0.5 * low + 0.5 * high`` like Spark's ``median``.
    ``weight`` names a count column: each input row then stands for that many
    copies of its value, so pre-aggregated counts give the same median as the
    rows they summarise. ``size_bound`` may name a cheaper table with the key
    columns that has at least as many rows per group as ``df``; the check for
    oversized groups then reads it instead of ``df``.
    """
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if weight else None
    source = df.where(v.isNotNull()) if size_bound is None else size_bound
    comp = _compact(df, keys, v.cast("double"), w)
    large = _large_groups(source, comp, keys, max_block)
    if large is None:
        # A group's counts by value fit in memory, so one aggregate does it.
        copies = F.lit(1) if w is None else w
        kept = df.select(*keys, v.cast("double").alias(_V), copies.cast("long").alias(_C)).where(F.col(_V).isNotNull() & ~F.isnan(_V) & (F.col(_C) > 0))
        middle = F.nullif(F.percentile(F.col(_V), F.lit(0.5), F.col(_C)), F.lit(float("nan")))
        return materialize(kept.groupBy(*keys).agg(F.sum(_C).alias(count_out), middle.alias(out)), "medians")
    cum = _cumulative_counts(comp, large, keys, False, buckets)
    r1 = F.floor((F.col("_n") + 1) / 2)
    r2 = F.floor(F.col("_n") / 2) + 1
    first = F.col("_cum") - F.col(_C) + 1
    picked = cum.where((first <= r2) & (F.col("_cum") >= r1))
    med = picked.groupBy(*keys).agg(
        F.max("_n").alias(count_out),
        _middle().alias(out),
    )
    return materialize(med, "medians")


def _range_of(value: Column) -> Column:
    """A coarse logarithmic range of a double; a greater value never has a lesser range."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * 16)


def narrowed_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str = "median",
    count_out: str = "n_values",
    max_block: int = MAX_BLOCK,
    buckets: int = BUCKETS,
) -> DataFrame:
    """``exact_median`` for few groups with very many rows each, as cross-sections are.

    A first pass counts rows by group and coarse value range, which tells the
    range that holds the middle. A second pass ranks only the values in that
    range. ``df`` is read twice, and should come from a stored table, but
    most of its rows are never exchanged.
    """
    v = F.col(value).cast("double")
    rows = df.select(*keys, v.alias(_V)).where(F.col(_V).isNotNull() & ~F.isnan(_V)).withColumn(_B, _range_of(F.col(_V)))
    group = Window.partitionBy(*keys)
    running = group.orderBy(_B).rowsBetween(Window.unboundedPreceding, 0)
    counted = rows.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias(_C))
    counted = counted.withColumns({"_cum": F.sum(_C).over(running), "_all": F.sum(_C).over(group)})
    first, last = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    holds_middle = (F.col("_cum") - F.col(_C) + 1 <= last) & (F.col("_cum") >= first)
    middle = counted.where(holds_middle).groupBy(*keys).agg(
        F.min(_B).alias("_from"),
        F.max(_B).alias("_to"),
        F.min(F.col("_cum") - F.col(_C)).alias("_below"),
        F.max("_all").alias("_all"),
    )
    middle = materialize(middle, "middle-ranges")
    near = lookup_join(rows, middle.select(*keys, "_from", "_to"), keys, "inner").where(F.col(_B).between(F.col("_from"), F.col("_to")))
    comp = materialize(near.groupBy(*keys, _V).agg(F.count(F.lit(1)).alias(_C)), "middle-values")
    cum = lookup_join(_cumulative_counts(comp, _large_groups(comp, comp, keys, max_block), keys, False, buckets), middle, keys, "inner")
    cum = cum.withColumn("_cum", F.col("_cum") + F.col("_below"))
    picked = cum.where((F.col("_cum") - F.col(_C) + 1 <= last) & (F.col("_cum") >= first))
    return materialize(picked.groupBy(*keys).agg(F.max("_all").alias(count_out), _middle().alias(out)), "medians")


def competition_rank(
    df: DataFrame,
    group: Sequence[str],
    score: str,
    out: str = "rank",
    max_block: int = MAX_BLOCK,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Add a descending competition rank of ``score`` within ``group``.

    The rank is 1 plus the number of rows of the group with a strictly greater
    score, so ties share a rank and leave a gap (1, 1, 3), compared as exact
    doubles. A null score gets a null rank. Every input row is returned once.
    """
    comp = _compact(df, group, F.col(score).cast("double"))
    large = _large_groups(df.where(F.col(score).isNotNull()), comp, group, max_block)
    cum = _cumulative_counts(comp, large, group, True, buckets)
    ranks = materialize(cum.select(*group, _V, _C, (F.col("_cum") - F.col(_C) + 1).cast("long").alias(out)), "ranks")
    keyed = df.withColumn(_V, F.col(score).cast("double"))

    def attach(rows: DataFrame, side: DataFrame, how: str) -> DataFrame:
        same = [rows[k].eqNullSafe(side[k]) for k in group] + [rows[_V] == side[_V]]
        joined = rows.join(side, same, how)
        return joined if how == "left_anti" else joined.select(*[rows[c] for c in df.columns], side[out])

    if ranks.count() <= BROADCAST_ROWS:
        return attach(keyed, F.broadcast(ranks), "left")
    # Scores that very many rows share, such as zero growth, would be hot keys of a shuffle. They are few, so they are broadcast.
    common = materialize(ranks.orderBy(F.desc(_C)).limit(COMMON_SCORES), "common-ranks")
    rare = attach(keyed, F.broadcast(common), "left_anti")
    return attach(keyed, F.broadcast(common), "inner").unionByName(attach(rare, ranks, "left"))
