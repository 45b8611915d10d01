"""Mixing sources to target weights, over a tree such as domain, language, source.

A token budget flows from the root to the leaves. Siblings share their parent's
budget by weight; one that has too few tokens gives what it can, and the rest
goes to its siblings in proportion. Only when all of them are exhausted does the
shortage show in the parent, whose own siblings then take over. Each leaf fills
its share with whole epochs and a prefix of one more, in an order drawn anew for
each epoch from the seed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelbeam.llm.tokenizing import shared_tokenizer
from panelbeam.session import materialize

#: Equal ranges of the random order in which tokens are summed before the exact cut.
RANGES = 4096
#: Leaves that are broadcast to the documents at most.
BROADCAST_LEAVES = 100_000


def token_count(tokenizer_path: str, text_col: str = "text") -> Column:
    """Number of token ids of a text; 0 for null."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = shared_tokenizer(tokenizer_path)
        for texts in batches:
            yield pd.Series([len(ids) for ids in tokenizer.encode_all(texts)], dtype="int64")

    return count(F.col(text_col))


def _attach(df: DataFrame, names: Sequence[str], side: DataFrame, how: str = "inner") -> DataFrame:
    """``df`` with the other columns of ``side``, matched on ``names``, where null equals null."""
    side = side.withColumnsRenamed({n: f"{n}_same" for n in names})
    same = [F.col(n).eqNullSafe(F.col(f"{n}_same")) for n in names]
    return df.join(side, same, how).drop(*[f"{n}_same" for n in names])


def _weight(levels: Sequence[str], weights: Mapping[tuple[str, ...], float]) -> Column:
    """Weight of a node of the tree; 1 for a node without an entry."""
    found = F.lit(1.0)
    for path, weight in weights.items():
        if len(path) == len(levels):
            same = [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(levels, path)]
            found = F.when(F.array_min(F.array(*same)), F.lit(float(weight))).otherwise(found)
    return found


def allocate(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], budget: int, max_epochs: int
) -> DataFrame:
    """Add ``share``, the tokens to take from each leaf.

    ``leaves`` has one row for each leaf: the ``levels`` and its ``tokens``. A
    leaf gives at most ``max_epochs`` times its tokens. Siblings split a budget
    at one level of tokens for each unit of weight; a full sibling is one that
    holds less than its part.
    """
    shares = leaves.withColumn("room", F.col("tokens") * F.lit(float(max_epochs))).withColumn("share", F.lit(float(budget)))
    for depth in range(1, len(levels) + 1):
        node, parent = list(levels[:depth]), list(levels[: depth - 1])
        own = shares.groupBy(*node).agg(F.sum("room").alias("room"), F.first("share").alias("given"))
        own = own.withColumn("w", _weight(node, weights)).where("w > 0 and room > 0")
        # These windows run over the nodes of the tree, not over documents.
        order = Window.partitionBy(*parent, F.lit(0)).orderBy(F.col("room") / F.col("w"), levels[depth - 1])
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
        own = own.withColumn("level", (F.col("given") - before) / rest)
        level = F.max("level").over(Window.partitionBy(*parent, F.lit(0)))
        own = own.withColumn("new_share", F.least("room", F.col("w") * level)).select(*node, "new_share")
        shares = _attach(shares, node, own, "left").select(
            *leaves.columns, "room", F.coalesce("new_share", F.lit(0.0)).alias("share")
        )
    return shares.drop("room")


def mix_sources(
    docs: DataFrame, levels: Mapping[str, Column], tokens: Column, weights: Mapping[tuple[str, ...], float],
    budget: int | None = None, max_epochs: int = 4, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """All columns of the selected documents and ``mix_epoch``, the pass that takes a row.

    ``levels`` names the tree's levels from the top and says how to get them
    from a row; ``weights`` maps paths of names to weights among siblings, 1 by
    default; ``tokens`` counts a row's tokens; ``budget`` is the tokens to
    select, as many as there are by default. A row appears once for each epoch
    that takes it. The last document of a leaf is kept whole, so a leaf exceeds
    its share by less than one document.

    Null names form nodes of their own. Identical rows are taken or left
    together. Texts without tokens come with the epochs of their leaf, and a
    leaf without any tokens is left out. An empty table gives no rows. Columns
    may have any name; one named ``mix_epoch`` is replaced.
    """
    names = [f"mix_level_{i}" for i in range(len(levels))]
    named = [c.alias(n) for n, c in zip(names, levels.values())]
    row_key = F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key")
    sizes = materialize(docs.select(*named, row_key, tokens.alias("tokens")), "document-sizes")
    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    renamed = {tuple(path): w for path, w in weights.items()}
    plan = allocate(leaves, names, renamed, budget, max_epochs).where("share > 0").select(
        *names, F.floor(F.col("share") / F.col("tokens")).alias("epochs"),
        (F.col("share") % F.col("tokens")).alias("rest"),
    )
    plan = materialize(plan, "mixture")

    def with_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
        return _attach(df, names, F.broadcast(plan) if plan.count() <= BROADCAST_LEAVES else plan)

    # Where the last epoch of each leaf stops: first the range, then the exact row.
    last = with_plan(sizes, plan).where("rest > 0").withColumn("at", F.xxhash64(F.lit(seed), "epochs", "row_key"))
    last = last.withColumn("part", F.shiftright("at", 64 - (RANGES - 1).bit_length()))
    sums = last.groupBy(*names, "part").agg(F.sum("tokens").alias("in_part"), F.first("rest").alias("rest"))
    running = F.sum("in_part").over(Window.partitionBy(*names).orderBy("part"))
    edges = sums.withColumn("before", running - F.col("in_part")).where(
        "before < rest and before + in_part >= rest"
    ).select(*names, F.col("part").alias("edge"), "before")
    edges = materialize(edges, "mixture-ranges")
    near = with_plan(last, edges).where("part = edge")
    start = F.sum("tokens").over(Window.partitionBy(*names).orderBy("at")) - F.col("tokens") + F.col("before")
    stops = near.withColumn("start", start).where("start < rest").groupBy(*names).agg(F.max("at").alias("stop"))
    cuts = materialize(
        _attach(plan, names, stops, "left").select(*names, F.col("epochs").alias("mix_epochs"), F.col("stop").alias("mix_stop")),
        "mixture-cuts",
    )
    at = F.xxhash64(F.lit(seed), "mix_epochs", "row_key")
    passes = (F.col("mix_epochs") + F.coalesce(at <= F.col("mix_stop"), F.lit(False)).cast("long")).cast("int")
    # The columns of a document travel as one, so that their names can't clash.
    whole = F.struct(*[c for c in docs.columns if c != "mix_epoch"]).alias("document")
    taken = with_plan(docs.select(whole, row_key, *named), cuts).withColumn("mix_passes", passes).where("mix_passes > 0")
    return taken.select("document.*", F.explode(F.sequence(F.lit(0), F.col("mix_passes") - 1)).alias("mix_epoch"))
