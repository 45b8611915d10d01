"""Connected components of a graph that may be too large for any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbeam.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of the component of every node that ``links`` names.

    ``links`` has two long columns, ``a`` and ``b``, in any order, with repeats
    and loops allowed. Returns ``node`` and ``root``, one row for each node;
    without links, no rows.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Each step is a
    minimum for each node and a join, so a node with very many neighbours is
    pre-aggregated and its join can be split. The steps needed grow with the
    logarithm of the graph.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(smaller.union(least.select("u", "m")).distinct(), "links")
