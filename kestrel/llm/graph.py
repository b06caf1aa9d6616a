"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest_neighbour(pairs: DataFrame) -> DataFrame:
    """Each pair (u, v) with the smallest of u and its neighbours."""
    lowest = pairs.groupBy("u").agg(F.min("v").alias("low"))
    return pairs.join(lowest, "u").withColumn("low", F.least("u", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns a and b, long).

    ``component`` is the smallest node that can be reached.  Edges may repeat,
    have either direction and join a node to itself.  An empty table gives an
    empty result.

    Alternates two steps until nothing changes, which takes about as many rounds
    as the logarithm of the node count: every node hangs its larger neighbours,
    then its smaller ones, below the smallest node it sees.  Each round is
    checkpointed, and a node with very many neighbours is only ever a join key.
    """
    def larger_first(a: str, b: str, table: DataFrame) -> DataFrame:
        return (table.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                .where("u <> v").distinct())

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = edges.select("a", "b").checkpoint()
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    tree = larger_first("a", "b", edges).checkpoint()
    before = None
    while (now := state(tree)) != before:
        before = now
        both = tree.union(tree.select("v", "u"))
        tree = larger_first("v", "low", _lowest_neighbour(both).where("v > u"))
        below = _lowest_neighbour(tree)
        tree = larger_first("w", "low", below.select(
            F.explode(F.array("u", "v")).alias("w"), "low")).checkpoint()
    return (nodes.join(tree.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component")), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
