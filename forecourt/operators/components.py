"""Connected components of a large graph with DataFrame joins.

Alternating Large-Star and Small-Star (Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014): each round is a few aggregations and joins
over the edge list, the number of rounds grows with the logarithm of the
graph size, and at the end every component is a star centred on its
smallest node. Edges are checkpointed every round to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.config import checkpoint_dir


def _normalise(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges)
    m = adj.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = adj.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _normalise(out)


def _small_star(edges: DataFrame) -> DataFrame:
    # Normalised edges (a < b): the smaller neighbours of b are its a's.
    m = edges.groupBy("b").agg(F.min("a").alias("m"))
    joined = edges.join(m, "b")
    out = joined.select(F.col("a"), F.col("m").alias("b")).unionByName(joined.select(F.col("b").alias("a"), F.col("m").alias("b")))
    return _normalise(out)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge; component = smallest node.

    ``edges`` has columns ``a`` and ``b`` of one comparable type.
    """
    checkpoint_dir(edges.sparkSession)
    current = _normalise(edges).checkpoint(eager=True)
    size = current.count()
    done = False
    while not done:
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        nxt_size = nxt.count()
        # Both edge sets are distinct: equal sizes and one inclusion mean equality.
        done = nxt_size == size and nxt.join(current, ["a", "b"], "left_anti").isEmpty()
        current, size = nxt, nxt_size
    centres = current.select(F.col("a").alias("node"), F.col("a").alias("component"))
    leaves = current.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component"))
    return centres.unionByName(leaves).groupBy("node").agg(F.min("component").alias("component"))
