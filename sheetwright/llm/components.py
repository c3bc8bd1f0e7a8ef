"""Connected components of a graph held in two DataFrames, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwright.llm.common import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (``a`` and ``b``, comparable, never null) its smallest reachable node.

    Returns ``node`` and ``component``. Nodes without an edge are not in the
    result. Each pass links every node's larger neighbours to the smallest
    one, then its smaller neighbours likewise, so long chains shrink fast. Both steps
    are a grouped minimum and a join, which Spark can split at a hot node;
    no neighbour list is ever gathered in one place. An empty graph gives an
    empty result.
    """
    edges = cut(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        edges = cut(_small_star(_large_star(edges)))
        # Every contraction keeps or lowers the far ends; when nothing moves the graph is a set of stars.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        seen = state


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.union(least.select("a", "m")).distinct()
