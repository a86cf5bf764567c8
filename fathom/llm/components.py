"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.session import scratch_root


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Re-hang each node's neighbours on the smallest of them.

    The large star moves the neighbours above the node, the small star the node itself and those below it. Minima
    are aggregated before the shuffle, and the join back to the edges can be split, so a node with very many
    neighbours is no single task's work.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sides = both if large else both.filter("b < a")
    lowest = sides.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    joined = sides.join(lowest, sides.a == lowest.node)
    if large:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return moved.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` holds columns ``a`` and ``b``; edges with a null end and loops are ignored. Large and small stars
    alternate until the edges stop changing, which takes few steps even for long chains. Each step is checkpointed
    to shared storage. Returns ``node, root``, one row per node except the roots themselves.
    """
    scratch_root(edges.sparkSession)
    edges = edges.filter("a <> b").select("a", "b").distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state == seen or state.n == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        edges = _star(_star(edges, large=True), large=False).checkpoint()
