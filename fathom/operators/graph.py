"""Graph operators over edge DataFrames: pointer walks (hierarchies, merge chains), breadth-first
reachability with shortest paths, and minimum-label propagation.

All are iterative joins. Each step joins only the still-active frontier with the node table, and
the frontier is checkpointed to the shared checkpoint folder every step, so lineage stays short
and a lost executor recomputes one step, not the whole walk. The loop ends when the frontier is
empty; cycles are detected from the path each walker carries, so it always ends.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.session import scratch_root


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def walk_pointers(nodes: DataFrame, id_col: str, next_col: str, stop: Column | None = None,
                  starts: DataFrame | None = None) -> DataFrame:
    """Follow ``next_col`` pointers from every start node (default: every node).

    ``nodes`` holds one row per id. A walk ends when the current node has ``stop`` true
    (outcome ``stop``), has no pointer (``root``), points to an id that is not a node
    (``missing``; the walk ends at the last existing node) or points to a node already on its
    path (``cycle``; the walk ends before the repeat).

    Returns ``start_id, end_id, steps, path, outcome`` where ``path`` lists existing ids from
    start to end and ``steps`` counts the pointers followed (including one into a missing id).
    """
    spark = nodes.sparkSession
    scratch_root(spark)
    n = nodes.select(F.col(id_col).alias("_id"), F.col(next_col).alias("_next"),
                     (stop if stop is not None else F.lit(False)).alias("_stop"))
    begin = (starts.select(F.col(id_col).alias("start_id")) if starts is not None
             else n.select(F.col("_id").alias("start_id")))
    active = begin.select("start_id", F.col("start_id").alias("cur"), F.array("start_id").alias("path"),
                          F.lit(0).alias("steps"))
    finished: list[DataFrame] = []
    while True:
        j = active.join(n, active.cur == n._id, "left")
        outcome = (F.when(F.col("_id").isNull(), F.lit("missing"))
                    .when(F.col("_stop"), F.lit("stop"))
                    .when(F.col("_next").isNull(), F.lit("root"))
                    .when(F.array_contains("path", F.col("_next")), F.lit("cycle")))
        j = j.withColumn("outcome", outcome)
        done = j.filter(F.col("outcome").isNotNull())
        existing_path = F.when(F.col("outcome") == "missing", F.slice("path", 1, F.size("path") - 1)).otherwise(F.col("path"))
        # Finished walkers derive from the checkpointed frontier of this step, so their lineage
        # is one join long and they need no checkpoint of their own.
        finished.append(done.select("start_id", F.element_at(existing_path, -1).alias("end_id"), "steps",
                                    existing_path.alias("path"), "outcome"))
        active = (j.filter(F.col("outcome").isNull())
                   .select("start_id", F.col("_next").alias("cur"), F.concat("path", F.array("_next")).alias("path"),
                           (F.col("steps") + 1).alias("steps"))
                   .checkpoint())
        if active.isEmpty():
            break
    return _union_all(finished)


def shortest_paths_from(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Breadth-first search from every start over ``edges(src, dst)``.

    ``starts`` has a column ``root``. Returns one row per (root, node) reachable from it with the
    minimal depth and the path (array of nodes from root) of the smallest such path; a node is
    never revisited by one root, so cycles end.
    """
    scratch_root(starts.sparkSession)
    e = edges.select(F.col("src"), F.col("dst")).distinct()
    frontier = starts.select("root", F.col("root").alias("node"), F.lit(0).alias("depth"),
                             F.array("root").alias("path")).checkpoint()
    visited = frontier
    results = [frontier]
    while True:
        step = (frontier.join(e, frontier.node == e.src)
                        .select("root", F.col("dst").alias("node"), (F.col("depth") + 1).alias("depth"),
                                F.concat("path", F.array("dst")).alias("path")))
        step = step.join(visited.select("root", "node"), ["root", "node"], "left_anti")
        step = (step.groupBy("root", "node").agg(F.min(F.struct("depth", "path")).alias("_m"))
                    .select("root", "node", "_m.depth", "_m.path").checkpoint())
        if step.isEmpty():
            break
        results.append(step)
        visited = visited.select("root", "node").unionByName(step.select("root", "node")).checkpoint()
        frontier = step
    return _union_all(results)


def min_reaching_label(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each node, the smallest node id that reaches it over one or more edges (NULL if none).

    A node whose label equals itself lies on a cycle and is the smallest id reaching it.
    """
    scratch_root(nodes.sparkSession)
    e = edges.select("src", "dst").distinct()
    label = (e.groupBy("dst").agg(F.min("src").alias("label")).withColumnRenamed("dst", "node").checkpoint())
    while True:
        prop = (label.join(e, label.node == e.src)
                     .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("cand")))
        new = (label.join(prop, "node", "full")
                    .select("node", F.least("label", "cand").alias("label"),
                            F.coalesce(F.col("cand") < F.col("label"),
                                       F.col("label").isNull() & F.col("cand").isNotNull()).alias("_improved"))
                    .checkpoint())
        changed = not new.filter("_improved").isEmpty()
        label = new.select("node", "label")
        if not changed:
            break
    return nodes.select(F.col("node")).join(label, "node", "left")
