"""Ranks and row numbers that stay distributed when one group (or the whole table) is huge.

``Window.partitionBy(g).orderBy(o)`` sends every row of group ``g`` to one task, and a window with
no partition sends the whole table to one task. Here rows are range-partitioned on
``(group, order)`` instead, so a large group is cut into contiguous slices across many tasks.
Each slice numbers its rows locally; a small table of per-slice counts (one row per slice and
group, so at most groups + partitions rows) gives every slice the number of rows of its group in
earlier slices, which is added back. Rows with equal sort keys always land in the same slice,
which keeps ``rank`` ties exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.session import scratch_root


def distributed_rank(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str,
                     method: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add ``out``: ``row_number``, ``rank`` or ``dense_rank``-free ``rank`` per ``group`` by ``order``.

    ``order`` must make ``row_number`` deterministic when that method is used (add a unique
    tie-break column).
    """
    if method not in ("row_number", "rank"):
        raise ValueError("method must be row_number or rank")
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = [F.col(g) for g in group]
    # Range partitioning samples its bounds anew each time it is planned. The slices are written once, so that the
    # counts and the rows see the same ones.
    scratch_root(spark)
    sliced = df.repartitionByRange(n, *group_cols, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    local_w = Window.partitionBy("_slice", *group).orderBy(*order)
    local_fn = F.row_number() if method == "row_number" else F.rank()
    local = sliced.withColumn("_local", local_fn.over(local_w))
    counts = local.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = local.join(offsets, ["_slice", *group]) if group else local.join(offsets, ["_slice"])
    return joined.withColumn(out, (F.col("_local") + F.col("_offset")).cast("int")).drop("_slice", "_local", "_offset")
