"""Window helpers the source warehouse used by name: forward/backward fill and the running count
of a condition (a 'conditional true event' counter)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
         direction: str = "forward") -> DataFrame:
    """Replace NULLs by the last non-NULL value before (forward) or the next one after (backward)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    frame = (w.rowsBetween(Window.unboundedPreceding, 0) if direction == "forward"
             else w.rowsBetween(0, Window.unboundedFollowing))
    pick = F.last if direction == "forward" else F.first
    out = df
    for c in cols:
        out = out.withColumn(c, pick(c, ignorenulls=True).over(frame))
    return out


def conditional_true_event(df: DataFrame, keys: Sequence[str], order: Sequence[str], condition: Column,
                           out: str) -> DataFrame:
    """Running count of rows where ``condition`` holds, per key in order (a new group id each
    time the condition is true)."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.sum(F.coalesce(condition, F.lit(False)).cast("long")).over(w))
