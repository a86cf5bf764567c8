"""History operators: latest row per key, history (SCD type 2) from repeated full loads, islands,
compaction of reloaded payloads and watermark upserts.

Every "pick one row per key" here is an aggregate of a struct (``max``/``min``), not a
``row_number`` window: Spark combines it map-side before the shuffle, so a key holding a large
share of the rows is reduced in every task instead of being sorted in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.functions.columns import epoch_to_ntz


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   largest: bool = True) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest (or least).

    Ties on ``order`` fall back to comparing the remaining columns, so the pick is deterministic.
    """
    rest = [c for c in df.columns if c not in keys]
    order_cols = [c.alias(f"_o{i}") for i, c in enumerate(_cols(order))]
    packed = F.struct(*order_cols, F.struct(*[F.col(c) for c in rest]).alias("_row"))
    agg = F.max if largest else F.min
    return (df.groupBy(*keys).agg(agg(packed).alias("_pick"))
              .select(*keys, *[F.col(f"_pick._row.{c}").alias(c) for c in rest]))


def batch_times(loads: DataFrame, batch_col: str = "_task_instance",
                uploaded_col: str = "_uploaded_at") -> DataFrame:
    """One row per load batch with its batch time (greatest upload time in the batch) and an
    ``is_newest`` flag. The result has one row per batch, so it is small whatever the load size."""
    bt = loads.groupBy(batch_col).agg(F.max(uploaded_col).alias("batch_time"))
    newest = bt.select(F.max(F.struct("batch_time", batch_col))[batch_col]).scalar()
    return bt.withColumn("is_newest", F.col(batch_col) == newest)


def newest_batch_rows(loads: DataFrame, batch_col: str = "_task_instance",
                      uploaded_col: str = "_uploaded_at") -> DataFrame:
    """Rows of the newest load only (the batch with the greatest batch time)."""
    bt = batch_times(loads, batch_col, uploaded_col).filter("is_newest").select(batch_col)
    return loads.join(F.broadcast(bt), batch_col, "left_semi")


def scd2_from_loads(loads: DataFrame, key: str, payload: Sequence[str], batch_col: str = "_task_instance",
                    uploaded_col: str = "_uploaded_at") -> DataFrame:
    """History table from repeated full loads.

    Each distinct payload of a key is one version, valid from the time of the earliest batch that
    holds it; a version ends 1 ms before the next one starts. The last version stays open when
    the key is in the newest batch, else it ends at the time of the last batch that held it.
    Payload comparison is exact and NULL-safe (grouping treats NULLs as equal).
    """
    bt = batch_times(loads, batch_col, uploaded_col)
    rows = loads.join(F.broadcast(bt), batch_col)
    versions = rows.groupBy(*payload).agg(
        F.min("batch_time").alias("_first_bt"), F.min(uploaded_col).alias("_first_up"),
        F.max("batch_time").alias("_last_bt"), F.max(F.col("is_newest").cast("int")).alias("_in_newest"))
    # Two payloads first seen in one batch are ordered by their first upload time, then by value.
    w = Window.partitionBy(key).orderBy("_first_bt", "_first_up", *[F.col(c).asc_nulls_first() for c in payload])
    key_in_newest = F.max("_in_newest").over(Window.partitionBy(key))
    nxt = F.lead("_first_bt").over(w)
    valid_from = epoch_to_ntz(F.col("_first_bt"))
    valid_to = (F.when(nxt.isNotNull(), F.timestamp_add("MILLISECOND", F.lit(-1), epoch_to_ntz(nxt)))
                 .when(key_in_newest == 1, F.lit(None).cast("timestamp_ntz"))
                 .otherwise(epoch_to_ntz(F.col("_last_bt"))))
    return (versions.select(*payload, valid_from.alias("valid_from"), valid_to.alias("valid_to"))
                    .withColumn("is_current", F.col("valid_to").isNull()))


def compact_loads(loads: DataFrame, meta: Sequence[str] = ("_uploaded_at", "_task_instance")) -> DataFrame:
    """Collapse identical payloads of repeated loads, keeping the first load's metadata and a count."""
    payload = [c for c in loads.columns if c not in meta]
    first = F.min(F.struct(*[F.col(m) for m in meta])).alias("_first")
    return (loads.groupBy(*payload).agg(first, F.count(F.lit(1)).alias("load_count"))
                 .select(*payload, *[F.col(f"_first.{m}").alias(f"first{m}" if m.startswith("_") else f"first_{m}")
                                     for m in meta], "load_count"))


def collapse_islands(history: DataFrame, key: str, attrs: Sequence[str | Column], valid_from: str = "valid_from",
                     valid_to: str = "valid_to", tie: Sequence[str] = ()) -> DataFrame:
    """Merge consecutive versions of a key whose attributes are equal (NULL equals NULL).

    Returns key, the attribute values, the first start and the last version's end.
    """
    attr_cols = _cols(attrs)
    names = [f"_a{i}" for i in range(len(attr_cols))]
    h = history.select(F.col(key), F.col(valid_from), F.col(valid_to), *[F.col(t) for t in tie],
                       *[c.alias(n) for c, n in zip(attr_cols, names)])
    w = Window.partitionBy(key).orderBy(F.col(valid_from), *[F.col(t) for t in tie])
    prev = F.lag(F.struct(*names)).over(w)
    changed = F.when(prev.isNull(), 1).when(~prev.eqNullSafe(F.struct(*names)), 1).otherwise(0)
    h = h.withColumn("_chg", changed).withColumn("_island", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (h.groupBy(key, "_island", *names)
             .agg(F.min(valid_from).alias(valid_from),
                  F.max(F.struct(F.col(valid_from), *[F.col(t) for t in tie], F.col(valid_to).alias("_end"))).alias("_last"))
             .select(key, *names, valid_from, F.col("_last._end").alias(valid_to)))


def upsert_latest(target: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[str],
                  watermark: str) -> DataFrame:
    """Merge source rows newer than the target's watermark into a latest-per-key table.

    Source rows whose ``watermark`` exceeds the target's maximum are reduced to the latest per
    key by ``order``; each replaces the target row of its key, other target rows stay.
    """
    wm = target.select(F.max(watermark)).scalar()
    fresh = source.filter(wm.isNull() | (F.col(watermark) > wm))
    newest = latest_per_key(fresh.select(*target.columns), keys, order)
    kept = target.join(newest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(newest)
