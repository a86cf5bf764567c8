"""Idempotent merge of micro-batches into a Parquet target table, for ``foreachBatch`` sinks.

The target is partitioned by a hash bucket of its key, or by a key column such as a day when the
key has one (then a batch of recent data touches few partitions). A batch rewrites only the
partitions its keys fall in: it reads those buckets, combines them with the batch through a caller-supplied
reduction, checkpoints the result (so the write never reads the files it replaces) and
overwrites just those bucket partitions. Every row of a rewritten bucket carries the id of the
batch that wrote it, and a bucket already written by this batch (or a later one) is skipped, so a
batch replayed after a failure between the write and the stream's commit is applied once, even
when the reduction adds up values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.session import scratch_root

BUCKET = "_bucket"
BATCH = "_batch_id"


def with_bucket(df: DataFrame, keys: Sequence[str], buckets: int, partition: str | None = None) -> DataFrame:
    """Add the partition column: a key column itself when ``partition`` names one (a day, a window
    start: recent data then touches few partitions), else a hash bucket of the key."""
    if partition is not None:
        return df.withColumn(BUCKET, F.col(partition))
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def merge_batch(batch: DataFrame, target_path: str, keys: Sequence[str], buckets: int, batch_id: int,
                combine: Callable[[DataFrame], DataFrame] | None = None, partition: str | None = None) -> None:
    """Merge ``batch`` into the table at ``target_path``.

    ``combine`` receives the union of the touched target rows and the batch rows (same columns,
    without the bucket column) and returns the new rows of those keys' buckets. Without it,
    batch rows replace the target rows of the same key. ``partition`` names a key column to
    partition the target by instead of a hash bucket.
    """
    spark = batch.sparkSession
    scratch_root(spark)
    cols = batch.columns
    b = with_bucket(batch, keys, buckets, partition)
    touched = b.select(BUCKET).distinct()
    if _exists(spark, target_path):
        current = spark.read.parquet(target_path)
        # Buckets this batch (or a later one) already wrote are left alone: a replay is a no-op.
        done = current.filter(F.col(BATCH) >= batch_id).select(BUCKET).distinct()
        todo = touched.join(done, BUCKET, "left_anti")
        b = b.join(F.broadcast(todo), BUCKET, "left_semi")  # one row per touched partition
        new = b.select(*cols)
        old = current.join(F.broadcast(todo), BUCKET, "left_semi").select(*cols)
        if combine is None:
            merged = old.join(new.select(*keys), list(keys), "left_anti").unionByName(new)
        else:
            merged = combine(old.unionByName(new))
    else:
        merged = batch if combine is None else combine(batch)
    out = with_bucket(merged.select(*cols), keys, buckets, partition).withColumn(BATCH, F.lit(batch_id)).checkpoint()
    if out.isEmpty():
        return
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET).parquet(target_path))


def read_target(spark: SparkSession, target_path: str) -> DataFrame:
    return spark.read.parquet(target_path).drop(BUCKET, BATCH)
