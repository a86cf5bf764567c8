"""File sources and sinks besides the raw Parquet tables: landed JSON documents and JSON lines,
delimited files, file-level load metadata, dated shards and copies with drifting schemas, and
partitioned exports.

All readers take explicit schemas or read into strings, so no inference pass is run over the data.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_json_documents(spark: SparkSession, path: str, array_path: str, element_schema: str | T.DataType) -> DataFrame:
    """One row per element of the array at ``array_path`` (a JSON path such as '$.data') of each
    landed document, with the file it came from and the file's modification time as load time."""
    docs = spark.read.option("wholetext", "true").text(path).select(
        "value", F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("loaded_at"))
    elements = F.from_json(F.get_json_object("value", array_path), T.ArrayType(
        T._parse_datatype_string(element_schema) if isinstance(element_schema, str) else element_schema))
    return docs.select(F.explode(elements).alias("e"), "source_file", "loaded_at").select("e.*", "source_file", "loaded_at")


def scan_jsonl_allowlist(spark: SparkSession, path: str, field: str, allowed: Sequence[str],
                         schema: str | T.StructType) -> DataFrame:
    """JSON lines whose ``field`` (a top-level key) is in ``allowed``, parsed with ``schema``;
    lines that do not parse are skipped."""
    lines = spark.read.text(path)
    kind = F.get_json_object("value", f"$.{field}")
    parsed = F.from_json("value", schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema))
    return lines.filter(kind.isin(*allowed)).select(parsed.alias("r")).filter(F.col("r").isNotNull()).select("r.*")


def scan_csv(spark: SparkSession, path: str, schema: str | T.StructType, sep: str = ",", quote: str = '"',
             escape: str = '"', header: bool = True, trim: bool = True, null_value: str = "") -> DataFrame:
    """Delimited files with a header, quoting and optional trimming of unquoted whitespace."""
    return (spark.read.schema(schema).option("header", header).option("sep", sep).option("quote", quote)
                 .option("escape", escape).option("ignoreLeadingWhiteSpace", trim)
                 .option("ignoreTrailingWhiteSpace", trim).option("nullValue", null_value).option("mode", "PERMISSIVE")
                 .csv(path))


def clean_column_names(df: DataFrame) -> DataFrame:
    """Spaces and '/' in column names become '_', and blank strings become NULL (sheet uploads)."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(F.trim(c) != "", c)
        cols.append(c.alias(re.sub(r"[ /]", "_", f.name.strip())))
    return df.select(*cols)


def with_file_load_time(df: DataFrame, pattern: str = r"(\d{4}-?\d{2}-?\d{2}[T_ ]?\d{0,2}:?\d{0,2}:?\d{0,2})") -> DataFrame:
    """Add ``source_file`` and ``loaded_at`` (the timestamp in the file name, else its modification time)."""
    name = F.col("_metadata.file_name")
    stamp = F.regexp_extract(name, pattern, 1)
    digits = F.regexp_replace(stamp, r"[^0-9]", "")
    parsed = F.coalesce(F.try_to_timestamp(F.rpad(digits, 14, "0"), F.lit("yyyyMMddHHmmss")),
                        F.col("_metadata.file_modification_time"))
    return df.select("*", F.col("_metadata.file_path").alias("source_file"), parsed.cast("timestamp_ntz").alias("loaded_at"))


def newer_files(df_with_load_time: DataFrame, watermark: dt.datetime | None) -> DataFrame:
    """Rows of files loaded after ``watermark`` (all rows when there is none)."""
    if watermark is None:
        return df_with_load_time
    return df_with_load_time.filter(F.col("loaded_at") > F.lit(watermark).cast("timestamp_ntz"))


def union_dated_shards(spark: SparkSession, paths_by_day: dict[dt.date, str], as_of: dt.date, day_limit: int,
                       exclude: Sequence[dt.date] = ()) -> DataFrame:
    """Union of the daily or monthly shards that fall inside ``day_limit`` days before ``as_of``,
    each tagged with its shard date; shards may differ in columns."""
    keep = sorted(d for d in paths_by_day if 0 <= (as_of - d).days <= day_limit and d not in set(exclude))
    if not keep:
        raise ValueError("no shard inside the lookback")
    frames = [spark.read.parquet(paths_by_day[d]).withColumn("shard_date", F.lit(d)) for d in keep]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def stack_dated_copies(copies: dict[tuple[str, dt.date], DataFrame]) -> DataFrame:
    """Stack dated copies of tables whose schemas drift; each row gets its source name and
    snapshot date."""
    frames = [df.withColumn("source_name", F.lit(src)).withColumn("snapshot_date", F.lit(day))
              for (src, day), df in sorted(copies.items(), key=lambda kv: (kv[0][0], kv[0][1]))]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def export_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet",
                       max_rows_per_file: int = 1_000_000) -> None:
    """Bulk export to a new ``path`` partitioned by ``partition_cols``; rows are range-partitioned
    on those columns first so each task writes few partitions, and files are capped at
    ``max_rows_per_file``. An existing path is refused rather than replaced."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, *partition_cols).write.mode("errorifexists").format(fmt)
       .option("maxRecordsPerFile", max_rows_per_file).partitionBy(*partition_cols).save(path))


def extract_window(last_load: dt.datetime | None, replica_time: dt.datetime, run_time: dt.datetime, hours: int,
                   overlap_minutes: int = 30) -> tuple[dt.datetime | None, dt.datetime]:
    """Bounds of an incremental extract: start ``overlap_minutes`` before the last load (no start
    on a first load) and end at the least of the replica's time, the run time and start + hours."""
    if last_load is None:
        return None, min(replica_time, run_time)
    start = last_load - dt.timedelta(minutes=overlap_minutes)
    return start, min(replica_time, run_time, start + dt.timedelta(hours=hours))


def rows_in_window(df: DataFrame, ts: str, start: dt.datetime | None, end: dt.datetime) -> DataFrame:
    """Rows with ``start <= ts < end`` (no lower bound when ``start`` is None); the bounds are
    literals, so the filter is pushed into the source scan."""
    cond = F.col(ts) < F.lit(end)
    if start is not None:
        cond = cond & (F.col(ts) >= F.lit(start))
    return df.filter(cond)


def append_snapshot(df: DataFrame, path: str, batch_id: str, uploaded_at: dt.datetime) -> None:
    """Append a whole-table copy stamped with its batch and upload time, partitioned by batch;
    re-running a batch replaces only that batch's partition."""
    (df.withColumn("_task_instance", F.lit(batch_id))
       .withColumn("_uploaded_at", F.lit(uploaded_at.timestamp()))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("_task_instance").parquet(path))
