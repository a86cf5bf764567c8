"""Structured Streaming twins of the incremental jobs.

Every job reads its table as a stream of Parquet files with the declared schema, runs to the end
of the available input (``availableNow``) and keeps its progress in a checkpoint folder, so a
stopped job resumes where it left off. Outputs go to file sinks (exactly-once appends) or, where
rows must be replaced, to ``foreachBatch`` merges into a bucketed target (see ``merge``).

Jobs that need the clean-event rule apply it to each micro-batch (a repeated id is dropped with
all its copies when the copies arrive in one batch). Their outputs are mergeable summaries, so a
batch only touches the target buckets of its keys: counts add up, sessions merge as intervals and
distinct users are kept as HyperLogLog sketches that union exactly. Streaming state is used where
it is bounded by the output (the last reading per counter, the join buffer of two logs).
Row-level rules such as "late" are filters, not watermarks, so results do not depend on the order
in which files arrive.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fathom.functions.columns import parse_tracker_time
from fathom.operators.history import latest_per_key
from fathom.plans.clickstream import CLEAN_EVENTS_SQL, DAILY_USER_EVENTS_SQL, EPOCH_DAY_END
from fathom.plans.telemetry import flatten_numeric_leaves, is_monthly_metric
from fathom.session import new_scratch_dir
from fathom.sources.tables import SCHEMAS
from fathom.streaming.merge import merge_batch, read_target

DEFAULT_BUCKETS = 64


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table (one file or a folder of files) as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet*")


def run_available(writer) -> None:
    """Start a stream writer on all available input and wait until it has processed it."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()


def with_times(events: DataFrame) -> DataFrame:
    collector_at = parse_tracker_time("collector_tstamp")
    derived = parse_tracker_time("derived_tstamp")
    usable = derived.isNotNull() & (derived > F.lit(EPOCH_DAY_END).cast("timestamp_ntz"))
    return (events.withColumn("collector_at", collector_at)
                  .withColumn("event_at", F.when(usable, derived).otherwise(F.col("collector_at")))
                  .withColumn("event_date", F.to_date("event_at")))


# ---------------------------------------------------------------------------------------------
# Ingest


INGEST_COLUMNS = ["event_id", "event_at", "collector_at", "event_name", "domain_userid"]


def ingest_stream(events: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Append clean events (partitioned by day) and quarantine rows with a bad collector time."""
    timed = with_times(events)
    run_available(timed.filter(F.col("collector_at").isNotNull())
                       .select(*INGEST_COLUMNS, "event_date", "domain_sessionid", "app_id", "page_url", "user_id")
                       .writeStream.format("parquet").option("path", clean_path)
                       .option("checkpointLocation", os.path.join(checkpoint, "clean")).partitionBy("event_date"))
    run_available(timed.filter(F.col("collector_at").isNull()).drop("collector_at", "event_at", "event_date")
                       .withColumn("reason", F.lit("bad_time"))
                       .writeStream.format("parquet").option("path", quarantine_path)
                       .option("checkpointLocation", os.path.join(checkpoint, "quarantine")))


# ---------------------------------------------------------------------------------------------
# Dedupe with a lateness limit


def dedupe_stream(events: DataFrame, target: str, checkpoint: str, delay_days: int = 7,
                  buckets: int = DEFAULT_BUCKETS) -> None:
    """Keep, per event id, the on-time copy with the earliest collector time (then upload time)."""
    late = F.col("collector_at") > F.timestamp_add("DAY", F.lit(delay_days), F.col("event_at"))
    rows = (with_times(events).filter(F.col("collector_at").isNotNull() & ~late)
                              .select("event_id", "event_at", "collector_at", "event_name", "_uploaded_at"))

    def earliest(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["event_id"], ["collector_at", "_uploaded_at"], largest=False)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(earliest(batch), target, ["event_id"], buckets, batch_id, earliest)

    run_available(rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------------------------------------
# Counts of clean events that stay right when a copy of an event arrives later

EVENT_COLUMNS = ["event_date", "event_at", "domain_userid", "event_name"]
EVENT_SCHEMA = ("event_id string, event_date date, event_at timestamp_ntz, domain_userid string, event_name string, "
                "batch long")


def clean_event_changes(batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """How a micro-batch changes the set of clean events: rows to add (``change`` 1) and to take back (-1).

    An event is clean while its id is on one raw row only, so its second copy takes the first one back, in
    whichever batch it arrives. All ids are appended to the table at ``seen_path``. Only earlier batches are looked
    up there, so a replayed batch gives the same changes. A row without an id is an event of its own.
    """
    timed = with_times(batch)
    usable = F.col("collector_at").isNotNull()
    (timed.select("event_id", *[F.when(usable, F.col(c)).alias(c) for c in EVENT_COLUMNS])
          .write.mode("overwrite").parquet(f"{seen_path}/batch={batch_id}"))
    seen = batch.sparkSession.read.schema(EVENT_SCHEMA).parquet(seen_path)

    def copies(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.groupBy("event_id").agg(F.count(F.lit(1)).alias(f"{prefix}_copies"),
                                            F.any_value(F.struct(*EVENT_COLUMNS)).alias(f"{prefix}_event"))

    now = seen.filter(F.col("batch") == batch_id)
    named = now.filter(F.col("event_id").isNotNull())
    earlier = seen.filter(F.col("batch") < batch_id).join(named.select("event_id").distinct(), "event_id", "left_semi")
    both = copies(named, "new").join(copies(earlier, "old"), "event_id", "left")
    first = F.col("old_copies").isNull()
    changes = (both.filter((first & (F.col("new_copies") == 1)) | (F.col("old_copies") == 1))
                   .select(F.when(first, F.col("new_event")).otherwise(F.col("old_event")).alias("event"),
                           F.when(first, 1).otherwise(-1).cast("bigint").alias("change"))
                   .select("event.*", "change"))
    unnamed = now.filter(F.col("event_id").isNull()).select(*EVENT_COLUMNS, F.lit(1).cast("bigint").alias("change"))
    return changes.unionByName(unnamed).filter(F.col("event_date").isNotNull())


def clean_counts_stream(events: DataFrame, keys: list[str], target: str, checkpoint: str) -> None:
    """Keep the number of clean events per ``keys``, one of which is ``event_date``: a batch rewrites its days only."""
    def add(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("events").alias("events"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        changes = clean_event_changes(batch, f"{checkpoint}-seen", batch_id)
        merge_batch(add(changes.withColumnRenamed("change", "events")), target, keys, DEFAULT_BUCKETS, batch_id, add,
                    partition="event_date")

    run_available(events.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))


def read_counts(spark: SparkSession, target: str) -> DataFrame:
    """The counts kept by ``clean_counts_stream``, without those that fell back to zero."""
    return read_target(spark, target).filter(F.col("events") > 0)


COUNT_KEYS = ["event_date", "domain_userid", "event_name"]
USER_KEYS = ["event_date", "domain_userid"]
INSTANT_KEYS = ["event_date", "domain_userid", "event_at"]

HLL_LG_K = 14  # about 0.8% relative standard error per window


def read_sliding_users(spark: SparkSession, target: str, window_days: int = 7) -> DataFrame:
    """Distinct cookies per window [d, d + 7 days), from counts per ``USER_KEYS``: one HyperLogLog sketch a day, then
    the union of each window's days."""
    days = read_counts(spark, target).groupBy("event_date").agg(F.hll_sketch_agg("domain_userid", HLL_LG_K).alias("sketch"))
    starts = F.sequence(F.date_sub("event_date", window_days - 1), F.col("event_date"))
    windows = (days.select("sketch", F.explode(starts).alias("first_day"))
                   .groupBy("first_day").agg(F.hll_union_agg("sketch").alias("sketch")))
    start = F.col("first_day").cast("timestamp_ntz")
    return windows.select(start.alias("window_start"), F.timestamp_add("DAY", F.lit(window_days), start).alias("window_end"),
                          F.hll_sketch_estimate("sketch").alias("users_approx"))


# ---------------------------------------------------------------------------------------------
# Sessions by an inactivity gap


def _merge_runs(df: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    reach = F.max("last_at").over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(reach.isNull() | (F.col("first_at") > F.timestamp_add("SECOND", F.lit(gap_seconds), reach)), 1).otherwise(0)
    d = df.withColumn("_new", new).withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return d.groupBy(*keys, "_run").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
                                        F.sum("events").alias("events")).drop("_run")


def merge_intervals(df: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Merge (key, first_at, last_at, events) intervals that lie at most ``gap`` apart.

    Two passes keep a busy key from landing in one task: intervals are first merged within
    (key, day of first_at) slices, in parallel across a key's days; the per-slice results, far
    fewer rows, are then merged per key, which joins runs that cross midnight. Merging is
    associative, so the two passes give the same intervals as one.
    """
    sliced = df.withColumn("_day", F.to_date("first_at"))
    per_day = _merge_runs(sliced, [key, "_day"], gap_seconds).drop("_day")
    return _merge_runs(per_day, [key], gap_seconds)


def read_sessions(spark: SparkSession, target: str, gap_minutes: int = 30) -> DataFrame:
    """Gap sessions per cookie, from counts per ``INSTANT_KEYS``."""
    points = read_counts(spark, target).select("domain_userid", F.col("event_at").alias("first_at"),
                                               F.col("event_at").alias("last_at"), "events")
    return merge_intervals(points, "domain_userid", gap_minutes * 60).select(
        "domain_userid", F.col("first_at").alias("session_start"),
        F.timestamp_add("MINUTE", F.lit(gap_minutes), F.col("last_at")).alias("session_end"), "events")


# ---------------------------------------------------------------------------------------------
# Counter deltas with per-counter state

DELTA_SCHEMA = ("installation_id string, metric_path string, created_at timestamp_ntz, value long, delta long, "
                "is_reset boolean")
DELTA_STATE = "last_created_at timestamp_ntz, last_ping_id string, last_value long"


def _deltas(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per counter: the increase of each new reading over the last one kept in state."""
    rows = pd.concat(list(batches)).sort_values(["created_at", "ping_id"])
    last = state.get if state.exists else None
    out = []
    for r in rows.itertuples(index=False):
        if last is not None and (r.created_at, r.ping_id) <= (last[0], last[1]):
            continue  # a copy of, or older than, the last reading
        if last is None:
            delta, reset = r.value, False
        elif r.value < last[2]:
            delta, reset = r.value, True
        else:
            delta, reset = r.value - last[2], False
        out.append((key[0], key[1], r.created_at, int(r.value), int(delta), reset))
        last = (r.created_at, r.ping_id, int(r.value))
    if last is not None:
        state.update(last)
    yield pd.DataFrame(out, columns=["installation_id", "metric_path", "created_at", "value", "delta", "is_reset"])


def counter_delta_stream(pings: DataFrame, output: str, checkpoint: str) -> None:
    """Flatten the payloads batch by batch into a staged table, then compare each reading with the last one."""
    columns = ["ping_id", "installation_id", "created_at"]
    staged = f"{checkpoint}-readings"

    def flatten(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch replaces its own part.
        flatten_numeric_leaves(batch, "payload", columns).write.mode("overwrite").parquet(f"{staged}/batch={batch_id}")

    run_available(pings.writeStream.foreachBatch(flatten).option("checkpointLocation", f"{checkpoint}-flat"))
    leaves = pings.sparkSession.readStream.schema(
        "ping_id string, installation_id string, created_at timestamp_ntz, metric_path string, raw_value long, exact_value double").parquet(f"{staged}/batch=*")
    counters = (leaves.filter(~is_monthly_metric(F.col("metric_path")) & (F.col("exact_value") != -1))
                      .select("installation_id", "metric_path", "created_at", "ping_id", F.col("raw_value").alias("value")))
    deltas = counters.groupBy("installation_id", "metric_path").applyInPandasWithState(
        _deltas, DELTA_SCHEMA, DELTA_STATE, "append", GroupStateTimeout.NoTimeout)
    run_available(deltas.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
                        .outputMode("append"))


# ---------------------------------------------------------------------------------------------
# Latest row per account

UPSERT_COLUMNS = ["account_id", "account_name", "sales_segment", "is_deleted", "last_modified_at", "_uploaded_at"]


def account_upsert_stream(loads: DataFrame, target: str, checkpoint: str, buckets: int = DEFAULT_BUCKETS) -> None:
    def newest(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["account_id"], ["last_modified_at", "_uploaded_at"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(newest(batch.select(*UPSERT_COLUMNS)), target, ["account_id"], buckets, batch_id, newest)

    run_available(loads.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------------------------------------
# Correlating two logs

def correlate_stream(downloads: DataFrame, accesses: DataFrame, output: str, checkpoint: str,
                     within_minutes: int = 30, delay: str = "7 days") -> None:
    """Inner stream-stream join on a correlation id where the access follows the download within
    ``within_minutes``. Watermarks on both sides bound the join state: rows that arrive up to ``delay``
    after newer ones, in whichever batch, still find their partners."""
    # Watermarks need zoned timestamps; the session runs in UTC, so the cast keeps the instant.
    d = downloads.withColumn("download_at", F.col("download_at").cast("timestamp")) \
                 .withWatermark("download_at", delay).alias("d")
    a = accesses.withColumn("access_at", F.col("access_at").cast("timestamp")) \
                .withWatermark("access_at", delay).alias("a")
    cond = ((F.col("d.correlation_id") == F.col("a.correlation_id"))
            & (F.col("a.access_at") >= F.col("d.download_at"))
            & (F.col("a.access_at") <= F.col("d.download_at") + F.expr(f"INTERVAL {within_minutes} MINUTES")))
    joined = d.join(a, cond).select(F.col("d.correlation_id").alias("correlation_id"), "d.download_id",
                                    F.col("d.download_at").cast("timestamp_ntz").alias("download_at"), "d.target_url",
                                    "a.access_id", F.col("a.access_at").cast("timestamp_ntz").alias("access_at"),
                                    "a.page_url")
    run_available(joined.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables: run to the end of the input, then return the final table


def stream_ingest_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events appended by a checkpointed file stream; bad times to a quarantine."""
    root = new_scratch_dir(spark, "stream-ingest")
    ingest_stream(stream_table(spark, base_dir, "web_events"), f"{root}/clean", f"{root}/quarantine", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/clean").select(*INGEST_COLUMNS)


def stream_dedupe_late(spark: SparkSession, base_dir: str, delay_days: int = 7) -> DataFrame:
    """One on-time row per event id, earliest collector time first."""
    root = new_scratch_dir(spark, "stream-dedupe")
    dedupe_stream(stream_table(spark, base_dir, "web_events"), f"{root}/target", f"{root}/checkpoint", delay_days)
    return read_target(spark, f"{root}/target").select("event_id", "event_at", "collector_at", "event_name")


def stream_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily event counts per cookie and event name kept by a streaming aggregation."""
    root = new_scratch_dir(spark, "stream-daily")
    clean_counts_stream(stream_table(spark, base_dir, "web_events"), COUNT_KEYS, f"{root}/target", f"{root}/checkpoint")
    return read_counts(spark, f"{root}/target").select(*COUNT_KEYS, "events")


def stream_sessions_gap(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Inactivity-gap sessions per cookie maintained from a stream."""
    root = new_scratch_dir(spark, "stream-sessions")
    clean_counts_stream(stream_table(spark, base_dir, "web_events"), INSTANT_KEYS, f"{root}/target", f"{root}/checkpoint")
    return read_sessions(spark, f"{root}/target", gap_minutes)


def stream_sliding_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct cookies per sliding 7-day window."""
    root = new_scratch_dir(spark, "stream-sliding")
    clean_counts_stream(stream_table(spark, base_dir, "web_events"), USER_KEYS, f"{root}/target", f"{root}/checkpoint")
    return read_sliding_users(spark, f"{root}/target")


def stream_counter_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counter increases from a ping stream with the last reading per counter in state."""
    root = new_scratch_dir(spark, "stream-deltas")
    counter_delta_stream(stream_table(spark, base_dir, "pings"), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def stream_account_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest row per account merged from a stream of account loads."""
    root = new_scratch_dir(spark, "stream-upsert")
    account_upsert_stream(stream_table(spark, base_dir, "crm_account_loads"), f"{root}/target", f"{root}/checkpoint")
    return read_target(spark, f"{root}/target").select(*UPSERT_COLUMNS)


def stream_correlate_logs(spark: SparkSession, base_dir: str, within_minutes: int = 30) -> DataFrame:
    """Link clicks (downloads) joined to page views of the same session within the time bound."""
    root = new_scratch_dir(spark, "stream-correlate")
    timed = with_times(stream_table(spark, base_dir, "web_events")).filter(F.col("collector_at").isNotNull())
    downloads = timed.filter(F.col("event_name") == "link_click").select(
        F.col("domain_sessionid").alias("correlation_id"), F.col("event_id").alias("download_id"),
        F.col("event_at").alias("download_at"),
        F.get_json_object("unstruct_event", "$.data.data.targetUrl").alias("target_url"))
    accesses = timed.filter(F.col("event_name") == "page_view").select(
        F.col("domain_sessionid").alias("correlation_id"), F.col("event_id").alias("access_id"),
        F.col("event_at").alias("access_at"), "page_url")
    correlate_stream(downloads, accesses, f"{root}/out", f"{root}/checkpoint", within_minutes)
    return spark.read.parquet(f"{root}/out")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final result after all input is processed

STREAM_INGEST_EVENTS_SQL = "WITH " + CLEAN_EVENTS_SQL + """,
timed AS (SELECT *, CASE WHEN derived_at > TIMESTAMP '1970-01-01 23:59:59.999' THEN derived_at ELSE collector_at END
                    AS event_at FROM parsed WHERE collector_at IS NOT NULL)
SELECT event_id, event_at, collector_at, event_name, domain_userid FROM timed
"""

STREAM_DEDUPE_LATE_SQL = "WITH " + CLEAN_EVENTS_SQL + """,
timed AS (SELECT *, CASE WHEN derived_at > TIMESTAMP '1970-01-01 23:59:59.999' THEN derived_at ELSE collector_at END
                    AS event_at FROM parsed WHERE collector_at IS NOT NULL),
on_time AS (SELECT * FROM timed WHERE collector_at <= event_at + INTERVAL 7 DAY)
SELECT event_id, event_at, collector_at, event_name FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY collector_at, _uploaded_at, event_at, event_name) AS rn
  FROM on_time) WHERE rn = 1
"""

STREAM_DAILY_COUNTS_SQL = DAILY_USER_EVENTS_SQL

STREAM_SESSIONS_GAP_SQL = "WITH " + CLEAN_EVENTS_SQL + """,
g AS (SELECT domain_userid, event_at,
             CASE WHEN lag(event_at) OVER w IS NULL OR event_at - lag(event_at) OVER w > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS new_session
      FROM clean WINDOW w AS (PARTITION BY domain_userid ORDER BY event_at)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY domain_userid ORDER BY event_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT domain_userid, min(event_at) AS session_start, max(event_at) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events
FROM s GROUP BY domain_userid, sid
"""

STREAM_ACCOUNT_UPSERT_SQL = """
SELECT account_id, account_name, sales_segment, is_deleted, last_modified_at, _uploaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY last_modified_at DESC, _uploaded_at DESC,
                               account_name DESC, sales_segment DESC NULLS LAST, is_deleted DESC NULLS LAST) AS rn
  FROM crm_account_loads) WHERE rn = 1
"""
