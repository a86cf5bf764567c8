"""Clickstream: tracker events to a clean event table, context columns, sessions, identity
stitching, page and user roll-ups, retention, experiment exposure and event exports.

Every job starts from ``clean_events``: raw rows with parsed times, minus rows whose collector
time does not parse and minus every copy of a repeated event id. Repeated ids are found with a
partial aggregate over the id column alone and written before they are joined back; up to a million of them are
broadcast, so the raw rows are not shuffled for the test. Roll-ups then group by session, cookie, page or day with partial (map-side)
aggregation, so the crawler cookie that holds a large share of all rows never lands whole in one
task; the per-person session numbering uses the range-partitioned rank operator for the same
reason.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.functions.columns import clean_page_path, parse_tracker_time
from fathom.operators.checks import repeated_keys
from fathom.operators.joins import range_lookup
from fathom.operators.ranking import distributed_rank
from fathom.plans.accounts import write_table
from fathom.session import new_scratch_dir
from fathom.sources.tables import SCHEMAS, read_partitions, read_table

RAW_COLUMNS = [f.name for f in SCHEMAS["web_events"].fields]
CLEAN_COLUMNS = ["event_id", "event_at", "collector_at", "event_date", "event_name", "app_id", "domain_userid",
                 "domain_sessionid", "user_id", "page_url", "contexts", "unstruct_event"]
# Derived times on or before this instant are tracker defaults, not real times.
EPOCH_DAY_END = "1970-01-01 23:59:59.999"
# Repeated event ids are sent to every executor up to this many; more are joined by a shuffle.
MAX_BROADCAST_IDS = 1_000_000


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "web_events")


# ---------------------------------------------------------------------------------------------
# Cleaning


def repeated_events(raw: DataFrame) -> DataFrame:
    """Ids of events that occur on several rows, with ``_repeated`` true."""
    found = write_table(repeated_keys(raw, ["event_id"]), new_scratch_dir(raw.sparkSession, "repeated-events"))
    few = found.count() <= MAX_BROADCAST_IDS
    found = found.withColumn("_repeated", F.lit(True))
    return F.broadcast(found) if few else found


def classify_events(raw: DataFrame) -> DataFrame:
    """Raw rows with ``collector_at``, ``event_at``, ``event_date`` and a quarantine ``reason``
    ('bad_time', 'duplicate_id' or NULL for a clean row)."""
    collector_at = parse_tracker_time("collector_tstamp")
    derived = parse_tracker_time("derived_tstamp")
    usable_derived = derived.isNotNull() & (derived > F.lit(EPOCH_DAY_END).cast("timestamp_ntz"))
    return (raw.join(repeated_events(raw), "event_id", "left")
               .withColumn("collector_at", collector_at)
               .withColumn("event_at", F.when(usable_derived, derived).otherwise(F.col("collector_at")))
               .withColumn("event_date", F.to_date("event_at"))
               .withColumn("reason", F.when(F.col("collector_at").isNull(), F.lit("bad_time"))
                                      .when(F.col("_repeated"), F.lit("duplicate_id")))
               .drop("_repeated"))


def clean_events(raw: DataFrame) -> DataFrame:
    """Usable events: collector time parses and the event id occurs on one raw row only."""
    return classify_events(raw).filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS, "_uploaded_at")


def ingest_events(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean events partitioned by ``event_date`` and quarantined rows with their reason, to
    new paths (existing ones are refused, never replaced).

    Clean rows are range-partitioned on (date, id) before the partitioned write, so each task writes
    one contiguous slice of days instead of a file for every day it touches.
    """
    spark = raw.sparkSession
    classified = classify_events(raw)
    clean = classified.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (clean.repartitionByRange(n, "event_date", "event_id")
          .write.mode("errorifexists").partitionBy("event_date").parquet(clean_path))
    classified.filter(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason") \
        .write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.parquet(clean_path).select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path)


# ---------------------------------------------------------------------------------------------
# Contexts

CONTEXTS_SCHEMA = ("struct<schema:string,data:array<struct<schema:string,data:map<string,string>>>,"
                   "_corrupt:string>")


def _entity_kind(schema_uri: Column) -> Column:
    """Name part of a self-describing schema URI: the path segment just before ``/jsonschema``."""
    return F.regexp_extract(schema_uri, r"([^/]*)/jsonschema", 1)


CONTEXT_COLUMNS = ["web_page_id", "experiment_name", "experiment_variant", "namespace_id", "plan_name", "is_trial",
                   "context_error"]


def with_context_columns(events: DataFrame) -> DataFrame:
    """``events`` with the routed context columns added: a projection, so jobs that need both
    the event and its contexts never join the events back to themselves.

    Inner entity data is read as a string map, so numbers and booleans keep their JSON text and
    are cast here; a value that does not cast gives NULL rather than failing the row. If an
    entity kind occurs twice, the first in array order wins.
    """
    parsed = F.from_json("contexts", CONTEXTS_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"})
    ok = F.col("contexts").isNotNull() & F.col("_p").isNotNull() & F.col("_p._corrupt").isNull()
    # Each entity's kind is extracted once; the routed columns then compare plain strings.
    kinds = F.transform(F.col("_p.data"), lambda e: F.struct(_entity_kind(e["schema"]).alias("k"), e["data"].alias("d")))

    def first(kind: str) -> Column:
        return F.get(F.filter(F.col("_k"), lambda e: e["k"] == kind), 0)["d"]

    def routed(kind: str, key: str) -> Column:
        return F.when(ok, first(kind)[key])

    return (events.withColumn("_p", parsed).withColumn("_k", kinds)
                  .withColumn("web_page_id", routed("web_page", "id"))
                  .withColumn("experiment_name", routed("experiment", "experiment"))
                  .withColumn("experiment_variant", routed("experiment", "variant"))
                  .withColumn("namespace_id", routed("namespace", "namespace_id").try_cast(T.LongType()))
                  .withColumn("plan_name", routed("namespace", "plan"))
                  .withColumn("is_trial", routed("namespace", "is_trial").try_cast(T.BooleanType()))
                  .withColumn("context_error", ~ok)
                  .drop("_p", "_k"))


def flatten_contexts(events: DataFrame) -> DataFrame:
    """Web page, experiment and namespace context columns of each event, routed by entity kind."""
    return with_context_columns(events.select("event_id", "contexts")).select("event_id", *CONTEXT_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Sessions and identity


def session_rollup(events: DataFrame) -> DataFrame:
    """One row per ``domain_sessionid`` with its cookie, span, counts and entry / exit pages.

    Every measure is a declarative aggregate (min / max of structs, conditional sums), so a hot
    session is combined map-side before the shuffle.
    """
    pv = F.col("event_name") == "page_view"
    first_event = F.struct("event_at", "event_id", "domain_userid", "app_id")
    page = F.struct("event_at", "event_id", "page_url")
    return (events.groupBy("domain_sessionid")
                  .agg(F.min(first_event).alias("_first"),
                       F.min("event_at").alias("started_at"), F.max("event_at").alias("ended_at"),
                       F.sum(pv.cast("long")).alias("page_views"),
                       F.count(F.lit(1)).alias("events"),
                       (F.sum((F.col("event_name") == "page_ping").cast("long")) * 10).alias("engaged_seconds"),
                       F.min(F.when(pv, page)).alias("_entry"), F.max(F.when(pv, page)).alias("_exit"))
                  .select("domain_sessionid", F.col("_first.domain_userid").alias("domain_userid"),
                          "started_at", "ended_at", "page_views", "events", "engaged_seconds",
                          F.col("_entry.page_url").alias("entry_url"), F.col("_exit.page_url").alias("exit_url"),
                          F.col("_first.app_id").alias("app_id")))


def known_users(events: DataFrame) -> DataFrame:
    """Per cookie, the user id of its latest event that carries one (ties: greater event id)."""
    latest = F.max(F.struct("event_at", "event_id", "user_id"))
    return (events.filter(F.col("user_id").isNotNull()).groupBy("domain_userid")
                  .agg(latest.alias("_k")).select("domain_userid", F.col("_k.user_id").alias("known_user")))


def stitch_sessions(sessions: DataFrame, known: DataFrame) -> DataFrame:
    """Person of each session (known user, else cookie) and its 1-based number per person."""
    joined = (sessions.select("domain_sessionid", "domain_userid", "started_at").join(known, "domain_userid", "left")
                      .withColumn("person_id", F.coalesce("known_user", "domain_userid"))
                      .withColumn("is_known", F.col("known_user").isNotNull()))
    joined = joined.select("domain_sessionid", "person_id", "is_known", "started_at")
    ranked = distributed_rank(joined, ["person_id"], [F.col("started_at"), F.col("domain_sessionid")],
                              "session_number")
    return ranked.select("domain_sessionid", "person_id", "is_known", "session_number")


# ---------------------------------------------------------------------------------------------
# Roll-ups


def page_rollup(events: DataFrame) -> DataFrame:
    return (events.filter(F.col("event_name") == "page_view")
                  .withColumn("page_path", clean_page_path("page_url"))
                  .groupBy("app_id", "page_path")
                  .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("domain_userid").alias("visitors"),
                       F.min("event_at").alias("first_seen")))


def daily_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date", "domain_userid", "event_name").agg(F.count(F.lit(1)).alias("events"))


def active_users_last_28_days(events: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct persons active in the 28 days ending each month's last day, per app and overall.

    Every month has at least 28 days, so an event falls in at most one month's window: the test
    is a filter, not a join against a calendar. One rollup computes both grains in one pass.
    """
    in_window = events.filter(F.col("event_date") >= F.date_sub(F.last_day("event_date"), 27))
    # Events collapse per session (map-side) to the set of (month, app) pairs they touch, so the
    # join with the session table shuffles once, on its own key, and carries one row per session.
    touched = in_window.groupBy("domain_sessionid").agg(
        F.collect_set(F.struct(F.trunc("event_date", "month").alias("month"), "app_id")).alias("_slots"))
    act = (touched.join(persons.select("domain_sessionid", "person_id"), "domain_sessionid")
                  .select("person_id", F.explode("_slots").alias("_s"))
                  .select("_s.month", "_s.app_id", "person_id"))
    rolled = act.rollup("month", "app_id").agg(F.count_distinct("person_id").alias("active_users"),
                                                F.grouping_id().alias("_g"))
    return (rolled.filter(F.col("_g") < 3)
                  .select("month", F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("app_id")).alias("app_id"),
                          "active_users"))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Weekly active cookies and the share of them active again the following week."""
    week = F.date_trunc("week", F.col("event_date")).cast("date")
    user_weeks = events.select(week.alias("week"), "domain_userid").distinct()
    again = user_weeks.select(F.date_sub("week", 7).alias("week"), "domain_userid", F.lit(1).alias("_again"))
    return (user_weeks.join(again, ["week", "domain_userid"], "left")
                      .groupBy("week")
                      .agg(F.count(F.lit(1)).alias("active_users"),
                           F.coalesce(F.sum("_again"), F.lit(0)).cast("long").alias("retained_users"))
                      .withColumn("retention", (F.col("retained_users") / F.col("active_users")).cast("double")))


def experiment_daily(events: DataFrame) -> DataFrame:
    ctx = with_context_columns(events.select("event_date", "domain_userid", "contexts"))
    return (ctx.filter(F.col("experiment_name").isNotNull())
               .groupBy("event_date", "experiment_name", "experiment_variant")
                  .agg(F.count_distinct("domain_userid").alias("users"), F.count(F.lit(1)).alias("events")))


def session_duration_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 / p99 session seconds per app and start day (relative rank error 1/accuracy)."""
    seconds = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / F.lit(1_000_000.0)
    q = F.percentile_approx(seconds, [0.5, 0.99], accuracy)
    return (sessions.groupBy("app_id", F.to_date("started_at").alias("event_date"))
                    .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
                    .select("app_id", "event_date", "sessions", F.col("_q")[0].cast("double").alias("p50_seconds"),
                            F.col("_q")[1].cast("double").alias("p99_seconds")))


# ---------------------------------------------------------------------------------------------
# Incremental recompute with a lookback


def day_event_counts(events: DataFrame) -> DataFrame:
    return (events.groupBy("event_date", "event_name")
                  .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("domain_userid").alias("users")))


def days_to_recompute(new_events: DataFrame, lookback_days: int) -> DataFrame:
    """Days with an event in the new batch that lie within ``lookback_days`` of its newest day."""
    newest = new_events.select(F.max("event_date")).scalar()
    return (new_events.select("event_date").distinct()
                      .filter(F.col("event_date") >= F.date_sub(newest, lookback_days)))


def refresh_day_counts(target_path: str, events_path: str, new_events: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Overwrite only the day partitions of ``target_path`` touched by the new batch.

    The days are known before the events are read, one value for each day of the lookback at most, so the scan of the
    events, stored by day under ``events_path``, opens the files of these days alone.
    """
    spark = new_events.sparkSession
    days = [r.event_date for r in days_to_recompute(new_events, lookback_days).collect()]
    fresh = day_event_counts(read_partitions(spark, events_path, "event_date", days))
    (fresh.select("event_name", "events", "users", "event_date")
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("event_date").parquet(target_path))
    return spark.read.parquet(target_path).select("event_date", "event_name", "events", "users")


# ---------------------------------------------------------------------------------------------
# Export

EXPORT_COLUMNS = ["event_id", "event_at", "event_name", "domain_userid", "page_url"]
CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true",
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def export_window_csv(events: DataFrame, start: str, end: str, path: str,
                      max_rows_per_file: int = 1_000_000) -> DataFrame:
    """Write events with ``start <= event_at <= end`` as headed CSV files, and return them."""
    window = events.filter(F.col("event_at").between(F.lit(start).cast("timestamp_ntz"),
                                                     F.lit(end).cast("timestamp_ntz"))).select(*EXPORT_COLUMNS)
    (window.write.mode("errorifexists").options(**CSV_OPTIONS)
           .option("maxRecordsPerFile", max_rows_per_file).csv(path))
    return window


_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def ip_number(address: Column) -> Column:
    """An IPv4 address as a number; NULL for anything else."""
    parts = F.split(address, r"\.")
    number = reduce(lambda total, i: total * 256 + F.get(parts, F.lit(i)).cast("bigint"), range(4), F.lit(0).cast("bigint"))
    return F.when(address.rlike(rf"\A{_OCTET}(\.{_OCTET}){{3}}\z"), number)


def locate_visitors(events: DataFrame, ranges: DataFrame, map_path: str) -> DataFrame:
    """Events and distinct visitors per country, located by the smallest address range (start_ip, end_ip, country).

    The map from hashed address to country is written to ``map_path``, so that later jobs need no addresses.
    """
    visits = events.groupBy(F.sha2("user_ipaddress", 256).alias("ip_hash"), ip_number(F.col("user_ipaddress")).alias("address"),
                            "domain_userid").agg(F.count("*").alias("events"))
    located = range_lookup(visits, "address", ranges, "start_ip", "end_ip", ["country"])
    write_table(visits.select("ip_hash", "address").distinct().join(located, "address").select("ip_hash", "country"), map_path)
    countries = events.sparkSession.read.parquet(map_path)
    return visits.join(countries, "ip_hash", "left").groupBy("country").agg(
        F.sum("events").alias("events"), F.count_distinct("domain_userid").alias("visitors"))


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables


def ingest_web_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean typed events written partitioned by day; unusable rows written to a quarantine."""
    return ingest_events(_raw(spark, base_dir), new_scratch_dir(spark, "events-clean"),
                         new_scratch_dir(spark, "events-quarantine"))


def flatten_event_contexts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web page, experiment and namespace context columns of each clean event."""
    return flatten_contexts(clean_events(_raw(spark, base_dir)))


def web_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per tracker session."""
    return session_rollup(clean_events(_raw(spark, base_dir))).drop("app_id")


def _persons(events: DataFrame) -> DataFrame:
    return stitch_sessions(session_rollup(events), known_users(events))


def stitch_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person (known user, else cookie) and per-person session number of each session."""
    return _persons(clean_events(_raw(spark, base_dir)))


def page_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views grouped by app and cleaned page path."""
    return page_rollup(clean_events(_raw(spark, base_dir)))


def daily_user_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event counts per day, cookie and event name."""
    return daily_counts(clean_events(_raw(spark, base_dir)))


def active_users_28d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct persons in the last 28 days of each month, per app and for all apps."""
    events = clean_events(_raw(spark, base_dir))
    return active_users_last_28_days(events, _persons(events))


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly active cookies and next-week retention."""
    return weekly_retention(clean_events(_raw(spark, base_dir)))


def experiment_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily distinct cookies and events per experiment and variant."""
    return experiment_daily(clean_events(_raw(spark, base_dir)))


def session_duration_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 99th percentile session length per app and day."""
    return session_duration_quantiles(session_rollup(clean_events(_raw(spark, base_dir))))


NEW_BATCH_FROM = "2024-12-15 00:00:00"


def incremental_event_lookback(spark: SparkSession, base_dir: str, new_batch_from: str = NEW_BATCH_FROM,
                               lookback_days: int = 7) -> DataFrame:
    """Daily counts built from events uploaded before ``new_batch_from``, then refreshed for the
    days the later batch touches within the lookback; other days keep their earlier counts."""
    events_path, target_path = new_scratch_dir(spark, "events-by-day"), new_scratch_dir(spark, "daily-event-counts")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (clean_events(_raw(spark, base_dir)).select("event_id", "event_name", "domain_userid", "_uploaded_at", "event_date")
        .repartitionByRange(n, "event_date", "event_id").write.mode("errorifexists").partitionBy("event_date").parquet(events_path))
    events = spark.read.parquet(events_path)
    # Upload times are epoch seconds; the cut-over is a UTC wall-clock time, converted here without
    # the session time zone.
    cut = F.lit(dt.datetime.fromisoformat(new_batch_from).replace(tzinfo=dt.timezone.utc).timestamp())
    old = events.filter(F.col("_uploaded_at") < cut)
    new = events.filter(F.col("_uploaded_at") >= cut)
    (day_event_counts(old).select("event_name", "events", "users", "event_date")
        .write.mode("errorifexists").partitionBy("event_date").parquet(target_path))
    return refresh_day_counts(target_path, events_path, new, lookback_days)


EXPORT_START = "2024-11-01 00:00:00"
EXPORT_END = "2024-11-30 23:59:59.999999"


def export_events_csv_window(spark: SparkSession, base_dir: str, start: str = EXPORT_START,
                             end: str = EXPORT_END) -> DataFrame:
    """Clean events of an inclusive time window, exported as headed CSV files."""
    return export_window_csv(clean_events(_raw(spark, base_dir)), start, end, new_scratch_dir(spark, "events-csv"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_TRACKER_TIME_SQL = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}') "
                     "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S.%g') END")

CLEAN_EVENTS_SQL = f"""
parsed AS (
  SELECT *, {_TRACKER_TIME_SQL.format(c="collector_tstamp")} AS collector_at,
            {_TRACKER_TIME_SQL.format(c="derived_tstamp")} AS derived_at,
            count(*) OVER (PARTITION BY event_id) AS copies
  FROM web_events),
clean AS (
  SELECT * EXCLUDE (derived_at, copies),
         CASE WHEN derived_at > TIMESTAMP '{EPOCH_DAY_END}' THEN derived_at ELSE collector_at END AS event_at,
         CAST(CASE WHEN derived_at > TIMESTAMP '{EPOCH_DAY_END}' THEN derived_at ELSE collector_at END AS DATE)
           AS event_date
  FROM parsed WHERE collector_at IS NOT NULL AND copies = 1)
"""

INGEST_WEB_EVENTS_SQL = "WITH " + CLEAN_EVENTS_SQL + """
SELECT event_id, event_at, collector_at, event_date, event_name, app_id, domain_userid, domain_sessionid, user_id,
       page_url, contexts, unstruct_event
FROM clean
"""

ROUTE_CONTEXT_SQL = ("list_filter(CAST(j->'data' AS JSON[]), lambda x: regexp_extract(x->>'schema', '([^/]*)/jsonschema', 1) = '{k}')"
              "[1]->'data'->>'{f}'")

FLATTEN_EVENT_CONTEXTS_SQL = "WITH " + CLEAN_EVENTS_SQL + f""",
p AS (SELECT event_id, try(json(contexts)) AS j FROM clean)
SELECT event_id,
  {ROUTE_CONTEXT_SQL.format(k="web_page", f="id")} AS web_page_id,
  {ROUTE_CONTEXT_SQL.format(k="experiment", f="experiment")} AS experiment_name,
  {ROUTE_CONTEXT_SQL.format(k="experiment", f="variant")} AS experiment_variant,
  TRY_CAST({ROUTE_CONTEXT_SQL.format(k="namespace", f="namespace_id")} AS BIGINT) AS namespace_id,
  {ROUTE_CONTEXT_SQL.format(k="namespace", f="plan")} AS plan_name,
  TRY_CAST({ROUTE_CONTEXT_SQL.format(k="namespace", f="is_trial")} AS BOOLEAN) AS is_trial,
  j IS NULL AS context_error
FROM p
"""

_SESSIONS_SQL = """
sessions AS (
  SELECT domain_sessionid,
         arg_min(domain_userid, (event_at, event_id)) AS domain_userid,
         arg_min(app_id, (event_at, event_id)) AS app_id,
         min(event_at) AS started_at, max(event_at) AS ended_at,
         count(*) FILTER (WHERE event_name = 'page_view') AS page_views, count(*) AS events,
         10 * count(*) FILTER (WHERE event_name = 'page_ping') AS engaged_seconds,
         arg_min(page_url, (event_at, event_id)) FILTER (WHERE event_name = 'page_view') AS entry_url,
         arg_max(page_url, (event_at, event_id)) FILTER (WHERE event_name = 'page_view') AS exit_url
  FROM clean GROUP BY domain_sessionid)
"""

WEB_SESSIONS_SQL = "WITH " + CLEAN_EVENTS_SQL + "," + _SESSIONS_SQL + """
SELECT domain_sessionid, domain_userid, started_at, ended_at, page_views, events, engaged_seconds, entry_url, exit_url
FROM sessions
"""

_PERSONS_SQL = """
known AS (SELECT domain_userid, arg_max(user_id, (event_at, event_id)) AS known_user
          FROM clean WHERE user_id IS NOT NULL GROUP BY domain_userid),
persons AS (
  SELECT s.domain_sessionid, coalesce(k.known_user, s.domain_userid) AS person_id, k.known_user IS NOT NULL AS is_known,
         CAST(row_number() OVER (PARTITION BY coalesce(k.known_user, s.domain_userid)
                                 ORDER BY s.started_at, s.domain_sessionid) AS INTEGER) AS session_number
  FROM sessions s LEFT JOIN known k USING (domain_userid))
"""

STITCH_IDENTITY_SQL = "WITH " + CLEAN_EVENTS_SQL + "," + _SESSIONS_SQL + "," + _PERSONS_SQL + """
SELECT * FROM persons
"""

PAGE_DIMENSION_SQL = "WITH " + CLEAN_EVENTS_SQL + r""",
pv AS (
  SELECT app_id, domain_userid, event_at,
         regexp_extract(page_url, '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)', 1) AS p0
  FROM clean WHERE event_name = 'page_view'),
p1 AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(CASE WHEN p0 = '' THEN '/' ELSE p0 END,
                    '/\d{4}/\d{2}/\d{2}/', '/', 'g'), '[0-9]', '', 'g'), '\.html$', '') AS p2 FROM pv)
SELECT app_id, CASE WHEN p2 = '/' THEN p2 ELSE regexp_replace(p2, '/$', '') END AS page_path,
       count(*) AS views, count(DISTINCT domain_userid) AS visitors, min(event_at) AS first_seen
FROM p1 GROUP BY ALL
"""

DAILY_USER_EVENTS_SQL = "WITH " + CLEAN_EVENTS_SQL + """
SELECT event_date, domain_userid, event_name, count(*) AS events FROM clean GROUP BY ALL
"""

ACTIVE_USERS_28D_SQL = "WITH " + CLEAN_EVENTS_SQL + "," + _SESSIONS_SQL + "," + _PERSONS_SQL + """,
act AS (
  SELECT CAST(date_trunc('month', c.event_date) AS DATE) AS month, c.app_id, p.person_id
  FROM clean c JOIN persons p USING (domain_sessionid)
  WHERE c.event_date >= last_day(c.event_date) - INTERVAL 27 DAY)
SELECT month, app_id, count(DISTINCT person_id) AS active_users FROM act GROUP BY ALL
UNION ALL
SELECT month, 'all', count(DISTINCT person_id) FROM act GROUP BY ALL
"""

USER_RETENTION_SQL = "WITH " + CLEAN_EVENTS_SQL + """,
uw AS (SELECT DISTINCT CAST(date_trunc('week', event_date) AS DATE) AS week, domain_userid FROM clean)
SELECT a.week, count(*) AS active_users, count(b.week) AS retained_users,
       CAST(count(b.week) AS DOUBLE) / count(*) AS retention
FROM uw a LEFT JOIN uw b ON b.domain_userid = a.domain_userid AND b.week = a.week + INTERVAL 7 DAY
GROUP BY a.week
"""

EXPERIMENT_EXPOSURE_SQL = "WITH " + CLEAN_EVENTS_SQL + f""",
p AS (SELECT event_id, event_date, domain_userid, try(json(contexts)) AS j FROM clean),
x AS (SELECT event_date, domain_userid, {ROUTE_CONTEXT_SQL.format(k="experiment", f="experiment")} AS experiment_name,
             {ROUTE_CONTEXT_SQL.format(k="experiment", f="variant")} AS experiment_variant FROM p)
SELECT event_date, experiment_name, experiment_variant, count(DISTINCT domain_userid) AS users, count(*) AS events
FROM x WHERE experiment_name IS NOT NULL GROUP BY ALL
"""

INCREMENTAL_EVENT_LOOKBACK_SQL = "WITH " + CLEAN_EVENTS_SQL + f""",
c AS (SELECT *, _uploaded_at >= epoch(TIMESTAMP '{NEW_BATCH_FROM}') AS is_new FROM clean),
days AS (SELECT DISTINCT event_date FROM c WHERE is_new
         AND event_date >= (SELECT max(event_date) FROM c WHERE is_new) - INTERVAL 7 DAY),
target AS (SELECT event_date, event_name, count(*) AS events, count(DISTINCT domain_userid) AS users
           FROM c WHERE NOT is_new AND event_date NOT IN (SELECT event_date FROM days) GROUP BY ALL),
fresh AS (SELECT event_date, event_name, count(*) AS events, count(DISTINCT domain_userid) AS users
          FROM c WHERE event_date IN (SELECT event_date FROM days) GROUP BY ALL)
SELECT * FROM target UNION ALL SELECT * FROM fresh
"""

EXPORT_EVENTS_CSV_WINDOW_SQL = "WITH " + CLEAN_EVENTS_SQL + f"""
SELECT event_id, event_at, event_name, domain_userid, page_url FROM clean
WHERE event_at BETWEEN TIMESTAMP '{EXPORT_START}' AND TIMESTAMP '{EXPORT_END}'
"""
