import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from fathom.operators.history import latest_per_key
from fathom.plans import clickstream as C
from fathom.sources.tables import read_table
from fathom.streaming import jobs as J


def _same(a, b):
    def rows(df):
        return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)
    assert rows(a) == rows(b)


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_ingest_keeps_every_timed_row(spark, base):
    got = J.stream_ingest_events(spark, base)
    want = (C.classify_events(C._raw(spark, base)).filter(F.col("collector_at").isNotNull())
             .select(*J.INGEST_COLUMNS))
    _same(got, want)


def test_daily_counts_equal_batch(spark, base):
    _same(J.stream_daily_counts(spark, base), C.daily_user_events(spark, base))


def test_dedupe_keeps_earliest_on_time_copy(spark, base):
    timed = C.classify_events(C._raw(spark, base)).filter(F.col("collector_at").isNotNull())
    on_time = timed.filter(F.col("collector_at") <= F.timestamp_add("DAY", F.lit(7), F.col("event_at")))
    want = latest_per_key(on_time.select("event_id", "event_at", "collector_at", "event_name", "_uploaded_at"),
                          ["event_id"], ["collector_at", "_uploaded_at"], largest=False).drop("_uploaded_at")
    _same(J.stream_dedupe_late(spark, base), want)


def test_sessions_equal_brute_force(spark, base):
    got = sorted((r.domain_userid, r.session_start, r.session_end, r.events)
                 for r in J.stream_sessions_gap(spark, base).collect())
    ev = C.clean_events(C._raw(spark, base)).select("domain_userid", "event_at").toPandas()
    want = []
    gap = dt.timedelta(minutes=30)
    for user, g in ev.sort_values(["domain_userid", "event_at"]).groupby("domain_userid"):
        times = list(g.event_at)
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if t - last > gap:
                want.append((user, start.to_pydatetime(), (last + gap).to_pydatetime(), n))
                start, n = t, 0
            last = t
            n += 1
        want.append((user, start.to_pydatetime(), (last + gap).to_pydatetime(), n))
    assert got == sorted(want)


def test_sliding_users_within_error(spark, base):
    got = {r.window_start.date(): (r.users_approx, r.window_end) for r in J.stream_sliding_active_users(spark, base).collect()}
    ev = C.clean_events(C._raw(spark, base)).select("event_date", "domain_userid").toPandas()
    days = sorted(set(ev.event_date))
    starts = {d - dt.timedelta(days=k) for d in days for k in range(7)}
    assert set(got) == starts
    for s in starts:
        exact = ev[(ev.event_date >= s) & (ev.event_date < s + dt.timedelta(days=7))].domain_userid.nunique()
        approx, end = got[s]
        assert abs(approx - exact) <= max(1, 0.05 * exact), (s, approx, exact)
        assert end.date() == s + dt.timedelta(days=7)


def test_account_upsert_is_latest_row(spark, base):
    loads = read_table(spark, base, "crm_account_loads").select(*J.UPSERT_COLUMNS)
    _same(J.stream_account_upsert(spark, base), latest_per_key(loads, ["account_id"], ["last_modified_at", "_uploaded_at"]))


def test_correlated_logs_respect_the_bound(spark, sf001):
    out = J.stream_correlate_logs(spark, sf001)
    assert out.count() > 0
    bad = out.filter((F.col("access_at") < F.col("download_at"))
                     | (F.col("access_at") > F.timestamp_add("MINUTE", F.lit(30), F.col("download_at"))))
    assert bad.count() == 0


def test_correlation_finds_rows_that_arrive_late(spark, tmp_path):
    # Made-up clicks and views. The second file brings a view from four days before the newest row of the first one.
    schema = "kind string, id string, at timestamp_ntz"
    loads = [[("click", "c1", dt.datetime(2024, 5, 1, 10, 0)), ("view", "v1", dt.datetime(2024, 5, 5)), ("click", "c2", dt.datetime(2024, 5, 5))],
             [("view", "v2", dt.datetime(2024, 5, 1, 10, 20)), ("view", "v3", dt.datetime(2024, 5, 1, 10, 40))]]
    for rows in loads:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "src"))
        events = spark.readStream.schema(schema).parquet(str(tmp_path / "src"))
        side = lambda kind, name: events.filter(F.col("kind") == kind).select(
            F.lit("s").alias("correlation_id"), F.col("id").alias(f"{name}_id"), F.col("at").alias(f"{name}_at"), F.lit("u").alias("target_url" if kind == "click" else "page_url"))
        J.correlate_stream(side("click", "download"), side("view", "access"), str(tmp_path / "out"), str(tmp_path / "cp"))
    got = {(r.download_id, r.access_id) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == {("c1", "v2"), ("c2", "v1")}


def test_restart_neither_loses_nor_repeats(spark, sf001, tmp_path):
    # Split the raw table into several files, stream the first ones, then the rest after a restart.
    src = str(tmp_path / "src")
    raw = C._raw(spark, sf001)
    staged = str(tmp_path / "staged")
    raw.repartition(6).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.makedirs(os.path.join(src, "web_events.parquet"))
    for f in files[:3]:
        shutil.copy(os.path.join(staged, f), os.path.join(src, "web_events.parquet", f))
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    J.clean_counts_stream(J.stream_table(spark, src, "web_events", max_files_per_trigger=1), J.COUNT_KEYS, out, cp)
    for f in files[3:]:
        shutil.copy(os.path.join(staged, f), os.path.join(src, "web_events.parquet", f))
    J.clean_counts_stream(J.stream_table(spark, src, "web_events", max_files_per_trigger=2), J.COUNT_KEYS, out, cp)
    J.clean_counts_stream(J.stream_table(spark, src, "web_events"), J.COUNT_KEYS, out, cp)  # nothing new: a no-op
    got = J.read_counts(spark, out)
    _same(got.select(*J.COUNT_KEYS, "events"), C.daily_user_events(spark, sf001))
    clean, quarantine, cp2 = str(tmp_path / "clean"), str(tmp_path / "q"), str(tmp_path / "cp2")
    J.ingest_stream(J.stream_table(spark, src, "web_events", max_files_per_trigger=2), clean, quarantine, cp2)
    J.ingest_stream(J.stream_table(spark, src, "web_events"), clean, quarantine, cp2)
    assert spark.read.parquet(clean).count() + spark.read.parquet(quarantine).count() == raw.count()


def test_later_copies_take_events_back(spark, tmp_path):
    # Made-up events: "a" comes back in a later batch and "b" in the same one; rows without an id are events of their own.
    def batch(*rows):
        return spark.createDataFrame([(i, f"2024-01-0{d} 10:00:00.000", None, "u", "view") for i, d in rows],
                                     "event_id string, collector_tstamp string, derived_tstamp string, domain_userid string, event_name string")

    seen = str(tmp_path / "seen")
    batches = [batch(("a", 1), ("b", 1), ("b", 2), ("c", 1), (None, 3), (None, 3)), batch(("a", 2), ("b", 1), ("d", 2)), batch(("a", 1), ("d", 2))]
    want = [[(1, 1), (1, 1), (3, 1), (3, 1)], [(1, -1), (2, 1)], [(2, -1)]]
    for number in (0, 1, 1, 2, 1):  # with replays
        got = J.clean_event_changes(batches[number], seen, number).collect()
        assert sorted((r.event_date.day, r.change) for r in got) == want[number]


def test_replayed_batch_is_applied_once(spark, tmp_path):
    from fathom.streaming.merge import merge_batch, read_target
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")

    def add(x):
        return x.groupBy("k").agg(F.sum("n").alias("n"))

    target = str(tmp_path / "t")
    merge_batch(df, target, ["k"], 4, 0, add)
    merge_batch(df, target, ["k"], 4, 1, add)
    merge_batch(df, target, ["k"], 4, 1, add)  # a replay of batch 1
    assert sorted(tuple(r) for r in read_target(spark, target).collect()) == [("a", 2), ("b", 4)]


SQL_CASES = [
    (J.stream_ingest_events, J.STREAM_INGEST_EVENTS_SQL, ["event_id", "event_at", "collector_at"]),
    (J.stream_dedupe_late, J.STREAM_DEDUPE_LATE_SQL, ["event_id"]),
    (J.stream_daily_counts, J.STREAM_DAILY_COUNTS_SQL, ["event_date", "domain_userid", "event_name"]),
    (J.stream_sessions_gap, J.STREAM_SESSIONS_GAP_SQL, ["domain_userid", "session_start"]),
    (J.stream_account_upsert, J.STREAM_ACCOUNT_UPSERT_SQL, ["account_id"]),
]


@pytest.mark.parametrize("job,sql,keys", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, base, job, sql, keys):
    from tests.compare import assert_matches_sql
    assert_matches_sql(job(spark, base), sql, base, keys, tol=1e-9)
