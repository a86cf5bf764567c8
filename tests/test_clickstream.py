import datetime as dt

import pytest
from pyspark.sql import functions as F

from fathom.plans import clickstream as C
from tests.compare import assert_matches_sql, assert_unique, duck

CASES = [
    (C.ingest_web_events, C.INGEST_WEB_EVENTS_SQL, ["event_id"]),
    (C.flatten_event_contexts, C.FLATTEN_EVENT_CONTEXTS_SQL, ["event_id"]),
    (C.web_sessions, C.WEB_SESSIONS_SQL, ["domain_sessionid"]),
    (C.stitch_identity, C.STITCH_IDENTITY_SQL, ["domain_sessionid"]),
    (C.page_dimension, C.PAGE_DIMENSION_SQL, ["app_id", "page_path"]),
    (C.daily_user_events, C.DAILY_USER_EVENTS_SQL, ["event_date", "domain_userid", "event_name"]),
    (C.active_users_28d, C.ACTIVE_USERS_28D_SQL, ["month", "app_id"]),
    (C.user_retention, C.USER_RETENTION_SQL, ["week"]),
    (C.experiment_exposure, C.EXPERIMENT_EXPOSURE_SQL, ["event_date", "experiment_name", "experiment_variant"]),
    (C.incremental_event_lookback, C.INCREMENTAL_EVENT_LOOKBACK_SQL, ["event_date", "event_name"]),
    (C.export_events_csv_window, C.EXPORT_EVENTS_CSV_WINDOW_SQL, ["event_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, keys):
    df = job(spark, sf001)
    assert_unique(df, keys)
    assert assert_matches_sql(df, sql, sf001, keys) > 0


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql, keys):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, keys)


def test_quarantine_holds_every_dropped_row(spark, sf001, tmp_path):
    raw = C._raw(spark, sf001)
    clean = C.ingest_events(raw, str(tmp_path / "clean"), str(tmp_path / "q"))
    q = C.read_quarantine(spark, str(tmp_path / "q"))
    assert clean.count() + q.count() == raw.count()
    assert {r.reason for r in q.select("reason").distinct().collect()} <= {"bad_time", "duplicate_id"}
    # A row whose time is bad and whose id repeats is quarantined as bad_time.
    both = (C.classify_events(raw).filter(F.col("collector_at").isNull())
             .join(raw.groupBy("event_id").count().filter("count > 1"), "event_id"))
    assert both.filter(F.col("reason") != "bad_time").count() == 0


def test_contexts_first_entity_wins_and_errors(spark):
    rows = [  # made-up tracker contexts for the test
        ("e1", '{"schema":"s","data":[{"schema":"iglu:x/experiment/jsonschema/1-0-0","data":{"experiment":"a",'
               '"variant":"v1"}},{"schema":"iglu:x/experiment/jsonschema/1-0-0","data":{"experiment":"b"}}]}'),
        ("e2", '{"schema":"s","data":[{"schema":"iglu:x/namespace/jsonschema/1-0-2","data":{"namespace_id":5,'
               '"plan":"free","is_trial":true}}'),
        ("e3", None),
        ("e4", '{"schema":"s","data":[{"schema":"iglu:x/namespace/jsonschema/1-0-2","data":{"namespace_id":5,'
               '"plan":"free","is_trial":true}}]}'),
    ]
    out = {r.event_id: r for r in C.flatten_contexts(spark.createDataFrame(rows, "event_id string, contexts string"))
           .collect()}
    assert (out["e1"].experiment_name, out["e1"].experiment_variant, out["e1"].context_error) == ("a", "v1", False)
    assert out["e2"].context_error and out["e2"].namespace_id is None
    assert out["e3"].context_error
    assert (out["e4"].namespace_id, out["e4"].plan_name, out["e4"].is_trial) == (5, "free", True)


def test_percentiles_within_one_percent_rank(spark, sf001):
    got = C.session_duration_percentiles(spark, sf001).toPandas()
    sessions = C.session_rollup(C.clean_events(C._raw(spark, sf001))).toPandas()
    sessions["d"] = (sessions.ended_at - sessions.started_at).dt.total_seconds()
    sessions["day"] = sessions.started_at.dt.date
    assert len(got) > 0
    for r in got.itertuples():
        d = sorted(sessions[(sessions.app_id == r.app_id) & (sessions.day == r.event_date)].d)
        assert len(d) == r.sessions
        for q, v in ((0.5, r.p50_seconds), (0.99, r.p99_seconds)):
            lo = sum(x < v - 1e-6 for x in d)
            hi = sum(x <= v + 1e-6 for x in d)
            target = q * len(d)
            slack = max(1.0, 0.01 * len(d))
            assert lo - slack <= target <= hi + slack, (r, q, v)


def test_export_files_are_headed_csv(spark, sf001, tmp_path):
    events = C.clean_events(C._raw(spark, sf001))
    out = C.export_window_csv(events, C.EXPORT_START, C.EXPORT_END, str(tmp_path / "csv"), max_rows_per_file=500)
    files = sorted((tmp_path / "csv").glob("*.csv"))
    assert len(files) >= out.count() // 500
    for f in files:
        lines = f.read_text().splitlines()
        assert lines[0] == "event_id,event_at,event_name,domain_userid,page_url"
        assert len(lines) - 1 <= 500


def test_only_the_files_of_wanted_days_are_read(spark, tmp_path):
    from fathom.sources.tables import read_partitions

    spark.range(30).selectExpr("id", "date_add(date'2024-01-01', cast(id as int)) as day").write.partitionBy("day").parquet(f"{tmp_path}/t")
    some = read_partitions(spark, f"{tmp_path}/t", "day", [dt.date(2024, 1, 2), dt.date(2024, 1, 9)])
    assert sorted(r.id for r in some.collect()) == [1, 8]
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_raw_events_are_not_shuffled_for_repeated_ids(spark, sf001):
    """The repeated ids are written first, so a plan knows that they are few before it runs."""
    plan = C.classify_events(C._raw(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_sessions_are_numbered_without_their_pages(spark, sf001, monkeypatch):
    ranked = []
    monkeypatch.setattr(C, "distributed_rank", lambda df, *rest: ranked.append(df.columns) or df.withColumn("session_number", F.lit(1)))
    events = C.clean_events(C._raw(spark, sf001))
    C._persons(events)
    assert ranked == [["domain_sessionid", "person_id", "is_known", "started_at"]]
