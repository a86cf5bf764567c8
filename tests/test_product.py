import datetime as dt

import pytest
from pyspark.sql import functions as F

from fathom.plans import product as P
from fathom.plans.clickstream import clean_events
from fathom.sources.tables import read_table
from tests.compare import assert_unique

JOBS = [
    (P.namespace_monthly_events, ["namespace_id", "month"]),
    (P.namespace_onboarding, ["namespace_id"]),
    (P.event_metric_counts, ["metric", "month"]),
    (P.ping_metrics_wide, ["ping_id"]),
    (P.installation_seat_usage, ["installation_id"]),
    (P.opportunity_stage_funnel, ["opportunity_id", "stage_name"]),
    (P.ticket_cycle_time, ["ticket_id"]),
    (P.sla_rolling_3m, ["month"]),
    (P.owner_email_segments, ["account_id"]),
]


@pytest.mark.parametrize("job,keys", JOBS, ids=[j[0].__name__ for j in JOBS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_run_with_unique_keys(spark, job, keys, scale):
    import os
    df = job(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    assert_unique(df, keys)
    if scale == "sf0.01":
        assert df.count() > 0


def test_namespace_rollup_counts_match_events(spark, sf001):
    out = P.namespace_monthly_events(spark, sf001)
    total = out.agg(F.sum("events")).first()[0]
    ctx = clean_events(read_table(spark, sf001, "web_events")).filter(F.col("contexts").contains("/namespace/jsonschema"))
    assert total <= ctx.count() and total > 0
    assert out.filter(F.col("active_days") > 31).count() == 0


def test_cumulative_metric_counts(spark, sf001):
    out = P.event_metric_counts(spark, sf001).toPandas().sort_values(["metric", "month"])
    for _, g in out.groupby("metric"):
        assert list(g.cumulative_count) == list(g.monthly_count.cumsum())


def test_seat_usage_splits_users(spark, sf001):
    out = P.installation_seat_usage(spark, sf001)
    assert out.filter(F.col("paid_users") + F.col("free_users") != F.col("users")).count() == 0
    assert out.filter(F.col("paid_users") > F.col("seats")).count() == 0


def test_rolling_ratio_and_spread(spark):
    df = spark.createDataFrame([(dt.date(2024, m, 1), n, 10) for m, n in [(1, 10), (2, 5), (3, 0), (4, 10)]],
                               "month date, met int, n int")
    got = {r.month.month: r.ratio for r in P.rolling_ratio(df, "month", "met", "n", 3).collect()}
    assert got[3] == pytest.approx(15 / 30) and got[4] == pytest.approx(15 / 30) and got[1] == 1.0


def test_usage_allocation(spark):
    pool = spark.createDataFrame([(dt.date(2024, 1, 1), 100.0)], "day date, cost double")
    usage = spark.createDataFrame([(dt.date(2024, 1, 1), "a", 3.0), (dt.date(2024, 1, 1), "b", 1.0)], "day date, team string, usage double")
    got = {r.team: r.allocated_cost for r in P.allocate_by_usage(pool, usage, ["day"], "team").collect()}
    assert got == {"a": 75.0, "b": 25.0}


def test_contacts_references_redaction_entitlements(spark, sf001):
    # Made-up contacts and notes for the test.
    c = spark.createDataFrame([("a@gmail.com", "VP Sales"), ("b@acme.io", "Senior Engineer"), (None, None),
                               ("c@mailinator.com", "Director")], "email string, title string")
    got = [(r.email_class, r.job_level) for r in P.segment_contacts(c, "email", "title").collect()]
    assert got == [("personal", "executive"), ("business", "individual contributor"), ("missing", None), ("bulk", "manager")]
    notes = spark.createDataFrame([("n1", "see https://x.test/a and 006000000000001AAA"), ("n2", None)], "id string, text string")
    refs = {r.id: (r.links, r.opportunities) for r in P.extract_references(notes, "text", {"opportunities": r"006[0-9A-Za-z]{15}"}).collect()}
    assert refs == {"n1": (["https://x.test/a"], ["006000000000001AAA"]), "n2": ([], [])}
    from fathom.plans.privacy import subject_hash
    hist = spark.createDataFrame([("1", "Acme", " A@x.test"), ("2", "Beta", "b@x.test"), ("3", None, "a@X.test")], "id string, name string, email string")
    req = hist.filter("id = '1'").select(subject_hash(F.col("email")).alias("email_hash"))
    once = P.redact_history(hist, req, "email", ["name"], subject_hash)
    red = {r.id: (r.name, r.email) for r in once.collect()}
    assert red["1"] == red["3"] == ("GDPR Redacted", req.first().email_hash) and red["2"] == ("Beta", "b@x.test")
    assert P.redact_history(once, req, "email", ["name"], subject_hash).exceptAll(once).count() == 0
    grants = spark.createDataFrame([("u1", "EMEA"), ("u2", "AMER")], "user_id string, geo string")
    data = spark.createDataFrame([("EMEA", 1), ("AMER", 2)], "region string, v int")
    assert P.filter_by_entitlement(data, grants, "u1", "region").count() == 1
    assert P.check_table_minimums(spark, sf001).count() == 0 and P.check_table_schema(spark, sf001).count() == 0
    assert P.check_schema(spark, sf001, {"no_such_table": ["x"], "pings": ["nope"]}).count() == 2


def test_warehouse_counters(spark, sf001):
    out = {r.counter: (r.value, r.error) for r in P.warehouse_counters(spark, sf001).collect()}
    assert set(out) == set(P.warehouse_counter_definitions()) and all(e is None for _, e in out.values())
    assert out["tracker_events"][0] == read_table(spark, sf001, "web_events").count()


def test_event_facts_plan_matches_versions(spark, sf001):
    facts = P.namespace_event_facts(spark, sf001).toPandas()
    assert len(facts) > 0 and set(facts.event_source) == {"tracker", "namespace_history"}
    v = read_table(spark, sf001, "namespace_versions").toPandas()
    v["p"] = v.plan_name.str.strip().str.lower()
    checked = 0
    for e in facts.itertuples():
        c = v[(v.namespace_id == e.namespace_id) & (v.valid_from <= e.event_at)]
        if len(c) == 0:
            assert e.plan_at_event is None
            continue
        top = c[c.valid_from == c.valid_from.max()]
        if len(top) > 1:
            continue  # versions starting at the same instant: either is in force
        row = top.iloc[0]
        in_force = row.valid_to is None or row.valid_to != row.valid_to or e.event_at < row.valid_to
        assert e.plan_at_event == (row.p if in_force else None), (e, row)
        checked += 1
    assert checked > 0


def test_follow_up_cases_follow_their_rules(spark, sf001):
    cases = P.account_follow_up_cases(spark, sf001)
    assert_unique(cases, ["account_id", "case_type"])
    facts = P.follow_up_facts(spark, sf001).toPandas().set_index("account_id")
    got = cases.toPandas()
    assert len(got) > 0
    for c in got.itertuples():
        f = facts.loc[c.account_id]
        if c.case_type == "collections":
            assert f.overdue_90 > 0
        if c.case_type in ("renewal_outreach", "renewal_at_risk"):
            assert f.days_to_renewal <= P.RENEWAL_WINDOW_DAYS
        if c.case_type in ("low_adoption", "renewal_at_risk"):
            assert f.health_band == "Red"
    n_collect = int((facts.overdue_90.fillna(0) > 0).sum())
    assert (got.case_type == "collections").sum() == n_collect


@pytest.mark.parametrize("job,sql,keys", [
    (P.namespace_onboarding, P.NAMESPACE_ONBOARDING_SQL, ["namespace_id"]),
    (P.ticket_cycle_time, P.TICKET_CYCLE_TIME_SQL, ["ticket_id"]),
], ids=["namespace_onboarding", "ticket_cycle_time"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, keys, scale):
    import os
    from tests.compare import assert_matches_sql
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(job(spark, base), sql, base, keys, tol=1e-6)


@pytest.mark.parametrize("job,sql,keys", [
    (P.event_metric_counts, P.EVENT_METRIC_COUNTS_SQL, ["metric", "month"]),
    (P.opportunity_stage_funnel, P.OPPORTUNITY_STAGE_FUNNEL_SQL, ["opportunity_id", "stage_name"]),
    (P.sla_rolling_3m, P.SLA_ROLLING_3M_SQL, ["month"]),
], ids=["event_metric_counts", "opportunity_stage_funnel", "sla_rolling_3m"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_more_reference_sql(spark, job, sql, keys, scale):
    import os
    from tests.compare import assert_matches_sql
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(job(spark, base), sql, base, keys, tol=1e-6)
