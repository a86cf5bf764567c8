import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fathom.plans import subscriptions as U
from tests.compare import assert_matches_sql, assert_unique

CASES = [
    (U.link_renewals, U.LINK_RENEWALS_SQL, ["predecessor", "successor"]),
    (U.subscription_lineage, U.SUBSCRIPTION_LINEAGE_SQL, ["subscription_name", "ultimate_parent"]),
    (U.lineage_retention, U.LINEAGE_RETENTION_SQL, ["subscription_name", "month"]),
    (U.arr_as_reported, U.ARR_AS_REPORTED_SQL, ["account_id", "month"]),
    (U.reconcile_accounts_subscriptions, U.RECONCILE_ACCOUNTS_SUBSCRIPTIONS_SQL, ["account_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, keys):
    df = job(spark, sf001)
    assert_unique(df, keys)
    assert assert_matches_sql(df, sql, sf001, keys) > 0


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql, keys):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, keys)


def test_lineage_on_made_up_graph(spark):
    # Made-up subscriptions: a chain with a branch, a pure cycle with a tail, and a self-loop.
    rows = [("A", "B"), ("B", "C, D"), ("C", None), ("D", "A"), ("X", "Y"), ("Y", "Z,X"), ("Z", None),
            ("S", "S")]
    versions = spark.createDataFrame(
        [(f"{n}-1", n, 1, "acc", "Active", None, None, r, False) for n, r in rows],
        "subscription_id string, subscription_name string, version int, account_id string, status string, "
        "term_start_date date, term_end_date date, renewal_subscription_names string, is_deleted boolean")
    got = {(r.subscription_name, r.ultimate_parent): (r.depth, r.lineage) for r in U.lineage(versions).collect()}
    # A has an incoming edge (from D), so the A-B-D cycle has no start: its smallest name leads.
    assert got[("A", "A")] == (0, "A") and got[("C", "A")] == (2, "A,B,C") and got[("D", "A")] == (2, "A,B,D")
    assert got[("Z", "X")] == (2, "X,Y,Z") and got[("S", "S")] == (0, "S")
    assert len(got) == 8


def _base_brute(versions: pd.DataFrame, start: dt.date, end: dt.date) -> set:
    v = versions[~versions.is_deleted].copy()
    v["kf"] = pd.to_datetime(v.created_at).dt.date
    v = v.sort_values(["subscription_name", "created_at", "version", "subscription_id"])
    events = set()
    for name, g in v.groupby("subscription_name"):
        recs = g.to_dict("records")
        prev = False
        day = start - dt.timedelta(days=1)
        runs = 0
        first_in = None
        while day <= end:
            known = [r for r in recs if r["kf"] <= day]
            cur = known[-1] if known else None
            inb = bool(cur and cur["status"] == "Active" and cur["term_end_date"] is not None
                       and cur["term_start_date"] <= day <= cur["term_end_date"])
            if day >= start and inb != prev:
                events.add((day, name, "entered" if inb else "left"))
            prev = inb
            day += dt.timedelta(days=1)
    return events


def test_renewal_base_changes_brute_force(spark, sf001):
    versions = U._versions(spark, sf001)
    got = {(r.day, r.subscription_name, r.change) for r in
           U.renewable_base_changes(versions, dt.date(2024, 3, 1), dt.date(2024, 5, 31)).collect()}
    want = _base_brute(versions.toPandas(), dt.date(2024, 3, 1), dt.date(2024, 5, 31))
    assert got == want and len(got) > 0


def test_reports_cover_all_years_of_the_data(spark, sf001):
    starts = spark.read.parquet(f"{sf001}/rate_plan_charges.parquet").filter("charge_type = 'Recurring'")
    years = {r[0] for r in starts.select(F.year("effective_start_date")).distinct().collect()}
    assert len(years) > 1
    assert {r[0] for r in U.arr_as_reported(spark, sf001).select(F.year("month")).distinct().collect()} == years
    assert years <= {r[0] for r in U.renewal_base_changes(spark, sf001).select(F.year("day")).distinct().collect()}
