import datetime as dt

import pytest

from fathom.plans import journeys, people
from tests.compare import assert_matches_sql, data_dir

CASES = [
    (journeys.purchase_funnel, journeys.PURCHASE_FUNNEL_SQL, ["app_id", "step"]),
    (journeys.lead_to_revenue, journeys.LEAD_TO_REVENUE_SQL, ["person_id"]),
    (people.support_throughput, people.SUPPORT_THROUGHPUT_SQL, ["month", "channel"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, keys, scale):
    base = data_dir(scale)
    assert assert_matches_sql(job(spark, base), sql, base, keys, tol=1e-9) > 0


def test_companies_match_by_letters_and_digits(spark, tmp_path):
    """The companies are made up for the test."""
    customers = spark.createDataFrame([("c1", "Acme - Inc."), ("c2", "ACMEinc"), ("c3", "Twice"), ("c4", "--"), ("c5", "Nobody")], "customer_id string, customer_name string")
    accounts = spark.createDataFrame([("a1", "acme inc"), ("a2", "twice"), ("a3", "TWICE!"), ("a4", "?"), ("a5", "Other"), ("a6", "other")], "account_id string, account_name string")
    got = {r.customer_id: (r.status, r.account_id, r.candidates) for r in journeys.match_companies(customers, accounts, f"{tmp_path}/review").collect()}
    assert got == {"c1": ("matched", "a1", 1), "c2": ("matched", "a1", 1), "c3": ("ambiguous", None, 2), "c4": ("unmatched", None, 0), "c5": ("unmatched", None, 0)}
    assert sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/review").collect()) == [("twice", "a2"), ("twice", "a3")]


def test_blend_takes_each_system_on_its_side(spark):
    """Records of two HR systems, made up for the test."""
    day = dt.datetime
    rows = [("r1", "e", dt.date(2022, 1, 1), "old", day(2022, 1, 2)), ("r2", "e", dt.date(2022, 1, 1), "old", day(2023, 1, 2)), ("r3", "e", dt.date(2022, 1, 1), "new", day(2024, 1, 2)),
            ("r4", "e", dt.date(2022, 6, 16), "old", day(2022, 1, 2)), ("r5", "e", dt.date(2022, 6, 16), "new", day(2022, 1, 2)), ("r6", "e", dt.date(2022, 6, 16), "new", day(2022, 6, 16))]
    records = spark.createDataFrame(rows, "record_id string, employee_id string, effective_date date, source_system string, uploaded_at timestamp_ntz")
    assert sorted(r.record_id for r in people.blend_systems(records, dt.date(2022, 6, 16)).collect()) == ["r1", "r6"]
