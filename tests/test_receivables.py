import pytest
from pyspark.sql import functions as F

from fathom.plans import receivables as AR
from tests.compare import assert_matches_sql, assert_unique

CASES = [
    (AR.receivables_aging, AR.RECEIVABLES_AGING_SQL, ["account_id", "currency", "bucket"]),
    (AR.receivables_rollforward, AR.RECEIVABLES_ROLLFORWARD_SQL, ["currency", "month"]),
    (AR.dso_cei, AR.DSO_CEI_SQL, ["currency", "month"]),
    (AR.collections_cohorts, AR.COLLECTIONS_COHORTS_SQL, ["currency", "cohort_month", "months_after"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, keys):
    df = job(spark, sf001)
    assert_unique(df, keys)
    assert assert_matches_sql(df, sql, sf001, keys, tol=1e-9 if job is AR.dso_cei else 0.011) > 0


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql, keys):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, keys, tol=1e-9 if job is AR.dso_cei else 0.011)


def test_rollforward_law(spark, sf001):
    rf = AR.receivables_rollforward(spark, sf001)
    bad = rf.filter(F.col("closing") != F.col("opening") + F.col("billed") - F.col("collected") - F.col("refunded"))
    assert bad.count() == 0
    w = rf.selectExpr("currency", "month", "opening",
                      "lag(closing) over (partition by currency order by month) as prev")
    assert w.filter("prev is not null and prev <> opening").count() == 0
