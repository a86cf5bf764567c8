import pytest

from fathom.plans import revenue as R
from tests.compare import assert_matches_sql, assert_unique

CASES = [
    (R.mrr_by_month, R.MRR_BY_MONTH_SQL, ["subscription_name", "month"]),
    (R.mrr_by_day, R.MRR_BY_DAY_SQL, ["account_id", "day"]),
    (R.arr_waterfall, R.ARR_WATERFALL_SQL, ["account_id", "month"]),
    (R.arr_change_reasons, R.ARR_CHANGE_REASONS_SQL, ["subscription_name", "month"]),
    (R.net_gross_retention, R.NET_GROSS_RETENTION_SQL, ["account_id", "month"]),
    (R.retention_reasons, R.RETENTION_REASONS_SQL, ["account_id", "month"]),
    (R.available_to_renew, R.AVAILABLE_TO_RENEW_SQL, ["subscription_name"]),
    (R.segment_by_arr, R.SEGMENT_BY_ARR_SQL, ["account_id"]),
    (R.discount_analysis, R.DISCOUNT_ANALYSIS_SQL, ["charge_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, keys):
    df = job(spark, sf001)
    assert_unique(df, keys)
    assert assert_matches_sql(df, sql, sf001, keys) > 0


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql, keys):
    df = job(spark, odd_dir)
    assert_matches_sql(df, sql, odd_dir, keys)


def test_waterfall_balances(spark, sf001):
    from pyspark.sql import functions as F
    wf = R.arr_waterfall(spark, sf001)
    bad = (wf.groupBy("account_id").agg(F.sum("delta_arr").alias("s"),
                                        F.max_by("arr", "month").alias("last"))
             .filter((F.col("s") != F.col("last")) | (F.col("last") != 0)))
    assert bad.count() == 0


def test_change_reasons_law(spark, sf001):
    from pyspark.sql import functions as F
    r = R.arr_change_reasons(spark, sf001)
    off = r.filter(F.abs(F.col("seat_effect") + F.col("price_effect") + F.col("tier_effect") - F.col("delta_arr")) > 0.02)
    assert off.count() == 0
