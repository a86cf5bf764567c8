import datetime as dt

import pytest
from pyspark.sql import functions as F

from fathom.plans import revenue as R
from fathom.plans import sales as S
from tests.compare import assert_matches_sql, assert_unique

CASES = [
    (S.opportunity_state_history, S.OPPORTUNITY_STATE_HISTORY_SQL, ["opportunity_id", "valid_from"]),
    (S.stage_entry_dates, S.STAGE_ENTRY_DATES_SQL, ["opportunity_id", "stage_name"]),
    (S.lead_funnel_velocity, S.LEAD_FUNNEL_VELOCITY_SQL, ["opportunity_id"]),
    (S.opportunity_flags, S.OPPORTUNITY_FLAGS_SQL, ["opportunity_id"]),
    (S.attribution_linear, S.ATTRIBUTION_LINEAR_SQL, ["attribution_touchpoint_id"]),
    (S.attribution_weighted, S.ATTRIBUTION_WEIGHTED_SQL, ["attribution_touchpoint_id"]),
    (S.attribution_last_touch, S.ATTRIBUTION_LAST_TOUCH_SQL, ["opportunity_id"]),
    (S.campaign_dimension, S.CAMPAIGN_DIMENSION_SQL, ["utm_campaign"]),
    (S.map_subscription_opportunity, S.MAP_SUBSCRIPTION_OPPORTUNITY_SQL, ["subscription_name"]),
    (S.account_feature_table, S.ACCOUNT_FEATURE_TABLE_SQL, ["account_id"]),
    (S.opportunity_quarter_waterfall, S.OPPORTUNITY_QUARTER_WATERFALL_SQL, ["opportunity_id", "movement"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, keys):
    df = job(spark, sf001)
    assert_unique(df, keys)
    assert assert_matches_sql(df, sql, sf001, keys, tol=1e-6) > 0


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql, keys):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, keys, tol=1e-6)


def test_last_state_is_current_row(spark, sf001):
    states = S.opportunity_state_history(spark, sf001).filter(F.col("valid_to").isNull())
    opps = S.live_opportunities(S._opps(spark, sf001)).select("opportunity_id", "stage_name", "close_date", "net_arr")
    assert states.drop("valid_from", "valid_to").exceptAll(opps).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weighted_credit_sums_to_net_arr(spark, scale):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = S.attribution_weighted(spark, base).groupBy("opportunity_id").agg(F.sum("credited").alias("c"))
    opps = S._opps(spark, base).select("opportunity_id", F.col("net_arr").cast("double").alias("n"))
    bad = got.join(opps, "opportunity_id").filter(F.abs(F.col("c") - F.col("n")) > 1e-6 * F.greatest(F.lit(1.0), F.abs("n")))
    assert bad.count() == 0


@pytest.mark.parametrize("quarter", [dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1), dt.date(2024, 10, 1)])
def test_quarter_waterfall_law(spark, sf001, odd_dir, quarter):
    for base in (sf001, odd_dir):
        opps = S._opps(spark, base)
        wf = S.quarter_waterfall(opps, S.state_history(opps, S._history(spark, base)), quarter)
        assert_unique(wf, ["opportunity_id", "movement"])
        sums = {r.movement: float(r.v or 0) for r in wf.groupBy("movement").agg(
            F.sum(F.coalesce("net_arr", F.lit(0))).alias("v")).collect()}
        vc = float(wf.agg(F.sum(F.coalesce("value_change", F.lit(0)))).first()[0] or 0)
        lhs = (sums.get("start", 0) + sums.get("created", 0) + sums.get("pulled_in", 0) - sums.get("won", 0)
               - sums.get("lost", 0) - sums.get("slipped", 0) + vc)
        assert abs(lhs - sums.get("end", 0)) < 0.01, (sums, vc)
        if base == sf001:
            assert sums.get("start", 0) != 0 or sums.get("end", 0) != 0


def test_feature_table_is_point_in_time(spark, sf001):
    ft = S.account_feature_table(spark, sf001)
    assert_unique(ft, ["account_id"])
    assert ft.count() > 0
    am = R.account_months(*R._inputs(spark, sf001), S.FEATURE_CUTOFF).filter(
        F.col("month") == F.lit(S.FEATURE_CUTOFF)).filter(F.col("arr") > 0)
    assert am.count() == ft.count()
    assert ft.filter(F.col("won_last_365d") < 0).count() == 0
