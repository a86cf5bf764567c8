import datetime as dt

import pytest
from pyspark.sql import functions as F

from fathom.plans import people as H

# All frames below are made up for the tests.


def test_promotions_and_bands(spark):
    emp = spark.createDataFrame([(1, "a", 100.0, 90.0, 110.0), (2, "a", 200.0, 90.0, 110.0), (3, "a", 100.0, 90.0, 110.0)],
                                "employee_id int, division string, salary double, band_min double, band_max double")
    ch = spark.createDataFrame([(1, "promotion", 0.1), (3, "promotion", 0.2), (2, "merit", 0.05)],
                               "employee_id int, change_type string, raise_pct double")
    r = H.promotion_and_pay_bands(emp, ch).first()
    assert r.promotion_rate == pytest.approx(2 / 3) and r.median_promotion_raise == pytest.approx(0.15)
    assert r.weighted_share_outside_band == pytest.approx(200 / 400)


def test_throughput_and_commitments(spark):
    t = lambda s: dt.datetime.fromisoformat(s)
    items = spark.createDataFrame([("m1", "merge_request", "x", t("2024-01-02 00:00:00"), t("2024-01-05 00:00:00")),
                                   ("m2", "merge_request", "x", t("2024-01-03 00:00:00"), t("2024-01-06 00:00:00")),
                                   ("b1", "bug", "x", t("2024-01-10 00:00:00"), None)],
                                  "item_id string, kind string, team string, created_at timestamp_ntz, merged_at timestamp_ntz")
    members = spark.createDataFrame([("x", dt.date(2024, 1, 1), 4)], "team string, period date, engineers int")
    r = H.throughput_rates(items, members).first()
    assert (r.merged, r.bugs, r.merged_per_engineer, r.bugs_per_merged) == (2, 1, 0.5, 0.5)
    asg = spark.createDataFrame([("i1", "m", t("2023-12-30 00:00:00"), None, t("2024-01-05 00:00:00")),
                                 ("i2", "m", t("2023-12-30 00:00:00"), t("2024-01-03 00:00:00"), None),
                                 ("i3", "m", t("2024-01-04 00:00:00"), None, None)],
                                "issue_id string, milestone_id string, assigned_at timestamp_ntz, removed_at timestamp_ntz, closed_at timestamp_ntz")
    it = spark.createDataFrame([("m", dt.date(2024, 1, 1), dt.date(2024, 1, 14))], "milestone_id string, start_date date, due_date date")
    c = H.commitment_tracking(asg, it).first()
    assert (c.committed, c.removed, c.added, c.delivered, c.say_do_ratio) == (2, 1, 1, 1, 0.5)


def test_request_priority(spark):
    links = spark.createDataFrame([("r1", "a1"), ("r1", "a2"), ("r2", "a3")], "request_id string, account_id string")
    acc = spark.createDataFrame([("a1", 1000.0, "Red", dt.date(2024, 2, 1)), ("a2", 10.0, "Green", None),
                                 ("a3", 10.0, "Green", dt.date(2025, 6, 1))],
                                "account_id string, arr double, health_band string, next_renewal date")
    pr = {r.request_id: r.priority_score for r in H.prioritize_requests(links, acc, F.lit(dt.date(2024, 1, 1))).collect()}
    assert pr["r1"] > pr["r2"] and 0 <= pr["r2"] <= 1
