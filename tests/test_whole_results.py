"""Jobs keep every row and value, however deep, long or often repeated they are."""

import datetime as dt
import json

from pyspark.sql import functions as F
from fathom.operators.ranking import distributed_rank
from fathom.operators.snapshots import dedupe_with_multiplicity
from fathom.plans import clickstream, finance, operations, people, privacy, subscriptions


def test_rank_keeps_all_rows_of_a_large_table(spark):
    rows = spark.range(3_000_000).select(F.xxhash64("id").alias("v"), "id", F.lpad(F.col("id").cast("string"), 40, "x").alias("pad"))
    got = distributed_rank(rows, [], [F.col("v"), F.col("id")], "rank", partitions=16).agg(
        F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(got) == (3_000_000, 3_000_000, 1, 3_000_000)


def test_redaction_changes_only_values(spark):
    # Made-up form data.
    form = {"schema": "s", "data": {"schema": "t", "data": {"formId": "f", "formClasses": ["a"], "elements": [
        {"name": "email", "value": "x \"value\": \"y\" z", "nodeName": "INPUT", "type": "text"}, {"name": "age", "value": None}]}}}
    df = spark.createDataFrame([(json.dumps(form),)], "unstruct_event string")
    got = json.loads(privacy.redact_form_values(df, F.lit(True)).first()[0])
    for element in form["data"]["data"]["elements"]:
        element["value"] = privacy.REDACTED
    assert got == form


def test_open_charge_is_scheduled_up_to_the_horizon(spark, monkeypatch):
    live = spark.createDataFrame([("c", "USD", "s", 10, dt.date(2021, 3, 5))], "charge_id string, currency string, subscription_id string, mrr int, effective_start_date date"
                                 ).withColumn("effective_end_date", F.lit(None).cast("date"))
    monkeypatch.setattr(finance, "live_recurring_charges", lambda charges, versions: charges)
    versions = spark.createDataFrame([("s", dt.datetime(2021, 3, 1))], "subscription_id string, created_at timestamp_ntz")
    assert finance.schedule_lines(live, versions, dt.date(2024, 2, 10)).count() == 36


def test_lineage_below_a_cycle_and_through_a_diamond(spark):
    names = {"x": "y", "y": "x,a", "a": "b", "b": "", "p": "q,r", "q": "s,t", "r": "s", "s": "t", "t": ""}
    versions = spark.createDataFrame(
        [(f"id-{n}", n, 1, "Active", s, False, dt.datetime(2024, 1, 1)) for n, s in names.items()],
        "subscription_id string, subscription_name string, version int, status string, renewal_subscription_names string, "
        "is_deleted boolean, created_at timestamp_ntz").withColumns({
            "updated_at": F.col("created_at"), "account_id": F.lit("acc"), "term_start_date": F.lit(dt.date(2024, 1, 1)),
            "term_end_date": F.lit(dt.date(2025, 1, 1)), "auto_renew": F.lit(True), "current_term_months": F.lit(12)})
    parents = {r.subscription_name: r.ultimate_parent for r in subscriptions.lineage(versions).collect()}
    assert parents == {"x": "x", "y": "x", "a": "x", "b": "x", "p": "p", "q": "p", "r": "p", "s": "p", "t": "p"}
    below = {(r.ancestor, r.subscription_name) for r in subscriptions.descendants(versions).collect()}
    assert {("r", "t"), ("q", "t"), ("p", "t"), ("t", "t"), ("y", "b")} <= below and ("b", "a") not in below


def test_cost_with_a_missing_field_is_allocated_once(spark):
    costs = spark.createDataFrame([(1, 8.0, "p", None)], "cost_id long, cost double, project string, sku string")
    rules = spark.createDataFrame([("p", None, "team", 1.0)], "project string, sku string, target string, pct double")
    assert [tuple(r) for r in operations.allocate_by_rules(costs, rules, ["project", "sku"]).collect()] == [(1, "team", 1.0, 8.0)]


def test_records_with_different_measures_stay_apart(spark):
    df = spark.createDataFrame([(["a"], 5), (["a"], 7)], "tags array<string>, cost int")
    assert sorted(r.cost for r in dedupe_with_multiplicity(df, ["tags"], ["cost"]).collect()) == [5, 7]


def test_employee_promoted_twice_counts_once(spark):
    staff = spark.createDataFrame([(1, 10.0, 5.0, 20.0, "x"), (2, 10.0, 5.0, 20.0, "x")], "employee_id int, salary double, band_min double, band_max double, division string")
    changes = spark.createDataFrame([(1, "promotion", 10.0), (1, "promotion", 20.0)], "employee_id int, change_type string, raise_pct double")
    got = people.promotion_and_pay_bands(staff, changes, ["division"]).first()
    assert (got.headcount, got.promotion_rate, got.median_promotion_raise) == (2, 0.5, 15.0)


def test_exported_events_are_returned_as_they_are(spark, tmp_path):
    row = ("e", dt.datetime(2024, 1, 1), " page view ", "", "https://a.example/\nb")
    events = spark.createDataFrame([row], "event_id string, event_at timestamp_ntz, event_name string, domain_userid string, page_url string")
    assert tuple(clickstream.export_window_csv(events, "2024-01-01", "2024-01-02", str(tmp_path / "out")).first()) == row
