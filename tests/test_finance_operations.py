import datetime as dt

import pytest
from pyspark.sql import functions as F

from fathom.plans import finance as FN
from fathom.plans import operations as O
from fathom.sources.tables import read_table
from tests.compare import assert_unique


def test_amortized_months_sum_to_the_adjustment(spark, sf001, odd_dir):
    for base in (sf001, odd_dir):
        out = FN.amortize_adjustments(spark, base)
        assert_unique(out, ["invoice_id", "month"])
        per = out.groupBy("invoice_id").agg(F.sum("mrr").alias("s"), F.count(F.lit(1)).alias("n"),
                                            F.max("service_months").alias("m"))
        lines = FN.credit_memo_lines(read_table(spark, base, "invoices"), read_table(spark, base, "subscription_versions"))
        j = per.join(lines.select("invoice_id", "amount"), "invoice_id")
        assert j.filter((F.abs(F.col("s") - F.col("amount")) > 0.01) | (F.col("n") != F.col("m"))).count() == 0
        assert j.count() == lines.count()
    assert FN.amortize_adjustments(spark, sf001).count() > 0


def test_schedule_waterfall_releases_each_month_once(spark, sf001):
    lines = FN.schedule_lines(read_table(spark, sf001, "rate_plan_charges"),
                              read_table(spark, sf001, "subscription_versions"))
    wf = FN.revenue_schedule_waterfall(spark, sf001)
    assert_unique(wf, ["as_of_period", "recognition_period", "currency"])
    # In its own month, each recognition period carries everything scheduled for it.
    own = wf.filter(F.col("as_of_period") == F.col("recognition_period")).groupBy("recognition_period", "currency") \
            .agg(F.sum("scheduled_amount").alias("a"))
    want = lines.groupBy("recognition_period", "currency").agg(F.sum("mrr").alias("b"))
    bad = own.join(want, ["recognition_period", "currency"], "full").filter(
        F.abs(F.coalesce("a", F.lit(0)) - F.coalesce("b", F.lit(0))) > 0.01)
    assert bad.count() == 0 and own.count() > 0


def test_consolidation_rates(spark):
    lines = spark.createDataFrame(
        [("EU", "EUR", "revenue", "income", dt.date(2024, 1, 1), 100.0),
         ("EU", "EUR", "cash", "balance_sheet", dt.date(2024, 1, 1), 100.0),
         ("EU", "EUR", "cash", "balance_sheet", dt.date(2024, 2, 1), 50.0),
         ("EU", "EUR", "receivables", "balance_sheet", dt.date(2024, 1, 1), 10.0),
         ("EU", "EUR", "receivables", "balance_sheet", dt.date(2024, 2, 1), 20.0)],
        "subsidiary string, currency string, account string, account_type string, period date, amount double")
    rates = spark.createDataFrame([("EUR", dt.date(2024, 1, 1), 1.0, 1.5), ("EUR", dt.date(2024, 2, 1), 2.0, 3.0)],
                                  "currency string, period date, average_rate double, closing_rate double")
    out = {(r.report_period.month, r.account): float(r.reporting_amount)
           for r in FN.consolidate(lines, rates, [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]).collect()}
    assert out[(1, "revenue")] == 100.0 and (2, "revenue") not in out
    assert out[(2, "cash")] == 150.0 * 3.0          # current: whole balance at the closing rate
    assert out[(2, "receivables")] == 10.0 + 40.0   # historical: each month at its own average


def test_consolidation_of_months_without_a_rate(spark):
    lines = spark.createDataFrame(
        [("EU", "EUR", "receivables", "balance_sheet", dt.date(2023, 11, 1), 10.0),
         ("EU", "EUR", "receivables", "balance_sheet", dt.date(2024, 1, 1), 20.0),
         ("UK", "GBP", "receivables", "balance_sheet", dt.date(2023, 12, 1), 5.0)],
        "subsidiary string, currency string, account string, account_type string, period date, amount double")
    rates = spark.createDataFrame([("EUR", dt.date(2023, 11, 1), 2.0, 3.0), ("GBP", dt.date(2024, 1, 1), 1.0, 1.0)],
                                  "currency string, period date, average_rate double, closing_rate double")
    out = {(r.report_period, r.currency): r.reporting_amount and float(r.reporting_amount)
           for r in FN.consolidate(lines, rates).withColumn("currency", F.when(F.col("subsidiary") == "EU", "EUR").otherwise("GBP")).collect()}
    assert out == {(dt.date(2023, 11, 1), "EUR"): 20.0, (dt.date(2023, 12, 1), "EUR"): 20.0, (dt.date(2024, 1, 1), "EUR"): 60.0,
                   (dt.date(2023, 12, 1), "GBP"): None, (dt.date(2024, 1, 1), "GBP"): None}


def test_budget_rollup_totals(spark):
    a = spark.createDataFrame([("FY2025-Q1", "SMB", 10.0), ("FY2025-Q1", "Large", 30.0)],
                              "fiscal_period string, division string, actual double")
    b = spark.createDataFrame([("FY2025-Q1", "SMB", 20.0), ("FY2025-Q1", "PubSec", 5.0)],
                              "fiscal_period string, division string, budget double")
    out = {r.division: (float(r.actual), float(r.budget)) for r in FN.budget_vs_actual(a, b, ["division"]).collect()}
    assert out == {"SMB": (10.0, 20.0), "Large": (30.0, 0.0), "PubSec": (0.0, 5.0), None: (40.0, 25.0)}


def test_headcount_on_made_up_staff(spark):
    emp = spark.createDataFrame([(1, "a", dt.date(2024, 1, 5), None), (2, "a", dt.date(2024, 1, 9), dt.date(2024, 3, 2)),
                                 (3, "a", dt.date(2024, 3, 1), None)],
                                "employee_id int, division string, hire_date date, exit_date date")
    out = {r.month.month: r for r in O.headcount_turnover(emp).collect()}
    assert (out[1].start_headcount, out[1].end_headcount, out[1].hires) == (0, 2, 2)
    assert (out[3].start_headcount, out[3].end_headcount, out[3].hires, out[3].exits) == (2, 2, 1, 1)
    assert abs(out[3].retention_12m - (1 - 1 / 2.0)) < 1e-9


def test_overlap_allocation_conserves_credits(spark):
    runs = spark.createDataFrame(
        [("r1", "w", "2024-01-01 10:30:00", "2024-01-01 11:30:00"), ("r2", "w", "2024-01-01 10:45:00", "2024-01-01 10:50:00")],
        "run_id string, warehouse string, started_at string, ended_at string") \
        .select("run_id", "warehouse", F.to_timestamp_ntz("started_at").alias("started_at"),
                F.to_timestamp_ntz("ended_at").alias("ended_at"))
    meter = spark.createDataFrame([("w", "2024-01-01 10:00:00", 7.0), ("w", "2024-01-01 11:00:00", 2.0)],
                                  "warehouse string, period_start string, credits double") \
        .withColumn("period_start", F.to_timestamp_ntz("period_start"))
    out = {(r.run_id, r.period_start.hour): r.allocated_credits for r in O.allocate_by_overlap(runs, meter).collect()}
    assert abs(out[("r1", 10)] - 6.0) < 1e-9 and abs(out[("r2", 10)] - 1.0) < 1e-9 and abs(out[("r1", 11)] - 2.0) < 1e-9


def test_rules_most_specific_wins(spark):
    costs = spark.createDataFrame([("c1", "p1", "s1", "k1", 10.0), ("c2", "p2", "s2", "k2", 5.0), ("c3", "p1", "s9", "k9", 1.0)],
                                  "cost_id string, project string, service string, sku string, cost double")
    rules = spark.createDataFrame([("p1", None, None, "t_p1", 100.0), ("p1", "s1", None, "a", 60.0),
                                   ("p1", "s1", None, "b", 40.0), (None, "s2", None, "t_s2", 100.0)],
                                  "project string, service string, sku string, target string, pct double")
    out = {(r.cost_id, r.target): r.allocated_cost for r in O.allocate_by_rules(costs, rules, ["project", "service", "sku"]).collect()}
    assert out == {("c1", "a"): 6.0, ("c1", "b"): 4.0, ("c2", "t_s2"): 5.0, ("c3", "t_p1"): 1.0}


@pytest.mark.parametrize("job,sql,keys", [
    (FN.amortize_adjustments, FN.AMORTIZE_ADJUSTMENTS_SQL, ["invoice_id", "month"]),
    (FN.revenue_schedule_waterfall, FN.REVENUE_SCHEDULE_WATERFALL_SQL, ["as_of_period", "recognition_period", "currency"]),
], ids=["amortize_adjustments", "revenue_schedule_waterfall"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_finance_matches_reference_sql(spark, job, sql, keys, scale):
    import os
    from tests.compare import assert_matches_sql
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(job(spark, base), sql, base, keys)


def test_runs_are_joined_to_few_metered_hours_without_a_shuffle(spark):
    hour = dt.datetime(2024, 5, 1, 10)
    runs = spark.createDataFrame([("a", "w", hour, hour + dt.timedelta(minutes=90)), ("b", "w", hour, hour + dt.timedelta(minutes=30))],
                                 "run_id string, warehouse string, started_at timestamp_ntz, ended_at timestamp_ntz")
    meter = spark.createDataFrame([("w", hour, 3.0)], "warehouse string, period_start timestamp_ntz, credits double")
    split = O.allocate_by_overlap(runs, meter)
    assert "Exchange hashpartitioning" not in split._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.run_id, round(r.allocated_credits, 6)) for r in split.collect()) == [("a", 2.0), ("b", 1.0)]
