"""Finance: amortised adjustments, ledger consolidation at exchange rates, budget against
actual, and the revenue schedule waterfall.

Amortisation and the schedule waterfall read the billing tables directly. Consolidation and
budgets take their reference data (rates, budgets) as DataFrames, since those come from outside
the warehouse's raw tables. Schedule lines are summed per (created, recognised, currency) before
they are repeated over periods, so the repetition is bounded by the calendar, not the lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.plans.revenue import AS_OF, REVENUE_LIVE_SQL, live_recurring_charges, live_versions
from fathom.sources.tables import read_table

MONEY = "decimal(18,2)"


def amortize(lines: DataFrame, amount: str, start: str, end: str, keys: Sequence[str]) -> DataFrame:
    """Spread each line's amount evenly over its rounded months of service as monthly MRR.

    months = round(months_between(end, start)), at least 1; one row per line and service month
    from the month of ``start``.
    """
    months = F.greatest(F.round(F.months_between(F.col(end), F.col(start))), F.lit(1)).cast("int")
    first = F.trunc(F.col(start), "month")
    rows = lines.select(*keys, F.col(amount).alias("_amount"), months.alias("service_months"),
                        F.explode(F.sequence(F.lit(0), months - 1)).alias("_i"), first.alias("_first"))
    return rows.select(*keys, F.add_months("_first", F.col("_i")).alias("month"), "service_months",
                       (F.col("_amount") / F.col("service_months")).cast("decimal(18,6)").alias("mrr"))


def credit_memo_lines(invoices: DataFrame, versions: DataFrame) -> DataFrame:
    """Posted credit memos (negative invoices) with the service term of their subscription."""
    terms = live_versions(versions).filter(F.col("term_end_date").isNotNull()).select(
        "subscription_name", "term_start_date", "term_end_date")
    memos = invoices.filter((F.col("status") == "Posted") & (F.col("amount") < 0))
    return memos.join(terms, "subscription_name").select(
        "invoice_id", "account_id", "subscription_name", "currency", "amount",
        F.greatest("invoice_date", "term_start_date").alias("service_start"), F.col("term_end_date").alias("service_end"))


def ledger_lines(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """General-ledger lines from billing: posted invoices credit revenue and debit receivables;
    processed payments debit cash and credit receivables. The subsidiary books in its currency."""
    inv = invoices.filter(F.col("status") == "Posted").select(
        F.col("currency").alias("subsidiary"), "currency", F.trunc("invoice_date", "month").alias("period"), "amount")
    pay_cur = invoices.select("invoice_id", F.col("currency").alias("_cur"))
    pay = (payments.filter(F.col("status") == "Processed").join(pay_cur, "invoice_id", "left")
                   .select(F.coalesce("_cur", F.lit("USD")).alias("subsidiary"), F.coalesce("_cur", F.lit("USD")).alias("currency"),
                           F.trunc("payment_date", "month").alias("period"), "amount"))
    def entry(account: str, account_type: str, amount: F.Column) -> F.Column:
        return F.struct(F.lit(account).alias("account"), F.lit(account_type).alias("account_type"),
                        amount.alias("amount"))

    entries = F.explode(F.array(entry("revenue", "income", F.col("amount")),
                                entry("receivables", "balance_sheet", F.col("amount"))))
    pay_entries = F.explode(F.array(entry("cash", "balance_sheet", F.col("amount")),
                                    entry("receivables", "balance_sheet", -F.col("amount"))))
    a = inv.select("subsidiary", "currency", "period", entries.alias("e")).select("subsidiary", "currency", "period", "e.*")
    b = pay.select("subsidiary", "currency", "period", pay_entries.alias("e")).select("subsidiary", "currency", "period", "e.*")
    return a.unionByName(b)


# Balance-sheet accounts and the rate each is translated at; income always uses the average rate.
BALANCE_SHEET_METHOD = {"cash": "current", "receivables": "historical"}


def consolidate(lines: DataFrame, rates: DataFrame, periods: Sequence[dt.date] | None = None,
                method: dict[str, str] = BALANCE_SHEET_METHOD) -> DataFrame:
    """Reporting-currency ledger per period, subsidiary and account.

    Income: the period's lines at the period's average rate. Balance sheet: the cumulative
    balance up to the period, at the historical rate (each period's lines at their own average
    rate, summed), the current rate (the whole balance at the period's closing rate) or the
    average rate of the period. ``rates`` has currency, period, average_rate, closing_rate. A
    period without a rate takes the currency's latest earlier one; an amount with lines before the
    first rate can't be translated and is null. ``periods`` default to all months from the first
    line to the last.
    """
    per = lines.groupBy("subsidiary", "currency", "account", "account_type", "period").agg(F.sum("amount").alias("amount"))
    until = F.lead("period").over(Window.partitionBy("currency").orderBy("period"))
    r = rates.select(F.col("currency").alias("_currency"), F.col("period").alias("_from"), until.alias("_until"),
                     "average_rate", "closing_rate")

    def with_rates(df: DataFrame, period: str) -> DataFrame:
        valid = (F.col("_from") <= F.col(period)) & (F.col("_until").isNull() | (F.col(period) < F.col("_until")))
        return df.join(r, (F.col("currency") == F.col("_currency")) & valid, "left").drop("_currency", "_from", "_until")

    per = with_rates(per, "period").withColumn("_hist", F.col("amount") * F.col("average_rate"))
    if periods is None:
        span = lines.agg(F.min("period").alias("first"), F.max("period").alias("last")).first()
        report = (F.array().cast("array<date>") if span.first is None else
                  F.sequence(F.lit(span.first), F.lit(span.last), F.expr("interval 1 month")))
    else:
        report = F.array(*[F.lit(p) for p in periods])
    # Balance sheet: each period's total counts in every reporting period at or after it; the
    # reporting periods are a short list, so this is a narrow explode, not a join.
    bs = (per.filter(F.col("account_type") == "balance_sheet")
             .withColumn("report_period", F.explode(F.filter(report, lambda p: p >= F.col("period"))))
             .groupBy("subsidiary", "currency", "account", "report_period")
             .agg(F.sum("amount").alias("local_amount"), F.when(F.count("_hist") == F.count("amount"), F.sum("_hist")).alias("_historical")))
    bs = with_rates(bs, "report_period")
    m = F.create_map(*[x for k, v in method.items() for x in (F.lit(k), F.lit(v))])
    how = F.coalesce(m[F.col("account")], F.lit("historical"))
    bs_out = bs.select("report_period", "subsidiary", "currency", "account", F.lit("balance_sheet").alias("account_type"),
                       how.alias("rate_method"), "local_amount",
                       F.when(how == "historical", F.col("_historical"))
                        .when(how == "current", F.col("local_amount") * F.col("closing_rate"))
                        .otherwise(F.col("local_amount") * F.col("average_rate")).alias("reporting_amount"))
    inc = (per.filter((F.col("account_type") == "income") & F.array_contains(report, F.col("period")))
              .select(F.col("period").alias("report_period"), "subsidiary", "currency", "account", "account_type",
                      F.lit("average").alias("rate_method"), F.col("amount").alias("local_amount"),
                      (F.col("amount") * F.col("average_rate")).alias("reporting_amount")))
    out = inc.unionByName(bs_out)
    return out.select("report_period", "subsidiary", "currency", "account", "account_type", "rate_method",
                      F.col("local_amount").cast(MONEY).alias("local_amount"),
                      F.round("reporting_amount", 2).cast(MONEY).alias("reporting_amount"))


def budget_vs_actual(actuals: DataFrame, budget: DataFrame, dims: Sequence[str], period: str = "fiscal_period") -> DataFrame:
    """Actual and budget per period and dimensions, with subtotals per period (ROLLUP), the
    variance and the share of budget used."""
    keys = [period, *dims]
    a = actuals.rollup(*keys).agg(F.sum("actual").alias("actual"), F.grouping_id().alias("level"))
    b = budget.rollup(*keys).agg(F.sum("budget").alias("budget"), F.grouping_id().alias("level"))
    a = a.filter(F.col(period).isNotNull())
    b = b.filter(F.col(period).isNotNull())
    j = a.join(b, [a[k].eqNullSafe(b[k]) for k in keys] + [a.level == b.level], "full")
    out = j.select(*[F.coalesce(a[k], b[k]).alias(k) for k in keys], F.coalesce(a.level, b.level).alias("level"),
                   F.coalesce(a.actual, F.lit(0)).cast(MONEY).alias("actual"),
                   F.coalesce(b.budget, F.lit(0)).cast(MONEY).alias("budget"))
    return (out.withColumn("variance", (F.col("budget") - F.col("actual")).cast(MONEY))
               .withColumn("pct_of_budget", F.when(F.col("budget") != 0, (F.col("actual") / F.col("budget")).cast("double"))))


def fiscal_quarter(d: F.Column, first_month: int = 2) -> F.Column:
    """Fiscal quarter label such as FY2025-Q1, for a fiscal year named for its ending year."""
    shifted = F.add_months(d, 12 - first_month + 1)
    return F.concat(F.lit("FY"), F.year(shifted).cast("string"), F.lit("-Q"), F.quarter(shifted).cast("string"))


def billed_by_division(invoices: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posted billing per account sales segment (the division) and fiscal quarter."""
    seg = accounts.select("account_id", F.col("sales_segment_clean").alias("division"))
    inv = invoices.filter(F.col("status") == "Posted").join(seg, "account_id", "left")
    return inv.select(fiscal_quarter(F.col("invoice_date")).alias("fiscal_period"),
                      F.coalesce("division", F.lit("Unknown")).alias("division"), F.col("amount").alias("actual"))


def schedule_lines(charges: DataFrame, versions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Revenue schedule from live recurring charges: each service month's MRR is scheduled when
    its subscription version was created and recognised in that month. Open-ended charges are scheduled up to the month of
    ``as_of``, and for their first month at least."""
    created = versions.select("subscription_id", F.trunc("created_at", "month").alias("created_period"))
    live = live_recurring_charges(charges, versions).join(created, "subscription_id")
    first = F.trunc("effective_start_date", "month")
    last = F.when(F.col("effective_end_date").isNull(), F.greatest(first, F.trunc(F.lit(as_of), "month"))).otherwise(
        F.add_months(F.trunc("effective_end_date", "month"), -1))
    return live.select("charge_id", "currency", "created_period", "mrr",
                       F.explode(F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))
                                  .otherwise(F.array())).alias("recognition_period"))


def schedule_waterfall(lines: DataFrame) -> DataFrame:
    """For every period from a line's creation to its recognition, the amount still to be
    recognised in that recognition period (deferred revenue by period and month of release)."""
    summed = (lines.groupBy("currency", "created_period", "recognition_period")
                   .agg(F.sum("mrr").alias("amount")))
    start = F.least("created_period", "recognition_period")
    spread = summed.select("currency", "recognition_period", "amount",
                           F.explode(F.sequence(start, F.col("recognition_period"), F.expr("interval 1 month")))
                           .alias("as_of_period"))
    return (spread.groupBy("as_of_period", "recognition_period", "currency")
                  .agg(F.sum("amount").cast(MONEY).alias("scheduled_amount")))


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables


def amortize_adjustments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit memos spread over their subscription's service months as MRR."""
    lines = credit_memo_lines(read_table(spark, base_dir, "invoices"), read_table(spark, base_dir, "subscription_versions"))
    return amortize(lines, "amount", "service_start", "service_end",
                    ["invoice_id", "account_id", "subscription_name", "currency"])


def revenue_schedule_waterfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled recurring revenue by period known and period recognised."""
    return schedule_waterfall(schedule_lines(read_table(spark, base_dir, "rate_plan_charges"),
                                             read_table(spark, base_dir, "subscription_versions")))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_MONTHS_BETWEEN_SQL = ("((year(e) - year(s)) * 12 + (month(e) - month(s)) + CASE WHEN day(e) = day(s) OR "
                       "(e = last_day(e) AND s = last_day(s)) THEN 0 ELSE (day(e) - day(s)) / 31.0 END)")

AMORTIZE_ADJUSTMENTS_SQL = f"""
WITH lv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_name ORDER BY version DESC,
                                                        subscription_id DESC) AS rn
                           FROM subscription_versions WHERE NOT is_deleted) WHERE rn = 1 AND term_end_date IS NOT NULL),
memos AS (SELECT i.invoice_id, i.account_id, i.subscription_name, i.currency, i.amount,
                 greatest(i.invoice_date, lv.term_start_date) AS s, lv.term_end_date AS e
          FROM invoices i JOIN lv USING (subscription_name) WHERE i.status = 'Posted' AND i.amount < 0),
m AS (SELECT *, CAST(greatest(round({_MONTHS_BETWEEN_SQL}), 1) AS INTEGER) AS n FROM memos)
SELECT invoice_id, account_id, subscription_name, currency,
       CAST(date_trunc('month', s) + to_months(CAST(i AS INTEGER)) AS DATE) AS month, n AS service_months,
       amount / n AS mrr
FROM m, range(n) t(i)
"""

REVENUE_SCHEDULE_WATERFALL_SQL = "WITH " + REVENUE_LIVE_SQL + f""",
lines AS (SELECT c.currency, CAST(date_trunc('month', v.created_at) AS DATE) AS created_period, c.mrr,
                 CAST(date_trunc('month', c.effective_start_date) AS TIMESTAMP) AS f,
                 CASE WHEN c.effective_end_date IS NULL
                      THEN CAST(greatest(date_trunc('month', c.effective_start_date), date_trunc('month', DATE '{AS_OF}')) AS TIMESTAMP)
                      ELSE CAST(date_trunc('month', c.effective_end_date) AS TIMESTAMP) - INTERVAL 1 MONTH END AS l
          FROM live_charges c JOIN subscription_versions v USING (subscription_id)),
rec AS (SELECT currency, created_period, mrr, CAST(r AS DATE) AS recognition_period
        FROM lines, unnest(generate_series(f, l, INTERVAL 1 MONTH)) u(r) WHERE f <= l),
summed AS (SELECT currency, created_period, recognition_period, sum(mrr) AS amount FROM rec GROUP BY ALL),
spread AS (SELECT currency, recognition_period, amount, CAST(a AS DATE) AS as_of_period
           FROM summed, unnest(generate_series(CAST(least(created_period, recognition_period) AS TIMESTAMP),
                                               CAST(recognition_period AS TIMESTAMP), INTERVAL 1 MONTH)) u(a))
SELECT as_of_period, recognition_period, currency, sum(amount) AS scheduled_amount FROM spread GROUP BY ALL
"""
