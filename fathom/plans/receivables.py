"""Receivables: aging buckets, the monthly roll-forward, DSO / CEI and collection cohorts.

Payments are joined to their invoices once on ``invoice_id`` (a sort-merge join that adaptive
execution splits when one invoice collects many payments); everything else is aggregation to
(currency, month) grain, which is small, before any window runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.columns import months_apart
from fathom.sources.tables import read_table

AS_OF = dt.date(2025, 1, 31)
MONEY = "decimal(18,2)"

# Aging buckets by days past due: (inclusive upper bound, label); beyond the last bound is '>120'.
AGING_BUCKETS = [(0, "Current"), (30, "1-30"), (60, "31-60"), (90, "61-90"), (120, "91-120")]
AGING_TOP = ">120"


def aging(invoices: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    inv = invoices.filter((F.col("status") == "Posted") & (F.col("balance") != 0) &
                          (F.col("invoice_date") <= F.lit(as_of)))
    days = F.datediff(F.lit(as_of), F.col("due_date"))
    bucket = F.lit(AGING_TOP)
    for bound, label in reversed(AGING_BUCKETS):
        bucket = F.when(days <= bound, F.lit(label)).otherwise(bucket)
    return (inv.groupBy("account_id", "currency", bucket.alias("bucket"))
               .agg(F.sum("balance").cast(MONEY).alias("open_balance"), F.count(F.lit(1)).alias("invoices")))


def call_list(invoices: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF, k: int = 20) -> DataFrame:
    """The ``k`` accounts of each currency that owe most overdue money, with their oldest debt and last payment.

    Only the accounts on the list are looked up among the payments.
    """
    day = F.lit(as_of)
    overdue = (invoices.filter((F.col("status") == "Posted") & (F.col("balance") > 0) & (F.col("invoice_date") <= day) & (F.col("due_date") < day))
               .groupBy("currency", "account_id").agg(F.sum("balance").cast(MONEY).alias("overdue"), F.min("due_date").alias("oldest_due_date")))
    by_debt = Window.partitionBy("currency").orderBy(F.desc("overdue"), "account_id")
    top = overdue.withColumn("position", F.row_number().over(by_debt)).filter(F.col("position") <= k)
    paid = (payments.filter((F.col("status") == "Processed") & (F.col("amount") > 0) & (F.col("payment_date") <= day))
            .join(top.select("account_id").distinct(), "account_id", "left_semi")
            .groupBy("account_id").agg(F.max("payment_date").alias("last_payment_date")))
    return (top.join(paid, "account_id", "left")
            .select("currency", "position", "account_id", "overdue", "oldest_due_date", "last_payment_date").orderBy("currency", "position"))


def _posted_cash(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Processed payments applied to Posted invoices, in the invoice's currency."""
    posted = invoices.filter(F.col("status") == "Posted").select(
        "invoice_id", "currency", "invoice_date", "due_date", F.col("amount").alias("invoice_amount"))
    pay = payments.filter((F.col("status") == "Processed") & F.col("invoice_id").isNotNull()).select(
        "invoice_id", "payment_date", "amount")
    return pay.join(posted, "invoice_id")


def rollforward(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("decimal(28,2)")
    billing = (invoices.filter(F.col("status") == "Posted")
                       .groupBy("currency", F.trunc("invoice_date", "month").alias("month"))
                       .agg(F.sum("amount").alias("billed"))
                       .select("currency", "month", "billed", zero.alias("collected"), zero.alias("refunded")))
    cash = (_posted_cash(invoices, payments)
            .groupBy("currency", F.trunc("payment_date", "month").alias("month"))
            .agg(F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), zero).alias("collected"),
                 F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), zero).alias("refunded"))
            .select("currency", "month", zero.alias("billed"), "collected", "refunded"))
    activity = (billing.unionByName(cash).groupBy("currency", "month")
                       .agg(F.sum("billed").alias("billed"), F.sum("collected").alias("collected"),
                            F.sum("refunded").alias("refunded")))
    spine = (activity.groupBy("currency").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
                     .select("currency", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month")))
    filled = (spine.join(activity, ["currency", "month"], "left")
                   .select("currency", "month", *[F.coalesce(F.col(c), zero).alias(c)
                                                  for c in ("billed", "collected", "refunded")]))
    net = F.col("billed") - F.col("collected") - F.col("refunded")
    w = Window.partitionBy("currency").orderBy("month")
    closing = F.sum(net).over(w.rowsBetween(Window.unboundedPreceding, 0))
    out = filled.withColumn("closing", closing).withColumn("opening", F.col("closing") - net)
    return out.select("currency", "month", *[F.col(c).cast(MONEY).alias(c) for c in
                                             ("opening", "billed", "collected", "refunded", "closing")])


def _month_range(lo: F.Column, hi: F.Column) -> F.Column:
    """First days of the months lo..hi inclusive; empty when hi < lo.

    The sequence always runs upwards (its end is clamped to its start) and the extra month is
    filtered out, because the optimizer may evaluate both branches of a conditional.
    """
    months = F.sequence(lo, F.greatest(lo, hi), F.expr("interval 1 month"))
    return F.filter(months, lambda m: m <= hi)


def dso_and_cei(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    rf = rollforward(invoices, payments)
    # Invoices still not due at a month end: months from the invoice month up to the month whose
    # last day falls before the due date.
    month_end_before_due = F.add_months(F.trunc("due_date", "month"), -1)
    posted = invoices.filter(F.col("status") == "Posted")
    inv_months = posted.select(
        "invoice_id", "currency", "amount",
        F.explode(_month_range(F.trunc("invoice_date", "month"), month_end_before_due)).alias("month"))
    due_amount = inv_months.groupBy("currency", "month").agg(F.sum("amount").alias("due_billed"))
    cash = _posted_cash(invoices, payments)
    cash_months = cash.select(
        "currency", "amount",
        F.explode(_month_range(F.greatest(F.trunc("payment_date", "month"), F.trunc("invoice_date", "month")),
                               F.add_months(F.trunc("due_date", "month"), -1))).alias("month"))
    due_paid = cash_months.groupBy("currency", "month").agg(F.sum("amount").alias("due_paid"))
    cur = (due_amount.join(due_paid, ["currency", "month"], "full")
                     .select("currency", "month", (F.coalesce("due_billed", F.lit(0)) -
                                                   F.coalesce("due_paid", F.lit(0))).alias("current_due")))
    j = rf.join(cur, ["currency", "month"], "left").withColumn("current_due", F.coalesce("current_due", F.lit(0)))
    days = F.dayofmonth(F.last_day("month"))
    dso = F.when(F.col("billed") != 0, ((F.col("opening") + F.col("closing")) / 2).cast("double")
                 / F.col("billed").cast("double") * days)
    div = F.col("opening") + F.col("billed") - F.col("current_due")
    cei = F.when(div != 0, 100 * (F.col("opening") + F.col("billed") - F.col("closing")).cast("double")
                 / div.cast("double"))
    return j.select("currency", "month", dso.alias("dso"), cei.alias("cei"))


def cohorts(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    inv = invoices.filter((F.col("status") == "Posted") & (F.col("amount") > 0)).select(
        "invoice_id", "currency", F.trunc("invoice_date", "month").alias("cohort_month"), "amount")
    billed = inv.groupBy("currency", "cohort_month").agg(F.sum("amount").alias("billed"))
    pay = payments.filter(F.col("status") == "Processed").select("invoice_id", "payment_date",
                                                                  F.col("amount").alias("paid"))
    j = pay.join(inv.select("invoice_id", "currency", "cohort_month"), "invoice_id")
    after = F.greatest(months_apart(F.col("payment_date"), F.col("cohort_month")), F.lit(0))
    collected = j.groupBy("currency", "cohort_month", after.alias("months_after")).agg(F.sum("paid").alias("collected"))
    out = collected.join(billed, ["currency", "cohort_month"])
    return out.select("currency", "cohort_month", F.col("months_after").cast("int").alias("months_after"),
                      F.col("collected").cast(MONEY).alias("collected"), F.col("billed").cast(MONEY).alias("billed"),
                      (F.col("collected").cast("double") / F.col("billed").cast("double")).alias("share"))


def receivables_aging(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Open receivables per account, currency and aging bucket on an as-of date."""
    return aging(read_table(spark, base_dir, "invoices"), as_of)


def receivables_rollforward(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly opening, billed, collected, refunded and closing receivables per currency."""
    return rollforward(read_table(spark, base_dir, "invoices"), read_table(spark, base_dir, "payments"))


def dso_cei(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days sales outstanding and collection effectiveness index per currency and month."""
    return dso_and_cei(read_table(spark, base_dir, "invoices"), read_table(spark, base_dir, "payments"))


def collections_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each billing month's invoiced amount collected in each later month."""
    return cohorts(read_table(spark, base_dir, "invoices"), read_table(spark, base_dir, "payments"))


# Reference SQL (DuckDB) with the default parameters.


def collections_call_list(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF, k: int = 20) -> DataFrame:
    """Ranked call list for the collections team."""
    return call_list(read_table(spark, base_dir, "invoices"), read_table(spark, base_dir, "payments"), as_of, k)


RECEIVABLES_AGING_SQL = """
SELECT account_id, currency,
  CASE WHEN d <= 0 THEN 'Current' WHEN d <= 30 THEN '1-30' WHEN d <= 60 THEN '31-60' WHEN d <= 90 THEN '61-90'
       WHEN d <= 120 THEN '91-120' ELSE '>120' END AS bucket,
  sum(balance) AS open_balance, count(*) AS invoices
FROM (SELECT *, DATE '2025-01-31' - due_date AS d FROM invoices
      WHERE status = 'Posted' AND balance <> 0 AND invoice_date <= DATE '2025-01-31')
GROUP BY ALL
"""

_ROLLFORWARD_CTE = """
bill AS (SELECT currency, CAST(date_trunc('month', invoice_date) AS DATE) AS month, sum(amount) AS billed
         FROM invoices WHERE status = 'Posted' GROUP BY ALL),
cash AS (SELECT i.currency, CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
                coalesce(sum(CASE WHEN p.amount > 0 THEN p.amount END), 0) AS collected,
                coalesce(sum(CASE WHEN p.amount < 0 THEN p.amount END), 0) AS refunded
         FROM payments p JOIN invoices i ON i.invoice_id = p.invoice_id AND i.status = 'Posted'
         WHERE p.status = 'Processed' GROUP BY ALL),
act AS (SELECT currency, month FROM bill UNION SELECT currency, month FROM cash),
bounds AS (SELECT currency, min(month) lo, max(month) hi FROM act GROUP BY ALL),
spine AS (SELECT b.currency, CAST(m AS DATE) AS month FROM bounds b,
          unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 MONTH)) t(m)),
grid AS (SELECT s.currency, s.month, coalesce(b.billed, 0) billed, coalesce(c.collected, 0) collected,
                coalesce(c.refunded, 0) refunded
         FROM spine s LEFT JOIN bill b USING (currency, month) LEFT JOIN cash c USING (currency, month)),
rf AS (SELECT currency, month, billed, collected, refunded,
              sum(billed - collected - refunded) OVER (PARTITION BY currency ORDER BY month) AS closing FROM grid)
"""

RECEIVABLES_ROLLFORWARD_SQL = "WITH " + _ROLLFORWARD_CTE + """
SELECT currency, month, closing - (billed - collected - refunded) AS opening, billed, collected, refunded, closing FROM rf
"""

DSO_CEI_SQL = "WITH " + _ROLLFORWARD_CTE + """,
r AS (SELECT *, closing - (billed - collected - refunded) AS opening,
             CAST(month + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end FROM rf),
cd AS (
  SELECT r.currency, r.month,
    coalesce((SELECT sum(i.amount) FROM invoices i WHERE i.status = 'Posted' AND i.currency = r.currency
              AND i.due_date > r.month_end AND i.invoice_date <= r.month_end), 0)
  - coalesce((SELECT sum(p.amount) FROM payments p JOIN invoices i ON i.invoice_id = p.invoice_id
              WHERE i.status = 'Posted' AND p.status = 'Processed' AND i.currency = r.currency
              AND i.due_date > r.month_end AND i.invoice_date <= r.month_end AND p.payment_date <= r.month_end), 0)
    AS current_due
  FROM r)
SELECT r.currency, r.month,
  CASE WHEN billed <> 0 THEN CAST((opening + closing) / 2 AS DOUBLE) / CAST(billed AS DOUBLE) * day(month_end) END AS dso,
  CASE WHEN opening + billed - cd.current_due <> 0
       THEN 100 * CAST(opening + billed - closing AS DOUBLE) / CAST(opening + billed - cd.current_due AS DOUBLE) END AS cei
FROM r JOIN cd USING (currency, month)
"""

COLLECTIONS_COHORTS_SQL = """
WITH inv AS (SELECT invoice_id, currency, CAST(date_trunc('month', invoice_date) AS DATE) AS cohort_month, amount
             FROM invoices WHERE status = 'Posted' AND amount > 0),
billed AS (SELECT currency, cohort_month, sum(amount) AS billed FROM inv GROUP BY ALL),
paid AS (SELECT i.currency, i.cohort_month,
                greatest((year(p.payment_date) - year(i.cohort_month)) * 12 + month(p.payment_date) - month(i.cohort_month), 0) AS months_after,
                p.amount
         FROM payments p JOIN inv i USING (invoice_id) WHERE p.status = 'Processed')
SELECT p.currency, p.cohort_month, CAST(p.months_after AS INTEGER) AS months_after, sum(p.amount) AS collected, b.billed,
       CAST(sum(p.amount) AS DOUBLE) / CAST(b.billed AS DOUBLE) AS share
FROM paid p JOIN billed b USING (currency, cohort_month)
GROUP BY p.currency, p.cohort_month, p.months_after, b.billed
"""

COLLECTIONS_CALL_LIST_SQL = f"""
WITH o AS (SELECT currency, account_id, sum(balance) AS overdue, min(due_date) AS oldest_due_date FROM invoices
           WHERE status = 'Posted' AND balance > 0 AND invoice_date <= DATE '{AS_OF}' AND due_date < DATE '{AS_OF}' GROUP BY ALL),
p AS (SELECT account_id, max(payment_date) AS last_payment_date FROM payments
      WHERE status = 'Processed' AND amount > 0 AND payment_date <= DATE '{AS_OF}' GROUP BY ALL)
SELECT currency, CAST(row_number() OVER (PARTITION BY currency ORDER BY overdue DESC, account_id) AS INTEGER) AS position,
       account_id, overdue, oldest_due_date, last_payment_date
FROM o LEFT JOIN p USING (account_id) QUALIFY position <= 20
"""
