"""Data-quality jobs over the raw tables: column tests, orphan keys, daily and monthly volume,
freshness, source-to-loaded reconciliation and a per-rule daily scorecard.

Each check returns its violating rows (an empty result passes), except the reconciliation and
scorecard, which report every day. All are aggregates or anti joins with no driver-side loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.columns import crm_id_18, epoch_to_ntz, parse_tracker_time
from fathom.operators.checks import (check_accepted_values, check_expression, check_not_null, check_orphans,
                                     check_unique, daily_volume, freshness, volume_outliers)
from fathom.plans.accounts import crm_id_18_sql
from fathom.plans.clickstream import CLEAN_EVENTS_SQL, classify_events, clean_events, repeated_events
from fathom.sources.tables import read_table

SUBSCRIPTION_STATUSES = ["Active", "Cancelled", "Expired"]
INVOICE_STATUSES = ["Posted", "Draft", "Canceled"]


def check_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the column tests on subscriptions, charges and invoices."""
    subs = read_table(spark, base_dir, "subscription_versions")
    charges = read_table(spark, base_dir, "rate_plan_charges")
    invoices = read_table(spark, base_dir, "invoices")
    checks = [
        check_not_null(subs, "subscription_versions", "subscription_id"),
        check_unique(subs, "subscription_versions", ["subscription_id"]),
        check_unique(subs, "subscription_versions", ["subscription_name", "version"]),
        check_accepted_values(subs, "subscription_versions", "status", SUBSCRIPTION_STATUSES),
        check_expression(charges, "rate_plan_charges",
                         F.col("effective_end_date").isNull()
                         | (F.col("effective_end_date") > F.col("effective_start_date")),
                         "end_after_start(effective_end_date,effective_start_date)"),
        check_accepted_values(invoices, "invoices", "status", INVOICE_STATUSES),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child rows whose foreign key has no parent row."""
    charges = read_table(spark, base_dir, "rate_plan_charges")
    subs = read_table(spark, base_dir, "subscription_versions")
    payments = read_table(spark, base_dir, "payments")
    invoices = read_table(spark, base_dir, "invoices")
    opps = read_table(spark, base_dir, "opportunities")
    accounts = read_table(spark, base_dir, "crm_account_loads")
    return (check_orphans(charges, "charge_id", F.col("subscription_id"), subs, "subscription_id",
                          "rate_plan_charges.subscription_id -> subscription_versions.subscription_id")
            .unionByName(check_orphans(payments, "payment_id", F.col("invoice_id"), invoices, "invoice_id",
                                       "payments.invoice_id -> invoices.invoice_id"))
            .unionByName(check_orphans(opps, "opportunity_id", crm_id_18("account_id"), accounts, "account_id",
                                       "opportunities.account_id -> crm_account_loads.account_id")))


VOLUME_START, VOLUME_END = "2024-09-25", "2025-01-05"
VOLUME_LOW, VOLUME_HIGH = 100, 2000


def check_daily_volume(spark: SparkSession, base_dir: str, start: str = VOLUME_START, end: str = VOLUME_END,
                       low: int = VOLUME_LOW, high: int = VOLUME_HIGH) -> DataFrame:
    """Days of the range whose clean event count is outside ``[low, high]`` (empty days count 0)."""
    events = clean_events(read_table(spark, base_dir, "web_events"))
    return daily_volume(events, F.col("event_date"), start, end, low, high)


def check_volume_outliers(spark: SparkSession, base_dir: str, n: float = 3) -> DataFrame:
    """Months of opportunity creation whose count exceeds mean + n sample standard deviations."""
    opps = read_table(spark, base_dir, "opportunities")
    return volume_outliers(opps, F.trunc("created_date", "month"), n)


FRESHNESS_AS_OF = "2025-01-01 00:00:00"
WARN_HOURS, ERROR_HOURS = 24.0, 72.0
FRESHNESS_TABLES = ["crm_account_loads", "web_events", "pings"]


def check_freshness(spark: SparkSession, base_dir: str, as_of: str = FRESHNESS_AS_OF, warn_hours: float = WARN_HOURS,
                    error_hours: float = ERROR_HOURS) -> DataFrame:
    """Newest upload of each raw table and its age against the warn and error limits."""
    frames = [freshness(read_table(spark, base_dir, t), t, epoch_to_ntz("_uploaded_at"), as_of, warn_hours,
                        error_hours) for t in FRESHNESS_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reconcile_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows against loaded clean rows per collector day, from one pass over the raw table.

    A row's source day and its loaded day are the same parse of the collector time, so one
    grouped count with a conditional count gives both sides without a join.
    """
    classified = classify_events(read_table(spark, base_dir, "web_events"))
    return (classified.groupBy(F.to_date("collector_at").alias("day"))
                      .agg(F.count(F.lit(1)).alias("source_rows"),
                           F.count_if(F.col("reason").isNull()).alias("loaded_rows"))
                      .withColumn("difference", F.col("source_rows") - F.col("loaded_rows")))


SCORECARD_THRESHOLD = 99.0


def quality_scorecard(spark: SparkSession, base_dir: str, threshold: float = SCORECARD_THRESHOLD) -> DataFrame:
    """Passed and failed raw rows per rule and upload day, passing above ``threshold`` percent."""
    raw = read_table(spark, base_dir, "web_events")
    flags = (raw.join(repeated_events(raw), "event_id", "left")
                .select(F.to_date(epoch_to_ntz("_uploaded_at")).alias("day"),
                        parse_tracker_time("collector_tstamp").isNotNull().alias("time_parses"),
                        (F.col("contexts").isNull() | F.try_parse_json("contexts").isNotNull()).alias("json_parses"),
                        F.col("_repeated").isNull().alias("id_unique")))
    rules = ["time_parses", "json_parses", "id_unique"]
    per_day = flags.groupBy("day").agg(*[F.count_if(F.col(r)).alias(f"{r}__p") for r in rules],
                                       *[F.count_if(~F.col(r)).alias(f"{r}__f") for r in rules])
    long = per_day.select("day", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(f"{r}__p").alias("passed"), F.col(f"{r}__f").alias("failed"))
        for r in rules])).alias("r")).select("r.rule", "day", "r.passed", "r.failed")
    return long.withColumn("pass", F.col("passed") * 100.0 / (F.col("passed") + F.col("failed")) > threshold)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

CHECK_COLUMNS_SQL = f"""
SELECT 'not_null(subscription_id)' AS test_name, 'subscription_versions' AS table_name, subscription_id AS record_key
FROM subscription_versions WHERE subscription_id IS NULL
UNION ALL
SELECT 'unique(subscription_id)', 'subscription_versions', subscription_id FROM subscription_versions
WHERE subscription_id IN (SELECT subscription_id FROM subscription_versions WHERE subscription_id IS NOT NULL
                          GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'unique(subscription_name,version)', 'subscription_versions', subscription_name || '|' || version
FROM subscription_versions WHERE (subscription_name, version) IN (
  SELECT (subscription_name, version) FROM subscription_versions
  WHERE subscription_name IS NOT NULL AND version IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'accepted_values(status)', 'subscription_versions', subscription_id FROM subscription_versions
WHERE status IS NULL OR status NOT IN ('Active', 'Cancelled', 'Expired')
UNION ALL
SELECT 'end_after_start(effective_end_date,effective_start_date)', 'rate_plan_charges', charge_id FROM rate_plan_charges
WHERE NOT coalesce(effective_end_date IS NULL OR effective_end_date > effective_start_date, false)
UNION ALL
SELECT 'accepted_values(status)', 'invoices', invoice_id FROM invoices
WHERE status IS NULL OR status NOT IN ('Posted', 'Draft', 'Canceled')
"""

CHECK_RELATIONSHIPS_SQL = f"""
SELECT 'rate_plan_charges.subscription_id -> subscription_versions.subscription_id' AS relationship,
       charge_id AS child_key, subscription_id AS missing_parent
FROM rate_plan_charges WHERE subscription_id IS NOT NULL
  AND subscription_id NOT IN (SELECT subscription_id FROM subscription_versions WHERE subscription_id IS NOT NULL)
UNION ALL
SELECT 'payments.invoice_id -> invoices.invoice_id', payment_id, invoice_id FROM payments
WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL)
UNION ALL
SELECT 'opportunities.account_id -> crm_account_loads.account_id', opportunity_id, a18 FROM (
  SELECT opportunity_id, {crm_id_18_sql("account_id")} AS a18 FROM opportunities)
WHERE a18 IS NOT NULL AND a18 NOT IN (SELECT account_id FROM crm_account_loads WHERE account_id IS NOT NULL)
"""

CHECK_DAILY_VOLUME_SQL = "WITH " + CLEAN_EVENTS_SQL + f""",
cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '{VOLUME_START}', DATE '{VOLUME_END}' + INTERVAL 1 DAY,
                                                 INTERVAL 1 DAY) t(d)),
c AS (SELECT event_date AS day, count(*) AS events FROM clean GROUP BY 1)
SELECT day, coalesce(events, 0) AS events FROM cal LEFT JOIN c USING (day)
WHERE coalesce(events, 0) < {VOLUME_LOW} OR coalesce(events, 0) > {VOLUME_HIGH}
"""

CHECK_VOLUME_OUTLIERS_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', created_date) AS DATE) AS month, count(*) AS rows FROM opportunities GROUP BY 1),
s AS (SELECT *, avg(rows) OVER () AS mean, stddev_samp(rows) OVER () AS stddev FROM m)
SELECT month, rows, mean, stddev FROM s WHERE rows > mean + 3 * stddev
"""

CHECK_FRESHNESS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, make_timestamp(CAST(round(max(_uploaded_at) * 1000000) AS BIGINT)) AS newest,
  (epoch_us(TIMESTAMP '{FRESHNESS_AS_OF}') - round(max(_uploaded_at) * 1000000)) / 3.6e9 AS age_hours,
  CASE WHEN (epoch_us(TIMESTAMP '{FRESHNESS_AS_OF}') - round(max(_uploaded_at) * 1000000)) / 3.6e9 > {ERROR_HOURS} THEN 'error'
       WHEN (epoch_us(TIMESTAMP '{FRESHNESS_AS_OF}') - round(max(_uploaded_at) * 1000000)) / 3.6e9 > {WARN_HOURS} THEN 'warn'
       ELSE 'pass' END AS status
FROM {t}""" for t in FRESHNESS_TABLES)

RECONCILE_COUNTS_SQL = "WITH " + CLEAN_EVENTS_SQL + """,
s AS (SELECT CAST(collector_at AS DATE) AS day, count(*) AS n FROM parsed GROUP BY 1),
l AS (SELECT CAST(collector_at AS DATE) AS day, count(*) AS n FROM clean GROUP BY 1)
SELECT coalesce(s.day, l.day) AS day, coalesce(s.n, 0) AS source_rows, coalesce(l.n, 0) AS loaded_rows,
       coalesce(s.n, 0) - coalesce(l.n, 0) AS difference
FROM s FULL JOIN l ON s.day IS NOT DISTINCT FROM l.day
"""

QUALITY_SCORECARD_SQL = "WITH " + CLEAN_EVENTS_SQL + """,
f AS (SELECT CAST(make_timestamp(CAST(round(_uploaded_at * 1000000) AS BIGINT)) AS DATE) AS day,
             collector_at IS NOT NULL AS time_parses,
             contexts IS NULL OR json_valid(contexts) AS json_parses, copies = 1 AS id_unique FROM parsed),
u AS (UNPIVOT f ON time_parses, json_parses, id_unique INTO NAME rule VALUE ok)
SELECT rule, day, count(*) FILTER (WHERE ok) AS passed, count(*) FILTER (WHERE NOT ok) AS failed,
       100.0 * count(*) FILTER (WHERE ok) / count(*) > 99 AS pass
FROM u GROUP BY ALL
"""
