"""Use of the warehouse: how efficient each model's queries are, who read sensitive columns, and build minutes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.columns import ntz_micros
from fathom.operators.joins import match_by_patterns
from fathom.sources.tables import read_table

PERSONAL_COLUMNS = ["crm_account_loads.account_owner_email", "web_events.user_ipaddress", "product_users.email"]
MARKET_SENSITIVE_TABLES = ["opportunities", "rate_plan_charges"]
READING_TYPES = ["SELECT", "UNLOAD"]


def efficiency(queries: DataFrame, key: str = "model_name") -> DataFrame:
    """Score from 0 to 100: a quarter for little local spill, half for little remote spill, a quarter for pruning.

    Each part is taken over the sums of the queries, is 0 at least, and NULL if there was nothing to scan.
    """
    sums = ["bytes_scanned", "bytes_spilled_local", "bytes_spilled_remote", "partitions_total", "partitions_scanned"]
    per = queries.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("queries"), *[F.sum(c).alias(c) for c in sums])

    def kept(total: str, lost: str) -> Column:
        return F.when(F.col(total) != 0, F.greatest((F.col(total) - F.col(lost)) / F.col(total), F.lit(0.0)))

    parts = per.select(
        key, "queries", kept("bytes_scanned", "bytes_spilled_local").alias("local_efficiency"),
        kept("bytes_scanned", "bytes_spilled_remote").alias("remote_efficiency"),
        F.when(F.col("partitions_total") == 1, 1.0).otherwise(kept("partitions_total", "partitions_scanned")).alias("partition_efficiency"))
    return parts.withColumn("score", 100 * (0.25 * F.col("local_efficiency") + 0.5 * F.col("remote_efficiency") + 0.25 * F.col("partition_efficiency")))


def sensitive_reads(queries: DataFrame, personal: Sequence[str] = tuple(PERSONAL_COLUMNS),
                    market_sensitive: Sequence[str] = tuple(MARKET_SENSITIVE_TABLES)) -> DataFrame:
    """Tagged columns that successful reading queries touched: one row per query and column."""
    named = F.filter(F.transform("accessed_columns", F.lower), lambda c: c.contains("."))
    reads = (queries.filter(F.col("query_type").isin(READING_TYPES) & (F.col("execution_status") == "SUCCESS"))
             .select("query_id", "user_name", "started_at", F.explode(F.array_distinct(named)).alias("name")))
    table = F.substring_index("name", ".", 1)
    tag = F.when(F.col("name").isin(list(personal)), "PII").when(table.isin(list(market_sensitive)), "MNPI")
    return reads.select("query_id", table.alias("table_name"), F.expr("substr(name, instr(name, '.') + 1)").alias("column_name"),
                        tag.alias("classification"), "user_name", "started_at").filter("classification is not null")


def build_minutes(jobs: DataFrame, machines: DataFrame) -> DataFrame:
    """Build minutes and cost-weighted minutes per month, namespace, runner group and machine type.

    ``jobs``: namespace_id, runner_description, is_shared, started_at, finished_at. ``machines``: pattern, machine_type,
    cost_factor; the longest pattern that matches a runner's description tells its machine. Others cost nothing.
    """
    timed = match_by_patterns(jobs.filter("started_at is not null and finished_at is not null"), "runner_description", machines, "pattern",
                              ["machine_type", "cost_factor"])
    second = lambda c: F.floor(ntz_micros(c) / 1_000_000)
    minutes = (second("finished_at") - second("started_at")) / 60
    return (timed.groupBy(F.trunc("started_at", "month").alias("month"), "namespace_id",
                          F.when(F.col("is_shared"), "Shared Runners").otherwise("Self-Managed Runners").alias("runner_group"),
                          F.coalesce("machine_type", F.lit("Other")).alias("machine_type"))
            .agg(F.count("*").alias("jobs"), F.sum(minutes).alias("minutes"),
                 F.sum(minutes * F.coalesce("cost_factor", F.lit(0))).alias("cost_minutes")))


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables


def model_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each transformation model uses the warehouse."""
    return efficiency(read_table(spark, base_dir, "query_history"))


def sensitive_query_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queries that read personal or market-sensitive data."""
    return sensitive_reads(read_table(spark, base_dir, "query_history"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

MODEL_EFFICIENCY_SQL = """
WITH s AS (SELECT model_name, count(*) AS queries, sum(bytes_scanned)::DOUBLE AS b, sum(bytes_spilled_local) AS l, sum(bytes_spilled_remote) AS r,
             sum(partitions_total)::DOUBLE AS t, sum(partitions_scanned) AS p FROM query_history WHERE model_name IS NOT NULL GROUP BY ALL),
e AS (SELECT model_name, queries, CASE WHEN b <> 0 THEN greatest((b - l) / b, 0) END AS local_efficiency,
        CASE WHEN b <> 0 THEN greatest((b - r) / b, 0) END AS remote_efficiency,
        CASE WHEN t = 1 THEN 1 WHEN t <> 0 THEN greatest((t - p) / t, 0) END AS partition_efficiency FROM s)
SELECT *, 100 * (0.25 * local_efficiency + 0.5 * remote_efficiency + 0.25 * partition_efficiency) AS score FROM e
"""

SENSITIVE_QUERY_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT query_id, lower(c) AS c, user_name, started_at FROM (SELECT *, unnest(accessed_columns) AS c FROM query_history
             WHERE query_type IN ('SELECT', 'UNLOAD') AND execution_status = 'SUCCESS') WHERE contains(c, '.'))
SELECT query_id, split_part(c, '.', 1) AS table_name, c[strpos(c, '.') + 1:] AS column_name,
  CASE WHEN c IN ('crm_account_loads.account_owner_email', 'web_events.user_ipaddress', 'product_users.email') THEN 'PII' ELSE 'MNPI' END
    AS classification, user_name, started_at
FROM r WHERE classification = 'PII' OR split_part(c, '.', 1) IN ('opportunities', 'rate_plan_charges')
"""
