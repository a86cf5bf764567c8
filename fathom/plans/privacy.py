"""Privacy transforms: a repeatable development sample, erasure of data subjects, redaction of
aged free text, masking of tagged columns, small-group suppression and a personal-data scan.

All of them are column expressions or joins that run where the data is. Erasure requests are
joined, not collected: adaptive execution broadcasts the request list when its measured size is
small and falls back to a shuffle join when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.functions.columns import EMAIL_PATTERN, is_ip_address
from fathom.plans.clickstream import CLEAN_EVENTS_SQL, ROUTE_CONTEXT_SQL, clean_events, with_context_columns
from fathom.session import new_scratch_dir
from fathom.sources.tables import SCHEMAS, read_table

# ---------------------------------------------------------------------------------------------
# Development sample


def sample_bucket(col: str) -> Column:
    """0-99 bucket of a key: the first 8 hex digits of its MD5 as an unsigned integer, modulo 100."""
    return (F.conv(F.substring(F.md5(F.col(col)), 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def repeatable_sample(df: DataFrame, key: str, percent: float, blank: Sequence[str] = ()) -> DataFrame:
    """Rows whose key falls in the first ``percent`` buckets; copies of a key stay together and the
    sample is the same on every run. Columns in ``blank`` become NULL."""
    out = df.filter(sample_bucket(key) < F.lit(percent))
    for c in blank:
        out = out.withColumn(c, F.lit(None).cast(df.schema[c].dataType))
    return out


# ---------------------------------------------------------------------------------------------
# Form data: element values, erasure and redaction

FORM_SCHEMA = ("struct<schema:string,data:struct<schema:string,data:struct<formId:string,"
               "elements:array<struct<name:string,value:string>>,targetUrl:string,elementId:string>>,"
               "_corrupt:string>")


# A "value" member with a text, number or other scalar; text within strings has its quotes escaped and can't match.
FORM_VALUE = r'("value"\s*:\s*)(?:"(?:[^"\\]|\\.)*+"|[^\s"\[{,}\]]++)'


def _form(col: str = "unstruct_event") -> Column:
    return F.from_json(F.col(col), FORM_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"})


def form_values(col: str = "unstruct_event") -> Column:
    """Array of the values of the form elements in an unstructured event (empty if none)."""
    return F.coalesce(F.transform(_form(col)["data"]["data"]["elements"], lambda e: e["value"]),
                      F.array().cast("array<string>"))


def subject_hash(value: Column) -> Column:
    """SHA-256 hex of a lower-cased, trimmed value: the key an erasure request names."""
    return F.sha2(F.lower(F.trim(value)), 256)


def form_emails(events: DataFrame, event_names: Sequence[str] = ("submit_form",)) -> DataFrame:
    """Distinct lower-cased, trimmed email addresses found as form element values."""
    vals = (events.filter(F.col("event_name").isin(*event_names))
                  .select(F.explode(form_values()).alias("v")))
    whole = r"^\s*" + EMAIL_PATTERN + r"\s*$"
    return vals.filter(F.col("v").rlike(whole)).select(F.lower(F.trim("v")).alias("email")).distinct()


def erase_by_email_hash(events: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows left after erasing every row whose form data holds an email hashing into ``requests``
    (column ``email_hash``), and the erased row count per request hash.

    A row is identified by a fingerprint of all its columns: exact copies share it and are
    erased together, which is what erasure wants.
    """
    fp = F.sha2(F.to_json(F.struct(*[F.col(c) for c in events.columns])), 256)
    tagged = events.withColumn("_fp", fp)
    hashes = (tagged.select("_fp", F.explode(F.array_distinct(F.transform(form_values(), subject_hash)))
                            .alias("email_hash")))
    matched = hashes.join(requests.select("email_hash").distinct(), "email_hash")
    erased_fp = matched.select("_fp").distinct()
    remaining = tagged.join(erased_fp, "_fp", "left_anti").drop("_fp")
    counts = matched.groupBy("email_hash").agg(F.count(F.lit(1)).alias("erased_rows"))
    report = (requests.select("email_hash").distinct().join(counts, "email_hash", "left")
                      .select("email_hash", F.coalesce("erased_rows", F.lit(0)).alias("erased_rows")))
    return remaining, report


def erase_and_rewrite(events: DataFrame, requests: DataFrame, table_path: str,
                      report_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the table without erased rows and the per-request report; return both as written."""
    spark = events.sparkSession
    remaining, report = erase_by_email_hash(events, requests)
    remaining.write.mode("errorifexists").parquet(table_path)
    report.write.mode("errorifexists").parquet(report_path)
    return spark.read.parquet(table_path), spark.read.parquet(report_path)


REDACTED = "REDACTED"


def redact_form_values(events: DataFrame, older_than: Column, col: str = "unstruct_event") -> DataFrame:
    """In rows where ``older_than`` holds, replace every form element value with 'REDACTED',
    keeping everything else of the document; unparsable JSON in those rows becomes NULL."""
    p = _form(col)
    parsed_ok = F.col(col).isNotNull() & F.col("_p").isNotNull() & F.col("_p._corrupt").isNull()
    elements = F.col("_p.data.data.elements")
    rewritten = F.regexp_replace(F.col(col), FORM_VALUE, f'$1"{REDACTED}"')
    new_value = (F.when(~parsed_ok, F.lit(None).cast("string"))
                  .when(elements.isNull(), F.col(col))
                  .otherwise(rewritten))
    return (events.withColumn("_p", p)
                  .withColumn(col, F.when(older_than, new_value).otherwise(F.col(col)))
                  .drop("_p"))


# ---------------------------------------------------------------------------------------------
# Masking and suppression

MASKED_TEXT = "***MASKED***"


def mask_columns_for_reader(df: DataFrame, tagged: Sequence[str], has_role: bool) -> DataFrame:
    """A masked copy for readers without the role: text '***MASKED***', numbers 0, other types NULL."""
    if has_role:
        return df
    out = df
    for c in tagged:
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.StringType):
            value = F.lit(MASKED_TEXT)
        elif isinstance(dtype, T.NumericType):
            value = F.lit(0).cast(dtype)
        else:
            value = F.lit(None).cast(dtype)
        out = out.withColumn(c, value)
    return out


def suppress_small(report: DataFrame, breakout: Sequence[str], count_col: str, hide: Sequence[str],
                   k: int = 3) -> DataFrame:
    """NULL the ``hide`` columns of every row of a breakout in which some cell's ``count_col`` is
    below ``k``, and flag them ``suppressed``. The report is an aggregate (one row per cell)."""
    w = Window.partitionBy(*breakout)
    small = F.min(F.col(count_col)).over(w) < k
    out = report.withColumn("suppressed", small)
    for c in hide:
        out = out.withColumn(c, F.when(F.col("suppressed"), F.lit(None).cast(report.schema[c].dataType))
                                .otherwise(F.col(c)))
    return out


def experiment_totals(events: DataFrame) -> DataFrame:
    """Distinct cookies and events per experiment and variant over all days."""
    ctx = with_context_columns(events.select("domain_userid", "contexts"))
    return (ctx.filter(F.col("experiment_name").isNotNull())
               .groupBy("experiment_name", "experiment_variant")
                  .agg(F.count_distinct("domain_userid").alias("users"), F.count(F.lit(1)).alias("events")))


# ---------------------------------------------------------------------------------------------
# Personal-data scan

SCAN_TABLES = ["crm_account_loads", "web_events", "touchpoints"]


def pattern_rates(df: DataFrame, table_name: str) -> DataFrame:
    """Email and IP match rates of every string column of ``df``, from one aggregation pass."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = []
    for c in cols:
        x = F.col(c)
        # Cheap guards first: only values with an '@' can hold an email, and only short values made
        # of hex digits, dots and colons can be an address; the regexes run on those alone.
        email = F.when(x.contains("@"), x.rlike(EMAIL_PATTERN)).otherwise(F.lit(False))
        ip = F.when((F.length(x) <= 45) & x.rlike(r"^[0-9A-Fa-f.:]+$"), is_ip_address(x)).otherwise(F.lit(False))
        aggs += [F.count(x).alias(f"{c}__n"), F.sum(email.cast("long")).alias(f"{c}__e"),
                 F.sum(ip.cast("long")).alias(f"{c}__i")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"),
                                        F.col(f"{c}__e").alias("e"), F.col(f"{c}__i").alias("i")) for c in cols]))
    long = wide.select(rows.alias("r")).select("r.*")
    email_rate = F.when(F.col("n") > 0, F.col("e") / F.col("n")).cast("double")
    ip_rate = F.when(F.col("n") > 0, F.col("i") / F.col("n")).cast("double")
    return (long.select(F.lit(table_name).alias("table_name"), "column_name", email_rate.alias("email_rate"),
                        ip_rate.alias("ip_rate"))
                .withColumn("tag", F.when(F.col("email_rate") >= 0.5, F.lit("email"))
                                    .when(F.col("email_rate") > 0, F.lit("contains_email"))
                                    .when(F.col("ip_rate") >= 0.5, F.lit("ip"))))


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables

SAMPLE_COLUMNS = ["event_id", "event_name", "collector_tstamp", "domain_userid", "page_url", "user_ipaddress",
                  "useragent"]


def development_sample(spark: SparkSession, base_dir: str, percent: float = 10) -> DataFrame:
    """Stable ``percent`` sample of raw web events with address and user agent blanked."""
    raw = read_table(spark, base_dir, "web_events")
    return repeatable_sample(raw, "event_id", percent, ["user_ipaddress", "useragent"]).select(*SAMPLE_COLUMNS)


REDACT_AS_OF = "2025-01-15 00:00:00"
REDACT_AFTER_DAYS = 60


def redact_aged_form_data(spark: SparkSession, base_dir: str, as_of: str = REDACT_AS_OF,
                          days: int = REDACT_AFTER_DAYS) -> DataFrame:
    """Clean events with form values older than ``days`` before ``as_of`` redacted."""
    events = clean_events(read_table(spark, base_dir, "web_events"))
    cutoff = F.timestamp_add("DAY", F.lit(-days), F.lit(as_of).cast("timestamp_ntz"))
    return redact_form_values(events, F.col("event_at") < cutoff).select("event_id", "event_at", "unstruct_event")


MASK_TAGGED = ["opportunity_name", "net_arr", "close_date", "is_won"]


def mask_columns(spark: SparkSession, base_dir: str, has_role: bool = False) -> DataFrame:
    """Opportunities as seen by a reader without the unmasking role."""
    opp = read_table(spark, base_dir, "opportunities").select(
        "opportunity_id", "opportunity_name", "net_arr", "close_date", "is_won", "stage_name")
    return mask_columns_for_reader(opp, MASK_TAGGED, has_role)


def suppress_small_groups(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Experiment report with every experiment hidden where a variant has fewer than ``k`` users."""
    totals = experiment_totals(clean_events(read_table(spark, base_dir, "web_events")))
    return suppress_small(totals, ["experiment_name"], "users", ["users", "events"], k).select(
        "experiment_name", "experiment_variant", "users", "events", "suppressed")


def classify_sensitive_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Email and IP pattern rates and a personal-data tag for every string column scanned."""
    frames = [pattern_rates(read_table(spark, base_dir, t), t) for t in SCAN_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def erase_subjects_job(spark: SparkSession, events: DataFrame, requests: DataFrame) -> DataFrame:
    """Rewrite raw events without the rows of the requested subjects; returns the rewritten rows."""
    remaining, _ = erase_and_rewrite(events, requests, new_scratch_dir(spark, "events-erased"),
                                     new_scratch_dir(spark, "erasure-report"))
    return remaining.select("event_id", "event_name", "unstruct_event")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

DEVELOPMENT_SAMPLE_SQL = """
SELECT event_id, event_name, collector_tstamp, domain_userid, page_url, CAST(NULL AS VARCHAR) AS user_ipaddress,
       CAST(NULL AS VARCHAR) AS useragent
FROM web_events WHERE CAST(('0x' || substr(md5(event_id), 1, 8)) AS UBIGINT) % 100 < 10
"""

MASK_COLUMNS_SQL = f"""
SELECT opportunity_id, '{MASKED_TEXT}' AS opportunity_name, CAST(0 AS DECIMAL(18,2)) AS net_arr,
       CAST(NULL AS DATE) AS close_date, CAST(NULL AS BOOLEAN) AS is_won, stage_name
FROM opportunities
"""

_IPV4 = r"^((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])$"
_IPV6 = (r"^(([0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(([0-9A-Fa-f]{1,4}:){0,7}[0-9A-Fa-f]{1,4})?::"
         r"(([0-9A-Fa-f]{1,4}:){0,7}[0-9A-Fa-f]{1,4})?)$")


def _rates_sql(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        ip = (f"(regexp_matches({c}, '{_IPV4}') OR (regexp_matches({c}, '{_IPV6}') "
              f"AND length({c}) - length(replace({c}, ':', '')) <= 7))")
        parts.append(f"""SELECT '{table}' AS table_name, '{c}' AS column_name,
  CASE WHEN count({c}) > 0 THEN sum(CAST(regexp_matches({c}, '{EMAIL_PATTERN}') AS INT)) / count({c}) END AS email_rate,
  CASE WHEN count({c}) > 0 THEN sum(CAST({ip} AS INT)) / count({c}) END AS ip_rate FROM {table}""")
    return "\nUNION ALL\n".join(parts)


def classify_sensitive_columns_sql(string_columns: dict[str, list[str]]) -> str:
    body = "\nUNION ALL\n".join(_rates_sql(t, cols) for t, cols in string_columns.items())
    return f"""
WITH r AS ({body})
SELECT *, CASE WHEN email_rate >= 0.5 THEN 'email' WHEN email_rate > 0 THEN 'contains_email'
               WHEN ip_rate >= 0.5 THEN 'ip' END AS tag FROM r
"""


def _string_columns() -> dict[str, list[str]]:
    return {t: [f.name for f in SCHEMAS[t].fields if isinstance(f.dataType, T.StringType)] for t in SCAN_TABLES}


CLASSIFY_SENSITIVE_COLUMNS_SQL = classify_sensitive_columns_sql(_string_columns())

SUPPRESS_SMALL_GROUPS_SQL = "WITH " + CLEAN_EVENTS_SQL + f""",
p AS (SELECT domain_userid, try(json(contexts)) AS j FROM clean),
x AS (SELECT domain_userid, {ROUTE_CONTEXT_SQL.format(k="experiment", f="experiment")} AS experiment_name,
             {ROUTE_CONTEXT_SQL.format(k="experiment", f="variant")} AS experiment_variant FROM p),
t AS (SELECT experiment_name, experiment_variant, count(DISTINCT domain_userid) AS users, count(*) AS events
      FROM x WHERE experiment_name IS NOT NULL GROUP BY ALL),
s AS (SELECT *, min(users) OVER (PARTITION BY experiment_name) < 3 AS suppressed FROM t)
SELECT experiment_name, experiment_variant, CASE WHEN suppressed THEN NULL ELSE users END AS users,
       CASE WHEN suppressed THEN NULL ELSE events END AS events, suppressed FROM s
"""
