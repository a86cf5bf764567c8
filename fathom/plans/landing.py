"""Landing data that arrives again and again: form documents, full account loads, daily event batches, overlapping
extracts, dated copies with changing columns, and spreadsheets.

Every target is only added to. What no longer counts (versions superseded, days expired, copies read before) is left
out by partition when the target is read or loaded, so no job rewrites what earlier ones wrote.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.functions.columns import epoch_to_ntz
from fathom.plans.accounts import write_table
from fathom.plans.clickstream import CLEAN_EVENTS_SQL, classify_events
from fathom.session import new_scratch_dir
from fathom.sources.tables import read_table

# ---------------------------------------------------------------------------------------------
# Form documents


def submitted_fields(documents: DataFrame, json_col: str, quarantine_path: str, report_path: str) -> DataFrame:
    """One row per field of each submitted form; documents without a list of fields are set aside whole.

    Broken documents go to ``quarantine_path`` unchanged. ``report_path`` gets the numbers of documents read and set aside.
    """
    form = F.try_parse_json(F.col(json_col))
    fields = F.try_variant_get(form, "$.data.data.elements", "array<variant>")
    parsed = documents.withColumn("_form", form).withColumn("_fields", fields)
    write_table(parsed.filter("_fields is null").drop("_form", "_fields"), quarantine_path)
    write_table(parsed.agg(F.count("_fields").alias("documents_read"), F.count_if(F.col("_fields").isNull()).alias("set_aside")), report_path)
    text = lambda v, name: F.try_variant_get(v, f"$.{name}", "string")
    rows = parsed.filter("_fields is not null").select("event_id", "_uploaded_at", F.try_variant_get("_form", "$.data.data.formId", "string").alias("form_id"),
                                                       F.posexplode("_fields").alias("place", "field"))
    return rows.select("event_id", "form_id", (F.col("place") + 1).alias("position"), text(F.col("field"), "name").alias("field_name"),
                       text(F.col("field"), "value").alias("field_value"), F.col("_uploaded_at").alias("uploaded_at"))


def form_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields of all submitted forms."""
    forms = read_table(spark, base_dir, "web_events").filter("event_name = 'submit_form'")
    return submitted_fields(forms, "unstruct_event", new_scratch_dir(spark, "broken-forms"), new_scratch_dir(spark, "form-report"))


# ---------------------------------------------------------------------------------------------
# Audit history of accounts

AUDITED = ["last_modified_at", "_uploaded_at", "account_name", "sales_segment", "account_owner_email"]
_VERSION = ["account_name", "sales_segment", "account_owner_email", "last_modified_at"]


def apply_load(open_versions: DataFrame | None, load: DataFrame, at: Column) -> DataFrame:
    """The versions that a full load leaves open, closes and opens; ``valid_to`` is null where open.

    A later modification time opens a new version. An account that the load lacks closes its version.
    """
    newest = load.groupBy("account_id").agg(F.max(F.struct(*AUDITED)).alias("new"))
    opened = F.struct(*[F.col(f"new.{c}").alias(c) for c in _VERSION], at.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    if open_versions is None:
        return newest.select("account_id", opened.alias("v")).select("account_id", "v.*")
    both = open_versions.select("account_id", F.struct(*_VERSION, "valid_from").alias("old")).join(newest, "account_id", "full")
    changed = F.col("old").isNull() | F.col("new").isNull() | (F.col("new.last_modified_at") > F.col("old.last_modified_at"))
    kept = F.struct(*[F.col(f"old.{c}").alias(c) for c in _VERSION], F.col("old.valid_from").alias("valid_from"), F.when(changed, at).alias("valid_to"))
    versions = F.array(F.when(F.col("old").isNotNull(), kept), F.when(changed & F.col("new").isNotNull(), opened))
    return both.select("account_id", F.explode(F.array_compact(versions)).alias("v")).select("account_id", "v.*")


def load_history(loads: DataFrame, path: str) -> DataFrame:
    """Apply full loads in order of time to the history stored under ``path``, and return the history.

    Each load adds the versions it closed and the list of open ones; closed versions are never written again.
    """
    spark = loads.sparkSession
    times = loads.groupBy("_task_instance").agg(F.max("_uploaded_at").alias("at")).select(
        "_task_instance", "at", epoch_to_ntz("at").cast("string").alias("time")).orderBy("at", "_task_instance").collect()
    still_open, step = None, -1
    for step, load in enumerate(times):  # one row for each load
        rows = loads.filter(F.col("_task_instance") == load["_task_instance"])
        versions = apply_load(still_open, rows, F.lit(load["time"]).cast("timestamp_ntz"))
        versions.withColumn("is_open", F.col("valid_to").isNull()).write.mode("errorifexists").partitionBy("is_open").parquet(f"{path}/load={step}")
        still_open = spark.read.schema(T.StructType([*versions.schema, T.StructField("is_open", T.BooleanType())])).parquet(f"{path}/load={step}").filter("is_open")
    if still_open is None:
        return apply_load(None, loads, F.lit(None).cast("timestamp_ntz"))
    stored = [*versions.schema, T.StructField("load", T.IntegerType()), T.StructField("is_open", T.BooleanType())]
    history = spark.read.schema(T.StructType(stored)).parquet(path)
    return history.filter(~F.col("is_open") | (F.col("load") == step)).drop("load", "is_open")


def account_audit_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit history of account records, built load by load."""
    history = load_history(read_table(spark, base_dir, "crm_account_loads"), new_scratch_dir(spark, "account-audit"))
    return history.select("account_id", *_VERSION, "valid_from", "valid_to")


# ---------------------------------------------------------------------------------------------
# A rolling table of recent events

RECENT_DAYS = 30
RECENT_COLUMNS = ["event_id", "event_at", "event_date", "app_id", "domain_userid", "se_category", "se_action", "se_label"]


def add_batch(batch: DataFrame, path: str) -> None:
    """Add a batch to a table stored by day; only days with new rows are touched."""
    n = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batch.repartitionByRange(n, "event_date", "event_id").write.mode("append").partitionBy("event_date").parquet(path)


def recent_days(table: DataFrame, newest_batch: Column, days: int = RECENT_DAYS) -> DataFrame:
    """The table without its expired days: a filter on partitions. Their files may be removed at any later time."""
    return table.filter(F.col("event_date") >= F.date_sub(newest_batch, days))


def recent_structured_events(spark: SparkSession, base_dir: str, daily_batches: int = 5) -> DataFrame:
    """Structured events of the last days: one backfill, then the newest batches day by day."""
    raw = read_table(spark, base_dir, "web_events").withColumn("batch_day", F.to_date(epoch_to_ntz("_uploaded_at")))
    staged_path, path = new_scratch_dir(spark, "structured-batches"), new_scratch_dir(spark, "recent-events")
    newest = raw.agg(F.max("batch_day")).first()[0]
    clean = classify_events(raw).filter("reason is null and event_name = 'struct'")
    events = write_table(clean.select(*RECENT_COLUMNS, "batch_day"), staged_path)
    last = F.lit(newest).cast("date")
    age = F.datediff(last, "batch_day")
    for left in range(daily_batches, -1, -1):
        in_batch = age >= left if left == daily_batches else age == left
        add_batch(recent_days(events.filter(in_batch), F.date_sub(last, left)).drop("batch_day"), path)
    return recent_days(spark.read.schema(events.drop("batch_day").schema).parquet(path), last).select(*RECENT_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Overlapping extracts

EXTRACT_OVERLAP = "30 minutes"


def extract_runs(rows: DataFrame, key: str, changed_at: str, raw_path: str, current_path: str) -> DataFrame:
    """Extract changed rows with one run a day, each reaching ``EXTRACT_OVERLAP`` back before the last one's end.

    All runs since the first change are made at once. ``raw_path`` gets every extracted row with its run, ``current_path``
    each row once, as its last run saw it. Returns one row per run with the numbers of rows extracted, and extracted again.
    """
    day, changed = F.expr("interval 1 day"), F.col(changed_at)
    midnight = lambda c: F.date_trunc("day", c).cast("timestamp_ntz")
    span = rows.agg((midnight(F.min(changed_at)) + day).alias("first_run"), (midnight(F.max(changed_at)) + day).alias("last_run"))
    runs = span.filter("first_run is not null").select("first_run", F.explode(F.sequence("first_run", "last_run", day)).alias("run_at"))
    overlap = F.expr(f"interval {EXTRACT_OVERLAP}")
    runs = runs.select("run_at", F.when(F.col("run_at") == F.col("first_run"), F.col("run_at") - day).otherwise(F.col("run_at") - day - overlap)
                       .alias("window_begin"), F.col("run_at").alias("window_end"))
    at_once = F.when(changed == midnight(changed), midnight(changed))
    again = F.when(changed >= midnight(changed) + day - overlap, midnight(changed) + day + day)
    seen = rows.withColumn("run_at", F.explode(F.array_compact(F.array(at_once, midnight(changed) + day, again))))
    write_table(seen.join(F.broadcast(span), F.col("run_at").between(F.col("first_run"), F.col("last_run"))).drop("first_run", "last_run"), raw_path)
    extracted = rows.sparkSession.read.parquet(raw_path)
    first = extracted.groupBy(key).agg(F.min("run_at").alias("first_seen"), F.max("run_at").alias("last_seen"))
    latest = extracted.join(first.withColumnRenamed(key, "_key"), (F.col(key) == F.col("_key")) & (F.col("run_at") == F.col("last_seen")))
    write_table(latest.drop("_key", "first_seen", "last_seen"), current_path)
    repeated = extracted.groupBy("run_at").agg(F.count("*").alias("extracted"))
    fresh = first.groupBy(F.col("first_seen").alias("run_at")).agg(F.count("*").alias("fresh"))
    count = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    return runs.join(repeated, "run_at", "left").join(fresh, "run_at", "left").select(
        "run_at", "window_begin", "window_end", count("extracted").alias("extracted"), (count("extracted") - count("fresh")).alias("repeated"))


def invoice_extract_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily extracts of changed invoices."""
    return extract_runs(read_table(spark, base_dir, "invoices"), "invoice_id", "updated_at",
                        new_scratch_dir(spark, "invoice-extracts"), new_scratch_dir(spark, "invoices-current"))


# ---------------------------------------------------------------------------------------------
# Dated copies with changing columns


def _names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the partitions under a path; none if there is no such path."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(folder) if fs.exists(folder) else []
    return sorted(s.getPath().getName().split("=", 1)[1] for s in found if "=" in s.getPath().getName())


def roll_up_copies(spark: SparkSession, copies_path: str, rollup_path: str) -> list[str]:
    """Add the dated copies under ``copies_path`` that the rollup lacks, each with its own columns; returns their names.

    Copies lie in folders ``copy=<name>``. Copies that are in the rollup already are not read.
    """
    new = sorted(set(_names_in(spark, copies_path)) - set(_names_in(spark, rollup_path)))
    for name in new:
        spark.read.parquet(f"{copies_path}/copy={name}").write.mode("errorifexists").parquet(f"{rollup_path}/copy={name}")
    return new


def read_rollup(spark: SparkSession, rollup_path: str) -> DataFrame:
    """All copies as one table: every column that any copy has, with the type of the newest copy that holds it.

    A copy's name ends with its date. Copies with equal columns are read by one scan.
    """
    by_schema: dict[str, list[str]] = {}
    types: dict[str, str] = {}
    for name in sorted(_names_in(spark, rollup_path), key=lambda n: n[-8:]):
        schema = spark.read.parquet(f"{rollup_path}/copy={name}").schema
        by_schema.setdefault(schema.json(), []).append(name)
        types |= {f.name: f.dataType for f in schema}
    parts = []
    for names in by_schema.values():
        part = spark.read.option("basePath", rollup_path).parquet(*[f"{rollup_path}/copy={n}" for n in names])
        part = part.withColumn("original_table_name", F.col("copy").cast("string"))
        columns = [(F.col(c) if c in part.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
        parts.append(part.select(*columns, "original_table_name", F.right("original_table_name", F.lit(8)).cast("int").alias("snapshot_date")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------------------------------------
# Spreadsheets


def clean_sheet(rows: DataFrame) -> DataFrame:
    """Spaces and '/' in column names become '_', and empty texts null."""
    texts = {name for name, kind in rows.dtypes if kind == "string"}
    return rows.select(*[(F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")) if c in texts else F.col(f"`{c}`")).alias(re.sub("[ /]", "_", c))
                         for c in rows.columns])


def load_changed(new: DataFrame, old: DataFrame, sheet_col: str, path: str, loaded_at: Column) -> DataFrame:
    """Write the sheets whose rows differ from those of the last load, in full with their load time.

    The order of rows doesn't matter, but how often a row occurs does. Returns one row per new sheet: its rows, those
    added and removed, and whether it was written.
    """
    new, old = clean_sheet(new), clean_sheet(old)
    columns = [c for c in new.columns if c != sheet_col]
    rows = new.select("*", F.lit(1).alias("_new")).unionByName(old.select("*", F.lit(-1).alias("_new")))
    counts = rows.groupBy(sheet_col, *columns).agg(F.sum("_new").alias("more"), F.count_if(F.col("_new") > 0).alias("rows"))
    changes = counts.groupBy(F.col(sheet_col).alias("sheet_name")).agg(
        F.sum("rows").alias("row_count"), F.sum(F.greatest("more", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("removed"))
    changes = write_table(changes.filter("row_count > 0").withColumn("is_written", (F.col("added") > 0) | (F.col("removed") > 0)), f"{path}/changes")
    changed = changes.filter("is_written").select("sheet_name")
    write_table(new.join(changed, new[sheet_col].eqNullSafe(changed.sheet_name), "left_semi").withColumn("loaded_at", loaded_at), f"{path}/sheets")
    return changes


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

FORM_SUBMISSIONS_SQL = """
WITH d AS (SELECT event_id, _uploaded_at, try(json(unstruct_event)) AS j FROM web_events WHERE event_name = 'submit_form'),
e AS (SELECT *, json_extract(j, '$.data.data.elements') AS elements FROM d)
SELECT event_id, j->'data'->'data'->>'formId' AS form_id, CAST(i AS INTEGER) AS position,
       elements[i - 1]->>'name' AS field_name, elements[i - 1]->>'value' AS field_value, _uploaded_at AS uploaded_at
FROM (SELECT *, unnest(generate_series(1, CAST(json_array_length(elements) AS BIGINT))) AS i FROM e WHERE json_type(elements) = 'ARRAY')
"""

ACCOUNT_AUDIT_SNAPSHOT_SQL = """
WITH t AS (SELECT _task_instance, max(_uploaded_at) AS m FROM crm_account_loads GROUP BY 1),
o AS (SELECT _task_instance, row_number() OVER (ORDER BY m, _task_instance) AS i, make_timestamp(CAST(round(m * 1000000) AS BIGINT)) AS loaded FROM t),
r AS (SELECT * FROM crm_account_loads JOIN o USING (_task_instance)
      QUALIFY row_number() OVER (PARTITION BY account_id, i ORDER BY last_modified_at DESC, _uploaded_at DESC, account_name DESC,
                                 sales_segment DESC NULLS LAST, account_owner_email DESC) = 1),
g AS (SELECT *, i - row_number() OVER (PARTITION BY account_id ORDER BY i) AS stay FROM r),
s AS (SELECT *, max(i) OVER (PARTITION BY account_id, stay) AS last_i,
             max(last_modified_at) OVER (PARTITION BY account_id, stay ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM g),
v AS (SELECT *, lead(loaded) OVER (PARTITION BY account_id, stay ORDER BY i) AS next_load FROM s WHERE before IS NULL OR last_modified_at > before)
SELECT v.account_id, v.account_name, v.sales_segment, v.account_owner_email, v.last_modified_at, v.loaded AS valid_from,
       coalesce(v.next_load, o.loaded) AS valid_to
FROM v LEFT JOIN o ON o.i = v.last_i + 1
"""

RECENT_STRUCTURED_EVENTS_SQL = "WITH " + CLEAN_EVENTS_SQL + f"""
SELECT {", ".join(RECENT_COLUMNS)} FROM clean
WHERE event_name = 'struct' AND event_date >= (SELECT CAST(make_timestamp(CAST(max(_uploaded_at) * 1000000 AS BIGINT)) AS DATE) FROM web_events) - {RECENT_DAYS}
"""

INVOICE_EXTRACT_RUNS_SQL = """
WITH b AS (SELECT date_trunc('day', min(updated_at)) + INTERVAL 1 DAY AS f, date_trunc('day', max(updated_at)) + INTERVAL 1 DAY AS l FROM invoices),
r AS (SELECT unnest(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 DAY)) AS run_at, f FROM b),
w AS (SELECT run_at, run_at AS window_end, run_at - INTERVAL 1 DAY - CASE WHEN run_at = f THEN INTERVAL 0 MINUTE ELSE INTERVAL 30 MINUTE END AS window_begin,
             CASE WHEN run_at > f THEN run_at - INTERVAL 1 DAY END AS previous FROM r)
SELECT run_at, window_begin, window_end, count(invoice_id) AS extracted, count(*) FILTER (updated_at <= previous) AS repeated
FROM w LEFT JOIN invoices ON updated_at BETWEEN window_begin AND window_end GROUP BY ALL
"""
