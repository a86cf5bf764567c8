"""Readers for the raw warehouse tables, always with an explicit schema.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet``. Reading with a declared schema
avoids inference jobs, pins timestamps to ``timestamp_ntz`` (loaders land naive UTC times) and
lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B, D, F = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DateType(), T.DoubleType()

SCHEMAS: dict[str, T.StructType] = {
    "crm_account_loads": _schema(
        ("account_id", S), ("account_name", S), ("parent_account_id", S), ("master_record_id", S),
        ("is_deleted", B), ("sales_segment", S), ("billing_country", S), ("account_owner_email", S),
        ("number_of_employees", L), ("created_at", TS), ("last_modified_at", TS), ("_uploaded_at", F),
        ("_task_instance", S)),
    "subscription_versions": _schema(
        ("subscription_id", S), ("subscription_name", S), ("version", I), ("account_id", S), ("status", S),
        ("term_start_date", D), ("term_end_date", D), ("current_term_months", I),
        ("renewal_subscription_names", S), ("auto_renew", B), ("is_deleted", B), ("created_at", TS),
        ("updated_at", TS)),
    "rate_plan_charges": _schema(
        ("charge_id", S), ("charge_number", S), ("segment", I), ("subscription_id", S), ("subscription_name", S),
        ("account_id", S), ("product_name", S), ("product_tier", S), ("tier_rank", I), ("delivery", S),
        ("charge_type", S), ("unit_of_measure", S), ("effective_start_date", D), ("effective_end_date", D),
        ("quantity", MONEY), ("mrr", MONEY), ("list_price", MONEY), ("currency", S), ("updated_at", TS),
        ("is_last_segment", B)),
    "invoices": _schema(
        ("invoice_id", S), ("account_id", S), ("subscription_name", S), ("invoice_date", D), ("due_date", D),
        ("status", S), ("amount", MONEY), ("balance", MONEY), ("currency", S), ("posted_at", TS),
        ("updated_at", TS)),
    "payments": _schema(
        ("payment_id", S), ("invoice_id", S), ("account_id", S), ("payment_date", D), ("amount", MONEY),
        ("payment_type", S), ("status", S), ("created_at", TS)),
    "opportunities": _schema(
        ("opportunity_id", S), ("account_id", S), ("opportunity_name", S), ("stage_name", S),
        ("forecast_category", S), ("net_arr", MONEY), ("amount", MONEY), ("created_date", D), ("close_date", D),
        ("is_closed", B), ("is_won", B), ("order_type", S), ("sales_segment", S), ("lead_source", S),
        ("owner_id", S), ("deal_path", S), ("is_deleted", B), ("last_modified_at", TS)),
    "opportunity_field_history": _schema(
        ("history_id", S), ("opportunity_id", S), ("field", S), ("old_value", S), ("new_value", S),
        ("created_at", TS), ("created_by_id", S)),
    "touchpoints": _schema(
        ("attribution_touchpoint_id", S), ("touchpoint_id", S), ("opportunity_id", S), ("person_id", S),
        ("touchpoint_at", TS), ("touchpoint_type", S), ("touchpoint_position", S),
        ("marketing_channel_path", S), ("campaign_name", S), ("landing_page_url", S),
        ("attribution_weight_pct", F)),
    "web_events": _schema(
        ("event_id", S), ("app_id", S), ("event_name", S), ("collector_tstamp", S), ("derived_tstamp", S),
        ("domain_userid", S), ("domain_sessionid", S), ("domain_sessionidx", L), ("user_id", S),
        ("page_url", S), ("page_referrer", S), ("user_ipaddress", S), ("useragent", S), ("se_category", S),
        ("se_action", S), ("se_label", S), ("contexts", S), ("unstruct_event", S), ("_uploaded_at", F)),
    "pings": _schema(
        ("ping_id", S), ("installation_id", S), ("hostname", S), ("created_at", TS), ("recorded_at", TS),
        ("version", S), ("edition", S), ("license_md5", S), ("license_sha256", S),
        ("license_subscription_name", S), ("instance_user_count", L), ("payload", S), ("_uploaded_at", F)),
    "ticket_audits": _schema(
        ("audit_event_id", L), ("audit_id", L), ("ticket_id", L), ("created_at", TS), ("author_id", L),
        ("author_role", S), ("event_type", S), ("field_name", S), ("value", S), ("previous_value", S),
        ("is_public", B), ("via_channel", S)),
    "namespace_versions": _schema(
        ("namespace_id", L), ("parent_id", L), ("namespace_name", S), ("namespace_type", S), ("plan_name", S),
        ("owner_user_id", L), ("visibility_level", I), ("created_at", TS), ("valid_from", TS),
        ("valid_to", TS)),
    "product_users": _schema(
        ("user_id", L), ("email", S), ("state", S), ("user_type", S), ("account_id", S), ("created_at", TS)),
    "namespace_members": _schema(
        ("member_id", L), ("namespace_id", L), ("user_id", L), ("invited_namespace_id", L), ("access_level", I),
        ("invited_at", TS), ("requested_at", TS)),
    "sales_targets": _schema(
        ("target_id", L), ("kpi_name", S), ("target_month", D), ("sales_segment", S), ("order_type", S),
        ("deal_path", S), ("allocated_target", MONEY)),
    "query_history": _schema(
        ("query_id", S), ("warehouse", S), ("user_name", S), ("query_type", S), ("execution_status", S),
        ("model_name", S), ("started_at", TS), ("ended_at", TS), ("bytes_scanned", L), ("bytes_spilled_local", L),
        ("bytes_spilled_remote", L), ("partitions_total", L), ("partitions_scanned", L),
        ("accessed_columns", T.ArrayType(S))),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_partitions(spark: SparkSession, path: str, column: str, values: list) -> DataFrame:
    """The partitions of a table whose ``column`` has one of ``values``; the files of others are not opened."""
    return spark.read.parquet(path).filter(functions.col(column).isin(*values))
