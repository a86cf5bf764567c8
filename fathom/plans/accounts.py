"""CRM accounts: history from repeated full loads, the current table, deletions, compaction,
watermark upserts, merge survivors, the parent hierarchy and 15/18-character id resolution.

The loader lands a full copy of the account table every week. All jobs here reduce those copies
with aggregates (map-side combined) and broadcast only the per-batch table, which has one row per
load and so stays tiny however many accounts a load holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.columns import clean_sales_segment, crm_id_18, epoch_to_ntz
from fathom.operators.graph import walk_pointers
from fathom.operators.history import (batch_times, compact_loads, latest_per_key, newest_batch_rows,
                                      scd2_from_loads, upsert_latest)
from fathom.session import new_scratch_dir
from fathom.sources.tables import read_table

META = ["_uploaded_at", "_task_instance"]
HISTORY_COLUMNS = ["account_id", "account_name", "parent_account_id", "master_record_id", "is_deleted",
                   "sales_segment", "billing_country", "account_owner_email", "number_of_employees",
                   "last_modified_at", "valid_from", "valid_to", "is_current"]


def _loads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crm_account_loads")


def payload_columns(loads: DataFrame) -> list[str]:
    return [c for c in loads.columns if c not in META]


# ---------------------------------------------------------------------------------------------
# Library functions over DataFrames


def account_history(loads: DataFrame) -> DataFrame:
    """History (SCD type 2) of every account from its full loads; see ``scd2_from_loads``."""
    return scd2_from_loads(loads, "account_id", payload_columns(loads)).select(*HISTORY_COLUMNS)


def current_accounts(loads: DataFrame) -> DataFrame:
    """Rows of the newest load, one per account (greatest upload time), with a clean segment."""
    newest = latest_per_key(newest_batch_rows(loads), ["account_id"], ["_uploaded_at"])
    return newest.select("account_id", "account_name", "parent_account_id", "master_record_id", "is_deleted",
                         clean_sales_segment("sales_segment").alias("sales_segment_clean"), "billing_country",
                         "number_of_employees", "last_modified_at", "_uploaded_at")


def deleted_accounts(loads: DataFrame) -> DataFrame:
    """Per account ever loaded: the last batch holding it, and hard / soft deletion flags."""
    bt = batch_times(loads)
    rows = loads.select("account_id", "_task_instance", "_uploaded_at", "is_deleted").join(
        F.broadcast(bt), "_task_instance")
    per = rows.groupBy("account_id").agg(
        F.max(F.struct("batch_time", "_task_instance")).alias("_last"),
        F.max(F.col("is_newest").cast("int")).alias("_in_newest"),
        F.max(F.struct("_uploaded_at", "is_deleted")).alias("_latest_row"))
    return per.select("account_id", F.col("_last._task_instance").alias("last_seen_batch"),
                      epoch_to_ntz("_last.batch_time").alias("last_seen_at"),
                      (F.col("_in_newest") == 0).alias("is_hard_deleted"),
                      F.coalesce(F.col("_latest_row.is_deleted"), F.lit(False)).alias("is_soft_deleted"))


def compacted_loads(loads: DataFrame) -> DataFrame:
    """One row per distinct payload with its first upload and how many raw rows carried it."""
    return compact_loads(loads, META).select(
        "account_id", "account_name", "sales_segment", "last_modified_at", "first_uploaded_at",
        "first_task_instance", "load_count")


UPSERT_COLUMNS = ["account_id", "account_name", "sales_segment", "is_deleted", "last_modified_at", "_uploaded_at"]
UPSERT_ORDER = ["last_modified_at", "_uploaded_at"]


def split_last_batches(loads: DataFrame, n: int = 2) -> tuple[DataFrame, DataFrame]:
    """Rows of all but the last ``n`` batches (by batch time), and rows of the last ``n``."""
    bt = batch_times(loads).select("_task_instance", "batch_time")
    # One row per batch: ordering them in a single partition is cheap at any data size.
    ranked = bt.withColumn("_desc_rank", F.row_number().over(
        Window.orderBy(F.desc("batch_time"), F.desc("_task_instance"))))
    recent = ranked.filter(F.col("_desc_rank") <= n).select("_task_instance")
    old = loads.join(F.broadcast(recent), "_task_instance", "left_anti")
    new = loads.join(F.broadcast(recent), "_task_instance", "left_semi")
    return old, new


def upsert_accounts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge source rows newer than the target's watermark (greatest ``last_modified_at``)."""
    return upsert_latest(target.select(*UPSERT_COLUMNS), source.select(*UPSERT_COLUMNS), ["account_id"],
                         UPSERT_ORDER, "last_modified_at")


def merge_survivors(current: DataFrame) -> DataFrame:
    """Surviving account of each current account by following master-record pointers.

    A live account survives itself; a deleted one follows its master (in 18-character form)
    until a live account. No master, a dangling master or a cycle gives ``'-1'``; ``hops``
    counts the pointers followed.
    """
    nodes = current.select("account_id", crm_id_18("master_record_id").alias("master"), "is_deleted")
    walks = walk_pointers(nodes, "account_id", "master", stop=~F.col("is_deleted"))
    return walks.select(F.col("start_id").alias("account_id"),
                        F.when(F.col("outcome") == "stop", F.col("end_id")).otherwise(F.lit("-1"))
                         .alias("survivor_account_id"),
                        F.col("steps").cast("int").alias("hops"))


def hierarchy_paths(current: DataFrame) -> DataFrame:
    """Ultimate parent, depth and root-to-account path of each current account.

    A parent that is not a current account ends the walk (``is_orphan``); a walk that would
    revisit an account stops before the repeat (``in_cycle``).
    """
    nodes = current.select("account_id", "parent_account_id")
    walks = walk_pointers(nodes, "account_id", "parent_account_id")
    missing = F.col("outcome") == "missing"
    return walks.select(
        F.col("start_id").alias("account_id"), F.col("end_id").alias("ultimate_parent_id"),
        (F.col("steps") - F.when(missing, 1).otherwise(0)).cast("int").alias("depth"),
        F.array_join(F.reverse("path"), "/").alias("path"),
        missing.alias("is_orphan"), (F.col("outcome") == "cycle").alias("in_cycle"))


def resolve_account_ids(opportunities: DataFrame, loads: DataFrame) -> DataFrame:
    """18-character account id of each opportunity and whether some loaded account has it."""
    known = loads.select("account_id").distinct().withColumn("_known", F.lit(True))
    opp = opportunities.select("opportunity_id", crm_id_18("account_id").alias("account_id_18"))
    return (opp.join(known, opp.account_id_18 == known.account_id, "left")
               .select("opportunity_id", "account_id_18", F.coalesce("_known", F.lit(False)).alias("is_matched")))


DEFAULT_SALT = "fathom-salt"


def normalized_email(col: str) -> F.Column:
    return F.lower(F.trim(F.col(col)))


def email_hash(col: str, salt: str) -> F.Column:
    """Lower-case hex SHA-256 of the trimmed, lower-cased value followed by ``salt``."""
    return F.sha2(F.concat(normalized_email(col), F.lit(salt)), 256)


def pseudonymize_emails(loads: DataFrame, salt: str = DEFAULT_SALT) -> tuple[DataFrame, DataFrame]:
    """Rows with the owner email replaced by its salted hash, and the restricted hash-to-email map."""
    hashed = loads.withColumn("email_hash", email_hash("account_owner_email", salt)).drop("account_owner_email")
    mapping = (loads.filter(F.col("account_owner_email").isNotNull())
                    .select(email_hash("account_owner_email", salt).alias("email_hash"),
                            normalized_email("account_owner_email").alias("email"))
                    .distinct())
    return hashed, mapping


TERRITORY = ["sales_segment", "billing_country", "account_owner_email"]


def territory_history(loads: DataFrame) -> DataFrame:
    """Versions of each account's territory: a new one at each change, and at each return after missing from a load.

    ``valid_to`` is the time of the first later load where the account differs or is missing. A load that is applied
    again changes nothing.
    """
    # One row per load: its place in time and the time of the next one.
    in_time = Window.orderBy("batch_time", "_task_instance")
    times = batch_times(loads).select("_task_instance", "batch_time", F.row_number().over(in_time).alias("_n"),
                                      F.lead("batch_time").over(in_time).alias("next_time"))
    rows = loads.select("account_id", "_task_instance", "_uploaded_at", "last_modified_at", *TERRITORY)
    rows = latest_per_key(rows, ["account_id", "_task_instance"], ["_uploaded_at", "last_modified_at"]).join(times, "_task_instance")
    # An account has one row per load here.
    by_load = Window.partitionBy("account_id").orderBy("_n")
    same = F.struct("_n", *TERRITORY).eqNullSafe(F.lag(F.struct((F.col("_n") + 1).alias("_n"), *TERRITORY)).over(by_load))
    versions = rows.withColumn("_opens", (~same).cast("int")).withColumn("_version", F.sum("_opens").over(by_load))
    return (versions.groupBy("account_id", "_version", *TERRITORY)
            .agg(F.min("batch_time").alias("start"), F.max(F.struct("_n", "next_time"))["next_time"].alias("end"))
            .select("account_id", *TERRITORY, epoch_to_ntz("start").alias("valid_from"), epoch_to_ntz("end").alias("valid_to")))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` (an existing one is refused, never replaced) and
    return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables


def account_history_from_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the account history table (SCD type 2) from the weekly full loads, and return it."""
    return write_table(account_history(_loads(spark, base_dir)), new_scratch_dir(spark, "account-history"))


def account_territory_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the history of each account's segment, country and owner, and return it."""
    return write_table(territory_history(_loads(spark, base_dir)), new_scratch_dir(spark, "account-territories"))


def latest_account_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current account table: rows of the newest load only, one per account."""
    return current_accounts(_loads(spark, base_dir))


def detect_deleted_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts missing from the newest load (hard) or flagged deleted in their latest row (soft)."""
    return deleted_accounts(_loads(spark, base_dir))


def compact_account_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identical reloaded payloads collapsed, with first load metadata and a count."""
    return compacted_loads(_loads(spark, base_dir))


def incremental_account_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the latest row per account, kept current by merging only the last two loads past the watermark."""
    loads = _loads(spark, base_dir)
    old, new = split_last_batches(loads, 2)
    target = latest_per_key(old.select(*UPSERT_COLUMNS), ["account_id"], UPSERT_ORDER)
    return write_table(upsert_accounts(target, new), new_scratch_dir(spark, "accounts-latest"))


def account_merge_survivor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surviving account of every current account; deleted dead ends map to '-1'."""
    return merge_survivors(current_accounts(_loads(spark, base_dir)))


def account_hierarchy_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ultimate parent, depth and path of each current account, with orphan and cycle flags."""
    return hierarchy_paths(current_accounts(_loads(spark, base_dir)))


def resolve_crm_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opportunity account references in 18-character form, matched against loaded accounts."""
    return resolve_account_ids(read_table(spark, base_dir, "opportunities"), _loads(spark, base_dir))


def pseudonymize_owner_emails(spark: SparkSession, base_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Account load rows with the owner email replaced by a salted SHA-256 hash.

    The map from hashes to emails is written to a folder of its own, which only those allowed to resolve them may read.
    """
    hashed, emails = pseudonymize_emails(_loads(spark, base_dir), salt)
    write_table(emails, new_scratch_dir(spark, "restricted-owner-emails"))
    return hashed.select("account_id", "_uploaded_at", "email_hash")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_BATCHES_SQL = """
bt AS (SELECT _task_instance, max(_uploaded_at) AS batch_time FROM crm_account_loads GROUP BY ALL),
newest AS (SELECT _task_instance FROM bt ORDER BY batch_time DESC, _task_instance DESC LIMIT 1)
"""

CURRENT_ACCOUNTS_SQL = _BATCHES_SQL + """,
cur AS (
  SELECT * FROM (
    SELECT l.*, row_number() OVER (PARTITION BY account_id ORDER BY _uploaded_at DESC, account_name DESC,
             parent_account_id DESC NULLS LAST, master_record_id DESC NULLS LAST) AS rn
    FROM crm_account_loads l WHERE _task_instance = (SELECT _task_instance FROM newest)) WHERE rn = 1)
"""

LATEST_ACCOUNT_STATE_SQL = "WITH " + CURRENT_ACCOUNTS_SQL + """
SELECT account_id, account_name, parent_account_id, master_record_id, is_deleted,
  CASE lower(replace(trim(sales_segment), ' - ', '-'))
    WHEN 'smb' THEN 'SMB' WHEN 'mid-market' THEN 'Mid-Market' WHEN 'large' THEN 'Large' WHEN 'pubsec' THEN 'PubSec'
    ELSE 'Unknown' END AS sales_segment_clean,
  billing_country, number_of_employees, last_modified_at, _uploaded_at
FROM cur
"""

ACCOUNT_HISTORY_FROM_LOADS_SQL = "WITH " + _BATCHES_SQL + """,
ver AS (
  SELECT account_id, account_name, parent_account_id, master_record_id, is_deleted, sales_segment, billing_country,
         account_owner_email, number_of_employees, created_at, last_modified_at,
         min(bt.batch_time) AS first_bt, min(l._uploaded_at) AS first_up, max(bt.batch_time) AS last_bt
  FROM crm_account_loads l JOIN bt USING (_task_instance) GROUP BY ALL),
keys_newest AS (SELECT DISTINCT account_id FROM crm_account_loads WHERE _task_instance = (SELECT _task_instance FROM newest)),
ord AS (SELECT v.*, lead(first_bt) OVER (PARTITION BY account_id ORDER BY first_bt, first_up, account_id,
                 account_name NULLS FIRST, parent_account_id NULLS FIRST, master_record_id NULLS FIRST,
                 is_deleted NULLS FIRST, sales_segment NULLS FIRST, billing_country NULLS FIRST,
                 account_owner_email NULLS FIRST, number_of_employees NULLS FIRST, created_at NULLS FIRST,
                 last_modified_at NULLS FIRST) AS next_bt,
               account_id IN (SELECT account_id FROM keys_newest) AS in_newest FROM ver v)
SELECT account_id, account_name, parent_account_id, master_record_id, is_deleted, sales_segment, billing_country,
       account_owner_email, number_of_employees, last_modified_at,
       make_timestamp(CAST(round(first_bt * 1000000) AS BIGINT)) AS valid_from,
       CASE WHEN next_bt IS NOT NULL THEN make_timestamp(CAST(round(next_bt * 1000000) AS BIGINT)) - INTERVAL 1 MILLISECOND
            WHEN in_newest THEN NULL
            ELSE make_timestamp(CAST(round(last_bt * 1000000) AS BIGINT)) END AS valid_to,
       next_bt IS NULL AND in_newest AS is_current
FROM ord
"""

DETECT_DELETED_ACCOUNTS_SQL = "WITH " + _BATCHES_SQL + """,
r AS (SELECT l.account_id, l._task_instance, l._uploaded_at, l.is_deleted, bt.batch_time
      FROM crm_account_loads l JOIN bt USING (_task_instance))
SELECT account_id,
  arg_max(_task_instance, (batch_time, _task_instance)) AS last_seen_batch,
  make_timestamp(CAST(round(max(batch_time) * 1000000) AS BIGINT)) AS last_seen_at,
  NOT bool_or(_task_instance = (SELECT _task_instance FROM newest)) AS is_hard_deleted,
  coalesce(arg_max(is_deleted, (_uploaded_at, is_deleted)), false) AS is_soft_deleted
FROM r GROUP BY account_id
"""

COMPACT_ACCOUNT_LOADS_SQL = """
SELECT account_id, account_name, sales_segment, last_modified_at, min(_uploaded_at) AS first_uploaded_at,
       arg_min(_task_instance, (_uploaded_at, _task_instance)) AS first_task_instance, count(*) AS load_count
FROM crm_account_loads
GROUP BY account_id, account_name, parent_account_id, master_record_id, is_deleted, sales_segment, billing_country,
         account_owner_email, number_of_employees, created_at, last_modified_at
"""

INCREMENTAL_ACCOUNT_UPSERT_SQL = "WITH " + _BATCHES_SQL + """,
recent AS (SELECT _task_instance FROM bt ORDER BY batch_time DESC, _task_instance DESC LIMIT 2),
r AS (SELECT account_id, account_name, sales_segment, is_deleted, last_modified_at, _uploaded_at,
             _task_instance IN (SELECT _task_instance FROM recent) AS is_recent FROM crm_account_loads),
target AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * EXCLUDE (is_recent), row_number() OVER (PARTITION BY account_id ORDER BY last_modified_at DESC,
             _uploaded_at DESC, account_name DESC NULLS LAST, sales_segment DESC NULLS LAST,
             is_deleted DESC NULLS LAST) AS rn
    FROM r WHERE NOT is_recent) WHERE rn = 1),
fresh AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * EXCLUDE (is_recent), row_number() OVER (PARTITION BY account_id ORDER BY last_modified_at DESC,
             _uploaded_at DESC, account_name DESC NULLS LAST, sales_segment DESC NULLS LAST,
             is_deleted DESC NULLS LAST) AS rn
    FROM r WHERE is_recent AND (last_modified_at > (SELECT max(last_modified_at) FROM target)
                                OR (SELECT max(last_modified_at) FROM target) IS NULL)) WHERE rn = 1)
SELECT * FROM target WHERE account_id NOT IN (SELECT account_id FROM fresh)
UNION ALL SELECT * FROM fresh
"""

_WALK_NODES_SQL = """
nodes AS (SELECT account_id, {next} AS nxt, {stop} AS stop FROM cur),
walk(start_id, cur_id, steps, path) AS (
  SELECT account_id, account_id, 0, [account_id] FROM nodes
  UNION ALL
  SELECT w.start_id, n.nxt, w.steps + 1, list_append(w.path, n.nxt)
  FROM walk w JOIN nodes n ON n.account_id = w.cur_id
  WHERE NOT n.stop AND n.nxt IS NOT NULL AND NOT list_contains(w.path, n.nxt)),
last AS (SELECT start_id, arg_max(cur_id, steps) AS end_id, max(steps) AS steps, arg_max(path, steps) AS path
         FROM walk GROUP BY start_id),
ends AS (SELECT l.*, n.account_id IS NULL AS is_missing, coalesce(n.stop, false) AS is_stop,
                n.nxt IS NULL AS is_root FROM last l LEFT JOIN nodes n ON n.account_id = l.end_id)
"""


def crm_id_18_sql(col: str) -> str:
    """DuckDB expression converting a 15-character CRM id to 18 characters."""
    blocks = []
    for b in range(3):
        bits = " + ".join(f"(CASE WHEN regexp_matches(substr({col}, {b * 5 + j + 1}, 1), '^[A-Z]$') THEN {1 << j} ELSE 0 END)"
                          for j in range(5))
        blocks.append(f"substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ012345', 1 + {bits}, 1)")
    return f"(CASE WHEN length({col}) = 15 THEN {col} || " + " || ".join(blocks) + f" ELSE {col} END)"


ACCOUNT_MERGE_SURVIVOR_SQL = "WITH RECURSIVE " + CURRENT_ACCOUNTS_SQL + "," + _WALK_NODES_SQL.format(
    next=crm_id_18_sql("master_record_id"), stop="NOT is_deleted") + """
SELECT start_id AS account_id, CASE WHEN is_stop THEN end_id ELSE '-1' END AS survivor_account_id,
       CAST(steps AS INTEGER) AS hops
FROM ends
"""

ACCOUNT_HIERARCHY_PATHS_SQL = "WITH RECURSIVE " + CURRENT_ACCOUNTS_SQL + "," + _WALK_NODES_SQL.format(
    next="parent_account_id", stop="false") + """
SELECT start_id AS account_id,
       CASE WHEN is_missing THEN path[-2] ELSE end_id END AS ultimate_parent_id,
       CAST(steps - CASE WHEN is_missing THEN 1 ELSE 0 END AS INTEGER) AS depth,
       array_to_string(list_reverse(CASE WHEN is_missing THEN path[:-2] ELSE path END), '/') AS path,
       is_missing AS is_orphan, NOT is_missing AND NOT is_root AS in_cycle
FROM ends
"""

RESOLVE_CRM_IDS_SQL = f"""
WITH conv AS (SELECT opportunity_id, {crm_id_18_sql("account_id")} AS account_id_18 FROM opportunities)
SELECT opportunity_id, account_id_18, account_id_18 IN (SELECT account_id FROM crm_account_loads) AS is_matched
FROM conv
"""

PSEUDONYMIZE_OWNER_EMAILS_SQL = f"""
SELECT account_id, _uploaded_at, sha256(lower(trim(account_owner_email)) || '{DEFAULT_SALT}') AS email_hash
FROM crm_account_loads
"""

ACCOUNT_TERRITORY_SNAPSHOT_SQL = """
WITH bt AS (SELECT _task_instance, max(_uploaded_at) AS t FROM crm_account_loads GROUP BY ALL),
n AS (SELECT *, row_number() OVER (ORDER BY t, _task_instance) AS n FROM bt),
r AS (SELECT account_id, sales_segment, billing_country, account_owner_email, n FROM crm_account_loads JOIN n USING (_task_instance)
      QUALIFY row_number() OVER (PARTITION BY account_id, n ORDER BY _uploaded_at DESC, last_modified_at DESC,
        sales_segment DESC NULLS LAST, billing_country DESC NULLS LAST, account_owner_email DESC NULLS LAST) = 1),
f AS (SELECT r.*, p.account_id IS NULL AS opens FROM r LEFT JOIN r p ON p.account_id = r.account_id AND p.n = r.n - 1
        AND p.sales_segment IS NOT DISTINCT FROM r.sales_segment AND p.billing_country IS NOT DISTINCT FROM r.billing_country
        AND p.account_owner_email IS NOT DISTINCT FROM r.account_owner_email),
v AS (SELECT *, sum(opens::INT) OVER (PARTITION BY account_id ORDER BY n) AS v FROM f),
e AS (SELECT account_id, sales_segment, billing_country, account_owner_email, min(n) AS a, max(n) AS b FROM v GROUP BY account_id, sales_segment, billing_country, account_owner_email, v)
SELECT account_id, sales_segment, billing_country, account_owner_email,
  make_timestamp(CAST(round(x.t * 1000000) AS BIGINT)) AS valid_from, make_timestamp(CAST(round(y.t * 1000000) AS BIGINT)) AS valid_to
FROM e JOIN n x ON x.n = e.a LEFT JOIN n y ON y.n = e.b + 1
"""
