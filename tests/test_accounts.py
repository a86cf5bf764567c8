import pytest
from pyspark.sql import functions as F

from fathom.plans import accounts as A
from tests.compare import assert_matches_sql, assert_unique

CASES = [
    (A.account_history_from_loads, A.ACCOUNT_HISTORY_FROM_LOADS_SQL, ["account_id", "valid_from"]),
    (A.latest_account_state, A.LATEST_ACCOUNT_STATE_SQL, ["account_id"]),
    (A.detect_deleted_accounts, A.DETECT_DELETED_ACCOUNTS_SQL, ["account_id"]),
    (A.compact_account_loads, A.COMPACT_ACCOUNT_LOADS_SQL, ["account_id", "last_modified_at", "first_uploaded_at"]),
    (A.incremental_account_upsert, A.INCREMENTAL_ACCOUNT_UPSERT_SQL, ["account_id"]),
    (A.account_merge_survivor, A.ACCOUNT_MERGE_SURVIVOR_SQL, ["account_id"]),
    (A.account_hierarchy_paths, A.ACCOUNT_HIERARCHY_PATHS_SQL, ["account_id"]),
    (A.resolve_crm_ids, A.RESOLVE_CRM_IDS_SQL, ["opportunity_id"]),
    (A.pseudonymize_owner_emails, A.PSEUDONYMIZE_OWNER_EMAILS_SQL, ["account_id", "_uploaded_at"]),
]
UNIQUE = {A.compact_account_loads, A.pseudonymize_owner_emails}


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, keys):
    df = job(spark, sf001)
    if job not in UNIQUE:
        assert_unique(df, keys)
    assert assert_matches_sql(df, sql, sf001, keys) > 0


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql, keys):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, keys)


def test_history_rerun_is_stable(spark, sf001, tmp_path):
    first = A.write_table(A.account_history_from_loads(spark, sf001), str(tmp_path / "h1"))
    second = A.write_table(A.account_history_from_loads(spark, sf001), str(tmp_path / "h2"))
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_upsert_rerun_leaves_target(spark, sf001, tmp_path):
    loads = A._loads(spark, sf001)
    _, source = A.split_last_batches(loads, 2)
    merged = A.write_table(A.incremental_account_upsert(spark, sf001), str(tmp_path / "t1"))
    again = A.upsert_accounts(merged, source)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_compaction_keeps_every_row(spark, sf001):
    loads = A._loads(spark, sf001)
    total = A.compact_account_loads(spark, sf001).agg(F.sum("load_count")).first()[0]
    assert total == loads.count()


def test_email_map_is_apart_and_consistent(spark, sf001):
    hashed, mapping = A.pseudonymize_emails(A._loads(spark, sf001), "s1")
    assert "account_owner_email" not in hashed.columns
    assert mapping.groupBy("email_hash").count().filter("count > 1").count() == 0
    # Case and surrounding spaces do not change the hash.
    df = spark.createDataFrame([(" A@x.com ",), ("a@X.COM",)], "account_owner_email string")
    assert df.select(A.email_hash("account_owner_email", "s1")).distinct().count() == 1
