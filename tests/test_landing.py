import pytest
from pyspark.sql import functions as F

from fathom.plans import landing
from fathom.session import new_scratch_dir
from fathom.sources.tables import read_table
from tests.compare import assert_matches_sql, data_dir

CASES = [
    (landing.form_submissions, landing.FORM_SUBMISSIONS_SQL, ["event_id", "position", "field_name"]),
    (landing.account_audit_snapshot, landing.ACCOUNT_AUDIT_SNAPSHOT_SQL, ["account_id", "valid_from"]),
    (landing.recent_structured_events, landing.RECENT_STRUCTURED_EVENTS_SQL, ["event_id"]),
    (landing.invoice_extract_runs, landing.INVOICE_EXTRACT_RUNS_SQL, ["run_at"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, keys, scale):
    base = data_dir(scale)
    assert assert_matches_sql(job(spark, base), sql, base, keys) > 0


def test_broken_forms_are_set_aside_whole(spark, tmp_path):
    """The documents are made up for the test."""
    form = '{"data": {"data": {"formId": "f", "elements": %s}}}'
    bodies = [form % '[{"name": "a", "value": " Ä "}, {"name": null}, 5]', form % "[]", form % "{}", form % "null", form[:30], None, "[]", "{}"]
    docs = spark.createDataFrame([(str(i), b, 1.0) for i, b in enumerate(bodies)], "event_id string, body string, _uploaded_at double")
    rows = landing.submitted_fields(docs, "body", f"{tmp_path}/q", f"{tmp_path}/r").orderBy("position").collect()
    assert [(r.form_id, r.position, r.field_name, r.field_value) for r in rows] == [("f", 1, "a", " Ä "), ("f", 2, None, None), ("f", 3, None, None)]
    assert tuple(spark.read.parquet(f"{tmp_path}/r").first()) == (2, 6)
    assert {r.body for r in spark.read.parquet(f"{tmp_path}/q").collect()} == set(bodies[2:])


def test_applying_a_load_again_changes_nothing(spark, sf001):
    loads = read_table(spark, sf001, "crm_account_loads")
    history = landing.load_history(loads, new_scratch_dir(spark, "audit"))
    newest = loads.filter(F.col("_task_instance") == loads.selectExpr("max_by(_task_instance, _uploaded_at)").first()[0])
    still_open = history.filter("valid_to is null")
    again = landing.apply_load(still_open, newest, F.lit("2030-01-01").cast("timestamp_ntz"))
    assert again.count() == still_open.count() > 0 and again.exceptAll(still_open.select(again.columns)).isEmpty()


def test_rollup_reads_only_new_copies_and_takes_the_newest_types(spark, tmp_path):
    copies, rollup = f"{tmp_path}/copies", f"{tmp_path}/rollup"
    spark.createDataFrame([(1, "7"), (1, "7")], "id int, n string").write.parquet(f"{copies}/copy=a_20240101")
    spark.createDataFrame([(2, 8, True)], "id long, n long, more boolean").write.parquet(f"{copies}/copy=a_20240301")
    assert landing.roll_up_copies(spark, copies, rollup) == ["a_20240101", "a_20240301"]
    spark.createDataFrame([(3, 9)], "id long, n int").write.parquet(f"{copies}/copy=a_20240201")
    assert landing.roll_up_copies(spark, copies, rollup) == ["a_20240201"] and landing.roll_up_copies(spark, copies, rollup) == []
    table = landing.read_rollup(spark, rollup)
    assert dict(table.dtypes) == {"id": "bigint", "n": "bigint", "more": "boolean", "original_table_name": "string", "snapshot_date": "int"}
    rows = sorted((r.id, r.n, r.more, r.snapshot_date) for r in table.collect())
    assert rows == [(1, 7, None, 20240101), (1, 7, None, 20240101), (2, 8, True, 20240301), (3, 9, None, 20240201)]


def test_only_changed_sheets_are_written(spark, tmp_path):
    schema = "sheet string, `Team/Name` string, `No of` int"
    old = spark.createDataFrame([("a", "x", 1), ("a", "", 2), ("b", "x", 1), (None, "x", 1), ("gone", "x", 1)], schema)
    new = spark.createDataFrame([("a", None, 2), ("a", "x", 1), ("b", "x", 1), ("b", "x", 1), (None, "X", 1)], schema)
    got = landing.load_changed(new, old, "sheet", str(tmp_path), F.lit("2024-01-01").cast("timestamp_ntz")).collect()
    assert {r.sheet_name: tuple(r)[1:] for r in got} == {"a": (2, 0, 0, False), "b": (2, 1, 0, True), None: (1, 1, 1, True)}
    written = spark.read.parquet(f"{tmp_path}/sheets")
    assert written.columns == ["sheet", "Team_Name", "No_of", "loaded_at"] and sorted(str(r.sheet) for r in written.collect()) == ["None", "b", "b"]
