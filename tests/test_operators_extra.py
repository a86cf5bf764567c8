import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fathom.functions import columns as X
from fathom.operators import snapshots as S
from fathom.operators.windows import conditional_true_event, fill
from fathom.sources import files as FS

TS = "timestamp_ntz"


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_snapshot_timestamp_and_check(spark):
    hist = spark.createDataFrame([("a", 1, _ts("2024-01-01 00:00:00"), _ts("2024-01-01 00:00:00"), None),
                                  ("b", 2, _ts("2024-01-01 00:00:00"), _ts("2024-01-01 00:00:00"), None)],
                                 f"k string, v int, updated_at {TS}, valid_from {TS}, valid_to {TS}")
    cur = spark.createDataFrame([("a", 5, _ts("2024-02-01 00:00:00")), ("c", 7, _ts("2024-02-02 00:00:00"))],
                                f"k string, v int, updated_at {TS}")
    out = S.snapshot_timestamp(hist, cur, "k", "updated_at", F.lit(_ts("2024-03-01 00:00:00")), hard_deletes=True)
    rows = {(r.k, r.v): (r.valid_from, r.valid_to) for r in out.collect()}
    assert rows[("a", 1)][1] == _ts("2024-02-01 00:00:00") and rows[("a", 5)] == (_ts("2024-02-01 00:00:00"), None)
    assert rows[("b", 2)][1] == _ts("2024-03-01 00:00:00") and rows[("c", 7)][1] is None
    out2 = S.snapshot_check(hist, cur.withColumn("v", F.when(F.col("k") == "a", 1).otherwise(F.col("v"))), "k", ["v"],
                            F.lit(_ts("2024-03-01 00:00:00")))
    assert out2.filter(F.col("k") == "a").count() == 1 and out2.filter(F.col("k") == "c").count() == 1


def test_change_timestamp_and_spine(spark):
    prev = spark.createDataFrame([("a", 1, dt.date(2024, 1, 1)), ("b", 1, dt.date(2024, 1, 1))],
                                 "k string, v int, last_changed date")
    cur = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    got = {r.k: r.last_changed for r in S.change_timestamp(prev, cur, "k", ["v"], F.lit(dt.date(2024, 2, 1))).collect()}
    assert got == {"a": dt.date(2024, 1, 1), "b": dt.date(2024, 2, 1)}
    hist = spark.createDataFrame([("a", "x", _ts("2024-01-05 00:00:00"), _ts("2024-01-20 00:00:00")),
                                  ("a", "y", _ts("2024-01-20 00:00:00"), _ts("2024-03-01 00:00:00")),
                                  ("a", "z", _ts("2024-03-01 00:00:00"), None)],
                                 f"k string, plan string, valid_from {TS}, valid_to {TS}")
    spine = S.history_to_spine(hist, "k", "month", F.lit(_ts("2024-01-01 00:00:00")), F.lit(_ts("2024-04-30 00:00:00")))
    got = {r.period.month: r.plan for r in spine.collect()}
    assert got == {1: "y", 2: "y", 3: "z", 4: "z"}


def test_intervals_retention_blend_schema_deletes_multiplicity(spark):
    ev = spark.createDataFrame([("a", _ts("2024-01-01 00:00:00")), ("a", _ts("2024-01-03 00:00:00"))], f"k string, t {TS}")
    iv = sorted((r.valid_from.day, r.valid_to.day) for r in S.events_to_intervals(ev, "k", "t", "7 days").collect())
    assert iv == [(1, 3), (3, 10)]
    df = spark.createDataFrame([(dt.date(2023, 12, 31),), (dt.date(2024, 2, 1),)], "d date")
    assert S.retain_rolling_window(df, "d", "month", 1, F.lit(dt.date(2024, 2, 15))).count() == 1
    old = spark.createDataFrame([("a", dt.date(2024, 1, 1)), ("a", dt.date(2024, 3, 1))], "k string, d date")
    new = spark.createDataFrame([("a", dt.date(2024, 1, 1), 1), ("a", dt.date(2024, 3, 1), 2)], "k string, d date, x int")
    assert S.blend_at_cutover(old, new, "k", "d", F.lit(dt.date(2024, 2, 1))).count() == 2
    t = spark.createDataFrame([(1, "a")], "id int, old string")
    b = spark.createDataFrame([(2, 3)], "id int, extra int")
    assert set(S.evolve_schema(t, b).columns) == {"id", "old", "extra"}
    assert S.evolve_schema(t, b, "sync_all_columns").columns == ["id", "extra"]
    with pytest.raises(ValueError):
        S.evolve_schema(t, b, "fail")
    marked = {r.id: r.is_deleted for r in S.mark_deleted(t.unionByName(t.withColumn("id", F.lit(9))), b, "id").collect()}
    assert marked == {1: True, 9: True}
    dup = spark.createDataFrame([(["b", "a"], 2.0), (["a", "b"], 2.0), (["c"], 1.0)], "tags array<string>, cost double")
    got = {tuple(r.tags): (r.multiplicity, r.cost) for r in S.dedupe_with_multiplicity(dup, ["tags"], ["cost"]).collect()}
    assert got == {("a", "b"): (2, 4.0), ("c",): (1, 1.0)}


def test_calendar_keys_dimensions_golden(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, 25), dt.date(2024, 5, 5))], "first date, last date")
    cal = S.fiscal_calendar(days, "first", "last")
    feb1 = cal.filter(F.col("date_day") == dt.date(2024, 2, 1)).first()
    assert (feb1.fiscal_year, feb1.fiscal_quarter, feb1.day_of_fiscal_quarter, feb1.fiscal_quarter_name) == (2025, 1, 1, "FY25-Q1")
    apr30 = cal.filter(F.col("date_day") == dt.date(2024, 4, 30)).first()
    assert (apr30.normalised_day, apr30.normalised_week) == (90, 12) and apr30.first_day_of_week == dt.date(2024, 4, 28)
    snaps = [r.date_day for r in cal.filter("is_weekly_snapshot and fiscal_year = 2025").collect()]
    assert dt.date(2024, 2, 7) in snaps and dt.date(2024, 4, 30) in snaps
    df = spark.createDataFrame([("x", "A"), ("y", None), (None, "B")], "id string, name string")
    dim = S.build_dimension(df, "id", ["name"])
    assert dim.filter(F.col("name") == "Missing").count() == 1 and dim.count() == 3
    keys = df.select(S.surrogate_key(["id"]).alias("k")).collect()
    assert keys[2].k == dim.filter(F.col("id").isNull()).first().dim_key
    src = spark.createDataFrame(
        [("e1", "Ann", None, "crm", _ts("2024-01-01 00:00:00")), ("e1", "Annie", "NL", "billing", _ts("2023-01-01 00:00:00")),
         ("e1", None, "DE", "billing", _ts("2024-01-01 00:00:00"))],
        f"email string, name string, country string, system string, seen {TS}")
    g = S.golden_record(src, "email", "system", ["seen"], {"name": ["billing", "crm"], "country": ["crm", "billing"]}).first()
    assert (g.name, g.country, g.sources) == ("Ann", "DE", 2)  # billing's latest record has no name
    audit = S.audit_columns(df.filter("id is not null"), spark.createDataFrame([("x", dt.date(2020, 1, 1))], "id string, created_at date"),
                            "id", F.lit(dt.date(2024, 1, 1)))
    assert {r.id: r.created_at for r in audit.collect()} == {"x": dt.date(2020, 1, 1), "y": dt.date(2024, 1, 1)}


def test_column_functions_and_windows(spark):
    df = spark.createDataFrame([(1, -1, 5.0, "A b/C"), (1, 3, 50.0, None), (1, None, None, "x")],
                               "k int, n int, amt double, name string").withColumn("i", F.monotonically_increasing_id())
    out = df.select(X.negative_to_null("n").alias("n"), X.bucketize("amt", [5.0, 10.0], ["low", "mid", "high"]).alias("b"),
                    X.bucketize("amt", [5.0, 10.0], ["low", "mid", "high"], shared_edge_to_lower=False).alias("b2"),
                    X.decode_enum("n", {3: "three"}, "other").alias("e"), X.slug("name").alias("s")).collect()
    assert [r.n for r in out] == [None, 3, None] and [r.b for r in out] == ["low", "high", None]
    assert out[0].b2 == "mid" and out[1].e == "three" and out[0].s == "a-b-c"
    rule = X.classify_by_rules([(F.col("amt") > 10, "big"), (F.col("amt") > 1, "small")], "none")
    assert [r.c for r in df.select(rule.alias("c")).collect()] == ["small", "big", "none"]
    filled = fill(df, ["k"], ["i"], ["name"])
    assert [r.name for r in filled.orderBy("i").collect()] == ["A b/C", "A b/C", "x"]
    cte = conditional_true_event(df, ["k"], ["i"], F.col("amt").isNull(), "grp")
    assert [r.grp for r in cte.orderBy("i").collect()] == [0, 0, 1]


def test_file_sources(spark, tmp_path):
    # Made-up landed files for the test.
    (tmp_path / "docs").mkdir()
    (tmp_path / "docs" / "a_2024-01-02.json").write_text(json.dumps({"data": [{"id": 1, "n": "x"}, {"id": 2, "n": "y"}]}))
    docs = FS.scan_json_documents(spark, str(tmp_path / "docs"), "$.data", "struct<id:int,n:string>")
    assert sorted(r.id for r in docs.collect()) == [1, 2]
    (tmp_path / "log.jsonl").write_text('{"type":"a","x":1}\n{"type":"b","x":2}\nnot json\n')
    assert [r.x for r in FS.scan_jsonl_allowlist(spark, str(tmp_path / "log.jsonl"), "type", ["a"], "type string, x int").collect()] == [1]
    (tmp_path / "c.csv").write_text('id,name\n1, "a, b" \n2,\n')
    csv = FS.scan_csv(spark, str(tmp_path / "c.csv"), "id int, name string").orderBy("id").collect()
    assert csv[0].name == "a, b" and csv[1].name is None
    sheet = spark.createDataFrame([("x", " ")], "`Col A` string, `b/c` string")
    cleaned = FS.clean_column_names(sheet)
    assert cleaned.columns == ["Col_A", "b_c"] and cleaned.first().b_c is None
    with_time = FS.with_file_load_time(spark.read.option("wholetext", "true").text(str(tmp_path / "docs")))
    assert with_time.first().loaded_at == dt.datetime(2024, 1, 2)
    assert FS.newer_files(with_time, dt.datetime(2024, 1, 3)).count() == 0
    a = spark.createDataFrame([(1,)], "x int")
    a.write.parquet(str(tmp_path / "s1"))
    a.withColumn("y", F.lit(2)).write.parquet(str(tmp_path / "s2"))
    u = FS.union_dated_shards(spark, {dt.date(2024, 1, 1): str(tmp_path / "s1"), dt.date(2024, 1, 9): str(tmp_path / "s2")},
                              dt.date(2024, 1, 10), 5)
    assert u.count() == 1 and "y" in u.columns
    st = FS.stack_dated_copies({("crm", dt.date(2024, 1, 1)): a, ("crm", dt.date(2024, 1, 2)): a.withColumn("z", F.lit(1))})
    assert st.count() == 2 and set(st.columns) == {"x", "z", "source_name", "snapshot_date"}
    FS.export_partitioned(st, str(tmp_path / "exp"), ["snapshot_date"], max_rows_per_file=1)
    assert spark.read.parquet(str(tmp_path / "exp")).count() == 2
