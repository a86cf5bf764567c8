import datetime as dt

from pyspark.sql import functions as F

from fathom.operators import telemetry_ops as T
from fathom.sources import files as FS
from fathom.sources.tables import read_table


def _t(s):
    return dt.datetime.fromisoformat(s)


def test_suggestion_outcomes(spark):
    # Made-up steps: one accepted after a rejection, one shown twice, one without a request.
    steps = spark.createDataFrame(
        [(1, "requested", "", _t("2024-01-01 00:00:00.000900")), (1, "shown", "go", _t("2024-01-01 00:00:01.002100")),
         (1, "rejected", "c", _t("2024-01-01 00:00:02")), (1, "accepted", None, _t("2024-01-01 00:00:03")),
         (2, "requested", "py", _t("2024-01-01 00:00:00")), (2, "shown", "py", _t("2024-01-01 00:00:01")), (2, "shown", "py", _t("2024-01-01 00:00:02")),
         (3, "shown", "py", _t("2024-01-01 00:00:00")), (4, "requested", "py", _t("2024-01-01 00:00:00"))],
        "suggestion_id long, action string, language string, created_at timestamp_ntz")
    out = {r.suggestion_id: r for r in T.suggestion_outcomes(steps).collect()}
    assert set(out) == {1, 4} and out[4].outcome == "requested" and out[4].time_to_show_ms is None
    assert (out[1].outcome, out[1].language, out[1].time_to_show_ms, out[1].display_ms) == ("accepted", None, 1002, 1998)


def test_counters_isolate_failures(spark, sf001):
    tables = {"pings": read_table(spark, sf001, "pings"), "invoices": read_table(spark, sf001, "invoices")}
    defs = {"pings_total": ("pings", F.count(F.lit(1))), "installations": ("pings", F.count_distinct("installation_id")),
            "billed": ("invoices", F.sum("amount")), "broken": ("invoices", F.sum("no_such_column")),
            "missing_table": ("nope", F.count(F.lit(1)))}
    out = {r.counter: (r.value, r.error) for r in T.compute_counters(tables, defs).collect()}
    assert out["pings_total"][0] == tables["pings"].count() and out["billed"][1] is None
    assert out["broken"][0] is None and out["broken"][1] and out["missing_table"][1]


def test_merge_sources_and_parameters(spark):
    p = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("x", 9.0)], "path string, value double")
    s = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", 4.0)], "path string, value double")
    got = {r.path: (r.value, r.source, r.is_conflict) for r in T.merge_metric_sources(p, s, ["a", "b", "c"]).collect()}
    assert got == {"a": (1.0, "primary", False), "b": (2.0, "primary", True), "c": (4.0, "secondary", False)}
    ev = spark.createDataFrame([("e1", [("k1", ("v", None)), ("set_timestamp_micros", (None, 5)), ("k2", (None, 7))])],
                               "id string, params array<struct<key:string,value:struct<string_value:string,int_value:long>>>")
    assert sorted((r.key, r.value) for r in T.event_parameters(ev, "id", "params").collect()) == [("k1", "v"), ("k2", "7")]


def test_extract_window_and_snapshot(spark, tmp_path):
    start, end = FS.extract_window(_t("2024-01-01 10:00:00"), _t("2024-01-01 11:00:00"), _t("2024-01-01 12:00:00"), 8)
    assert start == _t("2024-01-01 09:30:00") and end == _t("2024-01-01 11:00:00")
    assert FS.extract_window(None, _t("2024-01-01 11:00:00"), _t("2024-01-01 10:00:00"), 8) == (None, _t("2024-01-01 10:00:00"))
    df = spark.createDataFrame([(_t("2024-01-01 09:00:00"),), (_t("2024-01-01 09:45:00"),)], "ts timestamp_ntz")
    assert FS.rows_in_window(df, "ts", start, end).count() == 1
    FS.append_snapshot(df, str(tmp_path / "snap"), "20240101", _t("2024-01-01 12:00:00"))
    FS.append_snapshot(df, str(tmp_path / "snap"), "20240102", _t("2024-01-02 12:00:00"))
    FS.append_snapshot(df, str(tmp_path / "snap"), "20240102", _t("2024-01-02 12:00:00"))
    assert spark.read.parquet(str(tmp_path / "snap")).count() == 4
