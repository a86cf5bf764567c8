import pytest
from pyspark.sql import functions as F

from fathom.operators import checks as K
from fathom.plans import quality as Q
from tests.compare import assert_matches_sql

CASES = [
    (Q.check_columns, Q.CHECK_COLUMNS_SQL, ["test_name", "table_name", "record_key"]),
    (Q.check_relationships, Q.CHECK_RELATIONSHIPS_SQL, ["relationship", "child_key"]),
    (Q.check_daily_volume, Q.CHECK_DAILY_VOLUME_SQL, ["day"]),
    (Q.check_volume_outliers, Q.CHECK_VOLUME_OUTLIERS_SQL, ["month"]),
    (Q.check_freshness, Q.CHECK_FRESHNESS_SQL, ["table_name"]),
    (Q.reconcile_counts, Q.RECONCILE_COUNTS_SQL, ["day"]),
    (Q.quality_scorecard, Q.QUALITY_SCORECARD_SQL, ["rule", "day"]),
]
NONEMPTY = {Q.check_daily_volume, Q.check_freshness, Q.reconcile_counts, Q.quality_scorecard}


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, keys):
    n = assert_matches_sql(job(spark, sf001), sql, sf001, keys)
    assert n > 0 or job not in NONEMPTY


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql, keys):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, keys)


def test_column_checks_on_made_up_rows(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), (None, 3, "x"), ("b", 3, "q")],
                               "k string, v int, s string")
    assert sorted(r.record_key for r in K.check_unique(df, "t", ["k"]).collect()) == ["a", "a"]
    assert [r.record_key for r in K.check_not_null(df, "t", "k").collect()] == [None]
    assert [r.record_key for r in K.check_accepted_values(df, "t", "s", ["x", "y"]).collect()] == ["b"]
    combo = K.check_unique(df.withColumn("w", F.lit(1)), "t", ["v", "w"]).collect()
    assert sorted(r.record_key for r in combo) == ["3|1", "3|1"]


def test_daily_volume_reports_empty_days(spark):
    df = spark.createDataFrame([("2024-01-01",), ("2024-01-01",), ("2024-01-03",)], "d string") \
              .select(F.to_date("d").alias("d"))
    out = {str(r.day): r.events for r in K.daily_volume(df, F.col("d"), "2024-01-01", "2024-01-04", 1, 1).collect()}
    assert out == {"2024-01-01": 2, "2024-01-02": 0, "2024-01-04": 0}


def test_outliers_upper_side_only(spark):
    df = spark.createDataFrame([(f"2023-{i % 12 + 1:02d}-15",) for i in range(12)] + [("2025-06-01",)] * 100,
                               "d string").select(F.to_date("d").alias("d"))
    out = K.volume_outliers(df, F.trunc("d", "month"), 3).collect()
    assert [str(r.month) for r in out] == ["2025-06-01"]
