"""Data-quality checks as DataFrame operators. Each returns the violating rows; empty passes.

Uniqueness is tested with a partial aggregate over the key columns (skew-proof: a key repeated
a billion times is still one row per map task) and the repeated keys are joined back, instead of
a window count that would gather every row of a hot key into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHECK_COLUMNS = ["test_name", "table_name", "record_key"]


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL key values that occur on more than one row."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (df.filter(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > 1).select(*keys))


def _record_key(cols: Sequence[str]) -> Column:
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _tagged(rows: DataFrame, test_name: str, table_name: str, key_cols: Sequence[str]) -> DataFrame:
    return rows.select(F.lit(test_name).alias("test_name"), F.lit(table_name).alias("table_name"),
                       _record_key(key_cols).alias("record_key"))


def check_not_null(df: DataFrame, table_name: str, column: str, test_name: str | None = None) -> DataFrame:
    return _tagged(df.filter(F.col(column).isNull()), test_name or f"not_null({column})", table_name,
                   [df.columns[0]])


def check_unique(df: DataFrame, table_name: str, columns: Sequence[str], test_name: str | None = None) -> DataFrame:
    """Every row whose (non-NULL) key combination repeats; the record key is the combination."""
    rows = df.join(repeated_keys(df, columns), list(columns), "left_semi")
    return _tagged(rows, test_name or f"unique({','.join(columns)})", table_name,
                   list(columns) if len(columns) > 1 else [df.columns[0]])


def check_accepted_values(df: DataFrame, table_name: str, column: str, values: Sequence[str],
                          test_name: str | None = None) -> DataFrame:
    bad = F.col(column).isNull() | ~F.col(column).isin(*values)
    return _tagged(df.filter(bad), test_name or f"accepted_values({column})", table_name, [df.columns[0]])


def check_expression(df: DataFrame, table_name: str, condition: Column, test_name: str) -> DataFrame:
    """Rows for which ``condition`` is false or NULL."""
    return _tagged(df.filter(~F.coalesce(condition, F.lit(False))), test_name, table_name, [df.columns[0]])


def check_orphans(child: DataFrame, child_key: str, fk: Column, parent: DataFrame, parent_key: str,
                  relationship: str) -> DataFrame:
    """Child rows whose non-NULL foreign key ``fk`` matches no parent key (an anti join)."""
    parents = parent.select(F.col(parent_key).alias("_pk")).distinct()
    rows = child.select(F.col(child_key).alias("child_key"), fk.alias("missing_parent")) \
                .filter(F.col("missing_parent").isNotNull())
    orphans = rows.join(parents, rows.missing_parent == parents._pk, "left_anti")
    return orphans.select(F.lit(relationship).alias("relationship"), "child_key", "missing_parent")


def daily_volume(df: DataFrame, day: Column, start: str, end: str, low: int, high: int) -> DataFrame:
    """Days in ``[start, end]`` whose row count is below ``low`` or above ``high``; empty days count 0.

    The calendar has one row per day of the range, so it is generated, not derived from the data.
    """
    spark = df.sparkSession
    counts = df.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("events"))
    calendar = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
                                     .alias("day"))
    full = calendar.join(counts, "day", "left").select("day", F.coalesce("events", F.lit(0)).alias("events"))
    return full.filter((F.col("events") < low) | (F.col("events") > high))


def volume_outliers(df: DataFrame, period: Column, n: float) -> DataFrame:
    """Periods whose row count exceeds the mean by ``n`` sample standard deviations (upper side)."""
    counts = df.groupBy(period.alias("month")).agg(F.count(F.lit(1)).alias("rows"))
    # One row per period: the window over the whole (calendar-bounded) table is tiny.
    everything = Window.partitionBy()
    stats = counts.withColumn("mean", F.avg("rows").over(everything).cast("double")) \
                  .withColumn("stddev", F.stddev_samp("rows").over(everything).cast("double"))
    return stats.filter(F.col("rows") > F.col("mean") + F.lit(n) * F.col("stddev"))


def freshness(df: DataFrame, table_name: str, loaded_at: Column, as_of: str, warn_hours: float,
              error_hours: float) -> DataFrame:
    """Newest load time of a table, its age in hours at ``as_of`` and a pass / warn / error status."""
    newest = df.agg(F.max(loaded_at).alias("newest"))  # one row: the whole check is a global max
    age = F.timestamp_diff("MICROSECOND", F.col("newest"), F.lit(as_of).cast("timestamp_ntz")) / F.lit(3.6e9)
    return newest.select(F.lit(table_name).alias("table_name"), "newest", age.alias("age_hours")) \
                 .withColumn("status", F.when(F.col("age_hours") > error_hours, F.lit("error"))
                                        .when(F.col("age_hours") > warn_hours, F.lit("warn")).otherwise(F.lit("pass")))
