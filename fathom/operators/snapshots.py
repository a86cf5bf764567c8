"""Snapshot and history maintenance: timestamp and check snapshots (SCD type 2), change stamps,
period spines, event-to-interval conversion, rolling retention, cut-over blending, schema
evolution, deletion marks and duplicate collapsing with multiplicity.

All are joins and aggregates keyed by the entity key; none gathers a table on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.functions.columns import ntz_micros
from fathom.operators.history import latest_per_key
from fathom.operators.sequence import lag_by_chunks

OPEN = "valid_to"


def row_hash(cols: Sequence[str]) -> Column:
    """Hash of a column list in which NULL differs from every value, including the empty string."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def _close_and_add(history: DataFrame, new_versions: DataFrame, closing: DataFrame, key: str) -> DataFrame:
    """Close the open versions of keys in ``closing`` (key, close_at) and append ``new_versions``."""
    is_open = F.col(OPEN).isNull()
    closed = (history.join(closing.withColumnRenamed("close_at", "_close"), key, "left")
                     .withColumn(OPEN, F.when(is_open & F.col("_close").isNotNull(), F.col("_close"))
                                        .otherwise(F.col(OPEN))).drop("_close"))
    return closed.unionByName(new_versions)


def snapshot_timestamp(history: DataFrame, current: DataFrame, key: str, updated_at: str,
                       as_of: Column | None = None, hard_deletes: bool = False) -> DataFrame:
    """Apply a new copy of a table to its SCD2 history, detecting changes by ``updated_at``.

    ``history`` holds the current columns plus valid_from and valid_to (NULL = open). A key whose
    ``updated_at`` is newer than its open version gets a new version from that time, closing the
    old one; a new key opens its first version. With ``hard_deletes``, open versions of keys
    missing from ``current`` are closed at ``as_of``.
    """
    cols = current.columns
    open_rows = history.filter(F.col(OPEN).isNull()).select(key, F.col(updated_at).alias("_prev"))
    cand = current.join(open_rows, key, "left")
    changed = cand.filter(F.col("_prev").isNull() | (F.col(updated_at) > F.col("_prev")))
    new_versions = changed.select(*cols, F.col(updated_at).alias("valid_from"), F.lit(None).cast(
        history.schema[OPEN].dataType).alias(OPEN))
    closing = changed.filter(F.col("_prev").isNotNull()).select(key, F.col(updated_at).alias("close_at"))
    if hard_deletes:
        gone = open_rows.join(current.select(key), key, "left_anti").select(key, as_of.alias("close_at"))
        closing = closing.unionByName(gone)
    return _close_and_add(history, new_versions, closing, key)


def snapshot_check(history: DataFrame, current: DataFrame, key: str, check_cols: Sequence[str],
                   as_of: Column) -> DataFrame:
    """Apply a new copy to an SCD2 history, opening a version at ``as_of`` when any of
    ``check_cols`` changed (NULL-safe) or the key is new."""
    cols = current.columns
    open_rows = history.filter(F.col(OPEN).isNull()).select(key, row_hash(check_cols).alias("_prev"))
    cand = current.withColumn("_now", row_hash(check_cols)).join(open_rows, key, "left")
    changed = cand.filter(F.col("_prev").isNull() | (F.col("_now") != F.col("_prev")))
    new_versions = changed.select(*cols, as_of.cast(history.schema["valid_from"].dataType).alias("valid_from"),
                                  F.lit(None).cast(history.schema[OPEN].dataType).alias(OPEN))
    closing = changed.filter(F.col("_prev").isNotNull()).select(key, as_of.cast(
        history.schema[OPEN].dataType).alias("close_at"))
    return _close_and_add(history, new_versions, closing, key)


def change_timestamp(previous: DataFrame, current: DataFrame, key: str, cols: Sequence[str], as_of: Column,
                     stamp: str = "last_changed") -> DataFrame:
    """``current`` with ``stamp`` kept from ``previous`` while the row's hash is unchanged, else ``as_of``."""
    prev = previous.select(key, row_hash(cols).alias("_h"), F.col(stamp).alias("_s"))
    j = current.withColumn("_now", row_hash(cols)).join(prev, key, "left")
    return j.withColumn(stamp, F.when(F.col("_h") == F.col("_now"), F.col("_s")).otherwise(as_of)) \
            .drop("_h", "_now", "_s")


def history_to_spine(history: DataFrame, key: str, grain: str, start: Column, end: Column,
                     valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """One row per key and period (``grain`` 'day', 'week', 'month' ...) from ``start`` to ``end``
    that some version of the key touches; the last version starting in or before a period wins.

    Versions are half-open. Each version is expanded over the periods it touches (its own span),
    and the last one per period is kept: no calendar-wide cross product.
    """
    unit = {"day": "1 day", "week": "7 days", "month": "1 month", "quarter": "3 months", "year": "1 year"}[grain]
    first = F.greatest(F.date_trunc(grain, F.col(valid_from)), F.date_trunc(grain, start))
    last_instant = F.coalesce(F.timestamp_add("MICROSECOND", F.lit(-1), F.col(valid_to)), end.cast("timestamp_ntz"))
    last = F.least(F.date_trunc(grain, last_instant), F.date_trunc(grain, end))
    rest = [c for c in history.columns if c != key]
    rows = history.select(key, *rest, F.explode(F.when(first <= last, F.sequence(
        first, last, F.expr(f"interval {unit}"))).otherwise(F.array())).alias("period"))
    return latest_per_key(rows, [key, "period"], [F.col(valid_from), F.coalesce(
        F.col(valid_to), F.lit("9999-12-31 23:59:59").cast("timestamp_ntz"))])


def events_to_intervals(events: DataFrame, key: str, ts: str, tail: str | None = None) -> DataFrame:
    """Each event is valid from its time until the key's next event; the last one stays open, or
    ends ``tail`` (an interval such as '7 days') after its own time.

    The next event is found as the previous row in reversed time order with the month-chunked
    lookup, so a key with a very long event history is spread over its months.
    """
    rev = events.withColumn("_rev", -ntz_micros(F.col(ts).cast("timestamp_ntz"))) \
                .withColumn("_nxt_src", F.col(ts))
    chunk = -(F.year(ts) * 12 + F.month(ts))
    looked = lag_by_chunks(rev, [key], ["_rev"], ["_nxt_src"], chunk, prefix="_next_")
    last_end = F.lit(None).cast(events.schema[ts].dataType) if tail is None else F.col(ts) + F.expr(f"interval {tail}")
    return (looked.withColumn("valid_from", F.col(ts))
                  .withColumn("valid_to", F.coalesce(F.col("_next__nxt_src"), last_end))
                  .drop("_rev", "_nxt_src", "_next__nxt_src", "has_previous"))


def retain_rolling_window(df: DataFrame, ts: str, period: str, n: int, as_of: Column) -> DataFrame:
    """Rows whose ``ts`` lies in the current ``period`` or the ``n`` whole periods before it."""
    months = {"month": 1, "quarter": 3, "year": 12}[period]
    start = F.add_months(F.trunc(as_of, period), -n * months)
    return df.filter(F.col(ts) >= start)


def blend_at_cutover(old: DataFrame, new: DataFrame, key: str, ts: str, cutover: Column) -> DataFrame:
    """Rows of the old system before the cut-over and rows of the new system from it on."""
    return old.filter(F.col(ts) < cutover).unionByName(new.filter(F.col(ts) >= cutover), allowMissingColumns=True)


def evolve_schema(target: DataFrame, batch: DataFrame, mode: str = "append_new_columns") -> DataFrame:
    """Union a batch into a target whose columns drift.

    ``append_new_columns``: columns new in either side are added (NULL on the other side).
    ``sync_all_columns``: the result takes the batch's columns; target columns the batch no longer
    has are dropped. ``fail``: a column difference raises. Numeric columns that differ in type are
    widened by ``unionByName``'s type coercion.
    """
    t_cols, b_cols = set(target.columns), set(batch.columns)
    if mode == "fail" and t_cols != b_cols:
        raise ValueError(f"schema changed: added {sorted(b_cols - t_cols)}, removed {sorted(t_cols - b_cols)}")
    if mode == "sync_all_columns":
        target = target.select(*[c for c in target.columns if c in b_cols])
    return target.unionByName(batch, allowMissingColumns=True)


def mark_deleted(target: DataFrame, live_keys: DataFrame, key: str, flag: str = "is_deleted") -> DataFrame:
    """Flag target rows whose key no longer occurs among the source's live keys."""
    live = live_keys.select(key).distinct().withColumn("_live", F.lit(True))
    return target.join(live, key, "left").withColumn(flag, F.col("_live").isNull()).drop("_live")


def dedupe_with_multiplicity(df: DataFrame, array_cols: Sequence[str], measures: Sequence[str],
                             count_col: str = "multiplicity") -> DataFrame:
    """Group records that are equal in every column, measures included, once their arrays are sorted;
    keep one with the count and the measures multiplied by it."""
    norm = df
    for c in array_cols:
        norm = norm.withColumn(c, F.array_sort(c))
    out = norm.groupBy(*norm.columns).agg(F.count(F.lit(1)).alias(count_col))
    for m in measures:
        out = out.withColumn(m, F.col(m) * F.col(count_col))
    return out


# ---------------------------------------------------------------------------------------------
# Dimensions


def fiscal_quarter_start(day: Column | str, first_month: int = 2) -> Column:
    """First day of the fiscal quarter that holds ``day``; the fiscal year starts with ``first_month``."""
    ahead = (13 - first_month) % 12
    return F.add_months(F.trunc(F.add_months(day, ahead), "quarter"), -ahead)


def fiscal_year_start(day: Column | str, first_month: int = 2) -> Column:
    ahead = (13 - first_month) % 12
    return F.add_months(F.trunc(F.add_months(day, ahead), "year"), -ahead)


def week_start(day: Column | str) -> Column:
    """The Sunday on or before ``day``."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def is_weekly_snapshot(day: Column, first_month: int = 2) -> Column:
    """Snapshot days: every 7th day of a fiscal quarter except day 91, plus each quarter's last day."""
    start = fiscal_quarter_start(day, first_month)
    position = F.datediff(day, start) + 1
    return ((position % 7 == 0) & (position != 91)) | (F.date_add(day, 1) == F.add_months(start, 3))


def fiscal_calendar(bounds: DataFrame, start: str, end: str, first_month: int = 2) -> DataFrame:
    """Date dimension for the days from ``start`` to ``end`` of the one row of ``bounds``.

    The fiscal year is named for the calendar year it ends in and weeks start on Sunday. The normalised day and week of
    a quarter count back from its last day, which is day 90 of week 12, so that quarters of unequal length line up.
    """
    day = F.col("date_day")
    ahead = F.add_months(day, (13 - first_month) % 12)
    quarter, year = fiscal_quarter_start(day, first_month), fiscal_year_start(day, first_month)
    last = F.date_sub(F.add_months(quarter, 3), 1)
    left = F.datediff(last, day)
    return bounds.select(F.explode(F.sequence(start, end)).alias("date_day")).select(
        "date_day", F.year(ahead).alias("fiscal_year"), F.quarter(ahead).alias("fiscal_quarter"),
        F.concat(F.lit("FY"), F.date_format(ahead, "yy"), F.lit("-Q"), F.quarter(ahead)).alias("fiscal_quarter_name"),
        F.month(ahead).alias("month_of_fiscal_year"), (F.datediff(day, quarter) + 1).alias("day_of_fiscal_quarter"),
        (F.datediff(day, year) + 1).alias("day_of_fiscal_year"), quarter.alias("first_day_of_fiscal_quarter"),
        last.alias("last_day_of_fiscal_quarter"), week_start(day).alias("first_day_of_week"),
        (90 - left).alias("normalised_day"), (12 - F.floor(left / 7)).cast("int").alias("normalised_week"),
        is_weekly_snapshot(day, first_month).alias("is_weekly_snapshot"))


MISSING_KEY = "-1"


def surrogate_key(cols: Sequence[str]) -> Column:
    """MD5 of the '-'-joined values (NULL as an empty marker); an all-NULL key becomes md5('-1')."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("_null_")) for c in cols]
    all_null = F.lit(True)
    for c in cols:
        all_null = all_null & F.col(c).isNull()
    return F.when(all_null, F.md5(F.lit(MISSING_KEY))).otherwise(F.md5(F.concat_ws("-", *parts)))


def value_dimension(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of a column with their surrogate keys, and a member named for the missing value."""
    values = df.filter(F.col(column).isNotNull() & (F.col(column) != MISSING_KEY)).select(column).distinct()
    missing = df.sparkSession.range(1).select(F.md5(F.lit(MISSING_KEY)).alias("dim_key"), F.lit(f"Missing {column}").alias(column))
    return values.select(surrogate_key([column]).alias("dim_key"), column).unionByName(missing)


def build_dimension(df: DataFrame, id_col: str, attrs: Sequence[str], missing_label: str = "Missing") -> DataFrame:
    """Distinct members with a surrogate key, plus a 'Missing' member (key md5('-1')) for NULL
    references."""
    members = df.select(id_col, *attrs).dropDuplicates([id_col]).filter(F.col(id_col).isNotNull())
    members = members.withColumn("dim_key", surrogate_key([id_col]))
    missing = df.sparkSession.range(1).select(
        F.lit(None).cast(df.schema[id_col].dataType).alias(id_col),
        *[(F.lit(missing_label) if isinstance(df.schema[a].dataType, T.StringType)
           else F.lit(None).cast(df.schema[a].dataType)).alias(a) for a in attrs],
        F.md5(F.lit(MISSING_KEY)).alias("dim_key"))
    return members.unionByName(missing)


def audit_columns(df: DataFrame, existing: DataFrame | None, key: str, as_of: Column) -> DataFrame:
    """Add created_at (kept from ``existing`` for known keys) and updated_at (``as_of``)."""
    out = df.withColumn("updated_at", as_of)
    if existing is None:
        return out.withColumn("created_at", as_of)
    prev = existing.select(key, F.col("created_at").alias("_created"))
    return out.join(prev, key, "left").withColumn("created_at", F.coalesce("_created", as_of)).drop("_created")


def golden_record(records: DataFrame, key: str, system: str, latest_by: Sequence[str],
                  precedence: dict[str, Sequence[str]]) -> DataFrame:
    """Merge the records that several systems hold of one entity, field by field.

    Of each system only the latest record counts (greatest ``latest_by``), even where its fields are NULL.
    ``precedence`` lists for each field the systems to take it from; the first one that has a value wins. ``sources``
    is the number of systems that know the entity.
    """
    latest = latest_per_key(records.select(key, system, *dict.fromkeys([*latest_by, *precedence])), [key, system], latest_by)
    of_system = [F.max(F.when(F.col(system) == s, F.col(field))).alias(f"_{field}_{i}")
                 for field, systems in precedence.items() for i, s in enumerate(systems)]
    merged = latest.groupBy(key).agg(*of_system, F.count("*").cast("int").alias("sources"))
    return merged.select(key, *[F.coalesce(*[F.col(f"_{field}_{i}") for i in range(len(systems))]).alias(field)
                                for field, systems in precedence.items()], "sources")
