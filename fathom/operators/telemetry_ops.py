"""Telemetry building blocks: outcomes of code suggestions from their steps, named counters computed per
table with per-counter failure isolation, merging of metric sources and event parameter tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.columns import ntz_micros


SUGGESTION_ACTIONS = ["accepted", "rejected", "cancelled", "stream_completed", "error", "shown", "loaded", "requested"]


def suggestion_outcomes(steps: DataFrame) -> DataFrame:
    """One row per code suggestion from its steps (suggestion_id, action, language, created_at).

    The outcome is the first of SUGGESTION_ACTIONS that occurred. Suggestions without a request, or with any action more
    than once, are left out; an accepted suggestion's rejection is ignored. Waiting times are whole milliseconds.
    """
    of = lambda action, value: F.max(F.when(F.col("action") == action, value))
    per = steps.groupBy("suggestion_id").agg(
        *[F.count_if(F.col("action") == a).alias(f"{a}_n") for a in SUGGESTION_ACTIONS],
        *[of(a, F.floor(ntz_micros("created_at") / 1000)).alias(f"{a}_at") for a in SUGGESTION_ACTIONS],
        of("requested", F.col("created_at")).alias("request_time"),
        *[of(a, F.when(F.col("language") != "", F.col("language"))).alias(f"{a}_in") for a in SUGGESTION_ACTIONS])
    once = per.filter((F.col("requested_n") == 1) & (F.greatest(*[f"{a}_n" for a in SUGGESTION_ACTIONS]) == 1))
    happened = F.coalesce(*[F.when(F.col(f"{a}_n") > 0, F.lit(a)) for a in SUGGESTION_ACTIONS])
    if_not_accepted = lambda value: F.when(F.col("accepted_n") == 0, value)
    wait = lambda start, end: end - F.col(start)
    return once.select(
        "suggestion_id", happened.alias("outcome"),
        F.coalesce("requested_in", "loaded_in", "accepted_in", if_not_accepted(F.col("rejected_in")), "cancelled_in").alias("language"),
        F.col("request_time").alias("requested_at"), wait("requested_at", F.col("loaded_at")).alias("load_ms"),
        wait("requested_at", F.col("shown_at")).alias("time_to_show_ms"),
        wait("shown_at", F.coalesce("accepted_at", "rejected_at")).alias("display_ms"))


def compute_counters(tables: dict[str, DataFrame], definitions: dict[str, tuple[str, Column]]) -> DataFrame:
    """Run named counters (name -> (table, aggregate expression)). Counters of one table share
    one aggregation pass; a counter whose expression does not resolve is reported with its error
    and the others still run."""
    spark: SparkSession = next(iter(tables.values())).sparkSession
    rows = []
    by_table: dict[str, list[tuple[str, Column]]] = {}
    for name, (table, expr) in definitions.items():
        if table not in tables:
            rows.append((name, None, f"unknown table {table}"))
            continue
        try:
            tables[table].select(expr.alias("_probe")).schema  # resolves the expression without running it
        except AnalysisException as exc:
            rows.append((name, None, str(exc)))
            continue
        by_table.setdefault(table, []).append((name, expr))
    errors = spark.createDataFrame(rows, "counter string, value double, error string")
    results = [errors]
    for table, counters in by_table.items():
        wide = tables[table].agg(*[e.cast("double").alias(n) for n, e in counters])
        long = wide.select(F.explode(F.array(*[F.struct(F.lit(n).alias("counter"), F.col(f"`{n}`").alias("value"))
                                               for n, _ in counters])).alias("c")).select("c.*")
        results.append(long.withColumn("error", F.lit(None).cast("string")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def merge_metric_sources(primary: DataFrame, secondary: DataFrame, defined: Sequence[str]) -> DataFrame:
    """Keep defined metric paths from two sources (path, value); the primary wins, and a path
    both report with different values is flagged as a conflict."""
    p = primary.filter(F.col("path").isin(*defined)).select("path", F.col("value").alias("_p"))
    s = secondary.filter(F.col("path").isin(*defined)).select("path", F.col("value").alias("_s"))
    j = p.join(s, "path", "full")
    return j.select("path", F.coalesce("_p", "_s").alias("value"),
                    F.when(F.col("_p").isNotNull(), "primary").otherwise("secondary").alias("source"),
                    (F.col("_p").isNotNull() & F.col("_s").isNotNull() & (F.col("_p") != F.col("_s"))).alias("is_conflict"))


PARAM_TYPES = ["string_value", "int_value", "float_value", "double_value"]


def event_parameters(events: DataFrame, id_col: str, params_col: str, skip: Sequence[str] = ("set_timestamp_micros",)) -> DataFrame:
    """Arrays of {key, value: {string_value, int_value, ...}} to one row per event and key with
    the value as text; keys in ``skip`` are ignored."""
    p = events.select(id_col, F.explode(params_col).alias("p")).filter(~F.col("p.key").isin(*skip))
    value_fields = [f.name for f in p.schema["p"].dataType["value"].dataType.fields]
    vals = [F.col(f"p.value.{f}").cast("string") for f in PARAM_TYPES if f in value_fields]
    return p.select(id_col, F.col("p.key").alias("key"), F.coalesce(*vals).alias("value"))
