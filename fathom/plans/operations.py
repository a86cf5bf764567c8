"""People and cost operations: monthly headcount and turnover, credits split by overlapping run
time, and costs allocated by wildcard rules where the most specific rule wins.

Headcount is computed from monthly hire and exit counts with running sums per division, never
from an employee x month expansion. Run overlap is expanded per run over the hours it touches.
Rule matching turns each cost row into its generalisations (each subset of its fields replaced by
the wildcard) and equi-joins them with the rules, so no row is compared with every rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathom.plans.accounts import write_table
from fathom.session import new_scratch_dir


def headcount_turnover(employment: DataFrame, dims: Sequence[str] = ("division",)) -> DataFrame:
    """Per division and month: start and end headcount, hires, exits, 12-month exits, the mean
    end-of-month headcount over those 12 months and retention = 1 - exits_12m / mean.

    ``employment`` has employee_id, hire_date, exit_date (NULL while employed; the last day
    worked) and the ``dims`` columns.
    """
    dims = list(dims)
    hires = employment.groupBy(*dims, F.trunc("hire_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("hires"))
    exits = (employment.filter(F.col("exit_date").isNotNull())
                       .groupBy(*dims, F.trunc("exit_date", "month").alias("month"))
                       .agg(F.count(F.lit(1)).alias("exits")))
    moves = hires.join(exits, [*dims, "month"], "full").fillna(0, ["hires", "exits"])
    span = moves.groupBy(*dims).agg(F.min("month").alias("_a"), F.max("month").alias("_b"))
    grid = span.select(*dims, F.explode(F.sequence("_a", "_b", F.expr("interval 1 month"))).alias("month"))
    g = grid.join(moves, [*dims, "month"], "left").fillna(0, ["hires", "exits"])
    # One row per division and month: the running windows span the calendar, not the employees.
    w = Window.partitionBy(*dims).orderBy("month")
    g = g.withColumn("end_headcount", F.sum(F.col("hires") - F.col("exits")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    g = g.withColumn("start_headcount", F.col("end_headcount") - F.col("hires") + F.col("exits"))
    last12 = w.rowsBetween(-11, 0)
    g = (g.withColumn("exits_12m", F.sum("exits").over(last12))
          .withColumn("avg_headcount_12m", F.avg("end_headcount").over(last12)))
    return g.select(*dims, "month", F.col("start_headcount").cast("bigint"), F.col("end_headcount").cast("bigint"),
                    F.col("hires").cast("bigint"), F.col("exits").cast("bigint"), F.col("exits_12m").cast("bigint"),
                    F.col("avg_headcount_12m").cast("double"),
                    F.when(F.col("avg_headcount_12m") > 0, 1 - F.col("exits_12m") / F.col("avg_headcount_12m"))
                     .cast("double").alias("retention_12m"))


def allocate_by_overlap(runs: DataFrame, meter: DataFrame) -> DataFrame:
    """Split each metered hour's credits over the runs active in it, by overlapping seconds.

    ``runs``: run_id, warehouse, started_at, ended_at. ``meter``: warehouse, period_start (hour),
    credits. Hours with credits and no runs stay unallocated (no rows).
    """
    last = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("ended_at"))
    hours = F.sequence(F.date_trunc("hour", "started_at"), F.date_trunc("hour", last), F.expr("interval 1 hour"))
    r = (runs.filter(F.col("ended_at") > F.col("started_at"))
             .select("run_id", "warehouse", "started_at", "ended_at", F.explode(hours).alias("period_start")))
    period_end = F.timestamp_add("HOUR", F.lit(1), F.col("period_start"))
    overlap = F.timestamp_diff("MICROSECOND", F.greatest("started_at", "period_start"),
                               F.least("ended_at", period_end)) / F.lit(1e6)
    r = r.withColumn("overlap_seconds", overlap.cast("double"))
    total = r.groupBy("warehouse", "period_start").agg(F.sum("overlap_seconds").alias("_total"))
    # Written first, so that its size is known: a small table is broadcast, and the runs are not shuffled.
    metered = write_table(total.join(meter, ["warehouse", "period_start"]), new_scratch_dir(runs.sparkSession, "metered-hours"))
    j = r.join(metered, ["warehouse", "period_start"])
    return j.select("run_id", "warehouse", "period_start", "overlap_seconds",
                    (F.col("credits") * F.col("overlap_seconds") / F.col("_total")).cast("double").alias("allocated_credits"))


def allocate_by_rules(costs: DataFrame, rules: DataFrame, fields: Sequence[str], cost_id: str = "cost_id",
                      amount: str = "cost") -> DataFrame:
    """Allocate each cost row to the targets of its most specific matching rules.

    A rule's NULL field is a wildcard; specificity counts its non-NULL fields. All matching rules
    of the highest specificity win and share the cost by their ``pct`` (equally if those sum to
    0). Cost rows no rule matches are allocated to target NULL.
    """
    fields = list(fields)
    subsets = [s for k in range(len(fields) + 1) for s in combinations(fields, k)]
    keys = F.explode(F.array_distinct(F.array(*[F.struct(*[(F.col(f) if f in s else F.lit(None).cast("string")).alias(f"_k_{f}")
                                          for f in fields]) for s in subsets]))).alias("_k")
    general = costs.select(cost_id, amount, keys).select(cost_id, amount, "_k.*")
    spec = sum((F.col(f).isNotNull().cast("int") for f in fields), F.lit(0))
    r = rules.select(*[F.col(f).alias(f"_k_{f}") for f in fields], "target", "pct", spec.alias("_spec"))
    matched = general.join(r, [general[f"_k_{f}"].eqNullSafe(r[f"_k_{f}"]) for f in fields])
    matched = matched.select(cost_id, amount, "target", "pct", "_spec")
    # Matches of one cost row are at most the rules it fits, so this window is small.
    w = Window.partitionBy(cost_id)
    best = matched.withColumn("_top", F.max("_spec").over(w)).filter(F.col("_spec") == F.col("_top"))
    wt = Window.partitionBy(cost_id)
    best = best.withColumn("_sum", F.sum("pct").over(wt)).withColumn("_n", F.count(F.lit(1)).over(wt))
    share = F.when(F.col("_sum") != 0, F.col("pct") / F.col("_sum")).otherwise(1.0 / F.col("_n"))
    allocated = best.select(cost_id, "target", share.cast("double").alias("share"),
                            (F.col(amount) * share).cast("double").alias("allocated_cost"))
    unmatched = costs.join(matched.select(cost_id).distinct(), cost_id, "left_anti").select(
        cost_id, F.lit(None).cast("string").alias("target"), F.lit(1.0).alias("share"),
        F.col(amount).cast("double").alias("allocated_cost"))
    return allocated.unionByName(unmatched)
