"""People, engineering and product-management reports whose inputs come from systems outside the
raw tables here (HR records, merge requests, issue milestones, namespace memberships, feature
requests). Each takes its inputs as DataFrames with the columns named in its docstring.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.operators.history import latest_per_key
from fathom.sources.tables import read_table


def promotion_and_pay_bands(employees: DataFrame, changes: DataFrame, keys: Sequence[str] = ("division",)) -> DataFrame:
    """Promotion rate, median raise of promotions and the salary-weighted share paid outside the
    band, per group.

    ``employees``: employee_id, salary, band_min, band_max and the ``keys`` columns (headcount at
    the period end). ``changes``: employee_id, change_type ('promotion' or other), raise_pct. An
    employee promoted more than once counts once, with the mean raise.
    """
    keys = list(keys)
    promos = changes.filter(F.col("change_type") == "promotion").groupBy("employee_id").agg(
        F.avg(F.coalesce("raise_pct", F.lit(0))).alias("raise_pct"))
    j = employees.join(promos, "employee_id", "left")
    outside = (F.col("salary") < F.col("band_min")) | (F.col("salary") > F.col("band_max"))
    return j.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("headcount"),
        (F.count("raise_pct") / F.count(F.lit(1))).cast("double").alias("promotion_rate"),
        F.median("raise_pct").alias("median_promotion_raise"),
        (F.sum(F.when(outside, F.col("salary")).otherwise(0)) / F.sum("salary")).cast("double")
         .alias("weighted_share_outside_band"))


def throughput_rates(items: DataFrame, members: DataFrame, period: str = "month") -> DataFrame:
    """Merged changes per engineer and bugs per merged change, per team and period.

    ``items``: item_id, kind ('merge_request' or 'bug'), team, created_at, merged_at (merge
    requests only). ``members``: team, period start, engineers (head count in that period).
    Both sides are aggregated to (team, period) before they meet.
    """
    mr = (items.filter((F.col("kind") == "merge_request") & F.col("merged_at").isNotNull())
               .groupBy("team", F.trunc("merged_at", period).alias("period")).agg(F.count(F.lit(1)).alias("merged")))
    bugs = (items.filter(F.col("kind") == "bug")
                 .groupBy("team", F.trunc("created_at", period).alias("period")).agg(F.count(F.lit(1)).alias("bugs")))
    j = mr.join(bugs, ["team", "period"], "full").join(members, ["team", "period"], "left").fillna(0, ["merged", "bugs"])
    return j.select("team", "period", "merged", "bugs", "engineers",
                    F.when(F.col("engineers") > 0, F.col("merged") / F.col("engineers")).cast("double").alias("merged_per_engineer"),
                    F.when(F.col("merged") > 0, F.col("bugs") / F.col("merged")).cast("double").alias("bugs_per_merged"))


def commitment_tracking(assignments: DataFrame, iterations: DataFrame) -> DataFrame:
    """Per iteration: issues committed at its start, issues removed before its end, issues added
    during it, and the share of the commitment delivered.

    ``assignments``: issue_id, milestone_id, assigned_at, removed_at (NULL if still assigned),
    closed_at. ``iterations``: milestone_id, start_date, due_date.
    """
    j = assignments.join(iterations, "milestone_id")
    start = F.col("start_date").cast("timestamp_ntz")
    end = F.date_add("due_date", 1).cast("timestamp_ntz")
    committed = (F.col("assigned_at") <= start) & (F.col("removed_at").isNull() | (F.col("removed_at") > start))
    removed = committed & F.col("removed_at").isNotNull() & (F.col("removed_at") < end)
    added = (F.col("assigned_at") > start) & (F.col("assigned_at") < end)
    delivered = committed & ~removed & F.col("closed_at").isNotNull() & (F.col("closed_at") < end)
    return (j.groupBy("milestone_id", "start_date", "due_date")
             .agg(F.count_if(committed).alias("committed"), F.count_if(removed).alias("removed"),
                  F.count_if(added).alias("added"), F.count_if(delivered).alias("delivered"))
             .withColumn("say_do_ratio", F.when(F.col("committed") > 0, F.col("delivered") / F.col("committed")).cast("double")))


def prioritize_requests(links: DataFrame, accounts: DataFrame, as_of: Column,
                        weights: tuple[float, float, float] = (0.5, 0.3, 0.2)) -> DataFrame:
    """Score feature requests by the ARR of the accounts asking (log-scaled), the share of them
    in poor health and how soon their renewals or deals close.

    ``links``: request_id, account_id. ``accounts``: account_id, arr, health_band,
    next_renewal (date). Scores are in [0, 1]; higher is more urgent.
    """
    j = links.join(accounts, "account_id", "left")
    days = F.datediff("next_renewal", as_of)
    urgency = F.when(days.isNull() | (days < 0), 0.0).otherwise(F.greatest(F.lit(0.0), 1 - days / 365.0))
    per = j.groupBy("request_id").agg(
        F.sum(F.coalesce("arr", F.lit(0))).alias("linked_arr"), F.count(F.lit(1)).alias("accounts"),
        F.avg((F.col("health_band") == "Red").cast("double")).alias("_red"), F.max(urgency).alias("_urgency"))
    top_arr = per.select(F.max(F.col("linked_arr").cast("double"))).scalar()
    arr_score = F.log1p(F.col("linked_arr").cast("double")) / F.log1p(top_arr)
    wa, wh, wu = weights
    return per.withColumn("priority_score", wa * F.coalesce(arr_score, F.lit(0.0)) + wh * F.coalesce("_red", F.lit(0.0))
                          + wu * F.col("_urgency")).drop("_red", "_urgency")


def support_rates(audits: DataFrame) -> DataFrame:
    """Tickets opened and solved, and solved per agent, by month and channel; channel NULL holds all channels together."""
    def rates(by: list[Column]) -> DataFrame:
        distinct = lambda condition, c: F.count_distinct(F.when(condition, F.col(c)))
        counted = audits.groupBy(F.trunc("created_at", "month").alias("month"), *by).agg(
            distinct(F.col("author_role") == "agent", "author_id").alias("agents"),
            distinct(F.col("event_type") == "Create", "ticket_id").alias("new_tickets"),
            distinct((F.col("field_name") == "status") & (F.col("value") == "solved"), "ticket_id").alias("solved_tickets"))
        return counted.withColumn("solved_per_agent", F.when(F.col("agents") > 0, F.round(F.col("solved_tickets") / F.col("agents"), 2)))

    whole = rates([]).withColumn("channel", F.lit(None).cast("string"))
    return rates([F.col("via_channel").alias("channel")]).unionByName(whole)


def support_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets solved per support agent."""
    return support_rates(read_table(spark, base_dir, "ticket_audits"))


def monthly_outcomes(changes: DataFrame, finished: DataFrame, as_of: dt.date) -> DataFrame:
    """What became of each committed issue, month by month: 'done', 'removed' from the commitment or still 'open'.

    ``changes``: issue_id, changed_at (once per issue) and committed, which holds until the next change. ``finished``:
    issue_id and finished_at. An issue has a row in each month in which it was committed before it was finished.
    """
    month, a_month = lambda c: F.date_trunc("month", c).cast("timestamp_ntz"), F.expr("interval 1 month")
    last_end = month(F.lit(as_of).cast("timestamp_ntz")) + a_month
    until = F.lead("changed_at").over(Window.partitionBy("issue_id").orderBy("changed_at"))
    spells = changes.withColumn("until", until).filter("committed").join(finished, "issue_id", "left")
    stop = F.least(F.coalesce("until", last_end), F.coalesce("finished_at", last_end), last_end)
    spells = spells.withColumn("stop", stop).filter(F.col("changed_at") < F.col("stop"))
    months = F.sequence(month("changed_at"), month(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("stop"))), a_month)
    rows = spells.withColumn("month", F.explode(months)).withColumn("month_end", F.col("month") + a_month)
    state = rows.groupBy("issue_id", "month").agg(
        F.max(F.coalesce(F.col("finished_at") < F.col("month_end"), F.lit(False))).alias("done"),
        F.max(F.coalesce(F.col("until") >= F.col("month_end"), F.lit(True))).alias("committed"))
    outcome = F.when(F.col("done"), "done").when(~F.col("committed"), "removed").otherwise("open")
    return state.select("issue_id", F.col("month").cast("date").alias("month"), outcome.alias("outcome"))


def promotion_report(records: DataFrame, as_of: dt.date, least_promotions: int = 4) -> DataFrame:
    """Promotions, headcount and raises over twelve months per division, with division NULL for all together.

    ``records``: employee_id, division, grade, pay, start_date, end_date (exclusive, NULL if in force) and ``position``, which
    orders records of one start. A promotion is a record of a higher grade than the one before. Raises of fewer than
    ``least_promotions`` promotions are hidden.
    """
    last, a_month = F.trunc(F.lit(as_of), "month"), F.expr("interval 1 month")
    before = Window.partitionBy("employee_id").orderBy("start_date", "position")
    both = lambda df: df.withColumn("division", F.explode(F.array(F.col("division"), F.lit(None).cast("string"))))
    steps = records.select("*", F.lag("pay").over(before).alias("pay_before"), F.lag("grade").over(before).alias("grade_before"))
    raised = F.when(F.col("pay_before") > 0, F.col("pay").cast("double") / F.col("pay_before").cast("double") - 1)
    promoted = both(steps.filter("grade > grade_before").select("division", raised.alias("raise"), F.trunc("start_date", "month").alias("started")))
    year = F.sequence("started", F.least(F.add_months("started", 11), last), a_month)
    promoted = promoted.filter(F.col("started") <= last).withColumn("month", F.explode(year)).groupBy("division", "month").agg(
        F.count("*").alias("promotions"), F.avg("raise").alias("average_raise"), F.median("raise").alias("median_raise"))

    months = F.sequence(F.trunc("start_date", "month"), F.least(F.trunc(F.coalesce("end_date", last), "month"), last), a_month)
    inside = records.filter((F.trunc("start_date", "month") <= last) & (F.coalesce("end_date", F.date_add("start_date", 1)) > F.col("start_date")))
    inside = both(inside.withColumn("month", F.explode(months)))
    on = lambda day: F.when((F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") > day)), F.col("employee_id"))
    heads = inside.groupBy("division", "month").agg(((F.count_distinct(on(F.col("month"))) + F.count_distinct(on(F.last_day("month")))) / 2).alias("heads"))

    span = F.sequence(F.trunc(F.min("start_date"), "month"), last, a_month)
    grid = records.agg(span.alias("months")).select(F.explode("months").alias("month")).join(F.broadcast(both(records.select("division").distinct()).distinct()))
    same = lambda right: (grid.month == right.month) & grid.division.eqNullSafe(right.division)
    twelve = Window.partitionBy(grid.division).orderBy(grid.month).rowsBetween(-11, 0)
    table = grid.join(heads, same(heads), "left").join(promoted, same(promoted), "left").select(
        grid.month, grid.division, F.coalesce("promotions", F.lit(0).cast("long")).alias("promotions"),
        F.avg(F.coalesce("heads", F.lit(0.0))).over(twelve).alias("headcount_12m"),
        "average_raise", "median_raise")
    shown = lambda c: F.when(F.col("promotions") >= least_promotions, F.col(c)).alias(c)
    return table.select("month", "division", "promotions", "headcount_12m",
                        F.when(F.col("headcount_12m") > 0, F.col("promotions") / F.col("headcount_12m")).alias("promotion_rate"),
                        shown("average_raise"), shown("median_raise"))


def blend_systems(records: DataFrame, cutover: dt.date) -> DataFrame:
    """One job history from two systems: the old one's records before the cut-over date, the new one's from then on.

    ``records``: record_id, employee_id, effective_date, source_system ('old' or 'new'), uploaded_at and further columns. Of
    several records for one employee and date, one uploaded while its system was in charge comes first, then the latest.
    """
    is_old = F.col("source_system") == "old"
    counts = is_old == (F.col("effective_date") < F.lit(cutover))
    in_charge = is_old == (F.col("uploaded_at") < F.lit(str(cutover)).cast("timestamp_ntz"))
    return latest_per_key(records.filter(counts), ["employee_id", "effective_date"], [in_charge, "uploaded_at", "record_id"])


SUPPORT_THROUGHPUT_SQL = """
WITH n AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, via_channel AS channel, count(DISTINCT author_id) FILTER (author_role = 'agent') AS agents,
         count(DISTINCT ticket_id) FILTER (event_type = 'Create') AS new_tickets,
         count(DISTINCT ticket_id) FILTER (field_name = 'status' AND value = 'solved') AS solved_tickets
  FROM ticket_audits GROUP BY GROUPING SETS ((1, 2), (1)))
SELECT *, CASE WHEN agents > 0 THEN round(solved_tickets / agents, 2) END AS solved_per_agent FROM n
"""
