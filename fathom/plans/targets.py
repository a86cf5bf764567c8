"""Planning: the fiscal calendar, sales targets by day, pipeline coverage and the star schema that sales reports read.

Fiscal years start on 1 February and are named for the calendar year they end in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.columns import clean_sales_segment
from fathom.operators.snapshots import (fiscal_calendar, fiscal_quarter_start, fiscal_year_start, is_weekly_snapshot,
                                        surrogate_key, value_dimension)
from fathom.plans.accounts import write_table
from fathom.plans.sales import STATES_SQL, WON_STAGE, live_opportunities, state_history
from fathom.session import new_scratch_dir
from fathom.sources.tables import read_table

MONEY = "decimal(18,2)"
TARGET_CELL = ["kpi_name", "sales_segment", "order_type", "deal_path"]
COVERAGE_KEYS = ["sales_segment", "order_type", "deal_path"]
COVERAGE_KPI = "Net ARR"
STAR_DIMENSIONS = ["sales_segment", "order_type", "deal_path", "lead_source"]


def spread_targets(targets: DataFrame) -> DataFrame:
    """Monthly targets spread evenly over the days of their month, with sums to date.

    The sums of earlier months are taken over months, before these are spread into days.
    """
    monthly = targets.groupBy(*TARGET_CELL, F.trunc("target_month", "month").alias("month")).agg(
        F.sum(F.coalesce("allocated_target", F.lit(0))).cast("double").alias("total"))
    monthly = monthly.withColumn("daily_target", F.col("total") / F.dayofmonth(F.last_day("month")))
    by_month = Window.partitionBy(*TARGET_CELL).orderBy("month")

    def earlier(period: Column) -> Column:
        return F.coalesce(F.sum("total").over(Window.partitionBy(*TARGET_CELL, period).orderBy("month").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0.0))

    monthly = (monthly.withColumn("last_month", F.lag(F.struct("month", "daily_target")).over(by_month))
               .withColumn("quarter_before", earlier(fiscal_quarter_start("month")))
               .withColumn("year_before", earlier(fiscal_year_start("month"))))
    days = monthly.withColumn("target_date", F.explode(F.sequence("month", F.last_day("month"))))
    day = F.dayofmonth("target_date")
    in_month = F.least(F.dayofweek("target_date"), day)  # days of this week that lie in the month
    last_daily = F.when(F.col("last_month.month") == F.add_months("month", -1), F.col("last_month.daily_target")).otherwise(0.0)
    so_far = F.col("daily_target") * day
    return days.select(
        "target_date", *TARGET_CELL, "daily_target",
        (F.col("daily_target") * in_month + last_daily * (F.dayofweek("target_date") - in_month)).alias("week_to_date"),
        so_far.alias("month_to_date"), (F.col("quarter_before") + so_far).alias("quarter_to_date"),
        (F.col("year_before") + so_far).alias("year_to_date"))


def _snapshot_dates(quarter: Column) -> Column:
    return F.filter(F.sequence(quarter, F.date_sub(F.add_months(quarter, 3), 1)), lambda day: is_weekly_snapshot(day))


def coverage(targets: DataFrame, opps: DataFrame, history: DataFrame) -> DataFrame:
    """Booked deals and open pipeline against target on every weekly snapshot date of the quarters with targets.

    A deal counts on a date with the state that it had at the end of that day, and only in the quarter of its close
    date. So each state is repeated for the snapshot dates of one quarter, and no deal is paired with a calendar.
    """
    targets = targets.select(clean_sales_segment("sales_segment").alias("sales_segment"), "order_type", "deal_path", "kpi_name",
                             "allocated_target", fiscal_quarter_start("target_month").alias("quarter"))
    cells = targets.groupBy("quarter", *COVERAGE_KEYS).agg(
        F.sum(F.when(F.col("kpi_name") == COVERAGE_KPI, F.col("allocated_target"))).alias("target"))

    deals = live_opportunities(opps).select("opportunity_id", clean_sales_segment("sales_segment").alias("sales_segment"),
                                            "order_type", "deal_path")
    stage = F.col("stage_name")
    growing = F.col("order_type").rlike(r"^[123]\.")
    states = state_history(opps, history).join(deals, "opportunity_id").withColumn("quarter", fiscal_quarter_start("close_date"))
    counted = states.filter((stage == WON_STAGE) | (growing & stage.rlike("^[1-7]-"))).join(
        cells.select("quarter").distinct(), "quarter", "left_semi")
    valid = lambda day: ((F.col("valid_from") < F.date_add(day, 1).cast("timestamp_ntz"))
                         & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.date_add(day, 1).cast("timestamp_ntz"))))
    on_date = counted.withColumn("snapshot_date", F.explode(F.filter(_snapshot_dates(F.col("quarter")), valid)))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("net_arr")))

    measured = on_date.groupBy("quarter", "snapshot_date", *COVERAGE_KEYS).agg(
        total(stage == WON_STAGE).alias("booked"), *[total(growing & stage.rlike(f"^[{n}-7]-")).alias(f"open_{n}plus") for n in (1, 3, 4)])
    known = cells.unionByName(measured.select("quarter", *COVERAGE_KEYS, F.lit(None).cast("decimal(28,2)").alias("target")))
    grid = (known.groupBy("quarter", *COVERAGE_KEYS).agg(F.sum("target").alias("target"))
            .withColumn("snapshot_date", F.explode(_snapshot_dates(F.col("quarter")))))
    # order_type and deal_path may be NULL, which equals itself here.
    same = [grid[c].eqNullSafe(measured[c]) for c in ("snapshot_date", *COVERAGE_KEYS)]
    sums = ["booked", "open_1plus", "open_3plus", "open_4plus", "target"]
    return grid.join(measured, same, "left").select(
        grid.snapshot_date, *[grid[c] for c in COVERAGE_KEYS], *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c) for c in sums])


def opportunity_facts(opps: DataFrame) -> DataFrame:
    return live_opportunities(opps).select("opportunity_id", *[surrogate_key([c]).alias(f"{c}_key") for c in STAR_DIMENSIONS],
                                           "net_arr", "created_date", "close_date")


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables


def sales_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per day from the first to the last created or close date of any opportunity."""
    bounds = read_table(spark, base_dir, "opportunities").agg(
        F.least(F.min("created_date"), F.min("close_date")).alias("first"),
        F.greatest(F.max("created_date"), F.max("close_date")).alias("last")).filter("first is not null")
    return fiscal_calendar(bounds, "first", "last")


def sales_target_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales targets by day, with week, month, quarter and year to date."""
    return spread_targets(read_table(spark, base_dir, "sales_targets"))


def pipeline_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booked deals and open pipeline against the quarter's target, week by week."""
    return coverage(*[read_table(spark, base_dir, t) for t in ("sales_targets", "opportunities", "opportunity_field_history")])


def opportunity_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the opportunity fact table and its four dimensions, check the keys, and return the facts."""
    opps = read_table(spark, base_dir, "opportunities")
    facts = write_table(opportunity_facts(opps), new_scratch_dir(spark, "opportunity-facts"))
    for column in STAR_DIMENSIONS:
        members = write_table(value_dimension(live_opportunities(opps), column), new_scratch_dir(spark, f"dimension-{column}"))
        unknown = facts.join(members, facts[f"{column}_key"] == members.dim_key, "left_anti")
        if not unknown.isEmpty():
            raise ValueError(f"facts refer to members that the dimension {column} lacks")
    return facts


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_QUARTER = "(date_trunc('quarter', CAST({0} AS DATE) + INTERVAL 11 MONTH) - INTERVAL 11 MONTH)::DATE"

SALES_CALENDAR_SQL = f"""
WITH d AS (SELECT unnest(generate_series(least(min(created_date), min(close_date))::TIMESTAMP,
                  greatest(max(created_date), max(close_date))::TIMESTAMP, INTERVAL 1 DAY))::DATE AS date_day FROM opportunities),
q AS (SELECT date_day, {_QUARTER.format('date_trunc($$month$$, date_day)')} AS q0,
        year(date_day) + CASE WHEN month(date_day) >= 2 THEN 1 ELSE 0 END AS fy FROM d),
e AS (SELECT *, (q0 + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE AS q1, make_date(fy - 1, 2, 1) AS y0 FROM q)
SELECT date_day, fy::INTEGER AS fiscal_year, ((month(q0) + 1) // 3)::INTEGER AS fiscal_quarter,
  'FY' || right(fy::VARCHAR, 2) || '-Q' || ((month(q0) + 1) // 3) AS fiscal_quarter_name,
  ((month(date_day) + 10) % 12 + 1)::INTEGER AS month_of_fiscal_year, (date_day - q0 + 1)::INTEGER AS day_of_fiscal_quarter,
  (date_day - y0 + 1)::INTEGER AS day_of_fiscal_year, q0 AS first_day_of_fiscal_quarter, q1 AS last_day_of_fiscal_quarter,
  (date_day - dayofweek(date_day)::INTEGER)::DATE AS first_day_of_week, (90 - (q1 - date_day))::INTEGER AS normalised_day,
  (12 - (q1 - date_day) // 7)::INTEGER AS normalised_week,
  date_day = q1 OR ((date_day - q0 + 1) % 7 = 0 AND date_day - q0 + 1 <> 91) AS is_weekly_snapshot
FROM e
"""

SALES_TARGET_DAILY_SQL = """
WITH m AS (SELECT kpi_name, sales_segment, order_type, deal_path, date_trunc('month', target_month)::DATE AS month,
                  sum(coalesce(allocated_target, 0))::DOUBLE AS total FROM sales_targets GROUP BY ALL),
d AS (SELECT unnest(generate_series(month::TIMESTAMP, last_day(month)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS target_date,
        kpi_name, sales_segment, order_type, deal_path, total / day(last_day(month)) AS daily_target FROM m),
p AS (SELECT *, target_date - dayofweek(target_date)::INTEGER AS w0, date_trunc('month', target_date) AS m0,
        (date_trunc('quarter', date_trunc('month', target_date) + INTERVAL 11 MONTH) - INTERVAL 11 MONTH) AS q0,
        CASE WHEN month(target_date) >= 2 THEN year(target_date) ELSE year(target_date) - 1 END AS y0 FROM d)
SELECT target_date, kpi_name, sales_segment, order_type, deal_path, daily_target,
  sum(daily_target) OVER (PARTITION BY kpi_name, sales_segment, order_type, deal_path, w0 ORDER BY target_date) AS week_to_date,
  sum(daily_target) OVER (PARTITION BY kpi_name, sales_segment, order_type, deal_path, m0 ORDER BY target_date) AS month_to_date,
  sum(daily_target) OVER (PARTITION BY kpi_name, sales_segment, order_type, deal_path, q0 ORDER BY target_date) AS quarter_to_date,
  sum(daily_target) OVER (PARTITION BY kpi_name, sales_segment, order_type, deal_path, y0 ORDER BY target_date) AS year_to_date
FROM p
"""

_SEGMENT = """CASE lower(replace(trim(sales_segment), ' - ', '-')) WHEN 'smb' THEN 'SMB' WHEN 'mid-market' THEN 'Mid-Market'
  WHEN 'large' THEN 'Large' WHEN 'pubsec' THEN 'PubSec' ELSE 'Unknown' END"""

OPPORTUNITY_STAR_SQL = """
SELECT opportunity_id, md5(coalesce(sales_segment, '-1')) AS sales_segment_key, md5(coalesce(order_type, '-1')) AS order_type_key,
  md5(coalesce(deal_path, '-1')) AS deal_path_key, md5(coalesce(lead_source, '-1')) AS lead_source_key,
  net_arr, created_date, close_date
FROM opportunities WHERE NOT is_deleted
"""

PIPELINE_COVERAGE_SQL = "WITH " + STATES_SQL + f""",
t AS (SELECT {_SEGMENT} AS sales_segment, order_type, deal_path, kpi_name, allocated_target,
        {_QUARTER.format("date_trunc('month', target_month)")} AS q FROM sales_targets),
dates AS (SELECT q, d::DATE AS d FROM (SELECT q, unnest(generate_series(q::TIMESTAMP, q + INTERVAL 3 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d
            FROM (SELECT DISTINCT q FROM t))
          WHERE d = q + INTERVAL 3 MONTH - INTERVAL 1 DAY OR ((d::DATE - q + 1) % 7 = 0 AND d::DATE - q + 1 <> 91)),
o AS (SELECT dates.q, dates.d, {_SEGMENT} AS sales_segment, o.order_type, o.deal_path, s.stage_name, coalesce(s.net_arr, 0) AS v,
        regexp_matches(o.order_type, '^[123][.]') AS growing
      FROM dates JOIN states s ON s.valid_from < d + INTERVAL 1 DAY AND (s.valid_to IS NULL OR s.valid_to >= d + INTERVAL 1 DAY)
        AND s.close_date >= q AND s.close_date < q + INTERVAL 3 MONTH
      JOIN opportunities o USING (opportunity_id)),
c AS (SELECT q, d, sales_segment, order_type, deal_path, sum(v) FILTER (stage_name = 'Closed Won') AS booked,
        sum(v) FILTER (growing AND regexp_matches(stage_name, '^[1-7]-')) AS open_1plus,
        sum(v) FILTER (growing AND regexp_matches(stage_name, '^[3-7]-')) AS open_3plus,
        sum(v) FILTER (growing AND regexp_matches(stage_name, '^[4-7]-')) AS open_4plus
      FROM o WHERE stage_name = 'Closed Won' OR (growing AND regexp_matches(stage_name, '^[1-7]-')) GROUP BY ALL),
k AS (SELECT DISTINCT q, sales_segment, order_type, deal_path FROM (SELECT q, sales_segment, order_type, deal_path FROM t
      UNION ALL SELECT q, sales_segment, order_type, deal_path FROM c)),
g AS (SELECT q, sales_segment, order_type, deal_path, sum(allocated_target) AS target FROM t WHERE kpi_name = 'Net ARR' GROUP BY ALL)
SELECT dates.d AS snapshot_date, sales_segment, order_type, deal_path, coalesce(booked, 0) AS booked, coalesce(open_1plus, 0) AS open_1plus,
  coalesce(open_3plus, 0) AS open_3plus, coalesce(open_4plus, 0) AS open_4plus, coalesce(target, 0) AS target
FROM k JOIN dates USING (q) LEFT JOIN c USING (q, d, sales_segment, order_type, deal_path)
LEFT JOIN g USING (q, sales_segment, order_type, deal_path)
"""
