"""Recurring revenue: MRR and ARR from live charge segments, the monthly ARR waterfall and its
seat / price / tier decomposition, retention, renewals up for grabs, size bands and discounts.

A charge segment is live when it is Recurring and belongs to the highest non-deleted version of
its subscription. Segments are expanded into the months (or days) they cover with
``explode(sequence(...))``; that is the one place rows multiply, and everything after it is an
aggregate on (subscription or account, month), so the skew of a big account is absorbed by
map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.columns import fiscal_year
from fathom.operators.history import latest_per_key
from fathom.operators.ranking import distributed_rank
from fathom.sources.tables import read_table

AS_OF = dt.date(2025, 1, 31)
DAY_RANGE = (dt.date(2024, 12, 1), dt.date(2024, 12, 31))
MONEY = "decimal(18,2)"


def live_versions(versions: DataFrame) -> DataFrame:
    """Highest non-deleted version of each subscription name."""
    v = versions.filter(~F.col("is_deleted")).select(
        "subscription_name", "version", "subscription_id", "account_id", "status", "term_start_date",
        "term_end_date", "renewal_subscription_names")
    return latest_per_key(v, ["subscription_name"], ["version", "subscription_id"])


def live_recurring_charges(charges: DataFrame, versions: DataFrame) -> DataFrame:
    """Recurring charge segments of live subscription versions, with the version's account."""
    lv = live_versions(versions).select("subscription_id", F.col("account_id").alias("sub_account_id"))
    return charges.filter(F.col("charge_type") == "Recurring").join(lv, "subscription_id")


def _months_covered(as_of: dt.date) -> F.Column:
    """Months m (first days) with first-of-month(start) <= m < first-of-month(end), m <= as_of."""
    cap = F.trunc(F.lit(as_of), "month")
    first = F.trunc("effective_start_date", "month")
    last = F.when(F.col("effective_end_date").isNull(), cap).otherwise(
        F.least(cap, F.add_months(F.trunc("effective_end_date", "month"), -1)))
    return F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month"))).otherwise(F.array())


def subscription_months(charges: DataFrame, versions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per subscription and month: MRR, seats, highest tier rank and currency of counting charges."""
    live = live_recurring_charges(charges, versions)
    months = live.select("subscription_name", "sub_account_id", "currency", "mrr", "quantity", "unit_of_measure",
                         "tier_rank", F.explode(_months_covered(as_of)).alias("month"))
    return (months.groupBy("subscription_name", F.col("sub_account_id").alias("account_id"), "month")
                  .agg(F.max("currency").alias("currency"), F.sum("mrr").alias("mrr"),
                       F.coalesce(F.sum(F.when(F.col("unit_of_measure") == "Seats", F.col("quantity"))),
                                  F.lit(0)).alias("quantity"),
                       F.max("tier_rank").alias("tier_rank")))


def monthly_mrr(charges: DataFrame, versions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    sm = subscription_months(charges, versions, as_of)
    return sm.select("subscription_name", "account_id", "month", "currency", F.col("mrr").cast(MONEY).alias("mrr"),
                     (F.col("mrr") * 12).cast(MONEY).alias("arr"), F.col("quantity").cast(MONEY).alias("quantity"))


def account_months(charges: DataFrame, versions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """ARR, seats and highest tier rank per account and month (only months with counting charges)."""
    sm = subscription_months(charges, versions, as_of)
    return sm.groupBy("account_id", "month").agg((F.sum("mrr") * 12).alias("arr"), F.sum("quantity").alias("seats"),
                                                  F.max("tier_rank").alias("tier_rank"))


def fill_month_gaps(df: DataFrame, key: str, zero_cols: dict[str, F.Column]) -> DataFrame:
    """Add the months a key skips between two rows, and the month after its last row.

    Added months carry the ``zero_cols`` values; other columns are NULL. Uses one window on the
    key, then expands each row into [month, next month) without a join.
    """
    w = Window.partitionBy(key).orderBy("month")
    upto = F.coalesce(F.add_months(F.col("_next"), -1), F.add_months(F.col("month"), 1))
    spread = (df.withColumn("_next", F.lead("month").over(w))
                .withColumn("_m", F.explode(F.sequence(F.col("month"), upto, F.expr("interval 1 month")))))
    filler = F.col("_m") != F.col("month")
    cols = []
    for c in df.columns:
        if c in (key, "month"):
            continue
        if c in zero_cols:
            cols.append(F.when(filler, zero_cols[c]).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.when(filler, F.lit(None)).otherwise(F.col(c)).alias(c))
    return spread.select(key, F.col("_m").alias("month"), *cols)


def account_arr_waterfall(charges: DataFrame, versions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    am = account_months(charges, versions, as_of).select("account_id", "month", "arr")
    filled = fill_month_gaps(am, "account_id", {"arr": F.lit(0).cast("decimal(38,2)")})
    w = Window.partitionBy("account_id").orderBy("month")
    prior = F.lag("arr").over(w)
    out = filled.withColumn("prior_arr", prior)
    change = (F.when(F.col("prior_arr").isNull(), "New")
               .when((F.col("arr") == 0) & (F.col("prior_arr") > 0), "Churn")
               .when(F.col("arr") < F.col("prior_arr"), "Contraction")
               .when(F.col("arr") > F.col("prior_arr"), "Expansion")
               .otherwise("No Impact"))
    return out.select("account_id", "month", F.col("arr").cast(MONEY).alias("arr"),
                      F.col("prior_arr").cast(MONEY).alias("prior_arr"),
                      (F.col("arr") - F.coalesce(F.col("prior_arr"), F.lit(0))).cast(MONEY).alias("delta_arr"),
                      change.alias("change_type"))


def arr_change_decomposition(charges: DataFrame, versions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Split each month's ARR change of a subscription into seat, price and tier effects."""
    sm = subscription_months(charges, versions, as_of).select(
        "subscription_name", "month", (F.col("mrr") * 12).cast("decimal(20,2)").alias("arr"),
        F.col("quantity").cast("decimal(20,2)").alias("seats"), "tier_rank")
    zero = F.lit(0).cast("decimal(20,2)")
    filled = fill_month_gaps(sm, "subscription_name", {"arr": zero, "seats": zero})
    w = Window.partitionBy("subscription_name").orderBy("month")
    adjacent = F.lag("month").over(w) == F.add_months(F.col("month"), -1)
    f = (filled.withColumn("_adj", F.coalesce(adjacent, F.lit(False)))
               .withColumn("p_arr", F.when(F.col("_adj"), F.lag("arr").over(w)).otherwise(zero))
               .withColumn("p_seats", F.when(F.col("_adj"), F.lag("seats").over(w)).otherwise(zero))
               .withColumn("p_tier", F.when(F.col("_adj"), F.lag("tier_rank").over(w))))
    delta = F.col("arr") - F.col("p_arr")
    p_unit = F.when(F.col("p_seats") != 0, F.col("p_arr") / F.col("p_seats"))
    seat_effect = F.when(F.col("p_seats") == 0, delta).otherwise(p_unit * (F.col("seats") - F.col("p_seats")))
    f = f.withColumn("delta", delta).withColumn("seat_effect", seat_effect)
    rest = F.col("delta") - F.col("seat_effect")
    tier_changed = ~F.col("tier_rank").eqNullSafe(F.col("p_tier"))
    zero_out = F.lit(0).cast("decimal(38,6)")
    f = (f.withColumn("tier_effect", F.when(tier_changed, rest).otherwise(zero_out))
          .withColumn("price_effect", F.when(tier_changed, zero_out).otherwise(rest)))
    return (f.filter(F.col("delta") != 0)
             .select("subscription_name", "month", F.round("delta", 2).cast(MONEY).alias("delta_arr"),
                     F.round("seat_effect", 2).cast(MONEY).alias("seat_effect"),
                     F.round("price_effect", 2).cast(MONEY).alias("price_effect"),
                     F.round("tier_effect", 2).cast(MONEY).alias("tier_effect")))


def _retention_pairs(charges: DataFrame, versions: DataFrame, as_of: dt.date) -> DataFrame:
    """Account-months with ARR > 0 whose month + 12 is on or before as_of, with the ARR, seats and
    tier rank of the same account 12 months later (ARR 0 when absent)."""
    am = account_months(charges, versions, as_of)
    now = am.filter((F.col("arr") > 0) & (F.add_months(F.col("month"), 12) <= F.lit(as_of)))
    later = am.select("account_id", F.add_months(F.col("month"), -12).alias("month"),
                      F.col("arr").alias("f_arr"), F.col("seats").alias("f_seats"), F.col("tier_rank").alias("f_tier"))
    return (now.join(later, ["account_id", "month"], "left")
               .withColumn("future_arr", F.coalesce(F.col("f_arr"), F.lit(0))))


def account_retention(charges: DataFrame, versions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    p = _retention_pairs(charges, versions, as_of)
    return p.select("account_id", "month", F.col("arr").cast(MONEY).alias("arr"),
                    F.col("future_arr").cast(MONEY).alias("future_arr"),
                    F.col("future_arr").cast(MONEY).alias("net_retained_arr"),
                    F.least("future_arr", "arr").cast(MONEY).alias("gross_retained_arr"),
                    F.when(F.col("future_arr") == 0, F.col("arr")).otherwise(F.lit(0)).cast(MONEY).alias("churned_arr"))


def account_retention_reasons(charges: DataFrame, versions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    p = _retention_pairs(charges, versions, as_of)
    cancelled = F.col("future_arr") == 0
    rtype = (F.when(cancelled, "Cancelled").when(F.col("future_arr") < F.col("arr"), "Downgraded")
              .when(F.col("future_arr") > F.col("arr"), "Upgraded").otherwise("Maintained"))
    fs = F.coalesce(F.col("f_seats"), F.lit(0))
    seat = (F.when(cancelled, None).when(fs > F.col("seats"), "More Seats")
             .when(fs < F.col("seats"), "Fewer Seats").otherwise("Same Seats"))
    tier = (F.when(cancelled, None).when(F.col("f_tier") > F.col("tier_rank"), "Upgrade")
             .when(F.col("f_tier") < F.col("tier_rank"), "Downgrade").otherwise("Same Tier"))
    return p.select("account_id", "month", rtype.alias("retention_type"), seat.alias("seat_change"),
                    tier.alias("tier_change"))


def renewable_arr(charges: DataFrame, versions: DataFrame) -> DataFrame:
    """ARR whose Recurring charge ends with its subscription term, per subscription and fiscal year."""
    v = (versions.filter(~F.col("is_deleted") & (F.col("status") != "Cancelled"))
                 .select("subscription_name", "version", "subscription_id", "account_id", "term_end_date"))
    last = latest_per_key(v, ["subscription_name"], ["version", "subscription_id"]).filter(
        F.col("term_end_date").isNotNull())
    c = charges.filter(F.col("charge_type") == "Recurring").select("subscription_id", "effective_end_date", "mrr")
    j = last.join(c, "subscription_id").filter(F.col("effective_end_date") == F.col("term_end_date"))
    return (j.groupBy("subscription_name", "account_id", "term_end_date")
             .agg((F.sum("mrr") * 12).cast(MONEY).alias("atr"))
             .select("subscription_name", "account_id", F.col("term_end_date").alias("renewal_date"),
                     fiscal_year("term_end_date").cast("int").alias("fiscal_year"), "atr"))


# ARR size bands (lower edge inclusive) and rank bands.
ARR_BANDS = [(5_000, "1. < 5K"), (50_000, "2. 5K-50K"), (100_000, "3. 50K-100K"), (500_000, "4. 100K-500K"),
             (1_000_000, "5. 500K-1M")]
ARR_BAND_TOP = "6. >= 1M"


def arr_segments(charges: DataFrame, versions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    am = account_months(charges, versions, as_of).filter(
        (F.col("month") == F.trunc(F.lit(as_of), "month")) & (F.col("arr") > 0))
    band = F.lit(ARR_BAND_TOP)
    for edge, label in reversed(ARR_BANDS):
        band = F.when(F.col("arr") < edge, F.lit(label)).otherwise(band)
    ranked = distributed_rank(am.select("account_id", "arr"), [], [F.col("arr").desc()], "arr_rank", method="rank")
    rank_band = F.when(F.col("arr_rank") <= 10, "Top 10").when(F.col("arr_rank") <= 100, "Top 100").otherwise("Other")
    return ranked.select("account_id", F.col("arr").cast(MONEY).alias("arr"), band.alias("arr_band"), "arr_rank",
                         rank_band.alias("rank_band"))


def seat_discounts(charges: DataFrame, versions: DataFrame) -> DataFrame:
    live = live_recurring_charges(charges, versions).filter(
        (F.col("unit_of_measure") == "Seats") & (F.col("quantity") > 0))
    arr = F.col("mrr") * 12
    list_arr = F.col("list_price") * F.col("quantity") * 12
    return live.select(
        "charge_id", "subscription_name", "product_tier", F.round(arr, 2).cast(MONEY).alias("arr"),
        F.round(arr / F.col("quantity"), 2).cast(MONEY).alias("arr_per_seat"),
        F.round(list_arr, 2).cast(MONEY).alias("list_arr"),
        F.when(list_arr != 0, 1 - (arr / list_arr).cast("double")).alias("discount_pct"))


def daily_mrr(charges: DataFrame, versions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    live = live_recurring_charges(charges, versions)
    first = F.greatest(F.col("effective_start_date"), F.lit(start))
    last = F.when(F.col("effective_end_date").isNull(), F.lit(end)).otherwise(
        F.least(F.lit(end), F.date_sub(F.col("effective_end_date"), 1)))
    days = live.select(F.col("sub_account_id").alias("account_id"), "mrr",
                       F.explode(F.when(first <= last, F.sequence(first, last)).otherwise(F.array())).alias("day"))
    return (days.groupBy("account_id", "day")
                .agg(F.sum("mrr").cast(MONEY).alias("mrr"), (F.sum("mrr") * 12).cast(MONEY).alias("arr"),
                     F.count(F.lit(1)).alias("charges")))


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "rate_plan_charges"), read_table(spark, base_dir, "subscription_versions")


def mrr_by_month(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """MRR and ARR per subscription and month from live charge segments."""
    return monthly_mrr(*_inputs(spark, base_dir), as_of)


def mrr_by_day(spark: SparkSession, base_dir: str, start: dt.date = DAY_RANGE[0],
               end: dt.date = DAY_RANGE[1]) -> DataFrame:
    """Daily MRR per account over an inclusive date range."""
    return daily_mrr(*_inputs(spark, base_dir), start, end)


def arr_waterfall(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Month-over-month ARR movement per account with New/Expansion/Contraction/Churn labels."""
    return account_arr_waterfall(*_inputs(spark, base_dir), as_of)


def arr_change_reasons(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Seat, price and tier effects of each subscription's monthly ARR change."""
    return arr_change_decomposition(*_inputs(spark, base_dir), as_of)


def net_gross_retention(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Net and gross retained ARR per account, a year later against now."""
    return account_retention(*_inputs(spark, base_dir), as_of)


def retention_reasons(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Cancelled / Downgraded / Upgraded / Maintained per account-year, with seat and tier reasons."""
    return account_retention_reasons(*_inputs(spark, base_dir), as_of)


def available_to_renew(spark: SparkSession, base_dir: str) -> DataFrame:
    """ARR up for renewal per subscription term end and fiscal year."""
    return renewable_arr(*_inputs(spark, base_dir))


def segment_by_arr(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Latest ARR per account with size band and rank band."""
    return arr_segments(*_inputs(spark, base_dir), as_of)


def discount_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effective against list price per live seat charge."""
    return seat_discounts(*_inputs(spark, base_dir))


# Reference SQL (DuckDB) for the jobs above, with the default parameters.
REVENUE_LIVE_SQL = """
live AS (
  SELECT subscription_name, subscription_id, account_id FROM (
    SELECT *, row_number() OVER (PARTITION BY subscription_name ORDER BY version DESC, subscription_id DESC) rn
    FROM subscription_versions WHERE NOT is_deleted) WHERE rn = 1
),
live_charges AS (
  SELECT c.*, l.account_id AS sub_account_id FROM rate_plan_charges c JOIN live l USING (subscription_id)
  WHERE c.charge_type = 'Recurring'
),
spine AS (
  SELECT CAST(m AS DATE) AS month FROM unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2040-12-01', INTERVAL 1 MONTH)) t(m)
),
counting AS (
  SELECT c.*, s.month FROM live_charges c JOIN spine s
    ON CAST(date_trunc('month', c.effective_start_date) AS DATE) <= s.month
   AND (c.effective_end_date IS NULL OR s.month < CAST(date_trunc('month', c.effective_end_date) AS DATE))
   AND s.month <= DATE '2025-01-31'
),
sub_month AS (
  SELECT subscription_name, sub_account_id AS account_id, month, max(currency) AS currency, sum(mrr) AS mrr,
         coalesce(sum(CASE WHEN unit_of_measure = 'Seats' THEN quantity END), 0) AS quantity, max(tier_rank) AS tier_rank
  FROM counting GROUP BY ALL
),
acct_month AS (
  SELECT account_id, month, sum(mrr) * 12 AS arr, sum(quantity) AS seats, max(tier_rank) AS tier_rank
  FROM sub_month GROUP BY ALL
)
"""

MRR_BY_MONTH_SQL = "WITH " + REVENUE_LIVE_SQL + """
SELECT subscription_name, account_id, month, currency, mrr, mrr * 12 AS arr, quantity FROM sub_month
"""

MRR_BY_DAY_SQL = "WITH " + REVENUE_LIVE_SQL + """,
days AS (SELECT CAST(d AS DATE) AS day FROM unnest(generate_series(TIMESTAMP '2024-12-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) t(d))
SELECT c.sub_account_id AS account_id, d.day, sum(mrr) AS mrr, sum(mrr) * 12 AS arr, count(*) AS charges
FROM live_charges c JOIN days d ON c.effective_start_date <= d.day AND (c.effective_end_date IS NULL OR d.day < c.effective_end_date)
GROUP BY ALL
"""

ARR_WATERFALL_SQL = "WITH " + REVENUE_LIVE_SQL + """,
bounds AS (SELECT account_id, min(month) AS lo, max(month) AS hi FROM acct_month GROUP BY ALL),
grid AS (SELECT b.account_id, s.month FROM bounds b JOIN spine s ON s.month BETWEEN b.lo AND CAST(b.hi + INTERVAL 1 MONTH AS DATE)),
filled AS (SELECT g.account_id, g.month, coalesce(a.arr, 0) AS arr FROM grid g LEFT JOIN acct_month a USING (account_id, month)),
lagged AS (SELECT *, lag(arr) OVER (PARTITION BY account_id ORDER BY month) AS prior_arr FROM filled)
SELECT account_id, month, arr, prior_arr, arr - coalesce(prior_arr, 0) AS delta_arr,
  CASE WHEN prior_arr IS NULL THEN 'New' WHEN arr = 0 AND prior_arr > 0 THEN 'Churn'
       WHEN arr < prior_arr THEN 'Contraction' WHEN arr > prior_arr THEN 'Expansion' ELSE 'No Impact' END AS change_type
FROM lagged
"""

ARR_CHANGE_REASONS_SQL = "WITH " + REVENUE_LIVE_SQL + """,
sm AS (SELECT subscription_name, month, mrr * 12 AS arr, quantity AS seats, tier_rank FROM sub_month),
months AS (SELECT subscription_name, month FROM sm UNION SELECT subscription_name, CAST(month + INTERVAL 1 MONTH AS DATE) FROM sm),
cmp AS (
  SELECT m.subscription_name, m.month, coalesce(c.arr, 0) AS arr, coalesce(c.seats, 0) AS seats, c.tier_rank,
         coalesce(p.arr, 0) AS p_arr, coalesce(p.seats, 0) AS p_seats, p.tier_rank AS p_tier
  FROM months m LEFT JOIN sm c ON c.subscription_name = m.subscription_name AND c.month = m.month
  LEFT JOIN sm p ON p.subscription_name = m.subscription_name AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
),
eff AS (
  SELECT *, arr - p_arr AS delta,
    CASE WHEN p_seats = 0 THEN arr - p_arr ELSE (p_arr / p_seats) * (seats - p_seats) END AS seat_effect FROM cmp
)
SELECT subscription_name, month, round(delta, 2) AS delta_arr, round(seat_effect, 2) AS seat_effect,
  round(CASE WHEN tier_rank IS DISTINCT FROM p_tier THEN 0 ELSE delta - seat_effect END, 2) AS price_effect,
  round(CASE WHEN tier_rank IS DISTINCT FROM p_tier THEN delta - seat_effect ELSE 0 END, 2) AS tier_effect
FROM eff WHERE delta <> 0
"""

_PAIRS_SQL = """,
pairs AS (
  SELECT a.account_id, a.month, a.arr, a.seats, a.tier_rank, coalesce(f.arr, 0) AS future_arr, f.seats AS f_seats,
         f.tier_rank AS f_tier
  FROM acct_month a LEFT JOIN acct_month f ON f.account_id = a.account_id AND f.month = CAST(a.month + INTERVAL 12 MONTH AS DATE)
  WHERE a.arr > 0 AND CAST(a.month + INTERVAL 12 MONTH AS DATE) <= DATE '2025-01-31'
)
"""

NET_GROSS_RETENTION_SQL = "WITH " + REVENUE_LIVE_SQL + _PAIRS_SQL + """
SELECT account_id, month, arr, future_arr, future_arr AS net_retained_arr, least(future_arr, arr) AS gross_retained_arr,
       CASE WHEN future_arr = 0 THEN arr ELSE 0 END AS churned_arr
FROM pairs
"""

RETENTION_REASONS_SQL = "WITH " + REVENUE_LIVE_SQL + _PAIRS_SQL + """
SELECT account_id, month,
  CASE WHEN future_arr = 0 THEN 'Cancelled' WHEN future_arr < arr THEN 'Downgraded' WHEN future_arr > arr THEN 'Upgraded'
       ELSE 'Maintained' END AS retention_type,
  CASE WHEN future_arr = 0 THEN NULL WHEN coalesce(f_seats, 0) > seats THEN 'More Seats'
       WHEN coalesce(f_seats, 0) < seats THEN 'Fewer Seats' ELSE 'Same Seats' END AS seat_change,
  CASE WHEN future_arr = 0 THEN NULL WHEN f_tier > tier_rank THEN 'Upgrade' WHEN f_tier < tier_rank THEN 'Downgrade'
       ELSE 'Same Tier' END AS tier_change
FROM pairs
"""

AVAILABLE_TO_RENEW_SQL = """
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subscription_name ORDER BY version DESC, subscription_id DESC) rn
    FROM subscription_versions WHERE NOT is_deleted AND status <> 'Cancelled') WHERE rn = 1 AND term_end_date IS NOT NULL
)
SELECT v.subscription_name, v.account_id, v.term_end_date AS renewal_date,
  CAST(year(v.term_end_date) + CASE WHEN month(v.term_end_date) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
  sum(c.mrr) * 12 AS atr
FROM v JOIN rate_plan_charges c ON c.subscription_id = v.subscription_id
WHERE c.charge_type = 'Recurring' AND c.effective_end_date = v.term_end_date
GROUP BY ALL
"""

SEGMENT_BY_ARR_SQL = "WITH " + REVENUE_LIVE_SQL + """,
cur AS (SELECT account_id, arr FROM acct_month WHERE month = DATE '2025-01-01' AND arr > 0),
r AS (SELECT *, CAST(rank() OVER (ORDER BY arr DESC) AS INTEGER) AS arr_rank FROM cur)
SELECT account_id, arr,
  CASE WHEN arr < 5000 THEN '1. < 5K' WHEN arr < 50000 THEN '2. 5K-50K' WHEN arr < 100000 THEN '3. 50K-100K'
       WHEN arr < 500000 THEN '4. 100K-500K' WHEN arr < 1000000 THEN '5. 500K-1M' ELSE '6. >= 1M' END AS arr_band,
  arr_rank, CASE WHEN arr_rank <= 10 THEN 'Top 10' WHEN arr_rank <= 100 THEN 'Top 100' ELSE 'Other' END AS rank_band
FROM r
"""

DISCOUNT_ANALYSIS_SQL = "WITH " + REVENUE_LIVE_SQL + """
SELECT charge_id, subscription_name, product_tier, round(mrr * 12, 2) AS arr, round(mrr * 12 / quantity, 2) AS arr_per_seat,
  round(list_price * quantity * 12, 2) AS list_arr,
  CASE WHEN list_price * quantity * 12 <> 0 THEN 1 - CAST(mrr * 12 AS DOUBLE) / CAST(list_price * quantity * 12 AS DOUBLE) END AS discount_pct
FROM live_charges WHERE unit_of_measure = 'Seats' AND quantity > 0
"""
