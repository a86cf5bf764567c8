"""Sales and marketing: opportunity state over time, stage entries, funnel velocity, flags,
touch attribution, campaign codes, the quarterly pipeline waterfall, subscription-to-deal
matching, a point-in-time feature table, management cuts and score arbitration.

Opportunity state is rebuilt backwards from the current row: the value of a field just before a
change is that change's old value, so the state valid from time T takes, for each field, the old
value of the field's next change after T (a ``first ... ignore nulls`` window over later change
times), or the current value when no later change exists. Attribution shares are computed with
grouped counts joined back on their keys, not windows, so a deal or touch with many rows is
combined map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.columns import crm_id_18, url_param
from fathom.operators.history import latest_per_key
from fathom.operators.joins import band_join
from fathom.plans.accounts import crm_id_18_sql
from fathom.plans.revenue import REVENUE_LIVE_SQL, account_months
from fathom.sources.tables import read_table

MONEY = "decimal(18,2)"
STATE_FIELDS = {"StageName": "stage_name", "CloseDate": "close_date", "Net_ARR__c": "net_arr"}
CLOSED_STAGES = ["Closed Won", "8-Closed Lost", "9-Unqualified", "10-Duplicate"]
WON_STAGE = "Closed Won"


def live_opportunities(opps: DataFrame) -> DataFrame:
    return opps.filter(~F.col("is_deleted"))


# ---------------------------------------------------------------------------------------------
# State history and stage entries


def state_history(opps: DataFrame, history: DataFrame) -> DataFrame:
    """State (stage, close date, net ARR) of each live opportunity valid from every change time."""
    live = live_opportunities(opps).select("opportunity_id", "stage_name", "close_date", "net_arr")
    h = (history.filter(F.col("field").isin("created", *STATE_FIELDS))
                .join(live.select("opportunity_id"), "opportunity_id", "left_semi"))
    # One row per opportunity and change time; for each field, the (first) change at that time.
    per_time = h.groupBy("opportunity_id", F.col("created_at").alias("valid_from")).agg(*[
        F.min(F.when(F.col("field") == f, F.struct("history_id", "old_value"))).alias(f"_c_{col}")
        for f, col in STATE_FIELDS.items()])
    w = Window.partitionBy("opportunity_id").orderBy("valid_from")
    later = w.rowsBetween(1, Window.unboundedFollowing)
    j = per_time.join(live, "opportunity_id")
    out = j.withColumn("valid_to", F.lead("valid_from").over(w))
    for col in STATE_FIELDS.values():
        out = out.withColumn(f"_n_{col}", F.first(f"_c_{col}", ignorenulls=True).over(later))

    def state(col: str) -> Column:
        nxt = F.col(f"_n_{col}")
        return F.when(nxt.isNotNull(), nxt["old_value"])

    return out.select(
        "opportunity_id", "valid_from", "valid_to",
        F.when(F.col("_n_stage_name").isNotNull(), state("stage_name")).otherwise(F.col("stage_name")).alias("stage_name"),
        F.when(F.col("_n_close_date").isNotNull(), F.try_to_date(state("close_date"), "yyyy-MM-dd"))
         .otherwise(F.col("close_date")).alias("close_date"),
        F.when(F.col("_n_net_arr").isNotNull(), state("net_arr").try_cast(MONEY))
         .otherwise(F.col("net_arr")).alias("net_arr"))


def state_at(states: DataFrame, instant: Column) -> DataFrame:
    """The state row valid at ``instant`` for each opportunity that has one."""
    return states.filter((F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (instant < F.col("valid_to"))))


def stage_entries(history: DataFrame) -> DataFrame:
    """First time each opportunity reached each stage, including its first stage."""
    stage_rows = history.filter(F.col("field") == "StageName")
    reached = stage_rows.filter(F.col("new_value").isNotNull()).select(
        "opportunity_id", F.col("new_value").alias("stage_name"), F.col("created_at").alias("entered_at"))
    first_change = stage_rows.groupBy("opportunity_id").agg(
        F.min(F.struct("created_at", "history_id", "old_value")).alias("_f"))
    created = (history.filter(F.col("field") == "created").groupBy("opportunity_id")
                      .agg(F.min("created_at").alias("_created_at")))
    first_stage = (first_change.join(created, "opportunity_id", "left")
                               .select("opportunity_id", F.col("_f.old_value").alias("stage_name"),
                                       F.coalesce("_created_at", "_f.created_at").alias("entered_at"))
                               .filter(F.col("stage_name").isNotNull()))
    return (reached.unionByName(first_stage).groupBy("opportunity_id", "stage_name")
                   .agg(F.min("entered_at").alias("entered_at")))


def funnel_velocity(opps: DataFrame, touches: DataFrame, entries: DataFrame,
                    accepted_stage: str = "1-Discovery") -> DataFrame:
    first_touch = (touches.filter(F.col("opportunity_id").isNotNull()).groupBy("opportunity_id")
                          .agg(F.min("touchpoint_at").alias("first_touch_at")))
    accepted = entries.filter(F.col("stage_name") == accepted_stage).select(
        "opportunity_id", F.col("entered_at").alias("accepted_at"))
    j = live_opportunities(opps).join(first_touch, "opportunity_id", "left").join(accepted, "opportunity_id", "left")
    return j.select("opportunity_id",
                    F.datediff("created_date", F.to_date("first_touch_at")).alias("days_touch_to_create"),
                    F.datediff(F.to_date("accepted_at"), "created_date").alias("days_create_to_accept"),
                    F.when(F.col("is_closed"), F.datediff("close_date", "created_date")).alias("days_create_to_close"))


def growth_type(order_type: Column) -> Column:
    return (F.when(order_type.startswith("1.") | order_type.startswith("2."), "New")
             .when(order_type.startswith("3."), "Growth")
             .when(order_type.startswith("4.") | order_type.startswith("5.") | order_type.startswith("6."),
                   "Contraction/Churn")
             .otherwise("Other"))


def flags(opps: DataFrame) -> DataFrame:
    stage = F.col("stage_name")
    pipeline = ~stage.isin("10-Duplicate", "9-Unqualified") & (F.col("net_arr") > 0)
    return live_opportunities(opps).select(
        "opportunity_id", F.col("is_won").alias("is_booked"),
        F.coalesce(pipeline, F.lit(False)).alias("is_net_arr_pipeline_created"),
        growth_type(F.col("order_type")).alias("growth_type"),
        (F.col("is_closed") & (stage != "10-Duplicate")).alias("is_closed_eligible"))


# ---------------------------------------------------------------------------------------------
# Attribution


def _deal_touches(touches: DataFrame, opps: DataFrame) -> DataFrame:
    live = live_opportunities(opps).select("opportunity_id", "net_arr")
    return touches.filter(F.col("opportunity_id").isNotNull()).join(live, "opportunity_id")


def linear_attribution(touches: DataFrame, opps: DataFrame) -> DataFrame:
    """weight = deals of the touch / distinct touches of the deal, the marketing team's long-standing
    definition, so one deal's weights need not sum to 1."""
    t = _deal_touches(touches, opps)
    deals_per_touch = t.groupBy("touchpoint_id").agg(F.count_distinct("opportunity_id").alias("_deals"))
    touches_per_deal = t.groupBy("opportunity_id").agg(F.count_distinct("touchpoint_id").alias("_touches"))
    j = t.join(deals_per_touch, "touchpoint_id").join(touches_per_deal, "opportunity_id")
    weight = (F.col("_deals") / F.col("_touches")).cast("double")
    return j.select("attribution_touchpoint_id", "opportunity_id", weight.alias("weight"),
                    (F.col("net_arr").cast("double") * weight).alias("attributed_net_arr"))


def weighted_attribution(touches: DataFrame, opps: DataFrame) -> DataFrame:
    """Supplied percentages renormalised per deal so each deal's credit sums to its net ARR."""
    t = _deal_touches(touches, opps).filter(F.col("net_arr").isNotNull()).withColumn(
        "_pct", F.coalesce("attribution_weight_pct", F.lit(0.0)))
    per_deal = t.groupBy("opportunity_id").agg(F.sum("_pct").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    j = t.join(per_deal, "opportunity_id")
    share = F.when(F.col("_sum") != 0, F.col("_pct") / F.col("_sum")).otherwise(1.0 / F.col("_n")).cast("double")
    return j.select("attribution_touchpoint_id", "opportunity_id", share.alias("share"),
                    (F.col("net_arr").cast("double") * share).alias("credited"))


def last_touch(touches: DataFrame, opps: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Latest touch in [created day - lookback, created day) per deal; ties: smaller touch id."""
    live = live_opportunities(opps).select("opportunity_id", "created_date")
    t = touches.filter(F.col("opportunity_id").isNotNull()).join(live, "opportunity_id")
    start = F.col("created_date").cast("timestamp_ntz")
    window = (F.col("touchpoint_at") < start) & (F.col("touchpoint_at") >= F.timestamp_add("DAY", F.lit(-lookback_days), start))
    c = t.filter(window)
    latest = c.groupBy("opportunity_id").agg(F.max("touchpoint_at").alias("_at"))
    best = (c.join(latest, "opportunity_id").filter(F.col("touchpoint_at") == F.col("_at"))
             .groupBy("opportunity_id")
             .agg(F.min(F.struct("attribution_touchpoint_id", "campaign_name", "marketing_channel_path")).alias("_b")))
    return best.select("opportunity_id", "_b.attribution_touchpoint_id", "_b.campaign_name",
                       "_b.marketing_channel_path")


CAMPAIGN_PARTS = ["topic", "type", "region", "segment", "language", "paid", "variant"]


def campaign_codes(touches: DataFrame) -> DataFrame:
    """UTM parameters of each touch and the parts of its campaign code."""
    url = F.col("landing_page_url")
    campaign = url_param(url, "utm_campaign")
    parts = F.split(F.col("utm_campaign"), "_", -1)
    first = F.get(parts, 0)
    date = F.when(first.rlike(r"^\d{8}$"), F.try_to_date(first, "yyyyMMdd"))
    ok = (F.size(parts) >= 8) & date.isNotNull()
    content_parts = F.split(F.col("utm_content"), "_", -1)
    content_ok = F.size(content_parts) >= 3
    return (touches.select(campaign.alias("utm_campaign"), url_param(url, "utm_content").alias("utm_content"),
                           url_param(url, "utm_medium").alias("utm_medium"),
                           url_param(url, "utm_source").alias("utm_source"))
                   .select("*", F.when(ok, date).alias("campaign_date"),
                           *[F.when(ok, F.get(parts, i + 1)).alias(n) for i, n in enumerate(CAMPAIGN_PARTS)],
                           *[F.when(content_ok, F.get(content_parts, i)).alias(f"content_{i + 1}") for i in range(3)]))


def campaign_rollup(touches: DataFrame) -> DataFrame:
    codes = campaign_codes(touches)
    return codes.groupBy("utm_campaign", "campaign_date", *CAMPAIGN_PARTS).agg(F.count(F.lit(1)).alias("touches"))


# ---------------------------------------------------------------------------------------------
# Quarterly pipeline waterfall


def quarter_waterfall(opps: DataFrame, states: DataFrame, quarter_start: dt.date) -> DataFrame:
    """Open-pipeline movements of one calendar quarter (see the module notes for the law)."""
    q0 = F.lit(quarter_start)
    q1 = F.add_months(q0, 3)
    start_instant = q0.cast("timestamp_ntz")
    end_instant = F.timestamp_add("MICROSECOND", F.lit(-1), q1.cast("timestamp_ntz"))
    is_open = ~F.col("stage_name").isin(*CLOSED_STAGES)
    in_quarter = is_open & (F.col("close_date") >= q0) & (F.col("close_date") < q1)
    s = state_at(states, start_instant).select("opportunity_id", in_quarter.alias("_s_in"), F.col("net_arr").alias("_s"))
    e = state_at(states, end_instant).select(
        "opportunity_id", in_quarter.alias("_e_in"), F.col("net_arr").alias("_e"),
        F.when(F.col("stage_name") == WON_STAGE, "won").when(~is_open, "lost").alias("_closed_as"))
    created = live_opportunities(opps).select(
        "opportunity_id", ((F.col("created_date") >= q0) & (F.col("created_date") < q1)).alias("_created"))
    j = (created.join(s, "opportunity_id", "left").join(e, "opportunity_id", "left")
                .fillna(False, ["_s_in", "_e_in"]))
    in_start = F.col("_s_in")
    entered = ~in_start & F.col("_created")
    pulled = ~in_start & ~F.col("_created") & F.col("_e_in")
    tracked = in_start | entered | pulled
    # Every tracked deal that is not in the quarter's pipeline at the end leaves it: won, lost, or
    # slipped (still open with a close date outside the quarter, or none).
    j = j.withColumn("_exit", F.when(~F.col("_e_in"), F.coalesce("_closed_as", F.lit("slipped"))))
    def move(name: Column, amount: Column, change: Column | None = None) -> Column:
        return F.struct(name.alias("movement"), amount.cast(MONEY).alias("net_arr"),
                        (change if change is not None else F.lit(None)).cast(MONEY).alias("value_change"))

    rows = F.array(
        F.when(in_start, move(F.lit("start"), F.col("_s"))),
        F.when(entered, move(F.lit("created"), F.col("_e"))),
        F.when(pulled, move(F.lit("pulled_in"), F.col("_e"))),
        F.when(tracked & F.col("_exit").isNotNull(),
               move(F.col("_exit"), F.when(in_start, F.col("_s")).otherwise(F.col("_e")))),
        F.when(F.col("_e_in"), move(F.lit("end"), F.col("_e"), F.when(in_start, F.col("_e") - F.col("_s")))))
    return (j.select("opportunity_id", F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("r"))
             .select("opportunity_id", "r.movement", F.col("r.net_arr").cast(MONEY).alias("net_arr"),
                     F.col("r.value_change").cast(MONEY).alias("value_change")))


# ---------------------------------------------------------------------------------------------
# Subscriptions to deals, features, cuts and score arbitration


def first_terms(versions: DataFrame) -> DataFrame:
    """First version of each subscription: its term start and account."""
    first = latest_per_key(versions.select("subscription_name", "version", "subscription_id", "account_id",
                                           "term_start_date"), ["subscription_name"], ["version", "subscription_id"],
                           largest=False)
    return first.select("subscription_name", "term_start_date", F.substring("account_id", 1, 15).alias("account_15"))


def subscription_deals(versions: DataFrame, opps: DataFrame, window_days: int = 60) -> DataFrame:
    """Best won deal per subscription: nearest close to the first term start within the window,
    then greater net ARR (NULL last), then smaller id. The account/date pairing is a band join."""
    won = live_opportunities(opps).filter(F.col("is_won")).select(
        "opportunity_id", F.substring("account_id", 1, 15).alias("account_15"), "close_date", "net_arr")
    pairs = band_join(first_terms(versions), won, ["account_15"], "term_start_date", "close_date",
                      -window_days, window_days)
    ranked = pairs.select("subscription_name", "opportunity_id",
                          F.abs(F.datediff("close_date", "term_start_date")).alias("day_distance"),
                          (-F.col("net_arr")).alias("_neg_arr"))
    pick = F.min(F.struct("day_distance", F.col("_neg_arr").isNull().alias("_null_arr"), "_neg_arr",
                          "opportunity_id"))
    return (ranked.groupBy("subscription_name").agg(pick.alias("_p"))
                  .select("subscription_name", "_p.opportunity_id", F.col("_p.day_distance").cast("int").alias("day_distance")))


def feature_table(charges: DataFrame, versions: DataFrame, opps: DataFrame, states: DataFrame,
                  cutoff: dt.date, horizon_days: int = 90) -> DataFrame:
    """Account features known before ``cutoff`` and an expansion label over the next ``horizon``."""
    label_month = F.trunc(F.date_add(F.lit(cutoff), horizon_days), "month")
    cut_month = F.trunc(F.lit(cutoff), "month")
    am = account_months(charges, versions, cutoff + dt.timedelta(days=horizon_days))
    now = am.filter(F.col("month") == cut_month).filter(F.col("arr") > 0).select("account_id", "arr")
    ago = am.filter(F.col("month") == F.add_months(cut_month, -12)).select("account_id", F.col("arr").alias("_ago"))
    later = am.filter(F.col("month") == label_month).select("account_id", F.col("arr").alias("_later"))
    live = live_opportunities(opps).select("opportunity_id", crm_id_18("account_id").alias("account_id"), "created_date")
    instant = F.timestamp_add("MICROSECOND", F.lit(-1), F.lit(cutoff).cast("timestamp_ntz"))
    known = state_at(states, instant).select("opportunity_id", "stage_name", F.col("net_arr").alias("_known_arr"),
                                             F.col("close_date").alias("_known_close"))
    deals = live.filter(F.col("created_date") < F.lit(cutoff)).join(known, "opportunity_id")
    recently_won = ((F.col("stage_name") == "Closed Won") & (F.col("_known_close") < F.lit(cutoff))
                    & (F.col("_known_close") >= F.date_sub(F.lit(cutoff), 365)))
    pipe = (deals.filter(~F.col("stage_name").isin(*CLOSED_STAGES))
                 .groupBy("account_id").agg(F.sum("_known_arr").alias("_pipe")))
    won = deals.filter(recently_won).groupBy("account_id").agg(F.count(F.lit(1)).alias("_won"))
    j = now.join(ago, "account_id", "left").join(later, "account_id", "left").join(pipe, "account_id", "left") \
           .join(won, "account_id", "left")
    return j.select("account_id", F.col("arr").cast(MONEY).alias("arr"),
                    F.coalesce("_ago", F.lit(0)).cast(MONEY).alias("arr_12m_ago"),
                    F.coalesce("_pipe", F.lit(0)).cast(MONEY).alias("open_pipeline"),
                    F.coalesce("_won", F.lit(0)).cast("bigint").alias("won_last_365d"),
                    (F.coalesce("_later", F.lit(0)) > F.col("arr")).alias("label_expanded"))


def cuts(actuals: DataFrame, targets: DataFrame, dims: Sequence[str], period: str = "fiscal_quarter") -> DataFrame:
    """Actual against target per period and every prefix of ``dims`` (subtotals via ROLLUP).

    Subtotal rows carry NULL in the rolled-up dimensions and their level in ``cut_level``
    (0 = the full breakdown). Both inputs are aggregated before the join, so the join is
    between two small cube-shaped tables.
    """
    keys = [period, *dims]
    a = actuals.rollup(*keys).agg(F.sum("actual").alias("actual"), F.grouping_id().alias("cut_level"))
    t = targets.rollup(*keys).agg(F.sum("target").alias("target"), F.grouping_id().alias("cut_level"))
    a = a.filter(F.col(period).isNotNull())
    t = t.filter(F.col(period).isNotNull())
    j = a.join(t, [a[k].eqNullSafe(t[k]) for k in keys] + [a.cut_level == t.cut_level], "full")
    out = j.select(*[F.coalesce(a[k], t[k]).alias(k) for k in keys],
                   F.coalesce(a.cut_level, t.cut_level).alias("cut_level"),
                   F.coalesce(a.actual, F.lit(0)).alias("actual"), F.coalesce(t.target, F.lit(0)).alias("target"))
    return (out.withColumn("attainment", F.when(F.col("target") != 0, (F.col("actual") / F.col("target")).cast("double")))
               .withColumn("gap", F.col("actual") - F.col("target")))


def won_actuals(opps: DataFrame) -> DataFrame:
    """Won net ARR per fiscal quarter (fiscal year from February) and sales dimensions."""
    won = live_opportunities(opps).filter(F.col("is_won"))
    fy = F.year("close_date") + F.when(F.month("close_date") >= 2, 1).otherwise(0)
    fq = F.floor(((F.month("close_date") + 10) % 12) / 3) + 1
    return won.select(F.concat(fy.cast("string"), F.lit("-Q"), fq.cast("string")).alias("fiscal_quarter"),
                      F.coalesce("sales_segment", F.lit("Unknown")).alias("sales_segment"),
                      growth_type(F.col("order_type")).alias("growth_type"),
                      F.coalesce("deal_path", F.lit("Unknown")).alias("deal_path"),
                      F.coalesce("net_arr", F.lit(0)).alias("actual"))


def arbitrate(scores: DataFrame, priorities: DataFrame, as_of: dt.date, max_age_days: int) -> DataFrame:
    """One score per account: among feeds scored within ``max_age_days`` of ``as_of``, the
    highest-priority feed (lowest number), then the freshest; accounts with only stale scores
    take their freshest score, flagged stale."""
    s = scores.join(priorities, "vendor").filter(F.col("scored_at") <= F.lit(as_of))
    fresh = F.datediff(F.lit(as_of), "scored_at") <= max_age_days
    ranked = s.withColumn("_stale", ~fresh).withColumn("_age", F.datediff(F.lit(as_of), "scored_at"))
    pick = F.min(F.struct("_stale", F.when(~F.col("_stale"), F.col("priority")).alias("_p"), "_age", "vendor", "score"))
    return (ranked.groupBy("account_id").agg(pick.alias("_b"))
                  .select("account_id", F.col("_b.vendor").alias("vendor"), F.col("_b.score").alias("score"),
                          F.col("_b._age").alias("age_days"), F.col("_b._stale").alias("is_stale")))


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables


def _opps(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "opportunities")


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "opportunity_field_history")


def opportunity_state_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage, close date and net ARR of each opportunity as of every change."""
    return state_history(_opps(spark, base_dir), _history(spark, base_dir))


def stage_entry_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """First time each opportunity entered each stage."""
    return stage_entries(_history(spark, base_dir))


def lead_funnel_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between first touch, creation, acceptance and close per opportunity."""
    return funnel_velocity(_opps(spark, base_dir), read_table(spark, base_dir, "touchpoints"),
                           stage_entries(_history(spark, base_dir)))


def opportunity_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booked, pipeline-created, growth-type and closed-eligible flags."""
    return flags(_opps(spark, base_dir))


def attribution_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Even-split deal net ARR per touch."""
    return linear_attribution(read_table(spark, base_dir, "touchpoints"), _opps(spark, base_dir))


def attribution_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal net ARR by renormalised touch percentages."""
    return weighted_attribution(read_table(spark, base_dir, "touchpoints"), _opps(spark, base_dir))


LOOKBACK_DAYS = 90


def attribution_last_touch(spark: SparkSession, base_dir: str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Latest touch before each deal's creation within the lookback."""
    return last_touch(read_table(spark, base_dir, "touchpoints"), _opps(spark, base_dir), lookback_days)


def campaign_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Touch counts per UTM campaign with the campaign code's parts."""
    return campaign_rollup(read_table(spark, base_dir, "touchpoints"))


QUARTER_START = dt.date(2024, 7, 1)


def opportunity_quarter_waterfall(spark: SparkSession, base_dir: str, quarter_start: dt.date = QUARTER_START) -> DataFrame:
    """Open-pipeline movements of a calendar quarter."""
    opps = _opps(spark, base_dir)
    return quarter_waterfall(opps, state_history(opps, _history(spark, base_dir)), quarter_start)


def map_subscription_opportunity(spark: SparkSession, base_dir: str) -> DataFrame:
    """One won deal per subscription by date distance, net ARR and id."""
    return subscription_deals(read_table(spark, base_dir, "subscription_versions"), _opps(spark, base_dir))


FEATURE_CUTOFF = dt.date(2024, 10, 1)


def account_feature_table(spark: SparkSession, base_dir: str, cutoff: dt.date = FEATURE_CUTOFF,
                          horizon_days: int = 90) -> DataFrame:
    """Point-in-time account features and an expansion label."""
    opps = _opps(spark, base_dir)
    return feature_table(read_table(spark, base_dir, "rate_plan_charges"),
                         read_table(spark, base_dir, "subscription_versions"), opps,
                         state_history(opps, _history(spark, base_dir)), cutoff, horizon_days)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

STATES_SQL = """
live_opps AS (SELECT opportunity_id, stage_name, close_date, net_arr FROM opportunities WHERE NOT is_deleted),
h AS (SELECT * FROM opportunity_field_history
      WHERE field IN ('created', 'StageName', 'CloseDate', 'Net_ARR__c')
        AND opportunity_id IN (SELECT opportunity_id FROM live_opps)),
pt AS (SELECT opportunity_id, created_at AS valid_from,
              arg_min({'v': old_value}, history_id) FILTER (WHERE field = 'StageName') AS c_stage,
              arg_min({'v': old_value}, history_id) FILTER (WHERE field = 'CloseDate') AS c_close,
              arg_min({'v': old_value}, history_id) FILTER (WHERE field = 'Net_ARR__c') AS c_arr
       FROM h GROUP BY ALL),
nx AS (SELECT pt.*, lead(valid_from) OVER w AS valid_to,
              first(c_stage IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n_stage,
              first(c_close IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n_close,
              first(c_arr IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n_arr
       FROM pt WINDOW w AS (PARTITION BY opportunity_id ORDER BY valid_from)),
states AS (
  SELECT nx.opportunity_id, valid_from, valid_to,
         CASE WHEN n_stage IS NOT NULL THEN n_stage.v ELSE l.stage_name END AS stage_name,
         CASE WHEN n_close IS NOT NULL THEN TRY_CAST(n_close.v AS DATE) ELSE l.close_date END AS close_date,
         CASE WHEN n_arr IS NOT NULL THEN TRY_CAST(n_arr.v AS DECIMAL(18,2)) ELSE l.net_arr END AS net_arr
  FROM nx JOIN live_opps l USING (opportunity_id))
"""

OPPORTUNITY_STATE_HISTORY_SQL = "WITH " + STATES_SQL + "SELECT * FROM states"

ENTRIES_SQL = """
sr AS (SELECT * FROM opportunity_field_history WHERE field = 'StageName'),
fc AS (SELECT opportunity_id, arg_min({'t': created_at, 'v': old_value}, (created_at, history_id)) AS f
       FROM sr GROUP BY 1),
cr AS (SELECT opportunity_id, min(created_at) AS c FROM opportunity_field_history WHERE field = 'created' GROUP BY 1),
entries AS (
  SELECT opportunity_id, stage_name, min(entered_at) AS entered_at FROM (
    SELECT opportunity_id, new_value AS stage_name, created_at AS entered_at FROM sr WHERE new_value IS NOT NULL
    UNION ALL
    SELECT fc.opportunity_id, fc.f.v, coalesce(cr.c, fc.f.t) FROM fc LEFT JOIN cr USING (opportunity_id)
    WHERE fc.f.v IS NOT NULL) GROUP BY ALL)
"""

STAGE_ENTRY_DATES_SQL = "WITH " + ENTRIES_SQL + "SELECT * FROM entries"

LEAD_FUNNEL_VELOCITY_SQL = "WITH " + ENTRIES_SQL + """,
ft AS (SELECT opportunity_id, min(touchpoint_at) AS first_touch_at FROM touchpoints
       WHERE opportunity_id IS NOT NULL GROUP BY 1),
acc AS (SELECT opportunity_id, entered_at AS accepted_at FROM entries WHERE stage_name = '1-Discovery')
SELECT o.opportunity_id, CAST(o.created_date - CAST(ft.first_touch_at AS DATE) AS INTEGER) AS days_touch_to_create,
       CAST(CAST(acc.accepted_at AS DATE) - o.created_date AS INTEGER) AS days_create_to_accept,
       CASE WHEN o.is_closed THEN CAST(o.close_date - o.created_date AS INTEGER) END AS days_create_to_close
FROM opportunities o LEFT JOIN ft USING (opportunity_id) LEFT JOIN acc USING (opportunity_id)
WHERE NOT o.is_deleted
"""

OPPORTUNITY_FLAGS_SQL = """
SELECT opportunity_id, is_won AS is_booked,
       coalesce(stage_name NOT IN ('10-Duplicate', '9-Unqualified') AND net_arr > 0, false) AS is_net_arr_pipeline_created,
       CASE WHEN starts_with(order_type, '1.') OR starts_with(order_type, '2.') THEN 'New'
            WHEN starts_with(order_type, '3.') THEN 'Growth'
            WHEN starts_with(order_type, '4.') OR starts_with(order_type, '5.') OR starts_with(order_type, '6.')
              THEN 'Contraction/Churn' ELSE 'Other' END AS growth_type,
       is_closed AND stage_name <> '10-Duplicate' AS is_closed_eligible
FROM opportunities WHERE NOT is_deleted
"""

_DEAL_TOUCHES_SQL = """
t AS (SELECT tp.*, o.net_arr, o.created_date FROM touchpoints tp JOIN opportunities o USING (opportunity_id)
      WHERE NOT o.is_deleted)
"""

ATTRIBUTION_LINEAR_SQL = "WITH " + _DEAL_TOUCHES_SQL + """,
dpt AS (SELECT touchpoint_id, count(DISTINCT opportunity_id) AS d FROM t GROUP BY 1),
tpd AS (SELECT opportunity_id, count(DISTINCT touchpoint_id) AS n FROM t GROUP BY 1)
SELECT attribution_touchpoint_id, opportunity_id, d / n AS weight, CAST(net_arr AS DOUBLE) * d / n AS attributed_net_arr
FROM t JOIN dpt USING (touchpoint_id) JOIN tpd USING (opportunity_id)
"""

ATTRIBUTION_WEIGHTED_SQL = "WITH " + _DEAL_TOUCHES_SQL + """,
w AS (SELECT *, coalesce(attribution_weight_pct, 0) AS pct FROM t WHERE net_arr IS NOT NULL),
s AS (SELECT *, sum(pct) OVER (PARTITION BY opportunity_id) AS tot, count(*) OVER (PARTITION BY opportunity_id) AS n FROM w)
SELECT attribution_touchpoint_id, opportunity_id, CASE WHEN tot <> 0 THEN pct / tot ELSE 1.0 / n END AS share,
       CAST(net_arr AS DOUBLE) * CASE WHEN tot <> 0 THEN pct / tot ELSE 1.0 / n END AS credited
FROM s
"""

ATTRIBUTION_LAST_TOUCH_SQL = "WITH " + _DEAL_TOUCHES_SQL + f""",
c AS (SELECT * FROM t WHERE touchpoint_at < CAST(created_date AS TIMESTAMP)
        AND touchpoint_at >= CAST(created_date AS TIMESTAMP) - INTERVAL {LOOKBACK_DAYS} DAY)
SELECT opportunity_id, attribution_touchpoint_id, campaign_name, marketing_channel_path FROM (
  SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY touchpoint_at DESC, attribution_touchpoint_id,
                               campaign_name, marketing_channel_path) AS rn FROM c) WHERE rn = 1
"""


def _url_param_sql(col: str, name: str) -> str:
    query = f"regexp_extract({col}, '^[^?#]*\\?([^#]*)', 1)"
    raw = f"regexp_extract('&' || {query}, '&{name}=([^&]*)', 1)"
    bad = f"regexp_matches({raw}, '%([^0-9A-Fa-f]|.[^0-9A-Fa-f]|.?$)')"
    return (f"CASE WHEN {col} IS NOT NULL AND regexp_matches('&' || {query}, '&{name}=') AND NOT {bad} "
            f"THEN url_decode(replace({raw}, '+', ' ')) END")


CAMPAIGN_DIMENSION_SQL = f"""
WITH c AS (SELECT {_url_param_sql("landing_page_url", "utm_campaign")} AS utm_campaign FROM touchpoints),
p AS (SELECT utm_campaign, string_split(utm_campaign, '_') AS parts,
             CASE WHEN regexp_full_match(string_split(utm_campaign, '_')[1], '\\d{{8}}')
                  THEN try_strptime(string_split(utm_campaign, '_')[1], '%Y%m%d') END AS d FROM c),
ok AS (SELECT *, len(parts) >= 8 AND d IS NOT NULL AS ok FROM p)
SELECT utm_campaign, CASE WHEN ok THEN CAST(d AS DATE) END AS campaign_date,
       CASE WHEN ok THEN parts[2] END AS topic, CASE WHEN ok THEN parts[3] END AS type,
       CASE WHEN ok THEN parts[4] END AS region, CASE WHEN ok THEN parts[5] END AS segment,
       CASE WHEN ok THEN parts[6] END AS language, CASE WHEN ok THEN parts[7] END AS paid,
       CASE WHEN ok THEN parts[8] END AS variant, count(*) AS touches
FROM ok GROUP BY ALL
"""

MAP_SUBSCRIPTION_OPPORTUNITY_SQL = """
WITH f AS (SELECT * FROM (SELECT subscription_name, term_start_date, substr(account_id, 1, 15) AS a15,
                                 row_number() OVER (PARTITION BY subscription_name ORDER BY version, subscription_id) AS rn
                          FROM subscription_versions) WHERE rn = 1),
won AS (SELECT opportunity_id, substr(account_id, 1, 15) AS a15, close_date, net_arr FROM opportunities
        WHERE NOT is_deleted AND is_won),
c AS (SELECT f.subscription_name, w.opportunity_id, abs(w.close_date - f.term_start_date) AS dd, w.net_arr
      FROM f JOIN won w ON w.a15 = f.a15 AND abs(w.close_date - f.term_start_date) <= 60)
SELECT subscription_name, opportunity_id, CAST(dd AS INTEGER) AS day_distance FROM (
  SELECT *, row_number() OVER (PARTITION BY subscription_name ORDER BY dd, net_arr DESC NULLS LAST, opportunity_id) AS rn
  FROM c) WHERE rn = 1
"""

_CUTOFF = FEATURE_CUTOFF
_LAST_INSTANT = (dt.datetime.combine(_CUTOFF, dt.time()) - dt.timedelta(microseconds=1)).isoformat(sep=" ")
_LABEL_MONTH = (FEATURE_CUTOFF + dt.timedelta(days=90)).replace(day=1)

ACCOUNT_FEATURE_TABLE_SQL = "WITH " + REVENUE_LIVE_SQL + "," + STATES_SQL + f""",
now AS (SELECT account_id, arr FROM acct_month WHERE month = DATE '{_CUTOFF}' AND arr > 0),
ago AS (SELECT account_id, arr AS a FROM acct_month WHERE month = DATE '{_CUTOFF.replace(year=_CUTOFF.year - 1)}'),
lat AS (SELECT account_id, arr AS l FROM acct_month WHERE month = DATE '{_LABEL_MONTH}'),
o AS (SELECT opportunity_id, {crm_id_18_sql("account_id")} AS account_id FROM opportunities
      WHERE NOT is_deleted AND created_date < DATE '{_CUTOFF}'),
known AS (SELECT o.account_id, stage_name, close_date, net_arr FROM states JOIN o USING (opportunity_id)
          WHERE valid_from <= TIMESTAMP '{_LAST_INSTANT}' AND (valid_to IS NULL OR TIMESTAMP '{_LAST_INSTANT}' < valid_to)),
pipe AS (SELECT account_id, sum(net_arr) AS p FROM known
         WHERE stage_name NOT IN ('Closed Won', '8-Closed Lost', '9-Unqualified', '10-Duplicate') GROUP BY 1),
won AS (SELECT account_id, count(*) AS w FROM known WHERE stage_name = 'Closed Won' AND close_date < DATE '{_CUTOFF}'
          AND close_date >= DATE '{_CUTOFF}' - INTERVAL 365 DAY GROUP BY 1)
SELECT now.account_id, now.arr, coalesce(a, 0) AS arr_12m_ago, coalesce(p, 0) AS open_pipeline,
       coalesce(w, 0) AS won_last_365d, coalesce(l, 0) > now.arr AS label_expanded
FROM now LEFT JOIN ago USING (account_id) LEFT JOIN lat USING (account_id) LEFT JOIN pipe USING (account_id)
LEFT JOIN won USING (account_id)
"""

_Q0 = QUARTER_START
_Q1 = (QUARTER_START.replace(day=1) + dt.timedelta(days=95)).replace(day=1)
_Q_END = (dt.datetime.combine(_Q1, dt.time()) - dt.timedelta(microseconds=1)).isoformat(sep=" ")
_CLOSED_SQL = ", ".join(f"'{x}'" for x in CLOSED_STAGES)

OPPORTUNITY_QUARTER_WATERFALL_SQL = "WITH " + STATES_SQL + f""",
s AS (SELECT opportunity_id, coalesce(stage_name NOT IN ({_CLOSED_SQL}) AND close_date >= DATE '{_Q0}'
                                      AND close_date < DATE '{_Q1}', false) AS s_in, net_arr AS s_arr
      FROM states WHERE valid_from <= TIMESTAMP '{_Q0}' AND (valid_to IS NULL OR TIMESTAMP '{_Q0}' < valid_to)),
e AS (SELECT opportunity_id, coalesce(stage_name NOT IN ({_CLOSED_SQL}) AND close_date >= DATE '{_Q0}'
                                      AND close_date < DATE '{_Q1}', false) AS e_in, net_arr AS e_arr,
             CASE WHEN stage_name = 'Closed Won' THEN 'won' WHEN stage_name IN ({_CLOSED_SQL}) THEN 'lost' END AS closed_as
      FROM states WHERE valid_from <= TIMESTAMP '{_Q_END}' AND (valid_to IS NULL OR TIMESTAMP '{_Q_END}' < valid_to)),
c AS (SELECT opportunity_id, created_date >= DATE '{_Q0}' AND created_date < DATE '{_Q1}' AS created
      FROM opportunities WHERE NOT is_deleted),
j AS (SELECT c.opportunity_id, c.created, coalesce(s.s_in, false) AS s_in, s.s_arr, coalesce(e.e_in, false) AS e_in,
             e.e_arr, e.closed_as
      FROM c LEFT JOIN s USING (opportunity_id) LEFT JOIN e USING (opportunity_id)),
f AS (SELECT *, NOT s_in AND created AS entered, NOT s_in AND NOT created AND e_in AS pulled,
             CASE WHEN NOT e_in THEN coalesce(closed_as, 'slipped') END AS exit_as FROM j)
SELECT opportunity_id, 'start' AS movement, s_arr AS net_arr, CAST(NULL AS DECIMAL(18,2)) AS value_change FROM f WHERE s_in
UNION ALL SELECT opportunity_id, 'created', e_arr, NULL FROM f WHERE entered
UNION ALL SELECT opportunity_id, 'pulled_in', e_arr, NULL FROM f WHERE pulled
UNION ALL SELECT opportunity_id, exit_as, CASE WHEN s_in THEN s_arr ELSE e_arr END, NULL FROM f
          WHERE (s_in OR entered OR pulled) AND exit_as IS NOT NULL
UNION ALL SELECT opportunity_id, 'end', e_arr, CASE WHEN s_in THEN e_arr - s_arr END FROM f WHERE e_in
"""
