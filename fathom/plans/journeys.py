"""From visit to customer: steps through the purchase pages, leads to revenue, and companies matched by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.columns import date_key, local_time
from fathom.plans.accounts import write_table
from fathom.plans.clickstream import CLEAN_EVENTS_SQL, clean_events
from fathom.sources.tables import read_table

COMPANY_ZONE = "America/Los_Angeles"


def url_path(url: Column) -> Column:
    """A page's path: its address without scheme, host, query and fragment."""
    return F.regexp_replace(F.regexp_replace(url, r"\A[^:/?#]+://[^/?#]*", ""), r"(?s)[?#].*\z", "")


def funnel(events: DataFrame, session: list[str], group: str, at: str, steps: list[Column]) -> DataFrame:
    """How many sessions take the steps in order, and how long each step takes.

    A step happens at its first event that isn't before the previous step. Returns one row per ``group`` of the events and
    step: ``sessions``, ``conversion`` from the previous step and ``median_seconds`` since it.
    """
    wanted = events.filter(reduce(lambda x, y: x | y, steps)).select(*session, at, *[s.alias(f"_is{i}") for i, s in enumerate(steps)])
    reached, results = None, []
    for i in range(len(steps)):
        rows = wanted.filter(F.col(f"_is{i}"))
        if reached is not None:
            rows = rows.join(reached.withColumnRenamed("_at", "_before"), session).filter(F.col(at) >= F.col("_before"))
        before = F.max("_before") if reached is not None else F.lit(None).cast("timestamp_ntz")
        reached = rows.groupBy(*session).agg(F.min(at).alias("_at"), before.alias("_since"))
        seconds = F.timestamp_diff("MICROSECOND", F.col("_since"), F.col("_at")) / 1e6
        results.append(reached.groupBy(group).agg(F.count("*").alias("sessions"), F.median(seconds).alias("median_seconds")).withColumn("step", F.lit(i + 1)))
        reached = reached.drop("_since")
    taken = reduce(lambda x, y: x.unionByName(y), results)
    grid = events.select(group).distinct().select(group, F.explode(F.sequence(F.lit(1), F.lit(len(steps)))).alias("step"))
    table = grid.join(taken, [group, "step"], "left").select(group, "step", F.coalesce("sessions", F.lit(0).cast("long")).alias("sessions"), "median_seconds")
    previous = table.select(group, (F.col("step") + 1).alias("step"), F.col("sessions").alias("_previous"))
    return table.join(previous, [group, "step"], "left").select(
        group, "step", "sessions", F.when(F.col("_previous") > 0, F.col("sessions") / F.col("_previous")).alias("conversion"), "median_seconds")


def purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions that go from the pricing page to the trial page to a submitted form, per site."""
    events = clean_events(read_table(spark, base_dir, "web_events")).withColumn("path", url_path(F.col("page_url")))
    viewed = F.col("event_name") == "page_view"
    steps = [viewed & (F.col("path") == "/pricing/"), viewed & (F.col("path") == "/free-trial/"), F.col("event_name") == "submit_form"]
    return funnel(events, ["app_id", "domain_sessionid"], "app_id", "event_at", steps)


def revenue_by_lead(touches: DataFrame, opportunities: DataFrame, zone: str = COMPANY_ZONE) -> DataFrame:
    """One row per person touched by marketing, with the first touch and the opportunities that any of the touches names.

    Touch times are UTC and become dates of ``zone``; an opportunity counts in full for each of its persons.
    """
    first = F.min(F.struct("touchpoint_at", "attribution_touchpoint_id", "marketing_channel_path"))
    people = touches.groupBy("person_id").agg(first.alias("first"), F.count_distinct("touchpoint_id").alias("touches"))
    named = touches.filter("opportunity_id is not null").select("person_id", "opportunity_id").distinct()
    won = F.when(F.col("is_won"), F.coalesce("net_arr", F.lit(0))).otherwise(0)
    deals = named.join(opportunities.filter(~F.col("is_deleted")), "opportunity_id").groupBy("person_id").agg(
        F.count("*").alias("opportunities"), F.min("created_date").alias("first_created"), F.count_if("is_won").alias("won_opportunities"),
        F.sum(won).cast("decimal(18,2)").alias("won_net_arr"))
    touched_on = local_time("first.touchpoint_at", zone).cast("date")
    zero = lambda c, kind: F.coalesce(c, F.lit(0).cast(kind)).alias(c)
    return people.join(deals, "person_id", "left").select(
        "person_id", date_key(touched_on).alias("first_touch_date_id"), F.col("first.marketing_channel_path").alias("first_channel"), "touches",
        zero("opportunities", "long"), date_key("first_created").alias("first_opportunity_date_id"),
        F.datediff("first_created", touched_on).alias("days_to_opportunity"), zero("won_opportunities", "long"), zero("won_net_arr", "decimal(18,2)"))


def lead_to_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing contacts from the first touch to won revenue."""
    return revenue_by_lead(read_table(spark, base_dir, "touchpoints"), read_table(spark, base_dir, "opportunities"))


def company_key(name: str) -> Column:
    """What is left of a company's name to compare: its ASCII letters, digits and '|', in lower case."""
    return F.lower(F.regexp_replace(name, "[^A-Za-z0-9|]", ""))


def match_companies(customers: DataFrame, accounts: DataFrame, review_path: str) -> DataFrame:
    """Find the account of each customer by the letters and digits of the company's name.

    ``customers`` holds customer_id and customer_name, ``accounts`` account_id and account_name. A name that fits several
    accounts is ambiguous: it gets no account, and is written to ``review_path`` with all accounts that it fits.
    """
    named = accounts.select("account_id", company_key("account_name").alias("slug")).filter("slug <> ''")
    fits = named.groupBy("slug").agg(F.count("*").alias("candidates"), F.min("account_id").alias("account_id"))
    asked = customers.select("customer_id", "customer_name", company_key("customer_name").alias("slug"))
    write_table(named.join(fits.filter("candidates > 1").select("slug"), "slug", "left_semi").join(asked.select("slug").distinct(), "slug", "left_semi"), review_path)
    found = F.coalesce("candidates", F.lit(0).cast("long"))
    return asked.join(fits, "slug", "left").select(
        "customer_id", "customer_name", F.when(found == 1, "matched").when(found > 1, "ambiguous").otherwise("unmatched").alias("status"),
        F.when(found == 1, F.col("account_id")).alias("account_id"), found.alias("candidates"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

PURCHASE_FUNNEL_SQL = "WITH " + CLEAN_EVENTS_SQL + """,
e AS (SELECT app_id, domain_sessionid AS s, event_at, event_name, regexp_replace(regexp_replace(page_url, '^[^:/?#]+://[^/?#]*', ''), '[?#].*$', '') AS p FROM clean),
a AS (SELECT app_id, s, min(event_at) AS t1 FROM e WHERE event_name = 'page_view' AND p = '/pricing/' GROUP BY ALL),
b AS (SELECT app_id, s, t1, min(event_at) AS t2 FROM a JOIN e USING (app_id, s) WHERE event_name = 'page_view' AND p = '/free-trial/' AND event_at >= t1 GROUP BY ALL),
c AS (SELECT app_id, s, t2, min(event_at) AS t3 FROM b JOIN e USING (app_id, s) WHERE event_name = 'submit_form' AND event_at >= t2 GROUP BY ALL),
n AS (SELECT app_id, 1 AS step, count(*) AS sessions, CAST(NULL AS DOUBLE) AS m FROM a GROUP BY 1 UNION ALL
      SELECT app_id, 2, count(*), median(epoch_us(t2) - epoch_us(t1)) / 1e6 FROM b GROUP BY 1 UNION ALL
      SELECT app_id, 3, count(*), median(epoch_us(t3) - epoch_us(t2)) / 1e6 FROM c GROUP BY 1),
g AS (SELECT app_id, step, coalesce(sessions, 0) AS sessions, m FROM (SELECT * FROM (SELECT DISTINCT app_id FROM clean), (VALUES (1), (2), (3)) t(step)) LEFT JOIN n USING (app_id, step))
SELECT app_id, step, sessions, CASE WHEN lag(sessions) OVER w > 0 THEN sessions / lag(sessions) OVER w END AS conversion, m AS median_seconds
FROM g WINDOW w AS (PARTITION BY app_id ORDER BY step)
"""

LEAD_TO_REVENUE_SQL = f"""
WITH t AS (SELECT person_id, arg_min(marketing_channel_path, (touchpoint_at, attribution_touchpoint_id)) AS first_channel,
                  CAST((min(touchpoint_at) AT TIME ZONE 'UTC') AT TIME ZONE '{COMPANY_ZONE}' AS DATE) AS d, count(DISTINCT touchpoint_id) AS touches
           FROM touchpoints GROUP BY 1),
o AS (SELECT person_id, count(*) AS n, min(created_date) AS c, count(*) FILTER (is_won) AS won, coalesce(sum(net_arr) FILTER (is_won), 0) AS arr
      FROM (SELECT DISTINCT person_id, opportunity_id FROM touchpoints) JOIN opportunities USING (opportunity_id) WHERE NOT is_deleted GROUP BY 1)
SELECT person_id, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS first_touch_date_id, first_channel, touches, coalesce(n, 0) AS opportunities,
       CAST(strftime(c, '%Y%m%d') AS INTEGER) AS first_opportunity_date_id, date_diff('day', d, c) AS days_to_opportunity,
       coalesce(won, 0) AS won_opportunities, coalesce(arr, 0) AS won_net_arr
FROM t LEFT JOIN o USING (person_id)
"""
