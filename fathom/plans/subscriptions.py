"""Subscriptions: unlinked renewals, renewal lineage and lineage retention, changes of the
renewable base, ARR as reported at each month's close, and the account / subscription / deal
reconciliation.

Lineage is a breadth-first search over renewal edges from every chain start (an iterative join
checkpointed each step), with pure cycles handled by minimum-label propagation. Version histories
become validity intervals with one window per subscription (a subscription has few versions), and
day or month membership is expanded per interval only where the output needs it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.columns import crm_id_18
from fathom.operators.graph import shortest_paths_from
from fathom.operators.joins import band_join
from fathom.plans.accounts import CURRENT_ACCOUNTS_SQL, crm_id_18_sql, current_accounts
from fathom.plans.revenue import AS_OF, REVENUE_LIVE_SQL, live_versions, monthly_mrr
from fathom.sources.tables import read_table

MONEY = "decimal(18,2)"


def renewal_names(col: str = "renewal_subscription_names") -> Column:
    """Successor names listed on a version: split on commas, trimmed, empty entries dropped."""
    return F.filter(F.transform(F.split(F.coalesce(F.col(col), F.lit("")), ","), lambda x: F.trim(x)),
                    lambda x: x != "")


# ---------------------------------------------------------------------------------------------
# Unlinked renewals


def unlinked_renewals(versions: DataFrame, max_gap_days: int = 31) -> DataFrame:
    live = live_versions(versions)
    pred = live.filter(F.col("term_end_date").isNotNull()).select(
        F.col("subscription_name").alias("predecessor"), "account_id", "term_end_date",
        renewal_names().alias("_linked"))
    succ = live.select(F.col("subscription_name").alias("successor"), "account_id", "term_start_date")
    pairs = band_join(pred, succ, ["account_id"], "term_end_date", "term_start_date", 0, max_gap_days)
    return (pairs.filter((F.col("predecessor") != F.col("successor")) & ~F.array_contains("_linked", F.col("successor")))
                 .select("predecessor", "successor", "account_id",
                         F.datediff("term_start_date", "term_end_date").alias("gap_days")))


# ---------------------------------------------------------------------------------------------
# Lineage


def renewal_edges(versions: DataFrame) -> DataFrame:
    names = versions.select(F.col("subscription_name").alias("dst")).distinct()
    live = live_versions(versions)
    listed = live.select(F.col("subscription_name").alias("src"), F.explode(renewal_names()).alias("dst"))
    return listed.join(names, "dst").select("src", "dst").distinct()


def lineage(versions: DataFrame) -> DataFrame:
    """Every subscription name with each ultimate parent it descends from, the minimal depth and
    the shortest path from the parent."""
    nodes = versions.select(F.col("subscription_name").alias("node")).distinct()
    edges = renewal_edges(versions)
    starts = nodes.join(edges.select(F.col("dst").alias("node")), "node", "left_anti").select(
        F.col("node").alias("root"))
    from_starts = shortest_paths_from(starts, edges)
    unreached = nodes.join(from_starts.select("node"), "node", "left_anti").checkpoint()
    # Every predecessor of an unreached name is unreached too, so the cycle search needs only the
    # edges leaving unreached names (none at all when every name hangs below a start).
    cycle_edges = edges.join(unreached.select(F.col("node").alias("src")), "src", "left_semi")
    # A name lies on a cycle if an edge leads back to it from a name it reaches. Everything on or
    # below a cycle belongs to the smallest such name that reaches it.
    reached = shortest_paths_from(unreached.select(F.col("node").alias("root")), cycle_edges).checkpoint()
    back = cycle_edges.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    members = reached.join(back, ["root", "node"], "left_semi").select("root").distinct()
    labels = reached.join(members, "root", "left_semi").groupBy("node").agg(F.min("root").alias("root"))
    from_cycles = reached.join(labels, ["root", "node"])
    paths = from_starts.unionByName(from_cycles)
    return paths.select(F.col("node").alias("subscription_name"), F.col("root").alias("ultimate_parent"),
                        F.col("depth").cast("int").alias("depth"), F.array_join("path", ",").alias("lineage"))


def descendants(versions: DataFrame) -> DataFrame:
    """Distinct (ancestor, name) pairs: every name that renewals lead to from each name, itself included."""
    names = versions.select(F.col("subscription_name").alias("root")).distinct()
    return shortest_paths_from(names, renewal_edges(versions)).select(
        F.col("root").alias("ancestor"), F.col("node").alias("subscription_name"))


def lineage_arr_retention(charges: DataFrame, versions: DataFrame,
                          as_of: dt.date = AS_OF) -> DataFrame:
    arr = monthly_mrr(charges, versions, as_of).select("subscription_name", "month", "arr")
    now = arr.filter((F.col("arr") > 0) & (F.add_months("month", 12) <= F.lit(as_of)))
    below = descendants(versions)
    later = arr.select(F.col("subscription_name").alias("_d"), F.add_months("month", -12).alias("month"),
                       F.col("arr").alias("_f"))
    fut = (now.select("subscription_name", "month").join(below, now.subscription_name == below.ancestor)
              .select(now.subscription_name, "month", below.subscription_name.alias("_d"))
              .join(later, ["_d", "month"])
              .groupBy("subscription_name", "month").agg(F.sum("_f").alias("_future")))
    j = now.join(fut, ["subscription_name", "month"], "left")
    future = F.coalesce("_future", F.lit(0))
    return j.select("subscription_name", "month", F.col("arr").cast(MONEY).alias("arr"),
                    future.cast(MONEY).alias("future_arr"), F.least(future, F.col("arr")).cast(MONEY).alias("gross_retained"))


# ---------------------------------------------------------------------------------------------
# Version intervals: renewable base and ARR as reported


def version_intervals(versions: DataFrame) -> DataFrame:
    """Non-deleted versions with the day each became known and the day the next one did."""
    v = versions.filter(~F.col("is_deleted")).withColumn("known_from", F.to_date("created_at"))
    w = Window.partitionBy("subscription_name").orderBy("created_at", "version", "subscription_id")
    return v.withColumn("known_to", F.lead("known_from").over(w))


def renewable_base_changes(versions: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Days in [start, end] on which a subscription enters or leaves the renewable base; None leaves that side open.

    On day d a subscription is in the base when the version known that day (the latest created
    on or before d) is Active, its term has started and its term end is on or after d. Membership is a set of day
    intervals per version; touching intervals merge, and each merged run yields an 'entered'
    event on its first day and a 'left' event on the day after its last.
    """
    iv = version_intervals(versions).filter((F.col("status") == "Active") & F.col("term_end_date").isNotNull())
    first = F.greatest("known_from", "term_start_date")
    last = F.least(F.coalesce(F.date_sub("known_to", 1), F.lit(dt.date(9999, 12, 31))), F.col("term_end_date"))
    runs = iv.select("subscription_name", first.alias("_a"), last.alias("_b")).filter(F.col("_a") <= F.col("_b"))
    w = Window.partitionBy("subscription_name").orderBy("_a", "_b")
    reach = F.max("_b").over(w.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("_new", F.when(reach.isNull() | (F.col("_a") > F.date_add(reach, 1)), 1).otherwise(0))
    runs = runs.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = runs.groupBy("subscription_name", "_run").agg(F.min("_a").alias("_a"), F.max("_b").alias("_b"))
    events = merged.select("subscription_name", F.explode(F.array(
        F.struct(F.col("_a").alias("day"), F.lit("entered").alias("change"),
                 F.when(F.col("_run") == 1, "new").otherwise("returned").alias("reason")),
        F.struct(F.date_add("_b", 1).alias("day"), F.lit("left").alias("change"), F.lit(None).cast("string").alias("reason"))
    )).alias("e")).select("subscription_name", "e.*")
    ends = iv.select("subscription_name", F.date_add("term_end_date", 1).alias("day"), F.lit(True).alias("_term"))
    labelled = (events.join(ends.distinct(), ["subscription_name", "day"], "left")
                      .withColumn("reason", F.when(F.col("change") == "entered", F.col("reason"))
                                             .when(F.col("_term"), "term_ended").otherwise("status_or_term_change")))
    within = F.lit(True) if start is None else F.col("day") >= F.lit(start)
    within = within if end is None else within & (F.col("day") <= F.lit(end))
    return labelled.filter(within).select("day", "subscription_name", "change", "reason")


# Close day of each month: the month after it, on this day of the month; the day changed at the cut-over.
CLOSE_DAY_BEFORE, CLOSE_DAY_AFTER = 8, 5
CUTOVER_MONTH = dt.date(2024, 7, 1)


def close_day(month: Column, cutover: dt.date = CUTOVER_MONTH) -> Column:
    day = F.when(month < F.lit(cutover), CLOSE_DAY_BEFORE).otherwise(CLOSE_DAY_AFTER)
    nxt = F.add_months(month, 1)
    return F.make_date(F.year(nxt), F.month(nxt), day)


def arr_reported_at_close(charges: DataFrame, versions: DataFrame, first_month: dt.date, last_month: dt.date,
                          cutover: dt.date = CUTOVER_MONTH) -> DataFrame:
    """ARR per account and month as known on the month's close day, against today's view.

    For each version, the months whose close day falls in its known interval are generated from
    the interval bounds (few per version); its recurring charges then count in those months.
    """
    iv = version_intervals(versions)
    months = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("interval 1 month"))
    vm = (iv.select("subscription_id", "subscription_name", "account_id", "known_from", "known_to",
                    F.explode(months).alias("month"))
            .withColumn("close_date", close_day(F.col("month"), cutover))
            .filter((F.col("known_from") <= F.col("close_date"))
                    & (F.col("known_to").isNull() | (F.col("close_date") < F.col("known_to")))))
    rec = charges.filter(F.col("charge_type") == "Recurring").select(
        "subscription_id", "mrr", "effective_start_date", "effective_end_date", "updated_at")
    counted = (vm.join(rec, "subscription_id")
                 .filter((F.trunc("effective_start_date", "month") <= F.col("month"))
                         & (F.col("effective_end_date").isNull()
                            | (F.col("month") < F.trunc("effective_end_date", "month")))))
    reported = counted.groupBy("account_id", "month", "close_date").agg((F.sum("mrr") * 12).alias("_rep"))
    today = (monthly_mrr(charges, versions, last_month).filter(F.col("month") >= F.lit(first_month))
                                                       .groupBy("account_id", "month").agg(F.sum("arr").alias("_now")))
    j = reported.join(today, ["account_id", "month"], "full")
    rep = F.coalesce("_rep", F.lit(0))
    now = F.coalesce("_now", F.lit(0))
    return j.select("account_id", "month", F.coalesce("close_date", close_day(F.col("month"), cutover)).alias("close_date"),
                    rep.cast(MONEY).alias("arr_as_reported"), now.cast(MONEY).alias("arr_current"),
                    (now - rep).cast(MONEY).alias("restatement"))


# ---------------------------------------------------------------------------------------------
# Reconciliation


def reconcile_links(accounts: DataFrame, versions: DataFrame, opps: DataFrame) -> DataFrame:
    a = accounts.select("account_id").distinct().withColumn("has_account", F.lit(True))
    s = live_versions(versions).select("account_id").distinct().withColumn("has_subscription", F.lit(True))
    o = (opps.filter(~F.col("is_deleted") & F.col("is_won")).select(crm_id_18("account_id").alias("account_id"))
             .distinct().withColumn("has_won_deal", F.lit(True)))
    j = a.join(s, "account_id", "full").join(o, "account_id", "full").fillna(False)
    issue = (F.when(~F.col("has_account"), "no_account").when(~F.col("has_subscription"), "no_subscription")
              .when(~F.col("has_won_deal"), "no_won_deal").otherwise("ok"))
    return j.select("account_id", "has_account", "has_subscription", "has_won_deal", issue.alias("issue"))


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables


def _versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "subscription_versions")


def link_renewals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same-account successors starting 0-31 days after a term ends, not yet linked."""
    return unlinked_renewals(_versions(spark, base_dir))


def subscription_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Renewal chains: each name's ultimate parents, depth and path."""
    return lineage(_versions(spark, base_dir))


def lineage_retention(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """ARR of each subscription's renewal descendants a year later."""
    versions = _versions(spark, base_dir)
    return lineage_arr_retention(read_table(spark, base_dir, "rate_plan_charges"), versions, as_of)


def renewal_base_changes(spark: SparkSession, base_dir: str, start: dt.date | None = None,
                         end: dt.date | None = None) -> DataFrame:
    """Subscriptions entering or leaving the renewable base, per day; all days unless bounded."""
    return renewable_base_changes(_versions(spark, base_dir), start, end)


def arr_as_reported(spark: SparkSession, base_dir: str, first_month: dt.date | None = None,
                    last_month: dt.date | None = None) -> DataFrame:
    """ARR per account and month as known at each close, with today's restatement.

    The months default to those in which the first and the last recurring charge start.
    """
    charges = read_table(spark, base_dir, "rate_plan_charges")
    if first_month is None or last_month is None:
        start = F.trunc("effective_start_date", "month")
        found = charges.filter(F.col("charge_type") == "Recurring").agg(F.min(start).alias("first"), F.max(start).alias("last")).first()
        first_month = first_month or found.first or last_month or AS_OF.replace(day=1)
        last_month = max(first_month, last_month or found.last or first_month)
    return arr_reported_at_close(charges, _versions(spark, base_dir), first_month, last_month)


def reconcile_accounts_subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts, live subscriptions and won deals matched, with the first missing link."""
    return reconcile_links(current_accounts(read_table(spark, base_dir, "crm_account_loads")), _versions(spark, base_dir),
                           read_table(spark, base_dir, "opportunities"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_LIVE_VERSIONS_SQL = """
lv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_name ORDER BY version DESC,
                                                   subscription_id DESC) AS rn
                      FROM subscription_versions WHERE NOT is_deleted) WHERE rn = 1)
"""

LINK_RENEWALS_SQL = "WITH " + _LIVE_VERSIONS_SQL + """
SELECT p.subscription_name AS predecessor, s.subscription_name AS successor, p.account_id,
       CAST(s.term_start_date - p.term_end_date AS INTEGER) AS gap_days
FROM lv p JOIN lv s ON s.account_id = p.account_id
WHERE p.term_end_date IS NOT NULL AND s.term_start_date - p.term_end_date BETWEEN 0 AND 31
  AND p.subscription_name <> s.subscription_name
  AND NOT list_contains(list_filter(list_transform(string_split(coalesce(p.renewal_subscription_names, ''), ','),
                                                   lambda x: trim(x)), lambda x: x <> ''), s.subscription_name)
"""

_LINEAGE_SQL = _LIVE_VERSIONS_SQL + """,
nodes AS (SELECT DISTINCT subscription_name AS node FROM subscription_versions),
edges AS (SELECT DISTINCT src, dst FROM (
  SELECT subscription_name AS src, trim(unnest(string_split(coalesce(renewal_subscription_names, ''), ','))) AS dst FROM lv)
  WHERE dst <> '' AND dst IN (SELECT node FROM nodes)),
walk(root, node, depth, path) AS (
  SELECT node, node, 0, [node] FROM nodes
  UNION ALL
  SELECT w.root, e.dst, w.depth + 1, list_append(w.path, e.dst) FROM walk w JOIN edges e ON e.src = w.node
  WHERE NOT list_contains(w.path, e.dst)),
best AS (SELECT root, node, min(depth) AS depth, arg_min(path, (depth, path)) AS path FROM walk GROUP BY ALL),
starts AS (SELECT node FROM nodes WHERE node NOT IN (SELECT dst FROM edges)),
from_starts AS (SELECT * FROM best WHERE root IN (SELECT node FROM starts)),
unreached AS (SELECT node FROM nodes WHERE node NOT IN (SELECT node FROM from_starts)),
members AS (SELECT DISTINCT b.root FROM best b JOIN edges e ON e.src = b.node AND e.dst = b.root),
cand AS (SELECT b.node, b.root FROM best b JOIN unreached u USING (node) JOIN members USING (root)),
label AS (SELECT node, min(root) AS root FROM cand GROUP BY 1),
lin AS (SELECT node AS subscription_name, root AS ultimate_parent, CAST(depth AS INTEGER) AS depth,
               array_to_string(path, ',') AS lineage FROM from_starts
        UNION ALL
        SELECT b.node, b.root, CAST(b.depth AS INTEGER), array_to_string(b.path, ',') FROM best b
        JOIN label l ON l.node = b.node AND l.root = b.root)
"""

SUBSCRIPTION_LINEAGE_SQL = "WITH RECURSIVE " + _LINEAGE_SQL + "SELECT * FROM lin"

LINEAGE_RETENTION_SQL = "WITH RECURSIVE " + REVENUE_LIVE_SQL + "," + _LINEAGE_SQL + f""",
arr AS (SELECT subscription_name, month, mrr * 12 AS arr FROM sub_month),
below AS (SELECT root AS ancestor, node AS subscription_name FROM best),
now AS (SELECT * FROM arr WHERE arr > 0 AND month + INTERVAL 12 MONTH <= DATE '{AS_OF}'),
fut AS (SELECT n.subscription_name, n.month, sum(a.arr) AS f
        FROM now n JOIN below b ON b.ancestor = n.subscription_name
        JOIN arr a ON a.subscription_name = b.subscription_name AND a.month = n.month + INTERVAL 12 MONTH GROUP BY ALL)
SELECT n.subscription_name, n.month, n.arr, coalesce(f, 0) AS future_arr, least(coalesce(f, 0), n.arr) AS gross_retained
FROM now n LEFT JOIN fut USING (subscription_name, month)
"""

_CLOSE_SQL = (f"make_date(year({{m}} + INTERVAL 1 MONTH), month({{m}} + INTERVAL 1 MONTH), "
              f"CASE WHEN {{m}} < DATE '{CUTOVER_MONTH}' THEN {CLOSE_DAY_BEFORE} ELSE {CLOSE_DAY_AFTER} END)")

_CHARGE_MONTH_SQL = ("(SELECT CAST(date_trunc('month', {f}(effective_start_date)) AS DATE) FROM rate_plan_charges "
                     "WHERE charge_type = 'Recurring')")
_FIRST_SQL, _LAST_SQL = _CHARGE_MONTH_SQL.format(f="min"), _CHARGE_MONTH_SQL.format(f="max")

ARR_AS_REPORTED_SQL = "WITH " + REVENUE_LIVE_SQL.replace(f"DATE '{AS_OF}'", "(SELECT last FROM months)").replace(
    "live AS (", f"months AS (SELECT {_FIRST_SQL} AS first, {_LAST_SQL} AS last),\nlive AS (", 1) + f""",
iv AS (SELECT *, CAST(created_at AS DATE) AS kf,
              lead(CAST(created_at AS DATE)) OVER (PARTITION BY subscription_name ORDER BY created_at, version,
                                                   subscription_id) AS kt
       FROM subscription_versions WHERE NOT is_deleted),
mc AS (SELECT CAST(m AS DATE) AS month, {_CLOSE_SQL.format(m="CAST(m AS DATE)")} AS close_date
       FROM unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2040-12-01', INTERVAL 1 MONTH)) t(m), months
       WHERE m BETWEEN months.first AND months.last),
vm AS (SELECT iv.subscription_id, iv.account_id, mc.month, mc.close_date FROM iv JOIN mc
         ON iv.kf <= mc.close_date AND (iv.kt IS NULL OR mc.close_date < iv.kt)),
rep AS (SELECT vm.account_id, vm.month, vm.close_date, sum(c.mrr) * 12 AS r
        FROM vm JOIN rate_plan_charges c USING (subscription_id)
        WHERE c.charge_type = 'Recurring' AND date_trunc('month', c.effective_start_date) <= vm.month
          AND (c.effective_end_date IS NULL OR vm.month < date_trunc('month', c.effective_end_date)) GROUP BY ALL),
cur AS (SELECT account_id, month, sum(mrr) * 12 AS n FROM sub_month
        GROUP BY ALL)
SELECT coalesce(rep.account_id, cur.account_id) AS account_id, coalesce(rep.month, cur.month) AS month,
       coalesce(rep.close_date, {_CLOSE_SQL.format(m="cur.month")}) AS close_date,
       coalesce(r, 0) AS arr_as_reported, coalesce(n, 0) AS arr_current, coalesce(n, 0) - coalesce(r, 0) AS restatement
FROM rep FULL JOIN cur ON rep.account_id = cur.account_id AND rep.month = cur.month
"""

RECONCILE_ACCOUNTS_SUBSCRIPTIONS_SQL = "WITH " + CURRENT_ACCOUNTS_SQL + "," + _LIVE_VERSIONS_SQL + f""",
a AS (SELECT DISTINCT account_id FROM cur),
s AS (SELECT DISTINCT account_id FROM lv),
o AS (SELECT DISTINCT {crm_id_18_sql("account_id")} AS account_id FROM opportunities WHERE NOT is_deleted AND is_won),
ids AS (SELECT account_id FROM a UNION SELECT account_id FROM s UNION SELECT account_id FROM o)
SELECT i.account_id, a.account_id IS NOT NULL AS has_account, s.account_id IS NOT NULL AS has_subscription,
       o.account_id IS NOT NULL AS has_won_deal,
       CASE WHEN a.account_id IS NULL THEN 'no_account' WHEN s.account_id IS NULL THEN 'no_subscription'
            WHEN o.account_id IS NULL THEN 'no_won_deal' ELSE 'ok' END AS issue
FROM ids i LEFT JOIN a USING (account_id) LEFT JOIN s USING (account_id) LEFT JOIN o USING (account_id)
"""
