"""Product and people reports beyond the core jobs: namespace event roll-ups, onboarding
milestones, metrics mapped from events, a wide metric table, seat usage (paid and free users,
over-quota), the opportunity stage funnel, ticket cycle times and a rolling SLA ratio; plus
reusable pieces for usage-based cost sharing, contact segmentation, reference mining, demand for
features, history redaction and table checks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.columns import crm_id_18
from fathom.operators.history import latest_per_key
from fathom.operators.joins import asof_join
from fathom.operators.ranking import distributed_rank
from fathom.operators.telemetry_ops import compute_counters
from fathom.plans.accounts import current_accounts
from fathom.plans.clickstream import CLEAN_EVENTS_SQL, clean_events, with_context_columns
from fathom.plans.receivables import aging
from fathom.plans.revenue import AS_OF, live_recurring_charges, renewable_arr
from fathom.plans.sales import ENTRIES_SQL, WON_STAGE, stage_entries
from fathom.plans.support import SLA_SQL_BODY, first_reply_sla
from fathom.plans.telemetry import account_health, distinct_pings, match_installations, ping_metrics
from fathom.sources.tables import SCHEMAS, read_table

# ---------------------------------------------------------------------------------------------
# Events


def namespace_event_rollup(events: DataFrame) -> DataFrame:
    """Per namespace and month: events, distinct cookies, active days and the plan of the month's
    last event carrying the namespace context."""
    j = with_context_columns(events.select("event_id", "event_at", "event_date", "domain_userid", "contexts")) \
        .filter(F.col("namespace_id").isNotNull())
    return (j.groupBy("namespace_id", F.trunc("event_date", "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("domain_userid").alias("users"),
                  F.count_distinct("event_date").alias("active_days"),
                  F.max(F.struct("event_at", "event_id", "plan_name")).alias("_last"))
             .select("namespace_id", "month", "events", "users", "active_days", F.col("_last.plan_name").alias("plan_name")))


# Metrics counted from events: (metric name, event name, page URL pattern or None).
EVENT_METRICS = [
    ("pricing_page_views", "page_view", r"/pricing"),
    ("trial_form_submits", "submit_form", None),
    ("cta_clicks", "link_click", None),
    ("docs_page_views", "page_view", r"/docs"),
    ("free_trial_page_views", "page_view", r"/free-trial"),
]


def metrics_from_events(events: DataFrame, metrics: Sequence[tuple[str, str, str | None]] = tuple(EVENT_METRICS)) -> DataFrame:
    """Monthly and cumulative counts and distinct cookies per metric. Each event is tested against
    the (small, literal) metric list in one expression, so no join is needed."""
    hits = []
    for name, event_name, pattern in metrics:
        cond = F.col("event_name") == event_name
        if pattern:
            cond = cond & F.col("page_url").rlike(pattern)
        hits.append(F.when(cond, F.lit(name)))
    tagged = events.select(F.trunc("event_date", "month").alias("month"), "domain_userid",
                           F.explode(F.filter(F.array(*hits), lambda x: x.isNotNull())).alias("metric"))
    monthly = tagged.groupBy("metric", "month").agg(F.count(F.lit(1)).alias("monthly_count"),
                                                     F.count_distinct("domain_userid").alias("monthly_users"))
    w = Window.partitionBy("metric").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_count", F.sum("monthly_count").over(w))


# ---------------------------------------------------------------------------------------------
# Telemetry


WIDE_METRICS = ["counts.projects", "counts.issues", "counts.merge_requests", "counts.ci_pipelines",
                "counts.deployments", "counts_monthly.deployments"]


def metrics_wide(metrics: DataFrame, paths: Sequence[str] = tuple(WIDE_METRICS)) -> DataFrame:
    """One row per ping with one column per chosen metric; timed-out readings become NULL."""
    m = metrics.filter(F.col("metric_path").isin(*paths)).withColumn(
        "v", F.when(~F.col("timed_out"), F.col("value")))
    wide = m.groupBy("ping_id", "installation_id", "created_at").pivot("metric_path", list(paths)).agg(F.first("v"))
    return wide.select("ping_id", "installation_id", "created_at",
                       *[F.col(f"`{p}`").alias(p.replace(".", "__")) for p in paths])


def seat_usage(pings: DataFrame, versions: DataFrame, charges: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per installation: reported users of its latest ping against the seats of its matched
    subscription's live charges. Paid users = seats capped at users; the rest are free; the
    installation is over quota when users exceed seats."""
    latest = latest_per_key(distinct_pings(pings), ["installation_id"], ["created_at", "ping_id"]).select(
        "installation_id", F.col("instance_user_count").alias("users"))
    match = match_installations(pings, versions).select("installation_id", "subscription_name")
    seats = (live_recurring_charges(charges, versions).filter(F.col("unit_of_measure") == "Seats")
             .filter(F.col("effective_start_date") <= F.lit(as_of))
             .filter(F.col("effective_end_date").isNull() | (F.col("effective_end_date") > F.lit(as_of)))
             .groupBy("subscription_name").agg(F.sum("quantity").cast("bigint").alias("seats")))
    j = latest.join(match, "installation_id").join(seats, "subscription_name", "left")
    users = F.greatest(F.coalesce("users", F.lit(0)), F.lit(0))
    seat_count = F.coalesce("seats", F.lit(0))
    paid = F.least(seat_count, users)
    return j.select("installation_id", "subscription_name", users.alias("users"), seat_count.alias("seats"),
                    paid.alias("paid_users"), (users - paid).alias("free_users"),
                    F.when(seat_count == 0, "no_seats").when(users > seat_count, "over_quota")
                     .otherwise("within_quota").alias("quota_status"))


# ---------------------------------------------------------------------------------------------
# Sales, support and people


def stage_funnel(entries: DataFrame, opps: DataFrame) -> DataFrame:
    """Stages each opportunity reached in order, with the next stage, days spent and whether the
    deal dropped out there (its last stage, and the deal ended without a win)."""
    w = Window.partitionBy("opportunity_id").orderBy("entered_at", "stage_name")
    e = entries.withColumn("next_stage", F.lead("stage_name").over(w)).withColumn("_next_at", F.lead("entered_at").over(w))
    status = opps.select("opportunity_id", "is_closed", "is_won")
    j = e.join(status, "opportunity_id", "left")
    dropped = F.col("next_stage").isNull() & F.coalesce(F.col("is_closed") & ~F.col("is_won"), F.lit(False)) \
        & ~F.col("stage_name").isin(WON_STAGE)
    return j.select("opportunity_id", "stage_name", "entered_at", "next_stage",
                    F.datediff(F.to_date("_next_at"), F.to_date("entered_at")).alias("days_in_stage"),
                    dropped.alias("is_drop_out"))


def ticket_cycle_times(audits: DataFrame) -> DataFrame:
    """Minutes to first public agent reply and hours to first solve, per ticket."""
    sla = first_reply_sla(audits).select("ticket_id", "created_at", "minutes_to_reply")
    solved = (audits.filter((F.col("field_name") == "status") & F.col("value").isin("solved", "closed"))
                    .groupBy("ticket_id").agg(F.min("created_at").alias("solved_at")))
    j = sla.join(solved, "ticket_id", "left")
    return j.select("ticket_id", "created_at", "minutes_to_reply", "solved_at",
                    (F.timestamp_diff("SECOND", F.col("created_at"), F.col("solved_at")) / 3600.0).alias("hours_to_solve"))


def rolling_ratio(df: DataFrame, period: str, numerator: str, denominator: str, months: int = 3,
                  keys: Sequence[str] = ()) -> DataFrame:
    """Ratio of sums over the last ``months`` periods (the current one included)."""
    per = df.groupBy(*keys, period).agg(F.sum(numerator).alias("_n"), F.sum(denominator).alias("_d"))
    month_index = F.year(period) * 12 + F.month(period)
    w = Window.partitionBy(*keys).orderBy(month_index).rangeBetween(-(months - 1), 0)
    return per.withColumn("ratio", (F.sum("_n").over(w) / F.sum("_d").over(w)).cast("double")) \
              .select(*keys, period, F.col("_n").alias(numerator), F.col("_d").alias(denominator), "ratio")


def sla_rolling(audits: DataFrame) -> DataFrame:
    """Share of replied tickets (with a known priority) that met the SLA, over rolling 3 months."""
    sla = first_reply_sla(audits).filter(F.col("sla_met").isNotNull()).select(
        F.trunc("created_at", "month").alias("month"), F.col("sla_met").cast("int").alias("met"), F.lit(1).alias("n"))
    return rolling_ratio(sla, "month", "met", "n", 3)


def allocate_by_usage(pool: DataFrame, usage: DataFrame, keys: Sequence[str], consumer: str) -> DataFrame:
    """Spread each day's shared cost over consumers by their share of that day's usage, with the
    unit cost (cost per usage unit)."""
    total = usage.groupBy(*keys).agg(F.sum("usage").alias("_total"))
    j = usage.join(total, list(keys)).join(pool, list(keys))
    share = F.col("usage") / F.col("_total")
    return j.select(*keys, consumer, "usage", share.cast("double").alias("share"),
                    (F.col("cost") * share).cast("double").alias("allocated_cost"),
                    (F.col("cost") / F.col("_total")).cast("double").alias("unit_cost"))


# ---------------------------------------------------------------------------------------------
# Contacts, references, redaction, entitlements, table checks

# Email domains of bulk-mail services and common personal mailboxes (lower case).
PERSONAL_DOMAINS = ["gmail.com", "yahoo.com", "hotmail.com", "outlook.com", "icloud.com", "aol.com",
                    "protonmail.com", "gmx.de", "web.de", "mail.ru", "qq.com", "163.com"]
BULK_DOMAINS = ["mailinator.com", "example.com", "test.com"]
TITLE_RULES = [("executive", r"(?i)\b(chief|cxo|ceo|cto|cio|vp|vice president|president|founder)\b"),
               ("manager", r"(?i)\b(director|head|manager|lead)\b"),
               ("individual contributor", r"(?i)\b(engineer|developer|analyst|admin|architect|specialist)\b")]


def segment_contacts(contacts: DataFrame, email: str = "email", title: str | None = None) -> DataFrame:
    """Email domain class (missing, bulk, personal, business) and, given a title column, a job
    level by the first matching title rule."""
    domain = F.lower(F.regexp_extract(F.col(email), r"@([^@\s]+)$", 1))
    cls = (F.when(F.col(email).isNull() | (domain == ""), "missing").when(domain.isin(*BULK_DOMAINS), "bulk")
            .when(domain.isin(*PERSONAL_DOMAINS), "personal").otherwise("business"))
    out = contacts.withColumn("email_domain", F.when(domain != "", domain)).withColumn("email_class", cls)
    if title:
        level = F.lit(None).cast("string")
        for label, pattern in reversed(TITLE_RULES):
            level = F.when(F.col(title).rlike(pattern), F.lit(label)).otherwise(level)
        out = out.withColumn("job_level", level)
    return out


URL_REF = r"https?://[^\s)\]>\"']+"


def extract_references(docs: DataFrame, text: str, id_patterns: dict[str, str]) -> DataFrame:
    """Document-to-entity bridge: every link and every id matching a named pattern in ``text``
    (an empty array when there is none)."""
    links = F.coalesce(F.regexp_extract_all(F.col(text), F.lit(URL_REF), 0), F.array().cast("array<string>"))
    out = docs.withColumn("links", links)
    for name, pattern in id_patterns.items():
        out = out.withColumn(name, F.coalesce(F.regexp_extract_all(F.col(text), F.lit(pattern), 0),
                                              F.array().cast("array<string>")))
    return out


def redact_history(history: DataFrame, requests: DataFrame, email_col: str, text_cols: Sequence[str], hash_fn,
                   mask: str = "GDPR Redacted") -> DataFrame:
    """History rows of requested subjects (``email_hash``) stay, with their email replaced by its hash and the
    ``text_cols`` by ``mask``, NULLs included; other rows are unchanged."""
    wanted = requests.select(F.col("email_hash").alias("_wanted")).distinct()
    tagged = history.withColumn("_hash", hash_fn(F.col(email_col))).join(wanted, F.col("_hash") == F.col("_wanted"), "left")
    named = F.col("_wanted").isNotNull()
    out = tagged.withColumns({c: F.when(named, F.lit(mask)).otherwise(F.col(c)) for c in text_cols})
    return out.withColumn(email_col, F.when(named, F.col("_hash")).otherwise(F.col(email_col))).select(*history.columns)


CRM_LINK_ID = r"(?<=https://crm\.example\.test/)[A-Za-z0-9]++"


def request_demand(comments: DataFrame, opps: DataFrame, accounts: DataFrame, arr: DataFrame, id_pattern: str = CRM_LINK_ID) -> DataFrame:
    """Rank feature requests by the revenue of the customers whose CRM records their comments link to.

    ``comments``: request_id, text. ``accounts``: account_id. ``arr``: account_id, arr. A link to a deal also counts its
    account. Ids have 15 or 18 characters and are compared in their longer form; unknown ones are ignored.
    """
    ids = extract_references(comments, "text", {"ids": id_pattern}).select("request_id", F.explode("ids").alias("id"))
    linked = ids.filter(F.length("id").isin(15, 18)).select("request_id", crm_id_18("id").alias("id")).distinct()
    known = accounts.select(crm_id_18("account_id").alias("account_id")).distinct()
    deals = opps.filter(~F.col("is_deleted")).select(crm_id_18("opportunity_id").alias("id"), crm_id_18("account_id").alias("account_id"),
                                                     "is_closed", "net_arr")
    linked_deals = linked.join(deals, "id")
    asking = (linked.select("request_id", F.col("id").alias("account_id")).unionByName(linked_deals.select("request_id", "account_id"))
              .distinct().join(known, "account_id", "left_semi"))
    revenue = arr.groupBy(crm_id_18("account_id").alias("account_id")).agg(F.sum("arr").alias("arr"))
    by_account = asking.join(revenue, "account_id", "left").groupBy("request_id").agg(F.count("*").alias("accounts"), F.sum("arr").alias("arr"))
    is_open = ~F.col("is_closed")
    by_deal = linked_deals.groupBy("request_id").agg(F.count_if(is_open).alias("open_deals"), F.sum(F.when(is_open, F.col("net_arr"))).alias("open_net_arr"))
    or_zero = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    per = by_account.join(by_deal, "request_id", "full").select(
        "request_id", or_zero("accounts", "bigint"), or_zero("arr", "decimal(18,2)"), or_zero("open_deals", "bigint"), or_zero("open_net_arr", "decimal(18,2)"))
    return distributed_rank(per, [], [F.desc(F.col("arr") + F.col("open_net_arr"))], "demand_rank", method="rank")


def filter_by_entitlement(df: DataFrame, grants: DataFrame, user_id, region_col: str) -> DataFrame:
    """Rows of the regions that ``grants`` (user_id, geo) give to one viewer."""
    mine = grants.filter(F.col("user_id") == user_id).select(F.col("geo").alias(region_col))
    return df.join(mine, region_col, "left_semi")


def check_minimums(counts: dict[str, DataFrame], min_rows: int) -> DataFrame:
    """Tables whose row count is below ``min_rows`` (an empty result passes)."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in counts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.filter(F.col("rows") < min_rows)


def check_schema(spark: SparkSession, base_dir: str, expected: dict[str, Sequence[str]]) -> DataFrame:
    """Required tables and columns that are missing from ``base_dir`` (table metadata only)."""
    missing = []
    for table, cols in expected.items():
        try:
            present = set(spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet").columns)
        except AnalysisException:
            missing.append((table, None))
            continue
        missing += [(table, c) for c in cols if c not in present]
    return spark.createDataFrame(missing, "table_name string, column_name string")


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables


def namespace_monthly_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, users, active days and month-end plan per namespace and month."""
    return namespace_event_rollup(clean_events(read_table(spark, base_dir, "web_events")))


def namespace_onboarding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from each namespace's creation to its first trial and first paid plan."""
    v = read_table(spark, base_dir, "namespace_versions").withColumn("plan", F.lower(F.trim("plan_name")))
    paid = ~F.col("plan").isin("free", "trial") & F.col("plan").isNotNull()
    per = v.groupBy("namespace_id").agg(
        F.min("created_at").alias("created_at"),
        F.min(F.when(F.col("plan") == "trial", F.col("valid_from"))).alias("first_trial_at"),
        F.min(F.when(paid, F.col("valid_from"))).alias("first_paid_at"))
    return per.select("*", F.datediff(F.to_date("first_trial_at"), F.to_date("created_at")).alias("days_to_trial"),
                      F.datediff(F.to_date("first_paid_at"), F.to_date("created_at")).alias("days_to_paid"))


def event_metric_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly and cumulative counts of metrics defined on events and page URLs."""
    return metrics_from_events(clean_events(read_table(spark, base_dir, "web_events")))


def ping_metrics_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chosen ping metrics as columns, one row per ping."""
    return metrics_wide(ping_metrics(read_table(spark, base_dir, "pings")))


def installation_seat_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid and free users and quota status per installation."""
    return seat_usage(read_table(spark, base_dir, "pings"), read_table(spark, base_dir, "subscription_versions"),
                      read_table(spark, base_dir, "rate_plan_charges"))


def opportunity_stage_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stages reached per opportunity with next stage, days in stage and drop-out."""
    return stage_funnel(stage_entries(read_table(spark, base_dir, "opportunity_field_history")),
                        read_table(spark, base_dir, "opportunities"))


def ticket_cycle_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time to first reply and to solve per ticket."""
    return ticket_cycle_times(read_table(spark, base_dir, "ticket_audits"))


def sla_rolling_3m(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling three-month share of tickets meeting their first-reply SLA."""
    return sla_rolling(read_table(spark, base_dir, "ticket_audits"))


def owner_email_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Email domain class of each account owner in the newest account load."""
    loads = read_table(spark, base_dir, "crm_account_loads")
    cur = current_accounts(loads).select("account_id").join(
        latest_per_key(loads.select("account_id", "account_owner_email", "_uploaded_at"), ["account_id"], ["_uploaded_at"]),
        "account_id")
    return segment_contacts(cur.select("account_id", F.col("account_owner_email").alias("email")))


RAW_TABLE_MINIMUM = 1


def check_table_minimums(spark: SparkSession, base_dir: str, min_rows: int = RAW_TABLE_MINIMUM) -> DataFrame:
    """Raw tables with fewer rows than the floor."""
    return check_minimums({t: read_table(spark, base_dir, t) for t in SCHEMAS}, min_rows)


def check_table_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw tables or declared columns missing from the folder."""
    return check_schema(spark, base_dir, {t: [f.name for f in s.fields] for t, s in SCHEMAS.items()})


def warehouse_counter_definitions() -> dict:
    """Named counters over the raw tables: name -> (table, aggregate expression)."""
    return {
        "accounts_loaded": ("crm_account_loads", F.count_distinct("account_id")),
        "live_subscription_versions": ("subscription_versions", F.count(F.when(~F.col("is_deleted"), 1))),
        "open_receivables": ("invoices", F.sum(F.when(F.col("status") == "Posted", F.col("balance")))),
        "won_opportunities": ("opportunities", F.count(F.when(F.col("is_won") & ~F.col("is_deleted"), 1))),
        "tracker_events": ("web_events", F.count(F.lit(1))),
        "reporting_installations": ("pings", F.count_distinct("installation_id")),
        "tickets": ("ticket_audits", F.count_distinct("ticket_id")),
        "namespaces": ("namespace_versions", F.count_distinct("namespace_id")),
    }


def warehouse_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named counters over the raw tables, one aggregation pass per table; a counter that fails
    to resolve is reported with its error while the others run."""
    definitions = warehouse_counter_definitions()
    tables = {t: read_table(spark, base_dir, t) for t in {t for t, _ in definitions.values()}}
    return compute_counters(tables, definitions)


# ---------------------------------------------------------------------------------------------
# Unified event fact


def unify_events(sources: Sequence[tuple[str, DataFrame, str, str, str, str]]) -> DataFrame:
    """Stack entity tables into one event table. Each source is (source name, frame, entity id
    column, time column, event name column or literal, actor column)."""
    frames = []
    for name, df, entity, ts, event, actor in sources:
        ev = F.col(event) if event in df.columns else F.lit(event)
        frames.append(df.select(F.col(entity).cast("bigint").alias("namespace_id"), F.col(ts).alias("event_at"),
                                F.lit(name).alias("event_source"), ev.alias("event_name"),
                                F.col(actor).cast("string").alias("actor_id")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def with_plan_at_event(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Plan in force and namespace age (days since creation) at each event's time, by an as-of
    join on the namespace's versions; an event after the version's end gets no plan."""
    v = versions.select("namespace_id", "valid_from", "valid_to", F.lower(F.trim("plan_name")).alias("plan"), "created_at")
    j = asof_join(events, v, ["namespace_id"], "event_at", "valid_from", ["plan", "valid_to", "created_at"])
    in_force = F.col("valid_to").isNull() | (F.col("event_at") < F.col("valid_to"))
    return j.select(*events.columns, F.when(in_force, F.col("plan")).alias("plan_at_event"),
                    F.datediff(F.to_date("event_at"), F.to_date("created_at")).alias("namespace_age_days"))


def namespace_event_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracker events carrying a namespace and namespace version changes as one event fact, with
    the plan in force and the namespace's age at each event."""
    events = clean_events(read_table(spark, base_dir, "web_events"))
    tracked = with_context_columns(events).filter(F.col("namespace_id").isNotNull())
    versions = read_table(spark, base_dir, "namespace_versions")
    unified = unify_events([("tracker", tracked, "namespace_id", "event_at", "event_name", "domain_userid"),
                            ("namespace_history", versions, "namespace_id", "valid_from", "version_change", "owner_user_id")])
    return with_plan_at_event(unified, versions)


# ---------------------------------------------------------------------------------------------
# Follow-up cases


def trigger_cases(facts: DataFrame, rules: Sequence[tuple[str, Column, int]], key: str, owner: str) -> DataFrame:
    """One case per entity and matching rule (case type, condition, priority), owned by the
    entity's owner. Rules are a literal list tested in one expression; no join."""
    hits = F.array(*[F.when(cond, F.struct(F.lit(name).alias("case_type"), F.lit(prio).alias("priority")))
                     for name, cond, prio in rules])
    return (facts.select(key, owner, F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("_c"))
                 .select(key, "_c.case_type", "_c.priority", F.col(owner).alias("owner")))


RENEWAL_WINDOW_DAYS = 90
CASE_AS_OF = dt.date(2024, 12, 1)


def follow_up_facts(spark: SparkSession, base_dir: str, as_of: dt.date = CASE_AS_OF) -> DataFrame:
    """Per current account: owner, health band, balance more than 90 days overdue, and days to
    its next renewal."""
    loads = read_table(spark, base_dir, "crm_account_loads")
    owners = latest_per_key(loads.select("account_id", "account_owner_email", "_uploaded_at"), ["account_id"],
                            ["_uploaded_at"]).select("account_id", F.col("account_owner_email").alias("owner_email"))
    accounts = current_accounts(loads).select("account_id").join(owners, "account_id", "left")
    pings = read_table(spark, base_dir, "pings")
    versions = read_table(spark, base_dir, "subscription_versions")
    charges = read_table(spark, base_dir, "rate_plan_charges")
    health = account_health(pings, ping_metrics(pings), versions, charges).select("account_id", "health_band")
    overdue = (aging(read_table(spark, base_dir, "invoices"), as_of).filter(F.col("bucket").isin("91-120", ">120"))
               .groupBy("account_id").agg(F.sum("open_balance").alias("overdue_90")))
    renewals = (renewable_arr(charges, versions).filter(F.col("renewal_date") >= F.lit(as_of))
                .groupBy("account_id").agg(F.min("renewal_date").alias("next_renewal")))
    return (accounts.join(health, "account_id", "left").join(overdue, "account_id", "left")
                    .join(renewals, "account_id", "left")
                    .withColumn("days_to_renewal", F.datediff("next_renewal", F.lit(as_of))))


def account_follow_up_cases(spark: SparkSession, base_dir: str, as_of: dt.date = CASE_AS_OF) -> DataFrame:
    """Follow-up cases for account owners: renewals at risk, collections, renewal outreach and
    low adoption, one per account and case type."""
    facts = follow_up_facts(spark, base_dir, as_of)
    soon = F.col("days_to_renewal") <= RENEWAL_WINDOW_DAYS
    red = F.col("health_band") == "Red"
    rules = [("renewal_at_risk", soon & red, 1), ("collections", F.col("overdue_90") > 0, 2),
             ("renewal_outreach", soon, 3), ("low_adoption", red, 4)]
    return trigger_cases(facts, rules, "account_id", "owner_email")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

NAMESPACE_ONBOARDING_SQL = """
WITH v AS (SELECT *, lower(trim(plan_name)) AS plan FROM namespace_versions),
per AS (SELECT namespace_id, min(created_at) AS created_at,
               min(valid_from) FILTER (WHERE plan = 'trial') AS first_trial_at,
               min(valid_from) FILTER (WHERE plan IS NOT NULL AND plan NOT IN ('free', 'trial')) AS first_paid_at
        FROM v GROUP BY 1)
SELECT *, CAST(CAST(first_trial_at AS DATE) - CAST(created_at AS DATE) AS INTEGER) AS days_to_trial,
       CAST(CAST(first_paid_at AS DATE) - CAST(created_at AS DATE) AS INTEGER) AS days_to_paid
FROM per
"""

TICKET_CYCLE_TIME_SQL = """
WITH t AS (SELECT ticket_id, min(created_at) AS created_at,
                  min(created_at) FILTER (WHERE event_type = 'Comment' AND author_role = 'agent' AND is_public) AS r,
                  min(created_at) FILTER (WHERE field_name = 'status' AND value IN ('solved', 'closed')) AS solved_at
           FROM ticket_audits GROUP BY 1)
SELECT ticket_id, created_at, CAST(floor((epoch_us(r) - epoch_us(created_at)) / 60000000) AS BIGINT) AS minutes_to_reply,
       solved_at, floor((epoch_us(solved_at) - epoch_us(created_at)) / 1000000) / 3600.0 AS hours_to_solve
FROM t
"""

_METRIC_CASES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS metric, * FROM clean WHERE event_name = '{event}'"
    + (f" AND regexp_matches(page_url, '{pattern}')" if pattern else "")
    for name, event, pattern in EVENT_METRICS)

EVENT_METRIC_COUNTS_SQL = "WITH " + CLEAN_EVENTS_SQL + f""",
tagged AS ({_METRIC_CASES_SQL}),
monthly AS (SELECT metric, CAST(date_trunc('month', event_date) AS DATE) AS month, count(*) AS monthly_count,
                   count(DISTINCT domain_userid) AS monthly_users FROM tagged GROUP BY ALL)
SELECT *, sum(monthly_count) OVER (PARTITION BY metric ORDER BY month ROWS UNBOUNDED PRECEDING) AS cumulative_count
FROM monthly
"""

OPPORTUNITY_STAGE_FUNNEL_SQL = "WITH " + ENTRIES_SQL + """,
e AS (SELECT *, lead(stage_name) OVER w AS next_stage, lead(entered_at) OVER w AS next_at FROM entries
      WINDOW w AS (PARTITION BY opportunity_id ORDER BY entered_at, stage_name))
SELECT e.opportunity_id, e.stage_name, e.entered_at, e.next_stage,
       CAST(CAST(next_at AS DATE) - CAST(entered_at AS DATE) AS INTEGER) AS days_in_stage,
       e.next_stage IS NULL AND coalesce(o.is_closed AND NOT o.is_won, false) AND e.stage_name <> 'Closed Won' AS is_drop_out
FROM e LEFT JOIN opportunities o USING (opportunity_id)
"""

SLA_ROLLING_3M_SQL = "WITH " + SLA_SQL_BODY + """,
s AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, sum(CAST(sla_met AS INTEGER)) AS met, count(*) AS n
      FROM sla WHERE sla_met IS NOT NULL GROUP BY 1)
SELECT month, met, n, CAST(sum(met) OVER w AS DOUBLE) / sum(n) OVER w AS ratio FROM s
WINDOW w AS (ORDER BY year(month) * 12 + month(month) RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
"""
