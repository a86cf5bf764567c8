"""Support tickets from audit events: first-reply SLA compliance and the daily open backlog.

The backlog never expands ticket x day rows. Each ticket's open spells are reduced to day
intervals, identical (created day, first open day, last open day) spells are counted first, and
only those counts are spread over days into an age histogram per day. The median age comes from
cumulative counts over that histogram, whose size per day is bounded by the calendar, so no day's
tickets are ever gathered into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.sources.tables import read_table

# First-reply limits in calendar minutes by ticket priority.
SLA_MINUTES = {"urgent": 30, "high": 240, "normal": 480, "low": 1440}
CLOSED_STATUSES = ["solved", "closed"]


def first_reply_sla(audits: DataFrame) -> DataFrame:
    agent_public = (F.col("event_type") == "Comment") & (F.col("author_role") == "agent") & F.col("is_public")
    tickets = audits.groupBy("ticket_id").agg(
        F.min("created_at").alias("created_at"),
        F.min(F.when(agent_public, F.col("created_at"))).alias("first_reply_at"))
    prio = audits.filter(F.col("field_name") == "priority").select(
        "ticket_id", F.col("created_at").alias("_at"), "audit_event_id", F.col("value").alias("_p"))
    at_reply = (prio.join(tickets.select("ticket_id", "first_reply_at"), "ticket_id")
                    .filter(F.col("_at") <= F.col("first_reply_at"))
                    .groupBy("ticket_id").agg(F.max(F.struct("_at", "audit_event_id", "_p")).alias("_last"))
                    .select("ticket_id", F.col("_last._p").alias("priority")))
    limits = F.create_map(*[x for k, v in SLA_MINUTES.items() for x in (F.lit(k), F.lit(v))])
    minutes = F.floor(F.timestamp_diff("SECOND", F.col("created_at"), F.col("first_reply_at")) / 60).cast("bigint")
    j = tickets.join(at_reply, "ticket_id", "left")
    return j.select("ticket_id", "created_at", "first_reply_at", "priority", minutes.alias("minutes_to_reply"),
                    (minutes <= limits[F.col("priority")]).alias("sla_met"))


def open_spells(audits: DataFrame, as_of: dt.date) -> DataFrame:
    """Per ticket, its creation day and day intervals [a, b] on which it is open at day's end."""
    created = audits.groupBy("ticket_id").agg(F.to_date(F.min("created_at")).alias("created_day"))
    status = audits.filter(F.col("field_name") == "status").select(
        "ticket_id", F.to_date("created_at").alias("day"), "created_at", "audit_event_id", "value")
    end_of_day = (status.groupBy("ticket_id", "day")
                        .agg(F.max(F.struct("created_at", "audit_event_id", "value")).alias("_s"))
                        .select("ticket_id", "day", F.col("_s.value").alias("status")))
    # Day segments: from each change day to the day before the next one (one window per ticket,
    # whose rows are its status-change days).
    w = Window.partitionBy("ticket_id").orderBy("day")
    seg = end_of_day.withColumn("_next", F.lead("day").over(w))
    seg = seg.join(created, "ticket_id")
    is_open = F.col("status").isNull() | ~F.lower(F.col("status")).isin(*CLOSED_STATUSES)
    spells = seg.filter(is_open).select(
        "ticket_id", "created_day", F.greatest("day", "created_day").alias("a"),
        F.least(F.coalesce(F.date_sub("_next", 1), F.lit(as_of)), F.lit(as_of)).alias("b"))
    first_change = end_of_day.groupBy("ticket_id").agg(F.min("day").alias("_first"))
    before = (created.join(first_change, "ticket_id", "left")
                     .select("ticket_id", "created_day", F.col("created_day").alias("a"),
                             F.least(F.coalesce(F.date_sub("_first", 1), F.lit(as_of)), F.lit(as_of)).alias("b")))
    return spells.unionByName(before).filter(F.col("a") <= F.col("b"))


def daily_backlog(audits: DataFrame, as_of: dt.date) -> DataFrame:
    spark = audits.sparkSession
    spells = open_spells(audits, as_of)
    shapes = spells.groupBy("created_day", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    hist = (shapes.select("created_day", "n", F.explode(F.sequence("a", "b")).alias("day"))
                  .groupBy("day", F.datediff("day", "created_day").alias("age")).agg(F.sum("n").alias("n")))
    w = Window.partitionBy("day").orderBy("age")
    cum = (hist.withColumn("_hi", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_lo", F.col("_hi") - F.col("n") + 1)
               .withColumn("_total", F.sum("n").over(Window.partitionBy("day"))))
    k1 = F.floor((F.col("_total") + 1) / 2)
    k2 = F.floor(F.col("_total") / 2) + 1

    def covers(k):
        return (F.col("_lo") <= k) & (k <= F.col("_hi"))

    per_day = cum.groupBy("day").agg(
        F.max("_total").alias("open_tickets"),
        F.max(F.when(covers(k1), F.col("age"))).alias("_m1"), F.max(F.when(covers(k2), F.col("age"))).alias("_m2"))
    first_day = audits.select(F.to_date(F.min("created_at"))).scalar()
    calendar = spark.range(1).select(F.explode(F.sequence(first_day, F.lit(as_of))).alias("day"))
    return (calendar.join(per_day, "day", "left")
                    .select("day", F.coalesce("open_tickets", F.lit(0)).cast("bigint").alias("open_tickets"),
                            ((F.col("_m1") + F.col("_m2")) / 2.0).cast("double").alias("median_age_days")))


def _audits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ticket_audits")


def ticket_sla_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """First public agent reply against the priority's limit, per ticket."""
    return first_reply_sla(_audits(spark, base_dir))


BACKLOG_AS_OF = dt.date(2024, 12, 31)


def open_ticket_backlog(spark: SparkSession, base_dir: str, as_of: dt.date = BACKLOG_AS_OF) -> DataFrame:
    """Open tickets at the end of each day and their median age."""
    return daily_backlog(_audits(spark, base_dir), as_of)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

SLA_SQL_BODY = """
t AS (SELECT ticket_id, min(created_at) AS created_at,
             min(created_at) FILTER (WHERE event_type = 'Comment' AND author_role = 'agent' AND is_public)
               AS first_reply_at
      FROM ticket_audits GROUP BY 1),
p AS (SELECT t.ticket_id, arg_max({'v': a.value}, (a.created_at, a.audit_event_id)).v AS priority
      FROM t JOIN ticket_audits a ON a.ticket_id = t.ticket_id AND a.field_name = 'priority'
       AND a.created_at <= t.first_reply_at GROUP BY 1),
m AS (SELECT t.*, p.priority,
             CAST(floor((epoch_us(first_reply_at) - epoch_us(created_at)) / 60000000) AS BIGINT) AS minutes_to_reply
      FROM t LEFT JOIN p USING (ticket_id)),
sla AS (SELECT *, minutes_to_reply <= CASE priority WHEN 'urgent' THEN 30 WHEN 'high' THEN 240 WHEN 'normal' THEN 480
                                                     WHEN 'low' THEN 1440 END AS sla_met
        FROM m)
"""

TICKET_SLA_COMPLIANCE_SQL = "WITH " + SLA_SQL_BODY + "SELECT * FROM sla"

OPEN_TICKET_BACKLOG_SQL = f"""
WITH t AS (SELECT ticket_id, CAST(min(created_at) AS DATE) AS c FROM ticket_audits GROUP BY 1),
days AS (SELECT CAST(d AS DATE) AS day FROM unnest(generate_series(
           (SELECT CAST(min(created_at) AS DATE) FROM ticket_audits)::TIMESTAMP, TIMESTAMP '{BACKLOG_AS_OF}',
           INTERVAL 1 DAY)) u(d)),
td AS (SELECT t.ticket_id, t.c, d.day FROM t JOIN days d ON t.c <= d.day),
st AS (SELECT td.ticket_id, td.c, td.day,
              (SELECT arg_max({{'v': a.value}}, (a.created_at, a.audit_event_id)).v FROM ticket_audits a
               WHERE a.ticket_id = td.ticket_id AND a.field_name = 'status' AND CAST(a.created_at AS DATE) <= td.day)
                AS status
       FROM td),
o AS (SELECT * FROM st WHERE status IS NULL OR lower(status) NOT IN ('solved', 'closed'))
SELECT d.day, count(o.ticket_id) AS open_tickets, median(o.day - o.c) AS median_age_days
FROM days d LEFT JOIN o USING (day) GROUP BY 1
"""
