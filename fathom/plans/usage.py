"""Usage merged and priced: counters reported by two systems, subscriptions behind installations, and costs per request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathom.operators.joins import match_by_fallback_keys
from fathom.operators.snapshots import events_to_intervals
from fathom.plans.accounts import write_table


def merge_reports(reports: DataFrame, owners: dict[str, Sequence[str]], priority: Sequence[str], undefined_path: str) -> DataFrame:
    """One value per installation and metric from reports of two systems; the first in ``priority`` wins.

    ``reports``: installation_id, source, metric_path, value. ``owners`` tells which sources may report a metric, by the part
    of its path before the first dot; other readings are dropped. Metrics that nobody may report are listed in
    ``undefined_path``. ``is_conflict`` marks metrics for which both report different values.
    """
    kind = F.substring_index("metric_path", ".", 1)
    may = F.lit(False)
    for group, sources in owners.items():
        may = may | ((kind == group) & F.col("source").isin(*sources))
    write_table(reports.filter(~kind.isin(*owners)).groupBy("metric_path").agg(F.count("*").alias("readings")), undefined_path)
    first, second = priority
    value = lambda source: F.max(F.when(F.col("source") == source, F.col("value")))
    merged = reports.filter(may).groupBy("installation_id", "metric_path").agg(value(first).alias("x"), value(second).alias("y"))
    return merged.select("installation_id", "metric_path", F.coalesce("x", "y").alias("value"), F.when(F.col("x").isNotNull(), first).otherwise(second).alias("source"),
                         F.coalesce(F.col("x") != F.col("y"), F.lit(False)).alias("is_conflict"))


def subscription_periods(pings: DataFrame, register: DataFrame, keys: Sequence[str], otherwise: str, tail: str = "7 days") -> DataFrame:
    """Which subscription each installation ran under at any time.

    ``pings`` has one row per ping_id, with licence ``keys`` in order of trust, looked up in ``register`` (key, subscription);
    without a match the column ``otherwise`` counts. A subscription holds until the next ping that names one, the last for
    ``tail``. Consecutive pings of one subscription make one period.
    """
    found = match_by_fallback_keys(pings, register, [(k, "key") for k in keys], ["subscription"])
    named = found.withColumn("subscription", F.coalesce("subscription", otherwise)).filter("subscription is not null")
    named = named.groupBy("installation_id", "created_at").agg(F.max_by("subscription", "ping_id").alias("subscription"))
    held = events_to_intervals(named, "installation_id", "created_at", tail)
    order = Window.partitionBy("installation_id").orderBy("valid_from")  # an installation reports a few times a month
    changed = F.coalesce(F.lag("subscription").over(order) != F.col("subscription"), F.lit(True))
    periods = held.withColumn("changed", changed).withColumn("period", F.count_if("changed").over(order))
    return periods.groupBy("installation_id", "subscription", "period").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"), F.count("*").alias("pings")).drop("period")


def request_costs(requests: DataFrame, price_per_gib: float, windows: Sequence[int] = (7, 28)) -> DataFrame:
    """What each backend's traffic costs per request of all backends, by day and over rolling windows.

    ``requests``: day, backend and mib moved. A window covers as many rows of the backend, and as many days with requests.
    """
    used = requests.groupBy("day", "backend").agg((F.sum("mib") / 1024).alias("usage_gib"), F.count("*").alias("n"))
    days = used.groupBy("day").agg(F.sum("n").alias("requests"))
    by_day = Window.orderBy("day")  # one row a day
    days = days.select("*", *[F.sum("requests").over(by_day.rowsBetween(1 - w, 0)).alias(f"requests_{w}") for w in windows])
    table = used.withColumn("net_cost", F.col("usage_gib") * price_per_gib).join(days, "day")
    own = Window.partitionBy("backend").orderBy("day")
    rolling = [(F.sum("net_cost").over(own.rowsBetween(1 - w, 0)) / F.col(f"requests_{w}")).alias(f"rolling_{w}d_cost_per_request") for w in windows]
    return table.select("day", "backend", "usage_gib", "net_cost", "requests", (F.col("net_cost") / F.col("requests")).alias("cost_per_request"), *rolling)
