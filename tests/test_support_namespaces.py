import datetime as dt

import pytest
from pyspark.sql import functions as F
from fathom.plans import support as T


END = dt.datetime(9999, 12, 31, 23, 59, 59)


def _path_at(versions, n, t):
    """Brute force: follow the version in force at t (latest start, then latest end)."""
    def in_force(x):
        vs = [v for v in versions.get(x, []) if v[0] <= t < v[1]]
        return max(vs) if vs else None
    path, cur = [n], in_force(n)
    if cur is None:
        return None
    while True:
        parent = cur[2]
        if parent is None:
            return path, False
        pv = in_force(parent)
        if pv is None:
            return path, False
        if parent in path:
            return path, True
        path.append(parent)
        cur = pv


def test_backlog_median_on_made_up_tickets(spark):
    rows = [  # made-up audit events for the test
        (1, 1, 1, "2024-01-01 10:00:00", "status", "new"), (2, 2, 1, "2024-01-03 10:00:00", "status", "solved"),
        (3, 3, 2, "2024-01-02 09:00:00", "status", "new"), (4, 4, 3, "2024-01-02 09:00:00", "priority", "low"),
        (5, 5, 2, "2024-01-02 23:00:00", "status", "closed"), (6, 6, 2, "2024-01-03 01:00:00", "status", "open")]
    df = spark.createDataFrame(rows, "audit_event_id long, audit_id long, ticket_id long, created_at string, "
                                     "field_name string, value string").withColumn(
        "created_at", F.to_timestamp_ntz("created_at"))
    got = {str(r.day): (r.open_tickets, r.median_age_days) for r in T.daily_backlog(df, dt.date(2024, 1, 4)).collect()}
    # Ticket 3 has no status event, so it stays open from its creation.
    assert got == {"2024-01-01": (1, 0.0), "2024-01-02": (2, 0.5), "2024-01-03": (2, 1.0), "2024-01-04": (2, 2.0)}
