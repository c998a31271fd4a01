"""Backlog bottlenecks: stale tickets, overloaded assignees, piled-up statuses.

Three status tests are used on purpose: "open" compares the lower-cased
status exactly with the closed words and treats a null status as open; "stale"
needs a non-null status that is not exactly closed and an update older than
the threshold; "active" drops any status that contains a closed word. The
reference time ``as_of`` is an argument so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.columns import is_active_status, is_open, is_stale, micros_between
from ticketlens.functions.ranking import count_order, top_n

DEFAULT_AS_OF = "2025-10-01 00:00:00"


def stale_tickets(t: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Open tickets with no update for more than ``days`` before ``as_of``."""
    rows = t.where(is_stale(as_of, days))
    since = micros_between(F.col("updated"), F.lit(as_of).cast("timestamp_ntz"))
    return rows.select("issue_id", "issue_key", "status", "assignee", "updated",
                       (since / F.lit(86_400_000_000.0)).alias("days_since_update"))


def stale_summary(t: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Number of stale rows (0 when none) and the threshold used."""
    return t.agg(F.count_if(is_stale(as_of, days)).alias("stale_total"),
                 F.lit(days).cast("int").alias("threshold_days"))


def stale_by_status(t: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30,
                    top: int = 5) -> DataFrame:
    """The ``top`` statuses holding most stale rows."""
    counts = t.where(is_stale(as_of, days)).groupBy("status").agg(
        F.count(F.lit(1)).alias("ticket_count"))
    return top_n(counts, count_order("ticket_count", "status"), top, "status_rank").select(
        "status_rank", "status", "ticket_count")


def overloaded_assignees(t: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` assignees holding most open rows; ``unassigned`` counts."""
    counts = t.where(F.col("assignee").isNotNull() & is_open()).groupBy("assignee").agg(
        F.count(F.lit(1)).alias("open_tickets"))
    return top_n(counts, count_order("open_tickets", "assignee"), top, "load_rank").select(
        "load_rank", "assignee", "open_tickets")


def status_bottlenecks(t: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` active statuses by rows, in their stored spelling."""
    counts = t.where(is_active_status()).groupBy("status").agg(
        F.count(F.lit(1)).alias("ticket_count"))
    return top_n(counts, count_order("ticket_count", "status"), top, "status_rank").select(
        "status_rank", "status", "ticket_count")


_STALE = ("status IS NOT NULL AND lower(status) NOT IN ('closed', 'resolved', 'done') "
          "AND updated IS NOT NULL AND updated < TIMESTAMP '2025-10-01 00:00:00' - INTERVAL 30 DAY")

# SQL stating the expected result (DuckDB) over a view named ``tickets``.
STALE_TICKETS_SQL = f"""
SELECT issue_id, issue_key, status, assignee, updated,
       (epoch_us(TIMESTAMP '2025-10-01 00:00:00') - epoch_us(updated)) / 86400000000.0 AS days_since_update
FROM tickets WHERE {_STALE}
"""

STALE_SUMMARY_SQL = f"""
SELECT count(*) FILTER (WHERE {_STALE}) AS stale_total, CAST(30 AS INTEGER) AS threshold_days FROM tickets
"""

STALE_BY_STATUS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, status) AS INTEGER) AS status_rank,
       status, count(*) AS ticket_count
FROM tickets WHERE {_STALE} GROUP BY status ORDER BY status_rank LIMIT 5
"""

OVERLOADED_ASSIGNEES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, assignee) AS INTEGER) AS load_rank,
       assignee, count(*) AS open_tickets
FROM tickets
WHERE assignee IS NOT NULL
  AND (status IS NULL OR lower(status) NOT IN ('closed', 'resolved', 'done'))
GROUP BY assignee ORDER BY load_rank LIMIT 10
"""

STATUS_BOTTLENECKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, status) AS INTEGER) AS status_rank,
       status, count(*) AS ticket_count
FROM tickets
WHERE status IS NOT NULL AND status <> ''
  AND NOT regexp_matches(lower(status), 'closed|resolved|done')
GROUP BY status ORDER BY status_rank LIMIT 10
"""
