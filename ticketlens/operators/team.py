"""Team workload and resolution figures per assignee.

Two scorecards exist: the team-performance view (every row counts, the
literal ``unassigned`` is a person, a minimum of more than ten tickets, means
over positive durations) and the in-memory scorecard (``unassigned``
excluded, no minimum, totals over non-null issue keys, means over any
duration). Both aggregate per assignee first; ranks and shares are taken on
that aggregate, whose size is the number of people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.columns import duration_micros, mean_hours, round2
from ticketlens.functions.ranking import count_order, top_n

UNASSIGNED = "unassigned"


def _per_assignee(t: DataFrame) -> DataFrame:
    us = duration_micros()
    return t.where(F.col("assignee").isNotNull()).groupBy("assignee").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.count("resolved").alias("resolved_tickets"),
        mean_hours(F.when(us > 0, us)).alias("_avg_h"))


def team_performance(t: DataFrame, more_than: int = 10, top: int = 20) -> DataFrame:
    """The ``top`` busiest assignees with more than ``more_than`` rows."""
    per = _per_assignee(t).where(F.col("total_tickets") > more_than)
    per = per.select(
        "assignee", "total_tickets", "resolved_tickets",
        round2(100.0 * F.col("resolved_tickets") / F.col("total_tickets")).alias("resolution_rate"),
        round2(F.col("_avg_h")).alias("avg_resolution_hours"))
    ranked = top_n(per, count_order("total_tickets", "assignee"), top, "member_rank")
    return ranked.select("member_rank", "assignee", "total_tickets", "resolved_tickets",
                         "resolution_rate", "avg_resolution_hours")


def assignee_priority_mix(t: DataFrame, more_than: int = 10, top: int = 20) -> DataFrame:
    """Non-null priority counts for each team-performance assignee."""
    team = team_performance(t, more_than, top).select("assignee")   # at most ``top`` rows
    rows = t.where(F.col("priority").isNotNull()).join(F.broadcast(team), "assignee", "left_semi")
    return rows.groupBy("assignee", "priority").agg(F.count(F.lit(1)).alias("ticket_count"))


def active_team_size(t: DataFrame, more_than: int = 10) -> DataFrame:
    """Assignees with more than ``more_than`` rows, counted before any top cut."""
    per = t.where(F.col("assignee").isNotNull()).groupBy("assignee").agg(
        F.count(F.lit(1)).alias("n"))
    return per.agg(F.count_if(F.col("n") > more_than).alias("team_size"))


def _scorecard_all(t: DataFrame, exclude=(UNASSIGNED,)) -> DataFrame:
    rows = t.where(F.col("assignee").isNotNull() & ~F.col("assignee").isin(*exclude))
    us = duration_micros()
    per = rows.groupBy("assignee").agg(
        F.count("issue_key").alias("total_tickets"),
        F.count(us).alias("resolved_count"),
        mean_hours(us).alias("_avg_h"))
    return per.select(
        "assignee", "total_tickets", "resolved_count",
        round2(F.try_divide(100.0 * F.col("resolved_count"), F.col("total_tickets")))
        .alias("resolution_rate"),
        round2(F.col("_avg_h")).alias("avg_resolution_hours"))


def assignee_scorecard(t: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest named assignees of the in-memory scorecard."""
    ranked = top_n(_scorecard_all(t), count_order("total_tickets", "assignee"), top, "card_rank")
    return ranked.select("card_rank", "assignee", "total_tickets", "resolved_count",
                         "resolution_rate", "avg_resolution_hours")


def team_summary(t: DataFrame) -> DataFrame:
    """Number of scorecard assignees and the unweighted mean of their rounded rates."""
    return _scorecard_all(t).agg(
        F.count(F.lit(1)).alias("total_team_members"),
        F.avg("resolution_rate").alias("avg_team_resolution_rate"))


def workload_share(t: DataFrame, top: int = 8) -> DataFrame:
    """Shares of work among the ``top`` busiest named assignees (of those only)."""
    rows = t.where(F.col("assignee").isNotNull() & (F.col("assignee") != UNASSIGNED))
    per = rows.groupBy("assignee").agg(F.count(F.lit(1)).alias("ticket_count"))
    kept = top_n(per, count_order("ticket_count", "assignee"), top, "share_rank")
    total = kept.agg(F.sum("ticket_count")).scalar()   # sum over at most ``top`` rows
    return kept.select("share_rank", "assignee", "ticket_count",
                       (100.0 * F.col("ticket_count") / total).alias("percentage"))


_H = "(epoch_us(resolved) - epoch_us(created)) / 3600000000.0"
_R2 = "round_even(({x}) * 100, 0) / 100"

# SQL stating the expected result (DuckDB) over a view named ``tickets``.
TEAM_PERFORMANCE_SQL = f"""
WITH per AS (
  SELECT assignee, count(*) AS total_tickets, count(resolved) AS resolved_tickets,
         avg(CASE WHEN {_H} > 0 THEN {_H} END) AS a
  FROM tickets WHERE assignee IS NOT NULL GROUP BY assignee HAVING count(*) > 10)
SELECT CAST(row_number() OVER (ORDER BY total_tickets DESC, assignee) AS INTEGER) AS member_rank,
       assignee, total_tickets, resolved_tickets,
       {_R2.format(x="100.0 * resolved_tickets / total_tickets")} AS resolution_rate,
       {_R2.format(x="a")} AS avg_resolution_hours
FROM per ORDER BY member_rank LIMIT 20
"""

ASSIGNEE_PRIORITY_MIX_SQL = f"""
WITH team AS ({TEAM_PERFORMANCE_SQL})
SELECT assignee, priority, count(*) AS ticket_count FROM tickets
WHERE priority IS NOT NULL AND assignee IN (SELECT assignee FROM team)
GROUP BY assignee, priority
"""

ACTIVE_TEAM_SIZE_SQL = """
SELECT count(*) AS team_size FROM (
  SELECT assignee FROM tickets WHERE assignee IS NOT NULL GROUP BY assignee HAVING count(*) > 10)
"""

_SCORECARD_SQL = f"""
SELECT assignee, count(issue_key) AS total_tickets, count({_H}) AS resolved_count,
       CASE WHEN count(issue_key) > 0
            THEN {_R2.format(x="100.0 * count(" + _H + ") / count(issue_key)")} END AS resolution_rate,
       {_R2.format(x="avg(" + _H + ")")} AS avg_resolution_hours
FROM tickets WHERE assignee IS NOT NULL AND assignee <> 'unassigned' GROUP BY assignee
"""

ASSIGNEE_SCORECARD_SQL = f"""
WITH s AS ({_SCORECARD_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_tickets DESC, assignee) AS INTEGER) AS card_rank, *
FROM s ORDER BY card_rank LIMIT 10
"""

TEAM_SUMMARY_SQL = f"""
WITH s AS ({_SCORECARD_SQL})
SELECT count(*) AS total_team_members, avg(resolution_rate) AS avg_team_resolution_rate FROM s
"""

WORKLOAD_SHARE_SQL = """
WITH per AS (SELECT assignee, count(*) AS ticket_count FROM tickets
             WHERE assignee IS NOT NULL AND assignee <> 'unassigned' GROUP BY assignee),
     kept AS (SELECT CAST(row_number() OVER (ORDER BY ticket_count DESC, assignee) AS INTEGER) AS share_rank,
                     assignee, ticket_count FROM per ORDER BY share_rank LIMIT 8)
SELECT share_rank, assignee, ticket_count,
       100.0 * ticket_count / (SELECT sum(ticket_count) FROM kept) AS percentage FROM kept
"""
