"""Answers to the standing analyst questions, as queries.

* which applications take longest to resolve?
* who handles most high-priority tickets?
* what share of tickets is resolved within a day?
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.columns import MICROS_PER_HOUR, duration_micros, priority_class
from ticketlens.functions.ranking import count_order, top_n
from ticketlens.operators.team import UNASSIGNED


def longest_resolution_applications(t: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` applications by mean positive duration, with their timed counts."""
    us = duration_micros()
    rows = t.where(F.col("application").isNotNull()).select("application", us.alias("_us")).where(
        F.col("_us") > 0)
    means = rows.groupBy("application").agg(
        ((F.sum(F.col("_us").cast("decimal(38,0)")) / F.count(F.lit(1))).cast("double")
         / F.lit(float(MICROS_PER_HOUR))).alias("mean_hours"),
        F.count(F.lit(1)).alias("timed_count"))
    ranked = top_n(means, [F.col("mean_hours").desc(), F.col("application").asc()], top, "app_rank")
    return ranked.select("app_rank", "application", "mean_hours", "timed_count")


def high_priority_handlers(t: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` named assignees by rows in the high priority class."""
    rows = t.where(F.col("assignee").isNotNull() & (F.col("assignee") != UNASSIGNED)
                   & (priority_class() == "high"))
    counts = rows.groupBy("assignee").agg(F.count(F.lit(1)).alias("ticket_count"))
    return top_n(counts, count_order("ticket_count", "assignee"), top, "handler_rank").select(
        "handler_rank", "assignee", "ticket_count")


def resolved_within(t: DataFrame, hours: float = 24) -> DataFrame:
    """Rows resolved within ``hours`` (and after creation), against timed and all rows."""
    us = duration_micros()
    limit = F.lit(int(hours * MICROS_PER_HOUR))
    agg = t.agg(F.count_if((us > 0) & (us <= limit)).alias("within_count"),
                F.count_if(us > 0).alias("_timed"),
                F.count(F.lit(1)).alias("_all"))
    return agg.select("within_count",
                      F.try_divide(100.0 * F.col("within_count"), F.col("_timed")).alias("pct_of_timed"),
                      F.try_divide(100.0 * F.col("within_count"), F.col("_all")).alias("pct_of_all"))


_H = "(epoch_us(resolved) - epoch_us(created)) / 3600000000.0"

# SQL stating the expected result (DuckDB) over a view named ``tickets``.
LONGEST_RESOLUTION_APPLICATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg({_H}) DESC, application) AS INTEGER) AS app_rank,
       application, avg({_H}) AS mean_hours, count(*) AS timed_count
FROM tickets WHERE application IS NOT NULL AND {_H} > 0
GROUP BY application ORDER BY app_rank LIMIT 5
"""

HIGH_PRIORITY_HANDLERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, assignee) AS INTEGER) AS handler_rank,
       assignee, count(*) AS ticket_count
FROM tickets
WHERE assignee IS NOT NULL AND assignee <> 'unassigned'
  AND (contains(lower(priority), 'high') OR contains(lower(priority), 'critical')
       OR contains(lower(priority), 'urgent'))
GROUP BY assignee ORDER BY handler_rank LIMIT 10
"""

RESOLVED_WITHIN_SQL = f"""
SELECT count(*) FILTER (WHERE {_H} > 0 AND {_H} <= 24) AS within_count,
       100.0 * count(*) FILTER (WHERE {_H} > 0 AND {_H} <= 24)
             / nullif(count(*) FILTER (WHERE {_H} > 0), 0) AS pct_of_timed,
       100.0 * count(*) FILTER (WHERE {_H} > 0 AND {_H} <= 24) / nullif(count(*), 0) AS pct_of_all
FROM tickets
"""
