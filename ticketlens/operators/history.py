"""Histories of issues: their versions over time, how long they stay in a state, and where they go next.

``ticket_history`` makes one row for every version of an issue with the time it
was valid. Repeats of a version are combined before the shuffle. The other
operators read such a history. A *stay* is a longest run of versions with the
same value in a column (null is a value): it lasts until the first version with
another one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.columns import MICROS_PER_HOUR, is_active_status, is_closed, is_open, micros_between
from ticketlens.functions.quantiles import exact_quantiles
from ticketlens.functions.ranking import count_order, top_n_per_group
from ticketlens.operators.versions import SHARED_COLUMNS

VALUES = tuple(c for c in SHARED_COLUMNS if c not in ("issue_id", "updated"))


def _of_issue():
    """The versions of an issue in order; one without a time comes first."""
    return Window.partitionBy("issue_id").orderBy(F.col("valid_from").asc_nulls_first())


def ticket_history(t: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of every issue with ``valid_from``, ``valid_to`` and ``is_current``.

    A version is a distinct ``updated`` of an issue. Where several rows share
    it, a feed row beats a ticket row and the latest ``exported_at`` wins.
    """
    staged = t.select(*SHARED_COLUMNS, F.lit(False).alias("from_feed"), F.lit(None).cast("timestamp_ntz").alias("exported_at"))
    rows = staged.unionByName(feed.select(*SHARED_COLUMNS, F.lit(True).alias("from_feed"), "exported_at"))
    versions = rows.groupBy("issue_id", F.col("updated").alias("valid_from")).agg(
        F.max_by(F.struct(*VALUES), F.struct("from_feed", "exported_at")).alias("of"))
    following = F.lead("valid_from").over(_of_issue())
    return versions.select("issue_id", *[F.col(f"of.{c}").alias(c) for c in VALUES], "valid_from", following.alias("valid_to"),
                           following.isNull().alias("is_current"))


def stays(history: DataFrame, column: str) -> DataFrame:
    """``issue_id, value, valid_from, moved_at, next_value, returns`` of every stay.

    ``moved_at`` and ``next_value`` are null for a stay that hasn't ended.
    ``returns`` tells whether the next value is one that the issue had before.
    """
    value, order = F.col("value"), _of_issue()
    versions = history.select("issue_id", "valid_from", F.col(column).alias("value"))
    first = F.row_number().over(order) == 1
    starts = versions.withColumn("starts", first | ~value.eqNullSafe(F.lag("value").over(order))).where("starts")
    # An issue's stays with one value, numbered: all but the first are returns.
    before = Window.partitionBy("issue_id", "value").orderBy(F.col("valid_from").asc_nulls_first())
    numbered = starts.withColumn("again", F.row_number().over(before) > 1)
    return numbered.select("issue_id", "value", "valid_from", F.lead("valid_from").over(order).alias("moved_at"),
                           F.lead("value").over(order).alias("next_value"), F.lead("again").over(order).alias("returns"))


def _with_medians(groups: DataFrame, timed: DataFrame, keys: list[str]) -> DataFrame:
    """``groups`` with the exact ``median_hours`` of the microseconds ``stayed`` in ``timed``."""
    medians = exact_quantiles(timed, keys, "stayed", [0.5], ["median"]).select(*[F.col(k).alias(f"of_{k}") for k in keys], "median")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys])
    return groups.join(medians, same, "left").withColumn("median_hours", F.col("median") / float(MICROS_PER_HOUR))


def time_in_status(history: DataFrame) -> DataFrame:
    """Number and total, mean and median length of the ended stays in each status."""
    ended = stays(history, "status").where("moved_at is not null and valid_from is not null").select(
        F.col("value").alias("status"), micros_between("valid_from", "moved_at").alias("stayed"))
    total = F.sum(F.col("stayed").cast("decimal(38,0)")).cast("double") / float(MICROS_PER_HOUR)
    groups = ended.groupBy("status").agg(F.count(F.lit(1)).alias("stay_count"), total.alias("total_hours"))
    return _with_medians(groups, ended, ["status"]).select(
        "status", "stay_count", "total_hours", (F.col("total_hours") / F.col("stay_count")).alias("mean_hours"), "median_hours")


def ticket_flow(history: DataFrame, dimensions=("status", "assignee")) -> DataFrame:
    """Moves between values: how many, by how many issues, how many returns, and the stay before them."""
    moves = reduce(DataFrame.unionByName, [
        stays(history, name).where("moved_at is not null").select(
            F.lit(name).alias("dimension"), F.col("value").alias("from_value"), F.col("next_value").alias("to_value"),
            "issue_id", "returns", micros_between("valid_from", "moved_at").alias("stayed")) for name in dimensions])
    keys = ["dimension", "from_value", "to_value"]
    # An issue's moves are counted first, so that issues need no distinct count.
    issues = moves.groupBy(*keys, "issue_id").agg(F.count(F.lit(1)).alias("moves"), F.count_if("returns").alias("returned"))
    groups = issues.groupBy(*keys).agg(F.sum("moves").alias("move_count"), F.count(F.lit(1)).alias("issue_count"),
                                       F.sum("returned").alias("return_count"))
    return _with_medians(groups, moves, keys).select(*keys, "move_count", "issue_count", "return_count", "median_hours")


FIRST_DAY, LAST_DAY = "2025-10-01", "2026-01-01"


def bottleneck_history(history: DataFrame, first: str = FIRST_DAY, last: str = LAST_DAY, days: int = 30) -> DataFrame:
    """The bottleneck sections as they stood at every midnight from ``first`` to ``last``.

    A version counts on the days from its start to the next version's; for stale
    work, from ``days`` after its start. Such a span of days is two events, +1 where
    it begins and -1 after it ends. Events are summed for each label and day before
    days are filled in, so the work does not grow with the length of the spans.
    """
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    midnight = lambda moment: F.col(moment).cast("date").cast("timestamp_ntz") == F.col(moment)
    # The first midnight not before a version starts, and the first one after which it is stale.
    begins = F.when(midnight("valid_from"), F.col("valid_from").cast("date")).otherwise(F.date_add(F.col("valid_from").cast("date"), 1))
    ends = F.when(F.col("valid_to").isNull(), F.date_add(end, 1)).when(
        midnight("valid_to"), F.col("valid_to").cast("date")).otherwise(F.date_add(F.col("valid_to").cast("date"), 1))
    stale = F.date_add(F.col("valid_from").cast("date"), days + 1)
    waits = F.col("status").isNotNull() & ~is_closed()

    def span(section, label, counts, since):
        return F.when(counts, F.struct(F.lit(section).alias("section"), label.cast("string").alias("label"), since.alias("since")))

    spans = F.array(
        span("stale", F.lit(None), waits & F.col("valid_from").isNotNull(), stale),
        span("stale_statuses", F.col("status"), waits & F.col("valid_from").isNotNull(), stale),
        span("overloaded", F.col("assignee"), F.col("assignee").isNotNull() & is_open(), F.coalesce(begins, start)),
        span("active_statuses", F.col("status"), is_active_status(), F.coalesce(begins, start)))
    counted = history.select(F.inline(F.array_compact(spans)), ends.alias("until")).select(
        "section", "label", F.greatest("since", start).alias("since"), F.least("until", F.date_add(end, 1)).alias("until")).where("since < until")
    events = counted.select("section", "label", F.inline(F.array(
        F.struct(F.col("since").alias("day"), F.lit(1).alias("step")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("step")))))
    steps = events.groupBy("section", "label", "day").agg(F.sum("step").alias("step"))
    of_label = Window.partitionBy("section", "label").orderBy("day")
    levels = steps.select("section", "label", "day", F.sum("step").over(of_label).alias("ticket_count"),
                          F.coalesce(F.lead("day").over(of_label), F.date_add(end, 1)).alias("until")).where("ticket_count > 0")
    daily = levels.select("section", "label", "ticket_count", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"))
    ranked = top_n_per_group(daily.where("section <> 'stale'"), ["section", "day"], count_order("ticket_count", "label"), 10, "position")
    ranked = ranked.where((F.col("section") != "stale_statuses") | (F.col("position") <= 5))
    # The number of stale tickets has a row on every day, 0 included.
    calendar = history.sparkSession.range(1).select(F.explode(F.sequence(start, end)).alias("day"))
    stale_days = calendar.join(daily.where("section = 'stale'").select("day", "ticket_count"), "day", "left").select(
        "day", F.lit("stale").alias("section"), F.lit(1).alias("position"), F.lit(None).cast("string").alias("label"),
        F.coalesce("ticket_count", F.lit(0)).alias("ticket_count"))
    return stale_days.unionByName(ranked.select("day", "section", "position", "label", "ticket_count"))


# SQL stating the expected result (DuckDB) over views named ``tickets`` and ``ticket_updates``.
TICKET_HISTORY_SQL = """
WITH c AS (
  SELECT issue_id, issue_key, issue_type, application, priority, status, assignee, created, resolved, updated,
         0 AS src, CAST(NULL AS TIMESTAMP) AS exported_at FROM tickets
  UNION ALL
  SELECT issue_id, issue_key, issue_type, application, priority, status, assignee, created, resolved, updated,
         1, exported_at FROM ticket_updates),
v AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY issue_id, updated ORDER BY src DESC, exported_at DESC) = 1)
SELECT issue_id, issue_key, issue_type, application, priority, status, assignee, created, resolved, updated AS valid_from,
       lead(updated) OVER o AS valid_to, lead(issue_id) OVER o IS NULL AS is_current
FROM v WINDOW o AS (PARTITION BY issue_id ORDER BY updated NULLS FIRST)
"""


def _stays_sql(column: str) -> str:
    return f"""
  SELECT issue_id, value, valid_from, lead(valid_from) OVER o AS moved_at, lead(value) OVER o AS next_value,
         lead(issue_id) OVER o IS NULL AS is_last FROM (
    SELECT issue_id, {column} AS value, valid_from,
           row_number() OVER w = 1 OR {column} IS DISTINCT FROM lag({column}) OVER w AS starts
    FROM h WINDOW w AS (PARTITION BY issue_id ORDER BY valid_from NULLS FIRST)) WHERE starts
  WINDOW o AS (PARTITION BY issue_id ORDER BY valid_from NULLS FIRST)"""


_HOURS = "(epoch_us(moved_at) - epoch_us(valid_from)) / 3600000000.0"
TIME_IN_STATUS_SQL = f"""
WITH h AS ({TICKET_HISTORY_SQL}), s AS ({_stays_sql("status")})
SELECT value AS status, count(*) AS stay_count, sum({_HOURS}) AS total_hours, avg({_HOURS}) AS mean_hours,
       quantile_cont({_HOURS}, 0.5) AS median_hours
FROM s WHERE NOT is_last AND valid_from IS NOT NULL GROUP BY value
"""

TICKET_FLOW_SQL = f"""
WITH h AS ({TICKET_HISTORY_SQL}),
s AS (SELECT 'status' AS dimension, * FROM ({_stays_sql("status")})
      UNION ALL SELECT 'assignee', * FROM ({_stays_sql("assignee")})),
m AS (SELECT *, EXISTS (SELECT 1 FROM s AS e WHERE e.dimension = s.dimension AND e.issue_id = s.issue_id
                        AND e.value IS NOT DISTINCT FROM s.next_value AND (e.valid_from IS NULL OR e.valid_from < s.moved_at)) AS again
      FROM s WHERE NOT is_last)
SELECT dimension, value AS from_value, next_value AS to_value, count(*) AS move_count, count(DISTINCT issue_id) AS issue_count,
       count(*) FILTER (WHERE again) AS return_count,
       quantile_cont({_HOURS}, 0.5) FILTER (WHERE valid_from IS NOT NULL) AS median_hours
FROM m GROUP BY ALL
"""

BOTTLENECK_HISTORY_SQL = f"""
WITH h AS ({TICKET_HISTORY_SQL}),
d AS (SELECT CAST(range AS DATE) AS day FROM range(TIMESTAMP '2025-10-01', TIMESTAMP '2026-01-02', INTERVAL 1 DAY)),
v AS (SELECT day, lower(status) IN ('closed', 'resolved', 'done') AS closed, h.* FROM d JOIN h
      ON (valid_from IS NULL OR valid_from <= day) AND (valid_to IS NULL OR valid_to > day)),
stale AS (SELECT * FROM v WHERE NOT closed AND valid_from < day - INTERVAL 30 DAY),
c AS (SELECT day, 'stale_statuses' AS section, status AS label, count(*) AS n, 5 AS top FROM stale GROUP BY ALL
      UNION ALL SELECT day, 'overloaded', assignee, count(*), 10 FROM v
      WHERE assignee IS NOT NULL AND NOT coalesce(closed, false) GROUP BY ALL
      UNION ALL SELECT day, 'active_statuses', status, count(*), 10 FROM v
      WHERE status <> '' AND NOT regexp_matches(lower(status), 'closed|resolved|done') GROUP BY ALL)
SELECT day, 'stale' AS section, CAST(1 AS INTEGER) AS position, CAST(NULL AS VARCHAR) AS label,
       (SELECT count(*) FROM stale WHERE stale.day = d.day) AS ticket_count FROM d
UNION ALL
SELECT day, section, CAST(position AS INTEGER), label, n FROM (
  SELECT *, row_number() OVER (PARTITION BY day, section ORDER BY n DESC, label) AS position FROM c) WHERE position <= top
"""
