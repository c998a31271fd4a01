"""Breakdowns of tickets by issue type, application, priority and status.

Every breakdown is a hash aggregation with map-side partial counts, so a label
holding a third of the rows costs one partial count per task. Shares and
ranks are computed on the aggregate, never on ticket rows. Values are
compared exactly as stored (case, spaces, Unicode); ties in a ranking go to
the smaller value in code-point order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.columns import round2
from ticketlens.functions.ranking import count_order, rank_all, top_n, top_n_per_group


def label_counts(t: DataFrame, label: str, keep_null: bool = False) -> DataFrame:
    """Rows per value of ``label``; null values are dropped unless ``keep_null``."""
    rows = t if keep_null else t.where(F.col(label).isNotNull())
    return rows.groupBy(label).agg(F.count(F.lit(1)).alias("ticket_count"))


def _with_total(counts: DataFrame, total_name: str = "_total") -> DataFrame:
    """Attach the sum of all counts, evaluated once as a scalar subquery."""
    total = counts.agg(F.sum("ticket_count")).scalar()
    return counts.withColumn(total_name, total)


def issue_type_distribution(t: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` commonest issue types; percentage of all typed rows, rounded."""
    counts = _with_total(label_counts(t, "issue_type"))
    counts = counts.withColumn("percentage", round2(100.0 * F.col("ticket_count") / F.col("_total")))
    ranked = top_n(counts.drop("_total"), count_order("ticket_count", "issue_type"), top, "issue_rank")
    return ranked.select("issue_rank", "issue_type", "ticket_count", "percentage")


def issue_type_share(t: DataFrame) -> DataFrame:
    """Every issue type with its unrounded share of all rows (null types in the base)."""
    counts = label_counts(t, "issue_type")
    total = t.agg(F.count(F.lit(1))).scalar()
    return counts.select("issue_type", "ticket_count",
                         (100.0 * F.col("ticket_count") / total).alias("percentage"))


def application_distribution(t: DataFrame, top: int | None = None) -> DataFrame:
    """Tickets per application, ranked; all applications unless ``top`` is given."""
    counts = label_counts(t, "application")
    order = count_order("ticket_count", "application")
    ranked = rank_all(counts, order, "app_rank") if top is None else top_n(counts, order, top, "app_rank")
    return ranked.select("app_rank", "application", "ticket_count")


def application_top_issues(t: DataFrame, apps: int = 15, issues: int = 5) -> DataFrame:
    """The busiest applications, each with its commonest issue types.

    Null is a group at both levels. Pair counts are computed once; the kept
    applications (at most ``apps`` rows) are broadcast back onto them.
    """
    pairs = t.groupBy("application", "issue_type").agg(F.count(F.lit(1)).alias("ticket_count"))
    totals = pairs.groupBy("application").agg(F.sum("ticket_count").alias("total_issues"))
    kept = top_n(totals, count_order("total_issues", "application"), apps, "app_rank")
    kept = kept.select("app_rank", F.col("application").alias("_app"), "total_issues")
    joined = pairs.join(F.broadcast(kept), pairs["application"].eqNullSafe(kept["_app"]))
    ranked = top_n_per_group(joined, ["app_rank"], count_order("ticket_count", "issue_type"),
                             issues, "issue_rank")
    return ranked.select("app_rank", "application", "total_issues", "issue_rank", "issue_type",
                         "ticket_count")


def priority_distribution(t: DataFrame) -> DataFrame:
    """Every priority with its share of all prioritized rows, rounded."""
    counts = _with_total(label_counts(t, "priority"), "total_tickets")
    counts = counts.withColumn("percentage",
                               round2(100.0 * F.col("ticket_count") / F.col("total_tickets")))
    ranked = rank_all(counts, count_order("ticket_count", "priority"), "prio_rank")
    return ranked.select("prio_rank", "priority", "ticket_count", "percentage", "total_tickets")


def priority_status_breakdown(t: DataFrame) -> DataFrame:
    """Status counts within each priority; rows missing either are left out."""
    rows = t.where(F.col("priority").isNotNull() & F.col("status").isNotNull())
    return rows.groupBy("priority", "status").agg(F.count(F.lit(1)).alias("ticket_count"))


def priority_status_nested(t: DataFrame) -> DataFrame:
    """The breakdown nested as one status-to-count map per priority."""
    flat = priority_status_breakdown(t)
    return flat.groupBy("priority").agg(
        F.map_from_entries(F.collect_list(F.struct("status", "ticket_count"))).alias("status_counts"))


def high_priority_count(t: DataFrame, labels=("Critical", "High")) -> DataFrame:
    """Rows whose priority equals one of ``labels`` exactly; 0 when none."""
    return t.agg(F.count_if(F.col("priority").isin(*labels)).alias("high_priority_tickets"))


def status_distribution(t: DataFrame) -> DataFrame:
    """Tickets per status, ranked; the empty string is a status."""
    counts = label_counts(t, "status")
    ranked = rank_all(counts, count_order("ticket_count", "status"), "status_rank")
    return ranked.select("status_rank", "status", "ticket_count")


DIMENSIONS = ("issue_type", "priority", "status", "application")


def dimension_summary(t: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Cardinality, non-null total and commonest value of each dimension.

    One scan: the dimensions are unpivoted into (dimension, value) pairs,
    counted per pair, and summarized per dimension.
    """
    pairs = t.select(F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in dimensions])))
    counts = pairs.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    summary = counts.groupBy("dimension").agg(
        F.sum(F.when(known, F.col("n")).otherwise(F.lit(0))).cast("long").alias("non_null_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.when(~known, F.lit(1)).otherwise(F.lit(0))).alias("_has_null"),
        F.min_by("value", F.when(known, F.struct((-F.col("n")).alias("neg"), F.col("value"))))
        .alias("most_common"))
    return summary.select("dimension", "non_null_count", "distinct_count",
                          (F.col("distinct_count") + F.col("_has_null")).cast("long")
                          .alias("distinct_with_null"),
                          "most_common")


#: Columns whose spellings are brought together.
CATEGORIES = ("issue_type", "application", "priority", "status", "assignee")


def category_standards(t: DataFrame, columns: Sequence[str] = CATEGORIES) -> DataFrame:
    """``column_name, value, ticket_count, standard_value`` of every non-null value.

    Values of a column that differ only in case (of any script) or in spaces,
    tabs and line breaks at their ends belong together; the commonest is their
    standard, the least in code-point order among equals.
    """
    values = t.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
    counts = values.where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("ticket_count"))
    same = F.lower(F.trim("value", F.lit(" \t\r\n")))
    standards = counts.groupBy("column_name", same.alias("same")).agg(
        F.min_by("value", F.struct(-F.col("ticket_count"), "value")).alias("standard_value"))
    return counts.withColumn("same", same).join(standards, ["column_name", "same"]).select(
        "column_name", "value", "ticket_count", "standard_value")


def standardize_categories(t: DataFrame, standards: DataFrame, columns: Sequence[str] = CATEGORIES) -> DataFrame:
    """All rows of ``t`` with each value of ``columns`` replaced by its standard; the rest is unchanged."""
    changed = standards.where("value <> standard_value")
    for c in columns:
        new = changed.where(F.col("column_name") == c).select(F.col("value").alias("_old"), F.col("standard_value").alias("_new"))
        t = t.join(new, F.col(c) == F.col("_old"), "left").withColumn(c, F.coalesce("_new", c)).drop("_old", "_new")
    return t


# SQL stating the expected result (DuckDB) for the breakdowns, over a view named ``tickets``.
ISSUE_TYPE_DISTRIBUTION_SQL = """
WITH c AS (SELECT issue_type, count(*) AS ticket_count FROM tickets
           WHERE issue_type IS NOT NULL GROUP BY issue_type),
     s AS (SELECT *, sum(ticket_count) OVER () AS total FROM c)
SELECT CAST(row_number() OVER (ORDER BY ticket_count DESC, issue_type) AS INTEGER) AS issue_rank,
       issue_type, ticket_count,
       round_even(100.0 * ticket_count / total * 100, 0) / 100 AS percentage
FROM s ORDER BY issue_rank LIMIT 20
"""

ISSUE_TYPE_SHARE_SQL = """
SELECT issue_type, count(*) AS ticket_count,
       100.0 * count(*) / (SELECT count(*) FROM tickets) AS percentage
FROM tickets WHERE issue_type IS NOT NULL GROUP BY issue_type
"""

APPLICATION_DISTRIBUTION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, application) AS INTEGER) AS app_rank,
       application, count(*) AS ticket_count
FROM tickets WHERE application IS NOT NULL GROUP BY application
"""

APPLICATION_TOP_ISSUES_SQL = """
WITH pairs AS (SELECT application, issue_type, count(*) AS ticket_count
               FROM tickets GROUP BY application, issue_type),
     apps AS (SELECT application, sum(ticket_count) AS total_issues FROM pairs GROUP BY application),
     kept AS (SELECT CAST(row_number() OVER (ORDER BY total_issues DESC, application NULLS LAST) AS INTEGER)
                     AS app_rank, application, total_issues FROM apps
              ORDER BY app_rank LIMIT 15),
     ranked AS (SELECT k.app_rank, k.application, k.total_issues,
                       CAST(row_number() OVER (PARTITION BY k.app_rank
                            ORDER BY p.ticket_count DESC, p.issue_type NULLS LAST) AS INTEGER) AS issue_rank,
                       p.issue_type, p.ticket_count
                FROM kept k JOIN pairs p ON p.application IS NOT DISTINCT FROM k.application)
SELECT * FROM ranked WHERE issue_rank <= 5
"""

PRIORITY_DISTRIBUTION_SQL = """
WITH c AS (SELECT priority, count(*) AS ticket_count FROM tickets
           WHERE priority IS NOT NULL GROUP BY priority),
     s AS (SELECT *, CAST(sum(ticket_count) OVER () AS BIGINT) AS total_tickets FROM c)
SELECT CAST(row_number() OVER (ORDER BY ticket_count DESC, priority) AS INTEGER) AS prio_rank,
       priority, ticket_count,
       round_even(100.0 * ticket_count / total_tickets * 100, 0) / 100 AS percentage,
       total_tickets
FROM s
"""

PRIORITY_STATUS_BREAKDOWN_SQL = """
SELECT priority, status, count(*) AS ticket_count FROM tickets
WHERE priority IS NOT NULL AND status IS NOT NULL GROUP BY priority, status
"""

HIGH_PRIORITY_COUNT_SQL = """
SELECT count(*) FILTER (WHERE priority IN ('Critical', 'High')) AS high_priority_tickets FROM tickets
"""

STATUS_DISTRIBUTION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, status) AS INTEGER) AS status_rank,
       status, count(*) AS ticket_count
FROM tickets WHERE status IS NOT NULL GROUP BY status
"""

DIMENSION_SUMMARY_SQL = """
WITH pairs AS (
  SELECT 'issue_type' AS dimension, issue_type AS value FROM tickets
  UNION ALL SELECT 'priority', priority FROM tickets
  UNION ALL SELECT 'status', status FROM tickets
  UNION ALL SELECT 'application', application FROM tickets),
counts AS (SELECT dimension, value, count(*) AS n FROM pairs GROUP BY dimension, value)
SELECT dimension,
       CAST(coalesce(sum(n) FILTER (WHERE value IS NOT NULL), 0) AS BIGINT) AS non_null_count,
       count(value) AS distinct_count,
       count(value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_with_null,
       arg_min(value, (-n, value)) FILTER (WHERE value IS NOT NULL) AS most_common
FROM counts GROUP BY dimension
"""
