"""A report from one CSV export whose headers the caller maps to ticket columns.

The file is read by many tasks and typed once. Each section needs certain ticket
columns; a section whose column is missing is named with it and left out, and
all others are written as tables of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import bottlenecks, distributions, resolution, team, trends
from ticketlens.plans.report import report_input, write_report
from ticketlens.sources.exports import read_present_columns

BOX_COLUMNS = ("q1", "median_hours", "q3", "whisker_low", "whisker_high", "outlier_count")

#: Section -> the analysis behind it, the columns that it needs, and what is label and value in the result.
SECTIONS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...], str, str]] = {
    "issue_types": (distributions.issue_type_distribution, ("issue_type",), "issue_type", "ticket_count"),
    "applications": (distributions.application_distribution, ("application",), "application", "ticket_count"),
    "priorities": (distributions.priority_distribution, ("priority",), "priority", "ticket_count"),
    "team_rates": (team.team_performance, ("assignee", "created", "resolved"), "assignee", "resolution_rate"),
    "team_hours": (team.team_performance, ("assignee", "created", "resolved"), "assignee", "avg_resolution_hours"),
    "months": (trends.monthly_volume, ("created",), "period", "total_tickets"),
    "stale": (bottlenecks.stale_by_status, ("status", "updated"), "status", "ticket_count"),
    "resolution_box": (resolution.resolution_box_summary, ("created", "resolved"), "label", "value"),
}


def named_values(row: DataFrame, columns=BOX_COLUMNS) -> DataFrame:
    """The columns of a one-row result as rows ``(label, value)``."""
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value")) for c in columns])))


def recent_months(written: dict[str, DataFrame], last: int = 3) -> DataFrame:
    """Ticket totals of the last months, for the summary."""
    return written["months"].orderBy(F.desc("period")).limit(last).select("period", "total_tickets")


def mapped_csv_report(spark: SparkSession, csv_path: str, columns: dict[str, str], out_path: str,
                      as_of: str = bottlenecks.DEFAULT_AS_OF) -> DataFrame:
    """Write the report of one CSV file below ``out_path``; return ``section, label, value, missing_column``.

    ``columns`` maps ticket columns to headers (``{"issue_type": "Kind"}``); other
    ticket columns have their usual header. Next to the sections, the table
    ``summary`` has the totals of the last three months. A section that can't be
    built has one row, with the name of its first missing column.
    """
    tickets = report_input(read_present_columns(spark, [csv_path], columns))
    missing = {name: next((c for c in needed if c not in tickets.columns), None) for name, (_, needed, _, _) in SECTIONS.items()}
    built = [name for name in SECTIONS if missing[name] is None]
    # Sections that show different columns of one analysis: it runs for the first, the others copy that table.
    first = {name: next(n for n in built if SECTIONS[n][0] is SECTIONS[name][0]) for name in built}
    report = {}
    for name in (n for n in built if first[n] == n):
        analysis = SECTIONS[name][0]
        report[name] = analysis(tickets, as_of) if analysis is bottlenecks.stale_by_status else analysis(tickets)
    skipped = spark.createDataFrame([(name, None, None, c) for name, c in missing.items() if c],
                                    "section string, label string, value double, missing_column string")
    if not report:
        return skipped
    derived = {name: lambda written, source=first[name]: written[source] for name in built if first[name] != name}
    if "months" in report:
        derived["summary"] = recent_months
    index = write_report(report, out_path, derived=derived)
    written = {r.section: spark.read.parquet(r.location) for r in index.collect()}
    results = []
    for name in built:
        _, _, label, value = SECTIONS[name]
        rows = named_values(written[name]) if name == "resolution_box" else written[name]
        results.append(rows.select(F.lit(name).alias("section"), F.col(label).alias("label"), F.col(value).cast("double").alias("value"),
                                   F.lit(None).cast("string").alias("missing_column")))
    return reduce(DataFrame.unionByName, results, skipped)
