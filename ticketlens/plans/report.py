"""Whole reports: every analysis over one ticket table, written as section tables.

Two report flavours exist, matching the two ways the analyses are defined:

* the **chunked report** -- issue types, applications, resolution times,
  team, trends, priorities, bottlenecks, then the threshold insights and the
  title-page figures;
* the **in-memory report** -- overview, shares, priorities, statuses,
  applications, resolution distribution (percentiles, histogram, box plot,
  outliers), scorecard, workload and time trends, with the in-memory
  conventions (any-sign durations, sample deviation, ``unassigned`` left out).

A report is a ``dict`` of lazy DataFrames. The ticket table is materialized
once (written to the checkpoint folder) so the sections read a compact
columnar copy instead of re-reading the source for each section.
``write_report`` writes one table per section and returns an index of what
was written. ``summary_cut`` keeps what the written summary shows, and
``chart_series`` holds the data behind each chart in one long table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.ranking import count_order, top_n
from ticketlens.sources.staging import load_staged_tickets
from ticketlens.operators import (bottlenecks, distributions, insights, prepare, profile, resolution,
                                  team, trends)

CHUNKED_SECTIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "issue_type_distribution": distributions.issue_type_distribution,
    "application_top_issues": distributions.application_top_issues,
    "resolution_stats": resolution.resolution_stats,
    "resolution_by_application": resolution.resolution_by_application,
    "resolution_by_priority": resolution.resolution_by_priority,
    "team_performance": team.team_performance,
    "assignee_priority_mix": team.assignee_priority_mix,
    "active_team_size": team.active_team_size,
    "monthly_volume": trends.monthly_volume,
    "monthly_top_issues": trends.monthly_top_issues,
    "monthly_top_applications": trends.monthly_top_applications,
    "priority_distribution": distributions.priority_distribution,
    "priority_status_breakdown": distributions.priority_status_breakdown,
    "stale_summary": bottlenecks.stale_summary,
    "stale_by_status": bottlenecks.stale_by_status,
    "overloaded_assignees": bottlenecks.overloaded_assignees,
    "status_bottlenecks": bottlenecks.status_bottlenecks,
    "dimension_summary": distributions.dimension_summary,
    "headline_metrics": profile.headline_metrics,
}

MEMORY_SECTIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "overview": profile.overview,
    "issue_type_share": distributions.issue_type_share,
    "priority_distribution": distributions.priority_distribution,
    "high_priority_count": distributions.high_priority_count,
    "status_distribution": distributions.status_distribution,
    "application_distribution": distributions.application_distribution,
    "resolution_percentiles": resolution.resolution_percentiles,
    "resolution_histogram": resolution.resolution_histogram,
    "resolution_box_summary": resolution.resolution_box_summary,
    "resolution_outliers": resolution.resolution_outliers,
    "mean_resolution_by_priority": resolution.mean_resolution_by_priority,
    "slowest_applications": resolution.slowest_applications,
    "assignee_scorecard": team.assignee_scorecard,
    "team_summary": team.team_summary,
    "workload_share": team.workload_share,
    "monthly_volume": lambda t: trends.monthly_volume(t, last=None),
    "weekday_volume": trends.weekday_volume,
    "hourly_volume": trends.hourly_volume,
    "peak_times": trends.peak_times,
    "issue_type_monthly_matrix": trends.issue_type_monthly_matrix,
}

# Columns every section reads; the materialized copy keeps only these.
REPORT_COLUMNS = ("issue_id", "issue_key", "issue_type", "application", "priority", "status",
                  "assignee", "created", "updated", "resolved")


def _required(sections: dict, t: DataFrame) -> dict[str, DataFrame]:
    """Each section's DataFrame; one that reads a ticket column missing from ``t`` is skipped."""
    absent = set(REPORT_COLUMNS) - set(t.columns)
    built = {}
    for name, fn in sections.items():
        try:
            df = fn(t)
            df.schema   # resolves the plan only; runs no job
        except AnalysisException as error:
            if (error.getMessageParameters() or {}).get("objectName", "").strip("`") not in absent:
                raise
            continue
        built[name] = df
    return built


def report_input(t: DataFrame, materialized: bool = True) -> DataFrame:
    """The report's ticket table, pruned to the columns the sections read."""
    cols = [c for c in REPORT_COLUMNS if c in t.columns]
    slim = t.select(*cols)
    return prepare.materialize(slim) if materialized else slim


def chunked_report(t: DataFrame, as_of: str = bottlenecks.DEFAULT_AS_OF,
                   materialized: bool = True, sections=None) -> dict[str, DataFrame]:
    """The chunked-report sections (all, or the named ones) and what the insights read.

    The insights read the other sections; ``write_report`` evaluates them on
    the written section tables (see ``DERIVED``), so no analysis runs twice.
    """
    base = report_input(t, materialized)
    chosen = CHUNKED_SECTIONS if sections is None else {
        n: fn for n, fn in CHUNKED_SECTIONS.items() if n in sections}
    report = _required(chosen, base)
    if "stale_summary" in report:
        report["stale_summary"] = bottlenecks.stale_summary(base, as_of)
    if "stale_by_status" in report:
        report["stale_by_status"] = bottlenecks.stale_by_status(base, as_of)
    rule_inputs = insights.rule_sections_fns(as_of)
    return report | _required({name: fn for name, fn in rule_inputs.items() if name not in report}, base)


# Sections the written summary shows (the insights add what they read).
SUMMARY_SECTIONS = ("issue_type_distribution", "application_top_issues", "resolution_stats",
                    "resolution_by_priority", "team_performance", "monthly_volume",
                    "monthly_top_issues", "stale_summary", "overloaded_assignees",
                    "status_bottlenecks")


def report_insights(sections: dict[str, DataFrame]) -> DataFrame:
    """The ordered insight list, from the rules whose sections the report has."""
    return insights.collect_fired(sections, insights.answerable(sections))


# Sections computed from other sections after those are written.
DERIVED = {"insights": report_insights}


def memory_report(t: DataFrame, materialized: bool = True) -> dict[str, DataFrame]:
    """All in-memory-report sections, plus the prepared table's derived columns."""
    base = report_input(t, materialized)
    report = _required(MEMORY_SECTIONS, base)
    return report | _required({"prepared_tickets": prepare.prepare_tickets}, base)


def write_report(report: dict[str, DataFrame], path: str, fmt: str = "parquet",
                 derived: dict | None = None, parallelism: int = 8) -> DataFrame:
    """Write one table per section below ``path``; return (section, row_count, location).

    Sections are independent jobs, submitted ``parallelism`` at a time so
    small sections do not wait on each other. ``derived`` sections are then
    computed from the written tables.
    """
    spark = next(iter(report.values())).sparkSession
    base = path.rstrip("/")

    def write_one(item):
        name, df = item
        location = f"{base}/{name}"
        writer = df.write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = writer.option("header", True)
        writer.save(location)
        return name, location

    def reader(location):
        r = spark.read.format(fmt)
        return (r.option("header", True).option("inferSchema", True) if fmt == "csv" else r).load(location)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        written = dict(pool.map(write_one, report.items()))
        for name, fn in (derived or {}).items():
            tables = {n: reader(loc) for n, loc in written.items()}
            written[name] = write_one((name, fn(tables)))[1]
        counts = pool.map(lambda item: (item[0], int(reader(item[1]).count()), item[1]),
                          written.items())
        rows = list(counts)
    return spark.createDataFrame(rows, "section string, row_count long, location string")


# What the written summary shows of each chunked section.
def summary_cut(report: dict[str, DataFrame], name_width: int = 30) -> dict[str, DataFrame]:
    """The cut of each section that the written summary shows."""
    cut = {}
    if "issue_type_distribution" in report:
        cut["issue_types"] = report["issue_type_distribution"].where(F.col("issue_rank") <= 10)
    if "application_top_issues" in report:
        cut["applications"] = report["application_top_issues"].where(
            (F.col("app_rank") <= 5) & (F.col("issue_rank") <= 3))
    for name in ("resolution_stats", "resolution_by_priority", "stale_summary", "insights"):
        if name in report:
            cut[name] = report[name]
    if "team_performance" in report:
        cut["team"] = report["team_performance"].where(F.col("member_rank") <= 10).withColumn(
            "assignee", F.substring("assignee", 1, name_width))
    if "monthly_volume" in report and "monthly_top_issues" in report:
        # A month without typed tickets keeps its total.
        months = report["monthly_volume"].orderBy(F.col("period").desc()).limit(3).select("period", "total_tickets")
        cut["recent_months"] = months.join(
            report["monthly_top_issues"].where(F.col("issue_rank") <= 2), "period", "left")
    if "overloaded_assignees" in report:
        cut["overloaded_assignees"] = report["overloaded_assignees"].where(F.col("load_rank") <= 5)
    if "status_bottlenecks" in report:
        cut["status_bottlenecks"] = report["status_bottlenecks"].where(F.col("status_rank") <= 3)
    return cut


def memory_summary_cut(report: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The in-memory report's summary: overview, ten commonest types, resolution distribution."""
    cut = {}
    if "overview" in report:
        cut["overview"] = report["overview"]
    if "issue_type_share" in report:
        cut["issue_types"] = top_n(report["issue_type_share"],
                                   count_order("ticket_count", "issue_type"), 10, "issue_rank")
    if "resolution_percentiles" in report:
        cut["resolution_percentiles"] = report["resolution_percentiles"]
    return cut


def _series(df: DataFrame, chart: str, series: str, position, label, value) -> DataFrame:
    return df.select(F.lit(chart).alias("chart"), F.lit(series).alias("series"),
                     position.cast("int").alias("position"), label.cast("string").alias("label"),
                     value.cast("double").alias("value"))


def _month_number(period):
    """Months since the year 0 of a ``yyyy-MM`` period: puts the points of a series in order."""
    return (F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int") - 1).cast("int")


def chart_series(t: DataFrame, materialized: bool = True) -> DataFrame:
    """The data behind every report chart as (chart, series, position, label, value)."""
    base = report_input(t, materialized)
    c = F.col
    parts = [
        _series(distributions.issue_type_distribution(base), "issue_types", "tickets",
                c("issue_rank"), c("issue_type"), c("ticket_count")),
        _series(distributions.application_top_issues(base).where(c("issue_rank") == 1),
                "applications", "tickets", c("app_rank"), c("application"), c("total_issues")),
        _series(resolution.resolution_by_priority(base), "resolution_by_priority", "mean_hours",
                F.lit(0), c("priority"), c("mean_hours")),
        _series(trends.monthly_volume(base, last=None), "monthly_volume", "tickets",
                _month_number(c("period")), c("period"), c("total_tickets")),
        _series(distributions.priority_distribution(base), "priorities", "tickets",
                c("prio_rank"), c("priority"), c("ticket_count")),
        _series(distributions.status_distribution(base), "statuses", "tickets",
                c("status_rank"), c("status"), c("ticket_count")),
        _series(resolution.resolution_histogram(base), "resolution_histogram", "tickets",
                c("bin"), F.format_string("%.2f", c("lower_hours")), c("ticket_count")),
        _series(resolution.mean_resolution_by_priority(base), "mean_resolution_by_priority",
                "mean_hours", c("prio_rank"), c("priority"), c("mean_hours")),
        _series(resolution.slowest_applications(base), "slowest_applications", "mean_hours",
                c("app_rank"), c("application"), c("mean_hours")),
        _series(team.workload_share(base), "workload", "percentage",
                c("share_rank"), c("assignee"), c("percentage")),
        _series(trends.weekday_volume(base), "weekday_volume", "tickets",
                c("day_index"), c("day_name"), c("ticket_count")),
        _series(trends.hourly_volume(base), "hourly_volume", "tickets",
                c("created_hour"), c("created_hour"), c("ticket_count")),
    ]
    box = F.array(*[F.struct(F.lit(name).alias("label"), c(name).alias("value"))
                    for name in ("whisker_low", "q1", "median_hours", "q3", "whisker_high")])
    parts.append(_series(resolution.resolution_box_summary(base).select(F.posexplode(box).alias("at", "point")),
                         "resolution_box", "hours", c("at"), c("point.label"), c("point.value")))
    bars = F.array(*[F.struct(F.lit(name).alias("series"), c(name).cast("double").alias("value"))
                     for name in ("total_tickets", "resolution_rate", "avg_resolution_hours")])
    cards = team.assignee_scorecard(base).select("card_rank", "assignee", F.explode(bars).alias("bar"))
    parts.append(cards.select(F.lit("scorecard").alias("chart"), c("bar.series").alias("series"),
                              c("card_rank").cast("int").alias("position"), c("assignee").alias("label"),
                              c("bar.value").alias("value")))
    # The type trend chart shows the five types with most tickets.
    top_types = distributions.issue_type_distribution(base, top=5).select("issue_type", "issue_rank")
    matrix = trends.issue_type_monthly_matrix(base).join(F.broadcast(top_types), "issue_type")
    parts.append(matrix.select(F.lit("issue_type_trend").alias("chart"),
                               c("issue_type").alias("series"), _month_number(c("period")).alias("position"),
                               c("period").alias("label"), c("ticket_count").cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_from_exports(spark, csv_folder: str, out_path: str, flavour: str = "chunked",
                        staging_mode: str = "auto", fmt: str = "parquet",
                        as_of: str = bottlenecks.DEFAULT_AS_OF,
                        columns: dict[str, str] | None = None) -> DataFrame:
    """One call from a folder of CSV exports to written report tables.

    The exports are read through the staging rules (staged to Parquet above
    1 GiB in automatic mode, next to the source folder), the chosen report is
    computed, and one table per section is written below ``out_path``.
    ``columns`` names the header of a ticket column where it is not the usual
    one (``{"application": "Component"}``); sections that need a column which
    the exports lack are left out. Returns the index of written sections.
    """
    tickets = load_staged_tickets(spark, csv_folder, mode=staging_mode, columns=columns or {})
    if flavour == "memory":
        return write_report(memory_report(tickets), out_path, fmt)
    sections = chunked_report(tickets, as_of)
    return write_report(sections, out_path, fmt, derived=DERIVED if insights.answerable(sections) else None)
