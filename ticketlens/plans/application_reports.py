"""A full report for every application in one run.

Tickets are counted once, by application and label, for all sections together.
These counts are small however many tickets an application has, and every
section and insight follows from them, with the rules of the report over the
whole table. Each report is written to a folder of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.columns import duration_micros, is_open, is_stale, mean_hours, period, priority_class, round2
from ticketlens.functions.ranking import count_order, top_n_per_group
from ticketlens.operators.bottlenecks import DEFAULT_AS_OF
from ticketlens.operators.insights import collect_fired
from ticketlens.operators.resolution import STAT_COLUMNS, duration_stats, with_duration
from ticketlens.sources import storage

BY = ("application",)


def label_figures(t: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Figures of each application by ``kind`` of label; rows without a label of a kind are left out.

    The kind ``all`` has one row per application, with an empty label.
    """
    us = duration_micros()
    labels = {"issue_type": F.col("issue_type"), "priority": F.col("priority"), "status": F.col("status"),
              "assignee": F.col("assignee"), "month": period(), "priority_class": priority_class(), "all": F.lit("")}
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), label.alias("label")) for kind, label in labels.items()])
    rows = t.select("application", F.when(us > 0, us).alias("took"), F.col("resolved").isNotNull().alias("resolved"),
                    is_open().alias("open"), is_stale(as_of).alias("stale"), F.inline(pairs))
    return rows.where("label is not null").groupBy("application", "kind", "label").agg(
        F.count(F.lit(1)).alias("ticket_count"), F.count_if("resolved").alias("resolved_tickets"),
        F.count_if("open").alias("open_tickets"), F.count_if("stale").alias("stale_tickets"), mean_hours(F.col("took")).alias("mean_hours"))


def report_sections(figures: DataFrame, stats: DataFrame) -> dict[str, DataFrame]:
    """The analyses of every application, named and cut as those of a whole table.

    ``figures`` comes from ``label_figures``; ``stats`` has the resolution times by application.
    """
    def of(kind: str, name: str) -> DataFrame:
        return figures.where(F.col("kind") == kind).withColumnRenamed("label", name)

    def top(rows: DataFrame, count: str, name: str, n: int, rank: str) -> DataFrame:
        return top_n_per_group(rows, BY, count_order(count, name), n, rank)

    types, everything = of("issue_type", "issue_type"), of("all", "nothing")
    typed = types.groupBy(F.col("application").alias("of")).agg(F.sum("ticket_count").alias("typed"))
    classes = of("priority_class", "class").groupBy("application").agg(
        *[round2(F.max(F.when(F.col("class") == c, F.col("mean_hours")))).alias(f"{c}_mean") for c in ("high", "low")])
    rate = round2(100.0 * F.col("resolved_tickets") / F.col("ticket_count"))
    return {
        "issue_type_distribution": top(types, "ticket_count", "issue_type", 20, "issue_rank")
        .join(typed, F.col("application").eqNullSafe(F.col("of")))
        .withColumn("percentage", round2(100.0 * F.col("ticket_count") / F.col("typed"))),
        "priority_distribution": of("priority", "priority"),
        "application_top_issues": everything.select("application", F.lit(1).alias("app_rank"), F.lit(1).alias("issue_rank"),
                                                    F.col("ticket_count").alias("total_issues")),
        "resolution_stats": stats,
        "priority_class_means": classes,
        "team_performance": top(of("assignee", "assignee").where("ticket_count > 10"), "ticket_count", "assignee", 20, "member_rank")
        .withColumn("resolution_rate", rate).withColumnRenamed("ticket_count", "total_tickets"),
        "monthly_volume": top_n_per_group(of("month", "period"), BY, [F.col("period").desc()], 24, "back")
        .withColumnRenamed("ticket_count", "total_tickets"),
        "stale_summary": everything.withColumnRenamed("stale_tickets", "stale_total"),
        "stale_by_status": top(of("status", "status").where("stale_tickets > 0"), "stale_tickets", "status", 5, "status_rank"),
        "overloaded_assignees": top(of("assignee", "assignee").where("open_tickets > 0"), "open_tickets", "assignee", 10, "load_rank"),
    }


def application_reports(t: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The report of every application as rows of ``application, section, label, value``.

    Applications are compared exactly, and tickets without one get a report too.
    A section has a row for each row of its analysis (resolution: for each
    column), and none where the analysis has none.
    """
    figures = storage.materialize(label_figures(t, as_of))
    stats = storage.materialize(duration_stats(with_duration(t, BY), BY))
    found = report_sections(figures, stats)
    found["insights"] = collect_fired(found, by=BY)
    found["resolution"] = stats.select("application", F.inline(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("figure")) for c in STAT_COLUMNS])))
    shown = (("issue_types", "issue_type_distribution", "issue_type", "ticket_count"),
             ("priorities", "priority_distribution", "priority", "ticket_count"),
             ("resolution", "resolution", "name", "figure"),
             ("team", "team_performance", "assignee", "total_tickets"),
             ("team_rates", "team_performance", "assignee", "resolution_rate"),
             ("months", "monthly_volume", "period", "total_tickets"),
             ("stale", "stale_by_status", "status", "stale_tickets"),
             ("overloaded", "overloaded_assignees", "assignee", "open_tickets"),
             ("insights", "insights", "rule_id", "value"))
    return reduce(DataFrame.unionByName, [
        found[analysis].select("application", F.lit(section).alias("section"), F.col(label).alias("label"), F.col(value).cast("double").alias("value"))
        for section, analysis, label, value in shown])


def _folder(application: Column) -> Column:
    """Names may be long, empty or differ in case alone, so folders are named by digest."""
    return F.coalesce(F.concat(F.lit("app-"), F.sha2(application, 256)), F.lit("none"))


def write_reports(reports: DataFrame, root: str) -> DataFrame:
    """Write each application's report to its own folder below ``root``; return all of them."""
    rows = reports.withColumn("report", _folder(F.col("application"))).repartition("report")
    storage.write_version(rows, root, partition_by=["report"])
    return storage.read_version(reports.sparkSession, root).drop("report")


def read_report(spark: SparkSession, root: str, application: str | None) -> DataFrame:
    """One application's report; no other application's files are read."""
    name = F.lit(application).cast("string")
    return storage.read_version(spark, root).where(F.col("report") == _folder(name)).drop("report")
