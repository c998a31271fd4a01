"""Reports by application against the report queries over that application's tickets alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ticketlens import jobs
from ticketlens.operators import bottlenecks, distributions, insights, resolution, team, trends
from ticketlens.plans.application_reports import application_reports, read_report
from ticketlens.session import work_path
from ticketlens.sources.tables import read_tickets

SECTIONS = {
    "issue_types": (distributions.issue_type_distribution, "issue_type", "ticket_count"),
    "priorities": (distributions.priority_distribution, "priority", "ticket_count"),
    "team": (team.team_performance, "assignee", "total_tickets"),
    "team_rates": (team.team_performance, "assignee", "resolution_rate"),
    "months": (trends.monthly_volume, "period", "total_tickets"),
    "stale": (bottlenecks.stale_by_status, "status", "ticket_count"),
    "overloaded": (bottlenecks.overloaded_assignees, "assignee", "open_tickets"),
    "insights": (insights.insights, "rule_id", "value"),
}


def alone(t):
    """The report of a table as if it held one application."""
    want = {(s, r[label]): r[value] for s, (fn, label, value) in SECTIONS.items() for r in fn(t).collect()}
    stats = resolution.resolution_stats(t).collect()
    return want | {("resolution", name): value for row in stats for name, value in row.asDict().items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_each_report_equals_the_queries_over_its_tickets(spark, request, folder):
    tables = request.getfixturevalue(folder)
    tickets = read_tickets(spark, tables).cache()
    sizes = {r.application: r["count"] for r in tickets.groupBy("application").count().collect()}
    rows = jobs.application_reports(spark, tables).collect()
    assert {r.application for r in rows} == set(sizes)
    assert len({(r.application, r.section, r.label) for r in rows}) == len(rows)
    ranked = sorted(sizes, key=sizes.get)
    for app in {ranked[0], ranked[len(ranked) // 2], ranked[-1], None} & set(sizes):
        want = alone(tickets.where(F.col("application").eqNullSafe(F.lit(app))))
        assert {(r.section, r.label): r.value for r in rows if r.application == app} == pytest.approx(want), app
        one = read_report(spark, work_path(spark, "report-applications", tables), app)
        assert len(one.inputFiles()) >= 1
        assert {(r.section, r.label): r.value for r in one.collect()} == pytest.approx(want), app
        assert "PartitionFilters: [isnotnull(report" in one._jdf.queryExecution().toString()
    tickets.unpersist()


def test_names_that_differ_little_and_empty_tables(spark, tiny_dir):
    tickets = read_tickets(spark, tiny_dir).limit(40)
    names = F.array(F.lit("Shop"), F.lit("shop"), F.lit("shop "), F.lit(""), F.lit(None))
    rows = tickets.withColumn("application", F.explode(names))
    found = application_reports(rows).collect()
    reports = {}
    for r in found:
        if (r.section, r.label) != ("insights", "top_application"):
            reports.setdefault(r.application, set()).add((r.section, r.label, r.value))
    assert set(reports) == {"Shop", "shop", "shop ", "", None}
    assert len({frozenset(r) for r in reports.values()}) == 1
    assert application_reports(tickets.where("false")).collect() == []
