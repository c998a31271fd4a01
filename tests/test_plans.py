"""Plan properties: pruned scans, pushed filters, no Python in the analyses, bounded windows."""

from __future__ import annotations

import os
import re

import pytest

from ticketlens import jobs
from ticketlens.operators import distributions
from ticketlens.sources.tables import read_tickets

# Query -> the ticket columns its scan may read. Full rankings write their
# aggregate before numbering it, so their scan is checked on the aggregate.
PRUNED = {
    "status_counts": {"status"},
    "issue_type_distribution": {"issue_type"},
    "high_priority_count": {"priority"},
    "overloaded_assignees": {"assignee", "status"},
    "stale_summary": {"status", "updated"},
    "resolution_by_priority": {"priority", "created", "resolved"},
    "monthly_volume": {"created"},
    "team_performance": {"assignee", "created", "resolved"},
    "weekday_volume": {"created"},
}

ANALYSES = sorted(set(PRUNED) - {"status_counts"}) + ["status_distribution", "application_top_issues", "resolution_rollup", "insights_list",
                             "dimension_summary", "application_distribution", "monthly_top_issues",
                             "resolution_box_summary", "ticket_dedup", "duplicate_issue_keys"]


@pytest.fixture(scope="module")
def tables(spark):
    from conftest import data_root
    return os.path.join(data_root(), "sf0.01")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def status_counts(spark, tables):
    return distributions.label_counts(read_tickets(spark, tables), "status")


@pytest.mark.parametrize("name", sorted(PRUNED))
def test_scans_read_only_needed_columns(spark, tables, name):
    df = status_counts(spark, tables) if name == "status_counts" else getattr(jobs, name)(spark, tables)
    df.collect()
    text = plan_text(df)
    # Scans of the ticket table (other scans read tables the job wrote itself).
    scans = [line for line in text.splitlines() if "tickets.parquet" in line]
    schemas = [m for line in scans for m in re.findall(r"ReadSchema: struct<([^>]*)>", line)]
    assert schemas, text
    for schema in schemas:
        cols = {part.split(":")[0] for part in schema.split(",") if part}
        assert cols <= PRUNED[name], (name, cols)


def test_stale_filter_reaches_the_scan(spark, tables):
    df = jobs.stale_tickets(spark, tables)
    df.collect()
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(status), IsNotNull(updated), LessThan(updated" in text


# Single-partition windows over other small inputs: the insight list numbers the
# union of at most thirteen rule rows.
SMALL_INPUTS = {"insights_list": "Union"}


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_and_no_single_partition_window_over_rows(spark, tables, name):
    df = getattr(jobs, name)(spark, tables)
    df.collect()
    text = plan_text(df)
    assert "Python" not in text and "ArrowEval" not in text, name
    # A window over a single partition may only see aggregated or limited rows.
    lines = text.splitlines()
    for i, line in enumerate(lines):
        # A reused exchange is listed without its input, which is checked where the exchange itself stands.
        if "Exchange SinglePartition" in line and "ReusedExchange" not in line:
            below = "\n".join(lines[i + 1:i + 4])
            allowed = ("Aggregate", "TakeOrderedAndProject", "Limit", "Window", "ShuffleQueryStage")
            extra = SMALL_INPUTS.get(name)
            assert any(a in below for a in allowed) or (extra and extra in below), (name, below)
