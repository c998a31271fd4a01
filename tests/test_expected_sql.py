"""Every query with expected-result SQL gives the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duckdb_rows

from ticketlens import jobs
from ticketlens.operators import (bottlenecks, distributions, history, prepare, profile, questions, resolution,
                                  team, trends, versions)
from ticketlens.sources import exports
from ticketlens.streaming import monthly_volume, ticket_state

CASES = {
    "issue_type_distribution": (jobs.issue_type_distribution, distributions.ISSUE_TYPE_DISTRIBUTION_SQL),
    "issue_type_share": (jobs.issue_type_share, distributions.ISSUE_TYPE_SHARE_SQL),
    "application_distribution": (jobs.application_distribution, distributions.APPLICATION_DISTRIBUTION_SQL),
    "application_top_issues": (jobs.application_top_issues, distributions.APPLICATION_TOP_ISSUES_SQL),
    "priority_distribution": (jobs.priority_distribution, distributions.PRIORITY_DISTRIBUTION_SQL),
    "priority_status_breakdown": (jobs.priority_status_breakdown,
                                  distributions.PRIORITY_STATUS_BREAKDOWN_SQL),
    "high_priority_count": (jobs.high_priority_count, distributions.HIGH_PRIORITY_COUNT_SQL),
    "status_distribution": (jobs.status_distribution, distributions.STATUS_DISTRIBUTION_SQL),
    "dimension_summary": (jobs.dimension_summary, distributions.DIMENSION_SUMMARY_SQL),
    "resolution_stats": (jobs.resolution_stats, resolution.RESOLUTION_STATS_SQL),
    "resolution_by_application": (jobs.resolution_by_application, resolution.RESOLUTION_BY_APPLICATION_SQL),
    "resolution_by_priority": (jobs.resolution_by_priority, resolution.RESOLUTION_BY_PRIORITY_SQL),
    "resolution_by_issue_type": (jobs.resolution_by_issue_type, resolution.RESOLUTION_BY_ISSUE_TYPE_SQL),
    "resolution_rollup": (jobs.resolution_rollup, resolution.RESOLUTION_ROLLUP_SQL),
    "resolution_percentiles": (jobs.resolution_percentiles, resolution.RESOLUTION_PERCENTILES_SQL),
    "resolution_histogram": (jobs.resolution_histogram, resolution.RESOLUTION_HISTOGRAM_SQL),
    "resolution_box_summary": (jobs.resolution_box_summary, resolution.RESOLUTION_BOX_SUMMARY_SQL),
    "resolution_outliers": (jobs.resolution_outliers, resolution.RESOLUTION_OUTLIERS_SQL),
    "mean_resolution_by_priority": (jobs.mean_resolution_by_priority,
                                    resolution.MEAN_RESOLUTION_BY_PRIORITY_SQL),
    "slowest_applications": (jobs.slowest_applications, resolution.SLOWEST_APPLICATIONS_SQL),
    "team_performance": (jobs.team_performance, team.TEAM_PERFORMANCE_SQL),
    "assignee_priority_mix": (jobs.assignee_priority_mix, team.ASSIGNEE_PRIORITY_MIX_SQL),
    "active_team_size": (jobs.active_team_size, team.ACTIVE_TEAM_SIZE_SQL),
    "assignee_scorecard": (jobs.assignee_scorecard, team.ASSIGNEE_SCORECARD_SQL),
    "team_summary": (jobs.team_summary, team.TEAM_SUMMARY_SQL),
    "workload_share": (jobs.workload_share, team.WORKLOAD_SHARE_SQL),
    "monthly_volume": (jobs.monthly_volume, trends.MONTHLY_VOLUME_SQL),
    "monthly_top_issues": (jobs.monthly_top_issues, trends.MONTHLY_TOP_ISSUES_SQL),
    "monthly_top_applications": (jobs.monthly_top_applications, trends.MONTHLY_TOP_APPLICATIONS_SQL),
    "weekday_volume": (jobs.weekday_volume, trends.WEEKDAY_VOLUME_SQL),
    "hourly_volume": (jobs.hourly_volume, trends.HOURLY_VOLUME_SQL),
    "peak_times": (jobs.peak_times, trends.PEAK_TIMES_SQL),
    "issue_type_monthly_matrix": (jobs.issue_type_monthly_matrix, trends.ISSUE_TYPE_MONTHLY_MATRIX_SQL),
    "issue_type_comparison": (jobs.issue_type_comparison, trends.ISSUE_TYPE_COMPARISON_SQL),
    "stale_tickets": (jobs.stale_tickets, bottlenecks.STALE_TICKETS_SQL),
    "stale_summary": (jobs.stale_summary, bottlenecks.STALE_SUMMARY_SQL),
    "stale_by_status": (jobs.stale_by_status, bottlenecks.STALE_BY_STATUS_SQL),
    "overloaded_assignees": (jobs.overloaded_assignees, bottlenecks.OVERLOADED_ASSIGNEES_SQL),
    "status_bottlenecks": (jobs.status_bottlenecks, bottlenecks.STATUS_BOTTLENECKS_SQL),
    "longest_resolution_applications": (jobs.longest_resolution_applications,
                                        questions.LONGEST_RESOLUTION_APPLICATIONS_SQL),
    "high_priority_handlers": (jobs.high_priority_handlers, questions.HIGH_PRIORITY_HANDLERS_SQL),
    "resolved_within": (jobs.resolved_within, questions.RESOLVED_WITHIN_SQL),
    "overview": (jobs.overview, profile.OVERVIEW_SQL),
    "profile_date_range": (jobs.profile_date_range, profile.PROFILE_DATE_RANGE_SQL),
    "headline_metrics": (jobs.headline_metrics, profile.HEADLINE_METRICS_SQL),
    "preview_rows": (jobs.preview_rows, profile.PREVIEW_ROWS_SQL),
    "normalize_headers": (jobs.normalize_headers, exports.NORMALIZE_HEADERS_SQL),
    "ticket_dedup": (jobs.ticket_dedup, versions.TICKET_DEDUP_SQL),
    "duplicate_issue_keys": (jobs.duplicate_issue_keys, versions.DUPLICATE_ISSUE_KEYS_SQL),
    "ticket_upsert": (jobs.ticket_upsert, versions.TICKET_UPSERT_SQL),
    "streaming_ticket_state": (jobs.streaming_ticket_state, ticket_state.STREAMING_TICKET_STATE_SQL),
    "streaming_status_counts": (jobs.streaming_status_counts, ticket_state.STREAMING_STATUS_COUNTS_SQL),
    "streaming_monthly_volume": (jobs.streaming_monthly_volume,
                                 monthly_volume.STREAMING_MONTHLY_VOLUME_SQL),
    "prepare_tickets": (jobs.prepare_tickets, prepare.PREPARE_TICKETS_SQL),
    "resolution_drivers": (jobs.resolution_drivers, resolution.RESOLUTION_DRIVERS_SQL),
    "report_changes": (jobs.report_changes, versions.REPORT_CHANGES_SQL),
    "backlog_history": (jobs.backlog_history, trends.BACKLOG_HISTORY_SQL),
    "ticket_history": (jobs.ticket_history, history.TICKET_HISTORY_SQL),
    "time_in_status": (jobs.time_in_status, history.TIME_IN_STATUS_SQL),
    "ticket_flow": (jobs.ticket_flow, history.TICKET_FLOW_SQL),
    "bottleneck_history": (jobs.bottleneck_history, history.BOTTLENECK_HISTORY_SQL),
}

# Two-decimal results may differ by one unit in the last place when a value
# sits exactly on a rounding tie in one engine's float arithmetic.
ROUNDED = {"issue_type_distribution", "priority_distribution", "resolution_stats",
           "resolution_by_application", "resolution_by_priority", "resolution_by_issue_type",
           "resolution_rollup",
           "team_performance", "assignee_scorecard", "team_summary"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, folder):
    from conftest import data_root
    import os
    tables_dir = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    cols, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == cols, f"{df.columns} != {cols}"
    tol = 0.0100001 if name in ROUNDED else None
    assert_same_rows([tuple(r) for r in df.collect()], expected, cols, rounded_tol=tol)
