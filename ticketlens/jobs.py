"""One entry point per query: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the tables it needs from ``tables_dir`` (a folder holding
``tickets.parquet``, ``ticket_updates.parquet`` and ``export_files.parquet``)
and applies one operator with its standard parameters. Jobs that persist
tables (staging, merges, streaming state) write below the shared folder named
by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import (bottlenecks, distributions, history, insights, prepare, profile,
                                  questions, resolution, shifts, survival, team, trends, versions)
from ticketlens.plans import application_reports as reports_by_application
from ticketlens.plans import incremental, nightly, report
from ticketlens.session import work_path
from ticketlens.sources import exports, staging, storage
from ticketlens.sources.tables import read_export_files, read_ticket_updates, read_tickets
from ticketlens.streaming import monthly_volume as monthly_volume_stream
from ticketlens.streaming import ticket_state
from ticketlens.streaming.feeds import read_stream, state_folder

AS_OF = bottlenecks.DEFAULT_AS_OF


def _t(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_tickets(spark, tables_dir)


# Breakdowns.
def issue_type_distribution(spark, tables_dir):
    """The twenty commonest issue types with their share of typed tickets."""
    return distributions.issue_type_distribution(_t(spark, tables_dir))


def issue_type_share(spark, tables_dir):
    """Every issue type with its unrounded share of all tickets."""
    return distributions.issue_type_share(_t(spark, tables_dir))


def application_distribution(spark, tables_dir):
    """Tickets per application, fully ranked."""
    return distributions.application_distribution(_t(spark, tables_dir))


def application_top_issues(spark, tables_dir):
    """The fifteen busiest applications with their five commonest issue types."""
    return distributions.application_top_issues(_t(spark, tables_dir))


def priority_distribution(spark, tables_dir):
    """Tickets per priority with their share of prioritized tickets."""
    return distributions.priority_distribution(_t(spark, tables_dir))


def priority_status_breakdown(spark, tables_dir):
    """Status counts within each priority."""
    return distributions.priority_status_breakdown(_t(spark, tables_dir))


def high_priority_count(spark, tables_dir):
    """Tickets labelled exactly Critical or High."""
    return distributions.high_priority_count(_t(spark, tables_dir))


def status_distribution(spark, tables_dir):
    """Tickets per status, ranked."""
    return distributions.status_distribution(_t(spark, tables_dir))


def dimension_summary(spark, tables_dir):
    """Cardinality and commonest value of type, priority, status and application."""
    return distributions.dimension_summary(_t(spark, tables_dir))


# Resolution times.
def resolution_stats(spark, tables_dir):
    """Overall statistics of positive resolution times."""
    return resolution.resolution_stats(_t(spark, tables_dir))


def resolution_by_application(spark, tables_dir):
    """Statistics for the ten applications with most timed tickets."""
    return resolution.resolution_by_application(_t(spark, tables_dir))


def resolution_by_priority(spark, tables_dir):
    """Statistics for every priority label."""
    return resolution.resolution_by_priority(_t(spark, tables_dir))


def resolution_by_issue_type(spark, tables_dir):
    """Statistics for every issue type."""
    return resolution.resolution_by_issue_type(_t(spark, tables_dir))


def resolution_rollup(spark, tables_dir):
    """Overall, per-application and per-priority statistics in one result."""
    return resolution.resolution_rollup(_t(spark, tables_dir))


def resolution_percentiles(spark, tables_dir):
    """Distribution of any-sign resolution times with quartiles and upper percentiles."""
    return resolution.resolution_percentiles(_t(spark, tables_dir))


def resolution_histogram(spark, tables_dir):
    """Fifty equal-width bins of resolution time."""
    return resolution.resolution_histogram(_t(spark, tables_dir))


def resolution_box_summary(spark, tables_dir):
    """Box-plot summary of resolution time."""
    return resolution.resolution_box_summary(_t(spark, tables_dir))


def resolution_outliers(spark, tables_dir):
    """Tickets outside the box-plot fences."""
    return resolution.resolution_outliers(_t(spark, tables_dir))


def mean_resolution_by_priority(spark, tables_dir):
    """Mean resolution time per priority, fastest first."""
    return resolution.mean_resolution_by_priority(_t(spark, tables_dir))


def slowest_applications(spark, tables_dir):
    """The ten applications with the longest mean resolution time."""
    return resolution.slowest_applications(_t(spark, tables_dir))


def approx_resolution_quantiles(spark, tables_dir):
    """Sketch-based median and upper percentiles per application."""
    return resolution.approx_resolution_quantiles(_t(spark, tables_dir))


def resolution_drivers(spark, tables_dir):
    """Combinations of values that cost the most resolution time beyond the average."""
    return resolution.resolution_drivers(_t(spark, tables_dir))


# Team.
def team_performance(spark, tables_dir):
    """Workload and resolution figures of the twenty busiest assignees."""
    return team.team_performance(_t(spark, tables_dir))


def assignee_priority_mix(spark, tables_dir):
    """Priority counts of the team-performance assignees."""
    return team.assignee_priority_mix(_t(spark, tables_dir))


def active_team_size(spark, tables_dir):
    """Assignees with more than ten tickets."""
    return team.active_team_size(_t(spark, tables_dir))


def assignee_scorecard(spark, tables_dir):
    """The ten busiest named assignees of the in-memory scorecard."""
    return team.assignee_scorecard(_t(spark, tables_dir))


def team_summary(spark, tables_dir):
    """Team size and mean member resolution rate."""
    return team.team_summary(_t(spark, tables_dir))


def workload_share(spark, tables_dir):
    """Shares of work among the eight busiest named assignees."""
    return team.workload_share(_t(spark, tables_dir))


# Trends.
def monthly_volume(spark, tables_dir):
    """Tickets per month for the last twenty-four observed months."""
    return trends.monthly_volume(_t(spark, tables_dir))


def monthly_top_issues(spark, tables_dir):
    """The three commonest issue types per kept month."""
    return trends.monthly_top_issues(_t(spark, tables_dir))


def monthly_top_applications(spark, tables_dir):
    """The three commonest applications per kept month."""
    return trends.monthly_top_applications(_t(spark, tables_dir))


def weekday_volume(spark, tables_dir):
    """Tickets per weekday, seven rows from Monday."""
    return trends.weekday_volume(_t(spark, tables_dir))


def hourly_volume(spark, tables_dir):
    """Tickets per hour of day."""
    return trends.hourly_volume(_t(spark, tables_dir))


def peak_times(spark, tables_dir):
    """Busiest weekday and hour."""
    return trends.peak_times(_t(spark, tables_dir))


def issue_type_monthly_matrix(spark, tables_dir):
    """Zero-filled month-by-type counts."""
    return trends.issue_type_monthly_matrix(_t(spark, tables_dir))


def issue_type_comparison(spark, tables_dir):
    """Monthly Bug and Feature Request counts side by side."""
    return trends.issue_type_comparison(_t(spark, tables_dir))


def approx_dimension_cardinality(spark, tables_dir):
    """Sketch estimates of distinct assignees and applications per month."""
    return trends.approx_dimension_cardinality(_t(spark, tables_dir))


def monthly_volume_forecast(spark, tables_dir):
    """Trend-and-season forecast of the next six months' volume."""
    return trends.monthly_volume_forecast(_t(spark, tables_dir))


# Bottlenecks.
def stale_tickets(spark, tables_dir):
    """Open tickets without an update for thirty days."""
    return bottlenecks.stale_tickets(_t(spark, tables_dir), AS_OF)


def stale_summary(spark, tables_dir):
    """Number of stale open tickets."""
    return bottlenecks.stale_summary(_t(spark, tables_dir), AS_OF)


def stale_by_status(spark, tables_dir):
    """The five statuses holding most stale tickets."""
    return bottlenecks.stale_by_status(_t(spark, tables_dir), AS_OF)


def overloaded_assignees(spark, tables_dir):
    """The ten assignees holding most open tickets."""
    return bottlenecks.overloaded_assignees(_t(spark, tables_dir))


def status_bottlenecks(spark, tables_dir):
    """The ten commonest active statuses."""
    return bottlenecks.status_bottlenecks(_t(spark, tables_dir))


# Questions.
def longest_resolution_applications(spark, tables_dir):
    """The five applications with the longest mean positive resolution time."""
    return questions.longest_resolution_applications(_t(spark, tables_dir))


def high_priority_handlers(spark, tables_dir):
    """The ten named assignees with most high-class tickets."""
    return questions.high_priority_handlers(_t(spark, tables_dir))


def resolved_within(spark, tables_dir):
    """Share of tickets resolved within 24 hours."""
    return questions.resolved_within(_t(spark, tables_dir))


# Profile.
def profile_schema(spark, tables_dir):
    """Columns of the ticket table with positions and types."""
    return profile.profile_schema(_t(spark, tables_dir))


def profile_nulls(spark, tables_dir):
    """Null count of every column."""
    return profile.profile_nulls(_t(spark, tables_dir))


def profile_date_columns(spark, tables_dir):
    """Columns whose names mark them as dates."""
    return profile.profile_date_columns(_t(spark, tables_dir))


def profile_date_range(spark, tables_dir):
    """Span of the first date-named column."""
    return profile.profile_date_range(_t(spark, tables_dir))


def data_info(spark, tables_dir):
    """Type, null count and date flag of every column."""
    return profile.data_info(_t(spark, tables_dir))


def preview_rows(spark, tables_dir):
    """The first five rows in a fixed order."""
    return profile.preview_rows(_t(spark, tables_dir))


def overview(spark, tables_dir):
    """Headline counts of the in-memory report."""
    return profile.overview(_t(spark, tables_dir))


def headline_metrics(spark, tables_dir):
    """Title-page figures of the report."""
    return profile.headline_metrics(_t(spark, tables_dir))


# Insights.
def _rule_job(rule_id):
    rule = getattr(insights, f"insight_{rule_id}")

    def job(spark, tables_dir):
        return rule(_t(spark, tables_dir), AS_OF)
    job.__name__ = f"insight_{rule_id}"
    job.__doc__ = rule.__doc__
    return job


insight_top_issue_type = _rule_job("top_issue_type")
insight_issue_concentration = _rule_job("issue_concentration")
insight_top_application = _rule_job("top_application")
insight_application_concentration = _rule_job("application_concentration")
insight_slow_resolution = _rule_job("slow_resolution")
insight_resolution_skew = _rule_job("resolution_skew")
insight_priority_inversion = _rule_job("priority_inversion")
insight_workload_concentration = _rule_job("workload_concentration")
insight_low_resolution_rate = _rule_job("low_resolution_rate")
insight_volume_rising = _rule_job("volume_rising")
insight_volume_falling = _rule_job("volume_falling")
insight_stale_backlog = _rule_job("stale_backlog")
insight_overloaded_assignee = _rule_job("overloaded_assignee")


def insights_list(spark, tables_dir):
    """Every fired rule in report order, the first five marked for the summary."""
    return insights.insights(_t(spark, tables_dir), AS_OF)


# Exports, staging and versions. These jobs persist tables below the shared
# folder named by ``spark.checkpoint.dir`` (one folder per job and input).
def land_exports(spark, tables_dir) -> str:
    """Write the export rows as CSV files (unchanged bytes); return their folder.

    The folder is named for the table's contents: unchanged exports are not
    written or compared again, and a removed or changed one never lingers.
    """
    files = read_export_files(spark, tables_dir)
    count, tag = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("file_name", "content"))).first()
    root = storage.qualified(spark, f"{work_path(spark, 'exports', tables_dir)}/{count}-{(tag or 0) % (1 << 64):016x}")
    if not storage.exists(spark, f"{root}/_LANDED"):
        exports.land_export_files(files, f"{root}/files").agg(F.count(F.lit(1))).collect()
        landed = len(storage.list_files(spark, f"{root}/files"))
        if landed != count:
            raise RuntimeError(f"{landed} of {count} export files are in {root}/files; is it on shared storage?")
        storage.write_text(spark, f"{root}/_LANDED", str(count))
    return f"{root}/files"


def csv_ingest(spark, tables_dir):
    """Typed ticket records of every export file, bound by normalized header."""
    return exports.csv_ingest(spark, land_exports(spark, tables_dir))


def normalize_headers(spark, tables_dir):
    """Each export file's header columns with their normalized names."""
    return exports.normalize_headers(read_export_files(spark, tables_dir))


def date_parse_report(spark, tables_dir):
    """Missing, parsed and failed timestamp fields per file and column."""
    fields, files = exports.read_export_fields(spark, land_exports(spark, tables_dir))
    return exports.date_parse_report(fields, files)


def validate_exports(spark, tables_dir):
    """Split export records into a clean table and a quarantine table with reasons.

    Returns the paths of the two tables and the counts read, accepted and
    quarantined. Both tables record the landed files they came from; while
    those files are unchanged, the existing tables are reused.
    """
    folder = land_exports(spark, tables_dir)
    root = work_path(spark, "validated", tables_dir)
    sources = storage.list_files(spark, folder)
    clean, bad = (storage.current_version(spark, f"{root}/{part}")
                  for part in ("accepted", "quarantine"))
    reuse = clean and bad and all(
        (storage.read_json(spark, f"{path}/_MANIFEST.json") or {}).get("files") == sources
        for path in (clean, bad))
    if not reuse:
        fields, _ = exports.read_export_fields(spark, folder)
        # Parse and check once; both tables are then cut from the written copy.
        checked = prepare.materialize(exports.validate_records(fields))
        manifest = {"files": sources}
        clean = storage.write_version(exports.accepted(checked), f"{root}/accepted", manifest=manifest)
        bad = storage.write_version(exports.quarantined(checked), f"{root}/quarantine",
                                    manifest=manifest)
    n_clean, n_bad = spark.read.parquet(clean).count(), spark.read.parquet(bad).count()
    summary = {"read": n_clean + n_bad, "accepted": n_clean, "quarantined": n_bad}
    storage.write_json(spark, f"{root}/_COUNTS.json", summary)
    return {"accepted_path": clean, "quarantine_path": bad, "counts": summary}


def export_validation(spark, tables_dir):
    """Quarantined export records with the first reason they fail."""
    return spark.read.parquet(validate_exports(spark, tables_dir)["quarantine_path"])


def profile_size(spark, tables_dir):
    """Size on storage and exact record count of the landed exports."""
    folder = land_exports(spark, tables_dir)
    size = sum(f["size"] for f in storage.list_files(spark, folder))
    records = exports.csv_ingest(spark, folder).agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        F.lit(size).cast("long").alias("size_bytes"),
        (F.lit(size) / F.lit(float(1 << 20))).alias("size_mb"),
        (F.lit(size) / F.lit(float(1 << 30))).alias("size_gb"),
        records.alias("row_count"),
        (F.lit(size) / F.lit(float(1 << 30)) > 1).alias("staging_advised"))


def stage_tickets(spark, tables_dir):
    """Convert the exports into a staged Parquet table and read it back."""
    return staging.stage_tickets(spark, land_exports(spark, tables_dir),
                                 work_path(spark, "staged", tables_dir))


def load_staged_tickets(spark, tables_dir):
    """Tickets through the staged copy (staging forced), reusing a current copy."""
    return staging.load_staged_tickets(spark, land_exports(spark, tables_dir), mode="forced",
                                       staged_root=work_path(spark, "staged", tables_dir))


def incremental_export_load(spark, tables_dir):
    """Append export files in arrival order and return the load log."""
    folder = land_exports(spark, tables_dir)
    files = read_export_files(spark, tables_dir).select("file_name", "exported_at")
    return staging.incremental_export_load(spark, files, folder,
                                           work_path(spark, "incremental", tables_dir))


def _write_merged(root: str, merged: DataFrame) -> DataFrame:
    """Publish a merge of the input tables as the current version of the table at ``root``."""
    return merged.sparkSession.read.parquet(storage.write_version(merged, root))


def ticket_dedup(spark, tables_dir):
    """One current row per issue, written as the deduplicated table."""
    root = work_path(spark, "deduplicated", tables_dir)
    path = storage.write_version(versions.ticket_dedup(_t(spark, tables_dir)), root)
    return spark.read.parquet(path)


def duplicate_issue_keys(spark, tables_dir):
    """Issue keys in more than one staged row."""
    return versions.duplicate_issue_keys(_t(spark, tables_dir))


def ticket_upsert(spark, tables_dir):
    """The update feed merged into the staged tickets, newest version per issue."""
    feed = read_ticket_updates(spark, tables_dir)
    return _write_merged(work_path(spark, "upserted", tables_dir), versions.ticket_upsert(_t(spark, tables_dir), feed))


def export_merge(spark, tables_dir):
    """Accepted export records upserted into the staged tickets by issue key."""
    accepted = spark.read.parquet(validate_exports(spark, tables_dir)["accepted_path"])
    files = read_export_files(spark, tables_dir).select("file_name", "exported_at")
    return _write_merged(work_path(spark, "merged", tables_dir),
                         versions.export_merge(_t(spark, tables_dir), accepted, files))


def standardize_categories(spark, tables_dir):
    """Spellings of each category with their standard; also writes the cleaned ticket table."""
    t = _t(spark, tables_dir)
    standards = storage.materialize(distributions.category_standards(t))
    storage.write_version(distributions.standardize_categories(t, standards), work_path(spark, "standardized", tables_dir))
    return standards


def report_changes(spark, tables_dir):
    """Issues with each value before and after the update feed is merged."""
    tickets = _t(spark, tables_dir)
    return versions.report_changes(versions.ticket_dedup(tickets),
                                   versions.ticket_upsert(tickets, read_ticket_updates(spark, tables_dir)))


def backlog_history(spark, tables_dir):
    """Issues opened, closed and left open in every month."""
    return trends.backlog_history(versions.ticket_dedup(_t(spark, tables_dir)))


def export_column_types(spark, tables_dir):
    """What every column of the raw exports holds, over all files and records."""
    return exports.export_column_types(spark, land_exports(spark, tables_dir))


def resolution_survival(spark, tables_dir):
    """Resolution times with open issues counted; also writes every application's whole curve."""
    counts = storage.materialize(survival.duration_counts(versions.ticket_dedup(_t(spark, tables_dir)), AS_OF))
    curves = storage.write_version(survival.survival_curves(counts), work_path(spark, "survival", tables_dir))
    return survival.resolution_survival(counts, spark.read.parquet(curves))


def volume_shifts(spark, tables_dir):
    """Months in which an application or issue type began to bring more or fewer tickets."""
    return shifts.volume_shifts(_t(spark, tables_dir))


# Histories. Each job writes the history table anew and works on that copy.
def ticket_history(spark, tables_dir):
    """Every version of every issue with the time it was valid."""
    versions_of = history.ticket_history(_t(spark, tables_dir), read_ticket_updates(spark, tables_dir))
    return spark.read.parquet(storage.write_version(versions_of, work_path(spark, "history", tables_dir)))


def time_in_status(spark, tables_dir):
    """How long issues stay in each status before they move on."""
    return history.time_in_status(ticket_history(spark, tables_dir))


def ticket_flow(spark, tables_dir):
    """Moves of issues between statuses and between people."""
    return history.ticket_flow(ticket_history(spark, tables_dir))


def bottleneck_history(spark, tables_dir):
    """The bottleneck report as it stood on each day of the last quarter."""
    return history.bottleneck_history(ticket_history(spark, tables_dir))


# Streaming. Each job runs its stream until the available input is processed
# (a restart resumes from the checkpoint) and returns the table it maintains.
def _stream_dirs(spark, kind: str, tables_dir: str, table: str) -> tuple[str, str]:
    root = state_folder(spark, work_path(spark, f"stream-{kind}", tables_dir), tables_dir, table)
    return f"{root}/table", f"{root}/checkpoint"


def streaming_ticket_state(spark, tables_dir):
    """Current version of every issue from the update feed read as a stream."""
    table, checkpoint = _stream_dirs(spark, "issue-table", tables_dir, "ticket_updates")
    feed = read_stream(spark, tables_dir, "ticket_updates")
    ticket_state.ticket_state_query(feed, table, checkpoint).awaitTermination()
    return ticket_state.read_ticket_state(spark, table, read_ticket_updates(spark, tables_dir))


def streaming_status_counts(spark, tables_dir):
    """Issues per current status, kept from the update feed read as a stream."""
    table, checkpoint = _stream_dirs(spark, "status-table", tables_dir, "ticket_updates")
    feed = read_stream(spark, tables_dir, "ticket_updates")
    ticket_state.status_count_query(feed, table, checkpoint).awaitTermination()
    return ticket_state.read_status_counts(spark, table)


def streaming_monthly_volume(spark, tables_dir):
    """Tickets per creation month with the ticket table read as a stream."""
    table, checkpoint = _stream_dirs(spark, "monthly-volume", tables_dir, "tickets")
    tickets = read_stream(spark, tables_dir, "tickets")
    monthly_volume_stream.monthly_volume_query(tickets, table, checkpoint).awaitTermination()
    return monthly_volume_stream.read_monthly_volume(spark, table)


# Prepared table and whole reports.
def prepare_tickets(spark, tables_dir):
    """Duration, calendar fields and priority class of every ticket row."""
    return prepare.prepare_tickets(_t(spark, tables_dir))


def _report_tickets(spark, tables_dir) -> DataFrame:
    """The staged tickets with the landed export records merged in by key.

    Every issue counts once, in its newest version; tickets and records
    without a key stay as they are. The exports are read
    through the staging rules (staged above 1 GiB, otherwise read as CSV).
    """
    folder = land_exports(spark, tables_dir)
    landed = staging.load_staged_tickets(spark, folder, mode="auto",
                                         staged_root=work_path(spark, "staged", tables_dir))
    tickets, cols = _t(spark, tables_dir), list(report.REPORT_COLUMNS)
    files = read_export_files(spark, tables_dir).select("file_name", "exported_at")
    merged = versions.export_merge(tickets, landed, files).select(*cols)
    for rows in (tickets, landed):
        merged = merged.unionByName(rows.where("issue_key is null").select(*cols))
    return merged


def chunked_report(spark, tables_dir):
    """Seven analyses, insights and headline figures over tickets and exports; written tables."""
    sections = report.chunked_report(_report_tickets(spark, tables_dir), AS_OF)
    return report.write_report(sections, work_path(spark, "report-chunked", tables_dir),
                               derived=report.DERIVED)


def incremental_report(spark, tables_dir):
    """The export report from partial results kept for each file; only new and changed files are read."""
    root, files = work_path(spark, "report-incremental", tables_dir), read_export_files(spark, tables_dir)
    # Files that are there already stay as they are, so an unchanged file is never read again.
    names = {r.file_name for r in exports.land_export_files(files, f"{root}/files").select("file_name").collect()}
    return incremental.incremental_report(spark, f"{root}/files", root, names)


NIGHTLY_AS_OF = "2026-01-01 00:00:00"


def nightly_refresh(spark, tables_dir):
    """Merge exports and feed into the ticket table, then report load, speed and stale work per application."""
    root, files = work_path(spark, "nightly", tables_dir), read_export_files(spark, tables_dir)
    fields, _ = exports.read_export_fields(spark, land_exports(spark, tables_dir))
    checked = storage.materialize(nightly.check_records(fields))
    storage.write_version(nightly.set_aside(checked), f"{root}/quarantine")
    merged = versions.merge_sources(_t(spark, tables_dir), read_ticket_updates(spark, tables_dir), exports.accepted(checked), files)
    return nightly.application_status(_write_merged(f"{root}/tickets", merged), NIGHTLY_AS_OF)


def application_reports(spark, tables_dir):
    """A full report for every application, each in a folder of its own."""
    reports = reports_by_application.application_reports(_t(spark, tables_dir), AS_OF)
    return reports_by_application.write_reports(reports, work_path(spark, "report-applications", tables_dir))


def memory_report(spark, tables_dir):
    """The in-memory report's sections over the ticket table; written tables."""
    sections = report.memory_report(_t(spark, tables_dir))
    return report.write_report(sections, work_path(spark, "report-memory", tables_dir))


def report_summary_cut(spark, tables_dir):
    """The summary's cut of the chunked report, written as JSON tables."""
    sections = report.chunked_report(_t(spark, tables_dir), AS_OF, sections=report.SUMMARY_SECTIONS)
    full = report.write_report(sections, work_path(spark, "report-chunked", tables_dir) + "-summary",
                               derived=report.DERIVED)
    written = {r.section: spark.read.parquet(r.location) for r in full.collect()}
    return report.write_report(report.summary_cut(written),
                               work_path(spark, "report-summary", tables_dir), fmt="json")


def chart_series(spark, tables_dir):
    """The data behind every report chart, in one long table."""
    return report.chart_series(_t(spark, tables_dir))
