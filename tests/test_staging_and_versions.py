"""Staging, incremental loads, merges and streaming state: restart and replay behaviour."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from ticketlens.operators import versions
from ticketlens.sources import exports, staging, storage
from ticketlens.streaming import monthly_volume as monthly_stream
from ticketlens.streaming import ticket_state

HEADER = "Issue Key,Issue id,Issue Type,Application,Priority,Status,Assignee,Created,Updated,Resolved,Summary"


def export_rows(spark, files):
    # Made-up export files for the test.
    return spark.createDataFrame(
        [(name, at, HEADER + "\n" + "".join(line + "\n" for line in lines))
         for name, at, lines in files],
        "file_name string, exported_at timestamp_ntz, content string")


FILES = [
    ("t1.csv", dt.datetime(2025, 10, 2), ["K-1,1,Bug,Portal,High,Open,ana,2025-01-01 10:00:00,2025-01-02 10:00:00,,one",
                                          "K-2,2,Task,Billing,Low,Closed,bo,2025-01-03 10:00:00,2025-01-04 10:00:00,2025-01-04 10:00:00,two"]),
    ("t2.csv", dt.datetime(2025, 10, 3), []),
    ("t0.csv", dt.datetime(2025, 10, 1), ["K-1,1,Bug,Portal,High,Closed,ana,2025-01-01 10:00:00,2025-01-05 10:00:00,2025-01-05 10:00:00,one again",
                                          " K-3,3,Bug,Portal,High,Open,ana,not a date,,,bad key"]),
]


def test_stage_reuse_and_restage(spark, scratch):
    source = os.path.join(scratch, "exports")
    exports.land_export_files(export_rows(spark, FILES), source).collect()
    root = os.path.join(scratch, "staged")
    first = staging.load_staged_tickets(spark, source, mode="forced", staged_root=root)
    assert first.count() == 4
    live = storage.current_version(spark, root)
    again = staging.load_staged_tickets(spark, source, mode="forced", staged_root=root)
    assert again.count() == 4 and storage.current_version(spark, root) == live   # reused
    # A changed source file restages.
    changed = FILES[:2] + [("t0.csv", FILES[2][1], FILES[2][2][:1])]
    exports.land_export_files(export_rows(spark, changed), source).collect()
    third = staging.load_staged_tickets(spark, source, mode="forced", staged_root=root)
    assert third.count() == 3 and storage.current_version(spark, root) != live
    # A copy without its completion mark counts as absent.
    os.remove(os.path.join(storage.current_version(spark, root).replace("file:", ""), "_SUCCESS"))
    assert staging.staged_copy_is_current(spark, source, root) is None
    # Automatic mode below the threshold reads the CSV directly; same rows either way.
    direct = staging.load_staged_tickets(spark, source, mode="auto", staged_root=root)
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, third.collect()))


def test_incremental_load_restarts_without_duplicates(spark, scratch):
    source = os.path.join(scratch, "exports")
    files = export_rows(spark, FILES)
    exports.land_export_files(files, source).collect()
    target = os.path.join(scratch, "incremental")
    listing = files.select("file_name", "exported_at")
    # A first run that only sees the earliest file, as if stopped after it.
    staging.incremental_export_load(spark, listing.where(F.col("file_name") == "t0.csv"), source, target)
    log = staging.incremental_export_load(spark, listing, source, target)
    staging.incremental_export_load(spark, listing, source, target)
    got = {r.file_name: r.records_loaded for r in log.collect()}
    assert got == {"t0.csv": 2, "t1.csv": 2, "t2.csv": 0}
    assert log.count() == 3
    data = staging.read_incremental_table(spark, target)
    assert data.count() == 4
    assert data.groupBy("file_name", "record_no").count().where("count > 1").count() == 0


def test_incremental_load_of_empty_exports_and_a_stop_before_the_log(spark, scratch, monkeypatch):
    source, target = os.path.join(scratch, "exports"), os.path.join(scratch, "incremental")
    files = export_rows(spark, FILES)
    exports.land_export_files(files, source).collect()
    listing = files.select("file_name", "exported_at")
    first = staging.incremental_export_load(spark, listing.where("file_name = 't2.csv'"), source, target)
    assert [(r.file_name, r.records_loaded) for r in first.collect()] == [("t2.csv", 0)]
    assert staging.read_incremental_table(spark, target).count() == 0
    staging.incremental_export_load(spark, listing, source, target)
    # As if the run had stopped after writing the records: no file is logged, and all are loaded again.
    monkeypatch.setattr(staging, "read_load_log", lambda spark, path: spark.createDataFrame([], staging.LOG_SCHEMA))
    staging.incremental_export_load(spark, listing, source, target)
    assert staging.read_incremental_table(spark, target).count() == 4


def test_replaced_versions_are_deleted_with_the_process(spark, scratch, monkeypatch):
    monkeypatch.setattr(storage, "_COPIES", [])
    root = os.path.join(scratch, "table")
    for n in range(3):
        storage.write_version(spark.range(n), root)
    assert len(storage.list_dirs(spark, root)) == 3
    storage.remove_copies()
    assert len(storage.list_dirs(spark, root)) == 1 and storage.read_version(spark, root).count() == 2


def test_export_merge_newest_wins_and_is_idempotent(spark, scratch):
    source = os.path.join(scratch, "exports")
    files = export_rows(spark, FILES)
    exports.land_export_files(files, source).collect()
    fields, _ = exports.read_export_fields(spark, source)
    accepted = exports.accepted(exports.validate_records(fields))
    # Made-up staged rows: K-1 older than both exports, K-9 only staged, one null key.
    staged = spark.createDataFrame(
        [(1, "K-1", "Bug", "Portal", "High", "Open", "ana", dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 1, 12), None),
         (9, "K-9", "Task", "Mobile", "Low", "Open", "cy", dt.datetime(2025, 2, 1), None, None),
         (10, None, "Task", "Mobile", "Low", "Open", "cy", None, None, None)],
        "issue_id long, issue_key string, issue_type string, application string, priority string, "
        "status string, assignee string, created timestamp_ntz, updated timestamp_ntz, resolved timestamp_ntz")
    listing = files.select("file_name", "exported_at")
    merged = versions.export_merge(staged, accepted, listing)
    got = {r.issue_key: (r.status, r.origin) for r in merged.collect()}
    assert got == {"K-1": ("Closed", "t0.csv"), "K-2": ("Closed", "t1.csv"), "K-9": ("Open", "staged")}
    again = versions.export_merge(merged, accepted, listing)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_upsert_prefers_feed_on_ties_and_is_idempotent(spark):
    # Made-up staged rows and feed versions for the test.
    ts = dt.datetime(2025, 1, 1)
    cols = "issue_id long, issue_key string, issue_type string, application string, priority string, " \
           "status string, assignee string, created timestamp_ntz, updated timestamp_ntz, resolved timestamp_ntz"
    staged = spark.createDataFrame([(1, "A-1", None, None, None, "Open", None, ts, ts, None),
                                    (2, "A-2", None, None, None, "Open", None, ts, None, None)], cols)
    feed = spark.createDataFrame(
        [(1, "A-1", None, None, None, "Tie", None, ts, ts, None, dt.datetime(2025, 2, 1)),
         (2, "A-2", None, None, None, "Older feed", None, ts, None, None, dt.datetime(2025, 2, 2)),
         (3, "A-3", None, None, None, "New", None, ts, ts, None, dt.datetime(2025, 2, 3)),
         (3, "A-3", None, None, None, "Late", None, ts, ts - dt.timedelta(days=1), None, dt.datetime(2025, 2, 4))],
        cols + ", exported_at timestamp_ntz")
    merged = versions.ticket_upsert(staged, feed)
    got = {r.issue_id: r.status for r in merged.collect()}
    assert got == {1: "Tie", 2: "Older feed", 3: "New"}
    again = versions.ticket_upsert(merged, feed)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def _feed_files(spark, folder, batches, start=0):
    cols = "issue_id long, issue_key string, issue_type string, application string, priority string, " \
           "status string, assignee string, created timestamp_ntz, updated timestamp_ntz, " \
           "resolved timestamp_ntz, exported_at timestamp_ntz"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, cols).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part={start + i:03d}"))


def _v(issue, status, updated, exported):
    """A made-up feed version for the test: update and export offsets from a fixed start."""
    t0 = dt.datetime(2025, 1, 1)
    return (issue, f"X-{issue}", None, None, None, status, None, t0,
            None if updated is None else t0 + dt.timedelta(hours=updated),
            None, t0 + dt.timedelta(days=exported))


def test_streaming_state_with_late_and_repeated_versions(spark, scratch):
    feed_dir = os.path.join(scratch, "feed")
    batches = [
        [_v(1, "Open", 1, 1), _v(2, "Open", None, 1)],
        [_v(1, "Closed", 5, 2), _v(2, "Waiting", 2, 2), _v(3, None, 1, 2)],
        [_v(1, "Reopened", 3, 3), _v(1, "Closed", 5, 2), _v(3, "Open", 2, 3)],   # late and repeated
    ]
    _feed_files(spark, feed_dir, batches)
    schema = spark.read.parquet(feed_dir).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed_dir)
    state_root, ck = os.path.join(scratch, "state"), os.path.join(scratch, "ck")
    q = ticket_state.ticket_state_query(stream.drop("part"), state_root, ck)
    q.awaitTermination()
    assert len(q.recentProgress) >= 3
    like = spark.read.parquet(feed_dir).drop("part")
    got = {r.issue_id: r.status for r in ticket_state.read_ticket_state(spark, state_root, like).collect()}
    assert got == {1: "Closed", 2: "Waiting", 3: "Open"}

    counts_root, ck2 = os.path.join(scratch, "counts"), os.path.join(scratch, "ck2")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed_dir)
    ticket_state.status_count_query(stream.drop("part"), counts_root, ck2).awaitTermination()
    counts = {r.status: r.issue_count for r in ticket_state.read_status_counts(spark, counts_root).collect()}
    assert counts == {"Closed": 1, "Waiting": 1, "Open": 1}
    # A restart with new input continues from the checkpoint.
    _feed_files(spark, feed_dir, [[_v(4, None, 1, 4)]], start=len(batches))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed_dir)
    ticket_state.status_count_query(stream.drop("part"), counts_root, ck2).awaitTermination()
    counts = {r.status: r.issue_count for r in ticket_state.read_status_counts(spark, counts_root).collect()}
    assert counts == {"Closed": 1, "Waiting": 1, "Open": 1, None: 1}


def test_replayed_batch_is_applied_once(spark, scratch):
    from ticketlens.streaming import feeds
    root = os.path.join(scratch, "small")

    def rows(*found):
        return spark.createDataFrame(found, "issue_id long, status string")

    feeds.upsert_rows(rows((1, "Open"), (None, "Open"), (2, "Open")), 0, root, "issue_id")
    feeds.upsert_rows(rows((1, "Closed"), (None, None), (3, "Open")), 1, root, "issue_id")
    feeds.upsert_rows(rows((1, "Closed"), (None, None), (3, "Open")), 1, root, "issue_id")   # replay
    feeds.upsert_rows(rows((1, "Open")), 0, root, "issue_id")   # applied long ago
    got = sorted(map(tuple, feeds.read_rows(spark, root, "issue_id").collect()), key=repr)
    assert got == [(1, "Closed"), (2, "Open"), (3, "Open"), (None, None)]


def test_streaming_monthly_volume_counts_late_rows(spark, scratch):
    folder = os.path.join(scratch, "tickets")
    def t(y, m):
        return dt.datetime(y, m, 5)
    batches = [[(1, t(2024, 5))], [(2, t(2024, 6)), (3, None)], [(4, t(2023, 1)), (5, t(2024, 5))]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "issue_id long, created timestamp_ntz").coalesce(1).write.parquet(
            os.path.join(folder, f"b={i}"))
    schema = spark.read.parquet(folder).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    root, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck")
    monthly_stream.monthly_volume_query(stream, root, ck).awaitTermination()
    got = {r.period: r.ticket_count for r in monthly_stream.read_monthly_volume(spark, root).collect()}
    assert got == {"2023-01": 1, "2024-05": 2, "2024-06": 1}


def test_report_from_exports(spark, scratch):
    from ticketlens.plans import report
    source = os.path.join(scratch, "exports")
    exports.land_export_files(export_rows(spark, FILES), source).collect()
    index = {r.section: r.row_count for r in
             report.report_from_exports(spark, source, os.path.join(scratch, "report")).collect()}
    assert index["issue_type_distribution"] == 2      # Bug and Task
    assert index["headline_metrics"] == 1
    assert index["resolution_stats"] == 1
    assert "insights" in index
    memory = {r.section: r.row_count for r in report.report_from_exports(
        spark, source, os.path.join(scratch, "memory"), flavour="memory", fmt="json").collect()}
    assert memory["weekday_volume"] == 7 and memory["prepared_tickets"] == 4


def _write_csv(folder, header, *lines):
    # Made-up export for the test.
    os.makedirs(folder)
    with open(os.path.join(folder, "tickets.csv"), "w") as out:
        out.write("\n".join([header, *lines]) + "\n")


def test_report_from_an_export_with_some_columns(spark, scratch):
    from ticketlens.plans import report

    def sections(folder, **options):
        index = report.report_from_exports(spark, folder, f"{folder}-report", **options).collect()
        return {r.section: r.row_count for r in index}

    usual = os.path.join(scratch, "usual")
    _write_csv(usual, "Issue Type,Application,Created,Resolved,Updated,Priority,Status,Assignee",
               "Bug,Portal,2025-01-01 10:00:00,2025-01-02 10:00:00,2025-01-02 10:00:00,High,Closed,ana",
               "Task,Billing,2025-01-03 10:00:00,,2025-01-03 10:00:00,Low,Open,bo")
    assert set(report.CHUNKED_SECTIONS) <= set(sections(usual))

    renamed = os.path.join(scratch, "renamed")
    _write_csv(renamed, "Kind,Component,Created,Resolved,Updated,Status,Assignee",
               "Bug,Portal,2025-01-01 10:00:00,2025-01-02 10:00:00,2025-01-02 10:00:00,Closed,ana")
    found = sections(renamed, columns={"issue_type": "Kind", "application": "Component"})
    lost = {"resolution_by_priority", "assignee_priority_mix", "priority_distribution",
            "priority_status_breakdown", "dimension_summary"}
    assert lost >= set(report.CHUNKED_SECTIONS) - set(found) >= lost - {"dimension_summary"}
    assert found["issue_type_distribution"] == found["application_top_issues"] == 1
    with pytest.raises(ValueError, match="application"):
        sections(renamed, columns={"application": "Module"})


def test_summary_keeps_month_totals_and_charts_have_boxes_and_rates(spark, tiny_dir):
    from ticketlens.operators import resolution, team
    from ticketlens.plans import report
    tickets = spark.read.parquet(f"{tiny_dir}/tickets.parquet")
    # An untyped month after all others, made up for the test.
    late = tickets.limit(4).withColumn("created", F.lit("2031-01-05 00:00:00").cast("timestamp_ntz")).withColumn(
        "issue_type", F.lit(None).cast("string"))
    sections = report.chunked_report(tickets.unionByName(late), sections=report.SUMMARY_SECTIONS)
    months = report.summary_cut(sections)["recent_months"].collect()
    assert {(r.period, r.total_tickets, r.issue_type) for r in months if r.period == "2031-01"} == {("2031-01", 4, None)}
    assert len({r.period for r in months}) == 3

    chart = report.chart_series(tickets).where("chart in ('resolution_box', 'scorecard')").collect()
    box = resolution.resolution_box_summary(tickets).first()
    assert {r.label: r.value for r in chart if r.chart == "resolution_box"} == {
        name: box[name] for name in ("whisker_low", "q1", "median_hours", "q3", "whisker_high")}
    rates = {r.label: r.value for r in chart if r.series == "resolution_rate"}
    assert rates == {r.assignee: r.resolution_rate for r in team.assignee_scorecard(tickets).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_merge_matches_brute_force(spark, folder):
    import pandas as pd

    from conftest import data_root
    from ticketlens import jobs
    tables = os.path.join(data_root(), folder)
    accepted = spark.read.parquet(jobs.validate_exports(spark, tables)["accepted_path"])
    listing = spark.read.parquet(f"{tables}/export_files.parquet").select("file_name", "exported_at")
    staged = spark.read.parquet(f"{tables}/tickets.parquet")
    got = {r.issue_key: (r.status, r.origin, r.updated)
           for r in versions.export_merge(staged, accepted, listing).collect()}

    exported = {r.file_name: r.exported_at for r in listing.collect()}
    cols = ["issue_key", "status", "updated", "origin", "_src", "_at", "_file", "_rec"]
    t = staged.select("issue_key", "status", "updated").toPandas()
    t = t[t.issue_key.notna()].assign(origin="staged", _src=0, _at=pd.NaT, _file="", _rec=-1)
    a = accepted.select("issue_key", "status", "updated", "file_name", "record_no").toPandas()
    a = a[a.issue_key.notna()]
    a = a.assign(origin=a.file_name, _src=1, _at=a.file_name.map(exported), _file=a.file_name,
                 _rec=a.record_no)
    rows = pd.concat([t[cols], a[cols]], ignore_index=True)
    low = pd.Timestamp("1900-01-01")
    rows = rows.assign(_known=rows.updated.notna(), _u=rows.updated.fillna(low),
                       _a=rows._at.fillna(low))
    best = rows.sort_values(["issue_key", "_known", "_u", "_src", "_a", "_file", "_rec"]).groupby(
        "issue_key").tail(1)
    expected = {r.issue_key: (r.status, r.origin, None if pd.isna(r.updated) else r.updated.to_pydatetime())
                for r in best.itertuples()}
    assert got == expected


def test_incremental_and_staged_tables_equal_csv_reading(spark):
    from conftest import data_root
    from ticketlens import jobs
    from ticketlens.session import work_path
    tables = os.path.join(data_root(), "sf0.01")
    expected = sorted(map(tuple, jobs.csv_ingest(spark, tables).collect()), key=repr)
    log = {r.file_name: r.records_loaded for r in jobs.incremental_export_load(spark, tables).collect()}
    data = staging.read_incremental_table(spark, work_path(spark, "incremental", tables))
    got = sorted(map(tuple, data.select(*exports.RECORD_COLUMNS).collect()), key=repr)
    assert got == expected
    assert sum(log.values()) == len(expected)
    staged = sorted(map(tuple, jobs.stage_tickets(spark, tables).collect()), key=repr)
    assert staged == expected


def _copy_tables(source, target, extra_tickets=0, drop_export=None):
    """Copy the tables the merges read, with made-up new tickets and without one export."""
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    os.makedirs(target, exist_ok=True)
    for name in ("tickets", "ticket_updates", "export_files"):
        table = pq.read_table(f"{source}/{name}.parquet")
        if name == "tickets" and extra_tickets:
            new = table.slice(0, extra_tickets)
            ids = pa.array([10 ** 12 + i for i in range(extra_tickets)], table.schema.field("issue_id").type)
            keys = pa.array([f"NEW-{i + 1}" for i in range(extra_tickets)], table.schema.field("issue_key").type)
            new = new.set_column(table.schema.get_field_index("issue_id"), "issue_id", ids)
            new = new.set_column(table.schema.get_field_index("issue_key"), "issue_key", keys)
            table = pa.concat_tables([table, new])
        if name == "export_files" and drop_export:
            table = table.filter(pc.not_equal(table["file_name"], drop_export))
        pq.write_table(table, f"{target}/{name}.parquet")


def test_merges_and_exports_follow_changed_tables(spark, tiny_dir, scratch):
    from ticketlens import jobs
    tables = f"{scratch}/tables"
    _copy_tables(tiny_dir, tables)
    before = {job: job(spark, tables).count() for job in (jobs.ticket_upsert, jobs.export_merge)}
    assert {job: job(spark, tables).count() for job in before} == before
    removed = jobs.csv_ingest(spark, tables).select("file_name").first()[0]
    _copy_tables(tiny_dir, tables, extra_tickets=5, drop_export=removed)
    for job in before:
        assert job(spark, tables).where("issue_key like 'NEW-%'").count() == 5
    assert jobs.csv_ingest(spark, tables).where(F.col("file_name") == removed).count() == 0


def test_report_counts_every_issue_once(spark, tiny_dir):
    from ticketlens import jobs
    rows = jobs._report_tickets(spark, tiny_dir)
    keyed = rows.where("issue_key is not null")
    assert keyed.count() == keyed.select("issue_key").distinct().count()
    tickets = spark.read.parquet(f"{tiny_dir}/tickets.parquet").where("issue_key is not null").select("issue_key")
    assert tickets.join(keyed, "issue_key", "left_anti").count() == 0
