"""The nightly run against a plain-Python merge of all sources."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict

import pytest

from ticketlens import jobs
from ticketlens.session import work_path
from ticketlens.sources import storage
from ticketlens.sources.tables import read_export_files, read_ticket_updates, read_tickets

CLOSED = ("closed", "resolved", "done")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_refresh_matches_a_plain_merge(spark, request, folder):
    tables = request.getfixturevalue(folder)
    exported = {r.file_name: r.exported_at for r in read_export_files(spark, tables).select("file_name", "exported_at").collect()}
    bad = {(r.file_name, r.record_no) for r in jobs.export_validation(spark, tables).collect()}
    records = [r for r in jobs.csv_ingest(spark, tables).collect() if (r.file_name, r.record_no) not in bad]
    low = dt.datetime.min
    candidates = [(r, (r.updated or low, 0)) for r in read_tickets(spark, tables).collect()]
    candidates += [(r, (r.updated or low, 1, r.exported_at)) for r in read_ticket_updates(spark, tables).collect()]
    candidates += [(r, (r.updated or low, 2, exported[r.file_name], r.file_name, r.record_no)) for r in records if r.issue_id is not None]
    newest = {}
    for row, order in candidates:
        if row.issue_id not in newest or order > newest[row.issue_id][1]:
            newest[row.issue_id] = row, order
    groups = defaultdict(list)
    for row, _ in newest.values():
        groups[row.application].append(row)
    now = dt.datetime(2026, 1, 1)
    since = now - dt.timedelta(days=30)
    want = {}
    for app, found in groups.items():
        waits = [r for r in found if (r.status or "").lower() not in CLOSED]
        hours = [(r.resolved - r.created) / dt.timedelta(hours=1) for r in found if r.created and r.resolved and r.resolved > r.created]
        want[app] = (len(found), len(waits), sum(r.status is not None and r.updated is not None and r.updated < since for r in waits),
                     sum(r.created is not None and since <= r.created < now for r in found),
                     sum(r.resolved is not None and since <= r.resolved < now for r in found), statistics.median(hours) if hours else None)
    for _ in range(2):  # a second run changes nothing
        got = {r.application: tuple(r)[1:] for r in jobs.nightly_refresh(spark, tables).collect()}
        assert set(got) == set(want)
        for app, row in want.items():
            assert got[app] == pytest.approx(row, abs=0.0051), app
    root = work_path(spark, "nightly", tables)
    aside = {(r.file_name, r.record_no): r.reason for r in storage.read_version(spark, f"{root}/quarantine").collect()}
    assert {k for k, reason in aside.items() if reason != "missing_issue_id"} == bad
    assert {k for k, reason in aside.items() if reason == "missing_issue_id"} == {(r.file_name, r.record_no) for r in records if r.issue_id is None}
    assert storage.read_version(spark, f"{root}/tickets").count() == len(newest)
