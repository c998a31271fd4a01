"""The incremental report against the records themselves, and which files it reads."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from ticketlens import jobs
from ticketlens.plans import incremental


def check(report, records):
    groups = defaultdict(list)
    for r in records:
        for section in incremental.SECTIONS:
            groups[section, r[section]].append(r)
        groups["period", r.created and r.created.strftime("%Y-%m")].append(r)
    rows = {(r.section, r.value): r for r in report.collect()}
    assert set(rows) == set(groups)
    far = 0
    for key, found in groups.items():
        row, issues = rows[key], len({r.issue_key for r in found} - {None})
        hours = [(r.resolved - r.created) / dt.timedelta(hours=1) for r in found if r.resolved and r.created and r.resolved > r.created]
        assert (row.record_count, row.resolved_count) == (len(found), sum(r.resolved is not None for r in found))
        assert abs(row.issue_count - issues) <= 0.1 * issues
        far += abs(row.issue_count - issues) > 0.05 * issues
        if not hours:
            assert row.mean_hours is row.median_hours is None
            continue
        assert row.mean_hours == pytest.approx(sum(hours) / len(hours))
        m = row.median_hours
        assert min(sum(h <= m + 1e-9 for h in hours), sum(h >= m - 1e-9 for h in hours)) >= 0.48 * len(hours)
    assert far <= 0.05 * len(groups)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_matches_the_records(spark, request, folder):
    tables = request.getfixturevalue(folder)
    records = jobs.csv_ingest(spark, tables).collect()
    check(jobs.incremental_report(spark, tables), records)
    check(jobs.incremental_report(spark, tables), records)


def test_only_new_and_changed_files_are_read(spark, scratch, monkeypatch):
    header = "Issue Key,Issue id,Issue Type,Application,Priority,Status,Assignee,Created,Updated,Resolved,Summary\n"
    line = "A-{0},{0},Bug,Web,High,Open,ana,2025-01-01 00:00:00,,2025-01-0{0} 00:00:00,\n"
    folder, root, read = os.path.join(scratch, "files"), os.path.join(scratch, "kept"), []
    os.mkdir(folder)

    def put(name, numbers):
        with open(os.path.join(folder, name), "w") as file:
            file.write(header + "".join(line.format(n) for n in numbers))

    ingest = incremental.csv_ingest
    monkeypatch.setattr(incremental, "csv_ingest", lambda s, paths: read.append([os.path.basename(p) for p in paths]) or ingest(s, paths))

    def run():
        read.clear()
        return {r.value: (r.record_count, r.median_hours) for r in incremental.incremental_report(spark, folder, root).collect()
                if r.section == "application"}, sum(read, [])

    put("a.csv", [2]), put("b.csv", [3, 4])
    assert run() == ({"Web": (3, 48.0)}, ["a.csv", "b.csv"])
    put("c.csv", [5])
    found, files = run()
    assert found["Web"][0] == 4 and files == ["c.csv"]
    put("b.csv", [])
    found, files = run()
    assert found["Web"][0] == 2 and files == ["b.csv"]
    os.remove(os.path.join(folder, "c.csv"))
    assert run() == ({"Web": (1, 24.0)}, [])
    os.remove(os.path.join(folder, "a.csv"))
    assert run()[0] == {}
