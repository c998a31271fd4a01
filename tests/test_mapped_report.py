"""The report from one mapped CSV file against the analyses of the same rows."""

from __future__ import annotations

import os

import pytest

from ticketlens.plans.mapped_report import SECTIONS, mapped_csv_report

# Made-up tickets; the second summary has a line break.
LINES = ['"Kind",Status,"Component/s",Updated,Created,Summary'] + [
    f'{"Bug" if i % 3 else "Task"},{"Open" if i % 2 else "Closed"},"Web, ""new""",2025-01-01 00:00:00,2025-0{1 + i % 4}-01 10:00:00,"a\nb"'
    for i in range(12)]


def test_sections_and_missing_columns(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w", newline="") as file:
        file.write("\r\n".join(LINES) + "\r\n")
    out = os.path.join(scratch, "report")
    rows = mapped_csv_report(spark, path, {"issue_type": "Kind", "application": "Component/s"}, out).collect()
    found = {(r.section, r.label): r.value for r in rows if r.missing_column is None}
    assert found == {("issue_types", "Bug"): 8, ("issue_types", "Task"): 4, ("applications", 'Web, "new"'): 12, ("stale", "Open"): 6,
                     **{("months", f"2025-0{m}"): 3 for m in range(1, 5)}}
    assert {r.section: r.missing_column for r in rows if r.missing_column} == {
        "priorities": "priority", "team_rates": "assignee", "team_hours": "assignee", "resolution_box": "resolved"}
    assert sorted(os.listdir(out)) == ["applications", "issue_types", "months", "stale", "summary"]
    assert sorted(map(tuple, spark.read.parquet(f"{out}/summary").collect())) == [(f"2025-0{m}", 3) for m in (2, 3, 4)]


def test_each_analysis_runs_once(spark, scratch, monkeypatch):
    # Made-up tickets: 12 of one assignee, half of them resolved after a day.
    path, out = os.path.join(scratch, "team.csv"), os.path.join(scratch, "team-report")
    with open(path, "w") as file:
        file.write("Assignee,Created,Resolved\n" + "ana,2025-01-01 00:00:00,2025-01-02 00:00:00\nana,2025-01-01 00:00:00,\n" * 6)
    calls = []
    analysis = SECTIONS["team_rates"][0]

    def counted(t):
        calls.append(t)
        return analysis(t)

    for name in ("team_rates", "team_hours"):
        monkeypatch.setitem(SECTIONS, name, (counted, *SECTIONS[name][1:]))
    found = {(r.section, r.label): r.value for r in mapped_csv_report(spark, path, {}, out).collect()}
    assert len(calls) == 1
    assert (found["team_rates", "ana"], found["team_hours", "ana"]) == (50, 24)
    rates, hours = (spark.read.parquet(f"{out}/{name}").collect() for name in ("team_rates", "team_hours"))
    assert rates == hours and len(rates) == 1


def test_unknown_headers_are_refused(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w") as file:
        file.write("Status\nOpen\n")
    with pytest.raises(ValueError, match="priority"):
        mapped_csv_report(spark, path, {"priority": "Urgency"}, os.path.join(scratch, "report"))
