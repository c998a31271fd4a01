"""Column binding, header normalization, timestamp parsing and row filters on odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from ticketlens.functions.columns import is_active_status, is_open, is_stale, priority_class
from ticketlens.operators import prepare


def test_bind_and_normalize_columns(spark):
    # Made-up export columns for the test.
    df = spark.createDataFrame([("A-1", "Bug", "x")], "`Issue Key` string, `Type/Kind` string, `Sprint-Name` string")
    norm = prepare.normalize_column_names(df)
    assert norm.columns == ["Issue_Key", "Type_Kind", "Sprint_Name"]
    bound = prepare.bind_columns(norm, {"issue_key": "Issue_Key", "issue_type": "Type_Kind"})
    assert bound.columns == ["issue_key", "issue_type", "Sprint_Name"]
    with pytest.raises(ValueError):
        prepare.bind_columns(norm, {"status": "Status"})
    clash = spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int")
    with pytest.raises(ValueError, match="same name"):
        prepare.normalize_column_names(clash)


def test_parse_timestamps_and_filters(spark):
    # Made-up rows for the test, including unparseable and impossible dates.
    rows = [("2024-01-01 10:00:00", "Closed", "High", "ana"),
            ("1/Feb/24 3:04 PM", "closed - duplicate", "P1 - Urgent", "unassigned"),
            ("TBD", None, "Lowest", None),
            (None, "", None, "bo"),
            ("2024-02-30 00:00:00", "resolved ", "highest", "ana")]
    df = spark.createDataFrame(rows, "created string, status string, priority string, assignee string")
    parsed = prepare.parse_timestamps(df)
    got = [r.created for r in parsed.collect()]
    assert got == [dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 2, 1, 15, 4), None, None, None]
    flags = parsed.select(is_open().alias("o"), is_active_status().alias("a"),
                          priority_class().alias("p")).collect()
    assert [r.o for r in flags] == [False, True, True, True, True]
    assert [r.a for r in flags] == [False, False, False, False, False]
    assert [r.p for r in flags] == ["high", "high", "low", None, "high"]
    assert prepare.assigned_tickets(df, exclude=("unassigned",)).count() == 3
    stale = parsed.withColumn("updated", parsed.created).where(
        is_stale("2024-05-01 00:00:00", 30))
    assert stale.count() == 1    # the open ticket with a known update long ago
