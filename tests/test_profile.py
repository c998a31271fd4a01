"""Profiles of a small table, the headline of an empty one, and forecasts of made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from ticketlens.operators import profile, team, trends
from ticketlens.sources.tables import read_tickets


@pytest.fixture(scope="module")
def table(spark):
    # Made-up rows for the test.
    return spark.createDataFrame(
        [(1, None, "2024-01-03 10:00:00", "x"), (2, "a", None, None), (3, None, "2024-02-01 00:00:00", "")],
        "id long, `odd.name` string, Created_At string, Timezone string")


def test_profiles_list_every_column(table):
    schema = [(1, "id", "bigint"), (2, "odd.name", "string"), (3, "Created_At", "string"), (4, "Timezone", "string")]
    assert [tuple(r) for r in profile.profile_schema(table).orderBy("position").collect()] == schema
    nulls = {"id": 0, "odd.name": 2, "Created_At": 1, "Timezone": 1}
    assert {r.column_name: r.null_count for r in profile.profile_nulls(table).collect()} == nulls
    assert [tuple(r) for r in profile.profile_date_columns(table).orderBy("position").collect()] == [
        (3, "Created_At"), (4, "Timezone")]
    assert [tuple(r) for r in profile.data_info(table).orderBy("position").collect()] == [
        (*row, nulls[row[1]], row[0] > 2) for row in schema]
    assert profile.profile_date_range(table).first()[0] == "2024-01-03 to 2024-02-01"


def test_headline_of_an_empty_table(spark, tiny_dir):
    none = read_tickets(spark, tiny_dir).limit(0)
    assert tuple(profile.headline_metrics(none).first()) == (0, "Unknown", 0, 0)


def test_team_means_are_exact_and_ignore_missing_durations(spark):
    start = dt.datetime(2024, 1, 1)
    # Made-up durations in hours; the negative one counts only where any sign does.
    hours = [1, 2, -3, None] + [4] * 8
    rows = [("ana", f"A-{i}", start, None if h is None else start + dt.timedelta(hours=h)) for i, h in enumerate(hours)]
    t = spark.createDataFrame(rows + [("bo", "B-1", start, None)],
                              "assignee string, issue_key string, created timestamp_ntz, resolved timestamp_ntz")
    assert team.team_performance(t).first()["avg_resolution_hours"] == 3.5
    cards = {r.assignee: r.avg_resolution_hours for r in team.assignee_scorecard(t).collect()}
    assert cards == {"ana": 2.91, "bo": None}


def monthly_tickets(spark, volumes):
    rows = [(dt.datetime(2021 + i // 12, i % 12 + 1, 5),) for i, n in enumerate(volumes) for _ in range(n)]
    return spark.createDataFrame(rows, "created timestamp_ntz")


def test_forecast_continues_trend_and_season(spark):
    line = trends.monthly_volume_forecast(monthly_tickets(spark, [10 + 2 * i for i in range(24)])).orderBy("period").collect()
    assert [r.period for r in line] == [f"2023-{m:02d}" for m in range(1, 7)]
    assert [r.forecast_tickets for r in line] == pytest.approx([10 + 2 * i for i in range(24, 30)])
    # Every January has three times the tickets of other months, and one month has none.
    volumes = [30 if i % 12 == 0 else 10 for i in range(36)]
    volumes[17] = 0
    slope, base = np.polyfit(range(36), volumes, 1)
    trend = base + slope * np.arange(42)
    season = [np.mean([volumes[i] / trend[i] for i in range(m, 36, 12)]) for m in range(12)]
    got = trends.monthly_volume_forecast(monthly_tickets(spark, volumes)).orderBy("period").collect()
    assert [r.forecast_tickets for r in got] == pytest.approx([trend[36 + m] * season[m] for m in range(6)])
    assert trends.monthly_volume_forecast(monthly_tickets(spark, [])).count() == 0
