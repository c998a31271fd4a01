"""Each insight rule stays silent at its threshold and fires just past it."""

from __future__ import annotations

import datetime as dt

import pytest

from ticketlens.operators import insights

SCHEMA = ("issue_id long, issue_key string, issue_type string, application string, priority string, "
          "status string, assignee string, created timestamp_ntz, updated timestamp_ntz, "
          "resolved timestamp_ntz")
T0 = dt.datetime(2024, 1, 1, 9)


def tickets(spark, rows):
    """Made-up tickets for the test: dicts with any subset of the ticket columns."""
    cols = ["issue_id", "issue_key", "issue_type", "application", "priority", "status", "assignee",
            "created", "updated", "resolved"]
    full = []
    for i, r in enumerate(rows):
        base = {"issue_id": i, "issue_key": f"T-{i}", "created": T0}
        base.update(r)
        full.append(tuple(base.get(c) for c in cols))
    return spark.createDataFrame(full, SCHEMA)


def fired(df) -> bool:
    return df.count() == 1


def timed(hours, **extra):
    return {"resolved": T0 + dt.timedelta(hours=hours), **extra}


def test_issue_concentration(spark):
    # Five types with 12 rows each and eight with 5: the top five hold exactly 60%.
    at = [{"issue_type": t} for t in "ABCDE" for _ in range(12)] + \
        [{"issue_type": t} for t in "FGHIJKLM" for _ in range(5)]
    assert not fired(insights.insight_issue_concentration(tickets(spark, at)))
    past = at + [{"issue_type": "A"}]
    assert fired(insights.insight_issue_concentration(tickets(spark, past)))


def test_application_concentration(spark):
    one = [{"application": "A"}] * 10
    assert not fired(insights.insight_application_concentration(tickets(spark, one)))
    exact = [{"application": a} for a in "ABC" for _ in range(7)] + \
        [{"application": a} for a in "DEF" for _ in range(3)]
    assert not fired(insights.insight_application_concentration(tickets(spark, exact)))
    two = [{"application": "A"}] * 3 + [{"application": "B"}]
    assert fired(insights.insight_application_concentration(tickets(spark, two)))


def test_slow_resolution_uses_rounded_mean(spark):
    silent = tickets(spark, [timed(72.004)])
    assert not fired(insights.insight_slow_resolution(silent))
    assert fired(insights.insight_slow_resolution(tickets(spark, [timed(72.01)])))


def test_resolution_skew(spark):
    assert not fired(insights.insight_resolution_skew(tickets(spark, [timed(h) for h in (1, 1, 4)])))
    assert fired(insights.insight_resolution_skew(tickets(spark, [timed(h) for h in (1, 1, 5)])))


def test_priority_inversion(spark):
    equal = [timed(5, priority="High"), timed(5, priority="Low")]
    assert not fired(insights.insight_priority_inversion(tickets(spark, equal)))
    absent = [timed(10, priority="High"), timed(5, priority="Medium")]
    assert not fired(insights.insight_priority_inversion(tickets(spark, absent)))
    inverted = [timed(10, priority="Critical"), timed(5, priority="Lowest")]
    row = insights.insight_priority_inversion(tickets(spark, inverted)).collect()
    assert len(row) == 1 and row[0].value == 10 and row[0].baseline == 5


def test_workload_concentration(spark):
    ten = [{"assignee": f"p{i}"} for i in range(10) for _ in range(11)]
    assert not fired(insights.insight_workload_concentration(tickets(spark, ten)))
    nine = [{"assignee": f"p{i}"} for i in range(9) for _ in range(11)]
    assert fired(insights.insight_workload_concentration(tickets(spark, nine)))


def test_low_resolution_rate(spark):
    fifty = [timed(1, assignee="a")] * 20 + [{"assignee": "a"}] * 30
    assert not fired(insights.insight_low_resolution_rate(tickets(spark, fifty)))
    seventy = [timed(1, assignee="a")] * 42 + [{"assignee": "a"}] * 18
    assert not fired(insights.insight_low_resolution_rate(tickets(spark, seventy)))
    low = [timed(1, assignee="a")] * 35 + [{"assignee": "a"}] * 16
    assert fired(insights.insight_low_resolution_rate(tickets(spark, low)))


@pytest.mark.parametrize("n,expected", [(1000, False), (1001, True)])
def test_stale_backlog(spark, n, expected):
    rows = [{"status": "Open", "updated": dt.datetime(2025, 1, 1)}] * n
    assert fired(insights.insight_stale_backlog(tickets(spark, rows))) is expected


@pytest.mark.parametrize("n,expected", [(100, False), (101, True)])
def test_overloaded_assignee(spark, n, expected):
    rows = [{"assignee": "a", "status": "Open"}] * n
    assert fired(insights.insight_overloaded_assignee(tickets(spark, rows))) is expected


def months(counts):
    out = []
    for m, n in enumerate(counts, 1):
        out += [{"created": dt.datetime(2024, m, 3)}] * n
    return out


def test_volume_rules(spark):
    assert not fired(insights.insight_volume_rising(tickets(spark, months([1, 2]))))
    assert not fired(insights.insight_volume_rising(tickets(spark, months([1, 2, 2]))))
    rising = insights.insight_volume_rising(tickets(spark, months([1, 2, 3]))).collect()
    assert len(rising) == 1 and rising[0].value == pytest.approx(200.0)
    falling = insights.insight_volume_falling(tickets(spark, months([4, 3, 2]))).collect()
    assert len(falling) == 1 and falling[0].value == pytest.approx(50.0)
    assert not fired(insights.insight_volume_falling(tickets(spark, months([4, 3, 3]))))


def test_insights_order_and_summary(spark):
    rows = ([timed(100, issue_type="Bug", application="A", assignee="a", priority="High",
                   status="Open", updated=dt.datetime(2025, 1, 1))] * 120
            + [{"issue_type": "Task", "application": "B", "assignee": "b", "status": "Open",
                "updated": dt.datetime(2025, 1, 1)}] * 10)
    out = insights.insights(tickets(spark, rows)).orderBy("ordinal").collect()
    ids = [r.rule_id for r in out]
    order = [r for r in insights.RULE_ORDER if r in ids]
    assert ids == order
    assert [r.ordinal for r in out] == list(range(1, len(out) + 1))
    assert [r.in_summary for r in out] == [i < 5 for i in range(len(out))]
    assert "top_issue_type" in ids and "overloaded_assignee" in ids
