"""Building blocks against brute force: exact quantiles, ranking, sketches, forecast, charts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlens import jobs
from ticketlens.functions.quantiles import exact_quantiles
from ticketlens.functions.ranking import rank_all, top_n


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    rows = []
    sizes = {"hot": 4000, "one": 1, "two": 2, None: 9, "const": 50}
    for g, n in sizes.items():
        for _ in range(n):
            if g == "const":
                v = 123456789
            else:
                v = rng.choice([rng.randint(-10 ** 12, 10 ** 13), rng.randint(-5, 5),
                                2 ** 45 + rng.randint(0, 3), -(2 ** 50) + rng.randint(0, 9)])
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g string, v long").repartition(7)
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 0.95, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, names).collect()}
    assert set(got) == set(sizes)
    for g in sizes:
        vals = np.array([v for k, v in rows if k == g], dtype=np.float64)
        expected = np.quantile(vals, probs)
        assert got[g]._n == len(vals)
        assert np.allclose([got[g][n] for n in names], expected, rtol=1e-12, atol=1e-3), g
    overall = exact_quantiles(df, [], "v", [0.5], ["m"]).collect()
    assert overall[0].m == pytest.approx(float(np.median([v for _, v in rows])))
    assert exact_quantiles(df.where("v > 9e18"), [], "v", [0.5], ["m"]).count() == 0


def test_rank_all_and_top_n_break_ties_by_key(spark):
    rows = [(f"k{i:03d}", i % 5) for i in range(300)] + [(None, 4)]
    df = spark.createDataFrame(rows, "k string, n long").repartition(6)
    order = [F.col("n").desc(), F.col("k").asc_nulls_last()]
    ranked = [(r.rk, r.k) for r in rank_all(df, order, "rk").collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    assert sorted(ranked) == [(i + 1, k) for i, (k, _) in enumerate(expected)]
    top = [(r.rk, r.k) for r in top_n(df, order, 7, "rk").collect()]
    assert sorted(top) == [(i + 1, k) for i, (k, _) in enumerate(expected[:7])]


def test_rank_all_on_shuffled_input(spark):
    # Input whose row order after a shuffle is not fixed: the ranks must still
    # be exactly 1..n in the requested order.
    df = spark.range(0, 5000).selectExpr("id % 97 AS k", "id AS n").repartition(5, "k")
    ranked = rank_all(df, [F.col("n").desc()], "rk")
    rows = ranked.collect()
    assert sorted(r.rk for r in rows) == list(range(1, 5001))
    assert all(r.rk == 5000 - r.n for r in rows)


@pytest.fixture(scope="module")
def small(spark):
    from conftest import data_root
    return os.path.join(data_root(), "sf0.01")


def test_approx_cardinality_within_bounds(spark, small):
    got = {r.period: r for r in jobs.approx_dimension_cardinality(spark, small).collect()}
    t = spark.read.parquet(f"{small}/tickets.parquet").where("created IS NOT NULL")
    exact = t.groupBy(F.format_string("%04d-%02d", F.year("created"), F.month("created")).alias("p")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("assignee").alias("a"),
        F.count_distinct("application").alias("b")).collect()
    assert set(got) == {r.p for r in exact}
    for r in exact:
        g = got[r.p]
        assert g.ticket_count == r.n
        for est, true in ((g.approx_assignees, r.a), (g.approx_applications, r.b)):
            assert abs(est - true) <= max(0.05 * true, 1e-9)


def test_approx_quantiles_rank_error(spark, small):
    t = spark.read.parquet(f"{small}/tickets.parquet")
    h = ((F.col("resolved") - F.col("created")).cast("decimal(38,6)") / 3600).cast("double")
    values = {}
    for r in t.select("application", h.alias("h")).where("h IS NOT NULL").collect():
        values.setdefault(r.application, []).append(r.h)
    for r in jobs.approx_resolution_quantiles(spark, small).collect():
        vals = sorted(values[r.application])
        n = len(vals)
        assert r.ticket_count == n
        for q, got in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.95, r.p95_hours)):
            ranks = [i for i, v in enumerate(vals, 1) if abs(v - got) < 1e-6]
            assert ranks, (r.application, q, got)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_forecast_follows_history(spark, small):
    rows = jobs.monthly_volume_forecast(spark, small).orderBy("months_ahead").collect()
    assert [r.months_ahead for r in rows] == [1, 2, 3, 4, 5, 6]
    last = spark.read.parquet(f"{small}/tickets.parquet").where("created IS NOT NULL").agg(
        F.max("created")).collect()[0][0]
    assert rows[0].period > f"{last.year:04d}-{last.month:02d}"
    assert all(r.forecast_tickets >= 0 for r in rows)
    assert all(0 < r.seasonal_index < 5 for r in rows)


def test_chart_series_and_reports(spark, small):
    charts = jobs.chart_series(spark, small)
    names = {r.chart for r in charts.select("chart").distinct().collect()}
    assert {"issue_types", "monthly_volume", "resolution_histogram", "weekday_volume",
            "issue_type_trend"} <= names
    hist = charts.where("chart = 'resolution_histogram'").agg(F.sum("value")).collect()[0][0]
    timed = spark.read.parquet(f"{small}/tickets.parquet").where(
        "created IS NOT NULL AND resolved IS NOT NULL").count()
    assert hist == timed
    index = {r.section: r.row_count for r in jobs.memory_report(spark, small).collect()}
    assert index["resolution_histogram"] == 50 and index["weekday_volume"] == 7
    assert index["prepared_tickets"] == spark.read.parquet(f"{small}/tickets.parquet").count()
