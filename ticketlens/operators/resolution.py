"""Resolution-time statistics.

Durations are exact signed microseconds; hours are that
value divided by 3.6e9. Means are sums of exact microseconds divided once,
so they do not drift with partitioning. Medians and percentiles are exact
(radix selection, see ``ticketlens.functions.quantiles``) and stay exact for a
group holding a third of all rows; ``approx_resolution_quantiles`` is the
sketch-based variant for the cheapest possible pass.

Two conventions exist for "timed" tickets: positive durations only, with a
population deviation and two-decimal rounding (the chunked report), or any
non-null duration with a sample deviation, unrounded (the in-memory report).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.columns import MICROS_PER_HOUR, duration_micros, round2
from ticketlens.functions.quantiles import approx_quantiles, exact_quantiles
from ticketlens.functions.ranking import count_order, rank_all, top_n

STAT_COLUMNS = ("mean_hours", "median_hours", "std_hours", "min_hours", "max_hours", "ticket_count")


def with_duration(t: DataFrame, keep: Sequence[str] = (), positive_only: bool = True) -> DataFrame:
    """Project ``keep`` plus ``_us`` (micros) and ``_h`` (hours); keep timed rows only."""
    us = duration_micros()
    rows = t.select(*keep, us.alias("_us"))
    rows = rows.where(F.col("_us") > 0) if positive_only else rows.where(F.col("_us").isNotNull())
    return rows.withColumn("_h", F.col("_us") / F.lit(float(MICROS_PER_HOUR)))


def _hours(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c) / F.lit(float(MICROS_PER_HOUR))


def duration_stats(timed: DataFrame, group_cols: Sequence[str], sample_std: bool = False,
                   rounded: bool = True, extra_probs: Sequence[float] = (),
                   extra_names: Sequence[str] = ()) -> DataFrame:
    """Mean, exact median, deviation, min, max and count of ``_us`` per group.

    ``timed`` comes from ``with_duration``. Null group values form a group.
    """
    group = list(group_cols) or ["_all"]
    if not group_cols:
        timed = timed.withColumn("_all", F.lit(0))
    std = F.stddev_samp("_h") if sample_std else F.stddev_pop("_h")
    moments = [
        F.count(F.lit(1)).alias("ticket_count"),
        (F.sum(F.col("_us").cast("decimal(38,0)")) / F.count(F.lit(1))).cast("double").alias("_mean_us"),
        std.alias("std_hours"),
        F.min("_us").alias("_min_us"),
        F.max("_us").alias("_max_us")]
    probs = [0.5, *extra_probs]
    names = ["_median_us", *[f"_{n}_us" for n in extra_names]]
    stats = timed.groupBy(*group).agg(*moments)
    quant = exact_quantiles(timed, group_cols, "_us", probs, names).drop("_n")
    if group_cols:
        q = quant.select(*[F.col(c).alias("_q_" + c) for c in group], *names)
    else:
        q = F.broadcast(quant.withColumn("_q__all", F.lit(0)))  # one row
    cond = reduce(and_, [stats[c].eqNullSafe(q["_q_" + c]) for c in group])
    joined = stats.join(q, cond).drop(*["_q_" + c for c in group])
    group = list(group_cols)
    fix = round2 if rounded else (lambda c: c)
    out = joined.select(
        *group,
        fix(_hours("_mean_us")).alias("mean_hours"),
        fix(_hours("_median_us")).alias("median_hours"),
        fix(F.col("std_hours")).alias("std_hours"),
        fix(_hours("_min_us")).alias("min_hours"),
        fix(_hours("_max_us")).alias("max_hours"),
        "ticket_count",
        *[fix(_hours(f"_{n}_us")).alias(n) for n in extra_names])
    return out


def resolution_stats(t: DataFrame) -> DataFrame:
    """Overall statistics over positive durations; rounded; no row when none."""
    return duration_stats(with_duration(t), [])


def resolution_by_application(t: DataFrame, top: int = 10) -> DataFrame:
    """Statistics for the ``top`` applications with most timed rows (null is a group)."""
    stats = duration_stats(with_duration(t, ["application"]), ["application"])
    ranked = top_n(stats, count_order("ticket_count", "application"), top, "app_rank")
    return ranked.select("app_rank", "application", *STAT_COLUMNS)


def resolution_by_priority(t: DataFrame) -> DataFrame:
    """Statistics for every priority label (null is a group)."""
    stats = duration_stats(with_duration(t, ["priority"]), ["priority"])
    return stats.select("priority", *STAT_COLUMNS)


def resolution_by_issue_type(t: DataFrame) -> DataFrame:
    """Statistics for every issue type (null is a group): which kinds of work take longest."""
    stats = duration_stats(with_duration(t, ["issue_type"]), ["issue_type"])
    return stats.select("issue_type", *STAT_COLUMNS)


def resolution_rollup(t: DataFrame) -> DataFrame:
    """Overall, per-application and per-priority statistics from one scan.

    Each timed row is expanded into its three groupings (like ``GROUPING
    SETS``); ``grouping`` tells the overall row from a null-valued group.
    """
    timed = with_duration(t, ["application", "priority"])
    expanded = timed.select(F.inline(F.array(
        F.struct(F.lit("overall").alias("grouping"), F.lit(None).cast("string").alias("group_value")),
        F.struct(F.lit("application").alias("grouping"), F.col("application").alias("group_value")),
        F.struct(F.lit("priority").alias("grouping"), F.col("priority").alias("group_value")))),
        "_us", "_h")
    stats = duration_stats(expanded, ["grouping", "group_value"])
    return stats.select("grouping", "group_value", *STAT_COLUMNS)


PERCENTILES = (0.25, 0.75, 0.9, 0.95)
PERCENTILE_NAMES = ("p25_hours", "p75_hours", "p90_hours", "p95_hours")


def resolution_percentiles(t: DataFrame) -> DataFrame:
    """Any-sign durations: mean, median, sample deviation, extremes and percentiles."""
    stats = duration_stats(with_duration(t, positive_only=False), [], sample_std=True,
                           rounded=False, extra_probs=PERCENTILES, extra_names=PERCENTILE_NAMES)
    return stats.select(*STAT_COLUMNS, *PERCENTILE_NAMES)


def resolution_histogram(t: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max of any-sign durations; empty bins are 0.

    A constant range is widened by half an hour each way. The maximum falls in
    the last bin. No rows without durations. The bounds are one scalar
    subquery; the bin grid is ``range(bins)``.
    """
    spark = t.sparkSession
    timed = with_duration(t, positive_only=False)
    lo0, hi0 = F.col("_lo0"), F.col("_hi0")
    same = lo0 == hi0
    bounds = timed.agg(F.min("_h").alias("_lo0"), F.max("_h").alias("_hi0")).select(
        F.when(lo0.isNotNull(), F.struct(
            F.when(same, lo0 - 0.5).otherwise(lo0).alias("lo"),
            ((F.when(same, hi0 + 0.5).otherwise(hi0) - F.when(same, lo0 - 0.5).otherwise(lo0))
             / F.lit(float(bins))).alias("w")))).scalar()
    lo, w = bounds.getField("lo"), bounds.getField("w")
    binned = timed.select(
        F.least(F.floor((F.col("_h") - lo) / w), F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("ticket_count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left").where(bounds.isNotNull())
    return out.select(
        "bin",
        (lo + F.col("bin") * w).alias("lower_hours"),
        (lo + (F.col("bin") + 1) * w).alias("upper_hours"),
        F.coalesce(F.col("ticket_count"), F.lit(0)).cast("long").alias("ticket_count"))


def _box_fences(timed: DataFrame, k: float):
    """Quartiles and fences as one scalar struct (null when there are no rows)."""
    q = exact_quantiles(timed, [], "_us", [0.25, 0.5, 0.75], ["_q1", "_q2", "_q3"])
    q1, q2, q3 = _hours("_q1"), _hours("_q2"), _hours("_q3")
    return q.select(F.struct(q1.alias("q1"), q2.alias("median_hours"), q3.alias("q3"),
                             (q1 - k * (q3 - q1)).alias("low"),
                             (q3 + k * (q3 - q1)).alias("high"))).scalar()


def resolution_box_summary(t: DataFrame, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at ``k`` interquartile ranges and the outlier count."""
    timed = with_duration(t, positive_only=False)
    f = _box_fences(timed, k)
    low, high = f.getField("low"), f.getField("high")
    h = F.col("_h")
    summary = timed.agg(
        F.min(F.when(h >= low, h)).alias("_wl"),
        F.max(F.when(h <= high, h)).alias("_wh"),
        F.count_if((h < low) | (h > high)).alias("outlier_count"))
    return summary.where(f.isNotNull()).select(
        f.getField("q1").alias("q1"), f.getField("median_hours").alias("median_hours"),
        f.getField("q3").alias("q3"),
        F.least("_wl", f.getField("q1")).alias("whisker_low"),
        F.greatest("_wh", f.getField("q3")).alias("whisker_high"),
        "outlier_count")


def resolution_outliers(t: DataFrame, k: float = 1.5) -> DataFrame:
    """Ticket rows whose duration lies strictly outside the box-plot fences."""
    timed = with_duration(t, ["issue_id", "issue_key"], positive_only=False)
    f = _box_fences(with_duration(t, positive_only=False), k)
    h = F.col("_h")
    flagged = timed.select(
        "issue_id", "issue_key", h.alias("resolution_hours"),
        F.when(h < f.getField("low"), F.lit("low"))
        .when(h > f.getField("high"), F.lit("high")).alias("side"))
    return flagged.where(F.col("side").isNotNull())


def _mean_hours_by(t: DataFrame, key: str, positive_only: bool) -> DataFrame:
    timed = with_duration(t, [key], positive_only=positive_only).where(F.col(key).isNotNull())
    return timed.groupBy(key).agg(
        _hours((F.sum(F.col("_us").cast("decimal(38,0)")) / F.count(F.lit(1))).cast("double"))
        .alias("mean_hours"),
        F.count(F.lit(1)).alias("timed_count"))


def mean_resolution_by_priority(t: DataFrame) -> DataFrame:
    """Mean any-sign duration per priority, fastest first."""
    means = _mean_hours_by(t, "priority", positive_only=False)
    ranked = rank_all(means, [F.col("mean_hours").asc(), F.col("priority").asc()], "prio_rank")
    return ranked.select("prio_rank", "priority", "mean_hours")


def slowest_applications(t: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` applications by mean any-sign duration, no minimum count."""
    means = _mean_hours_by(t, "application", positive_only=False)
    ranked = top_n(means, [F.col("mean_hours").desc(), F.col("application").asc()], top, "app_rank")
    return ranked.select("app_rank", "application", "mean_hours")


def approx_resolution_quantiles(t: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Sketch-based median, p90 and p95 per application (null is a group)."""
    timed = with_duration(t, ["application"], positive_only=False)
    return approx_quantiles(timed, ["application"], "_h", [0.5, 0.9, 0.95],
                            ["p50_hours", "p90_hours", "p95_hours"], relative_error)


#: Columns whose combinations are searched for what costs the most time.
DRIVER_COLUMNS = ("issue_type", "application", "priority", "assignee")


def resolution_drivers(t: DataFrame, columns: Sequence[str] = DRIVER_COLUMNS, more_than: int = 10, top: int = 50) -> DataFrame:
    """The ``top`` combinations of values with most resolution time beyond the average.

    A group fixes the values of some of the columns (null is a value) and has more
    than ``more_than`` timed rows. Rows are summed by all columns first; the cube of
    all combinations is built from these sums.
    """
    sums = with_duration(t, columns).groupBy(*columns).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("_us").cast("decimal(38,0)")).alias("us"))
    mean = sums.agg(_hours(F.sum("us").cast("double")) / F.sum("n")).scalar()
    cube = sums.cube(*columns).agg(F.sum("n").alias("ticket_count"), _hours(F.sum("us").cast("double")).alias("hours"),
                                   *[F.grouping(c).alias(f"_free_{c}") for c in columns])
    fixed = F.array_compact(F.array(*[F.when(F.col(f"_free_{c}") == 0, F.lit(c)) for c in columns]))
    groups = cube.where(F.col("ticket_count") > more_than).select(
        F.size(fixed).alias("_fixed"), F.array_join(fixed, ",").alias("fixed_columns"), *columns, "ticket_count",
        (F.col("hours") / F.col("ticket_count")).alias("mean_hours"),
        round2(F.col("hours") - F.col("ticket_count") * mean).alias("excess_hours")).where("_fixed > 0 and excess_hours > 0")
    order = [F.desc("excess_hours"), F.col("_fixed"), F.col("fixed_columns"), *[F.col(c).asc_nulls_last() for c in columns]]
    return top_n(groups, order, top, "driver_rank").drop("_fixed")


# SQL stating the expected result (DuckDB) over a view named ``tickets``.
_H = "(epoch_us(resolved) - epoch_us(created)) / 3600000000.0"
_R2 = "round_even(({x}) * 100, 0) / 100"


def _stats_sql(group: str, where: str = f"{_H} > 0") -> str:
    cols = ", ".join(
        _R2.format(x=e) + f" AS {n}" for e, n in (
            ("avg(h)", "mean_hours"), ("quantile_cont(h, 0.5)", "median_hours"),
            ("stddev_pop(h)", "std_hours"), ("min(h)", "min_hours"), ("max(h)", "max_hours")))
    sel = f"{group}, " if group else ""
    grp = f"GROUP BY {group}" if group else "HAVING count(*) > 0"
    return (f"WITH timed AS (SELECT *, {_H} AS h FROM tickets WHERE {where}) "
            f"SELECT {sel}{cols}, count(*) AS ticket_count FROM timed {grp}")


RESOLUTION_STATS_SQL = _stats_sql("")
RESOLUTION_BY_PRIORITY_SQL = _stats_sql("priority")
RESOLUTION_BY_ISSUE_TYPE_SQL = _stats_sql("issue_type")
RESOLUTION_BY_APPLICATION_SQL = (
    "WITH s AS (" + _stats_sql("application") + ") "
    "SELECT CAST(row_number() OVER (ORDER BY ticket_count DESC, application NULLS LAST) AS INTEGER)"
    " AS app_rank, application, mean_hours, median_hours, std_hours, min_hours, max_hours,"
    " ticket_count FROM s ORDER BY app_rank LIMIT 10")
RESOLUTION_ROLLUP_SQL = (
    "WITH o AS (" + _stats_sql("") + "), a AS (" + _stats_sql("application") + "), "
    "p AS (" + _stats_sql("priority") + ") "
    "SELECT 'overall' AS grouping, CAST(NULL AS VARCHAR) AS group_value, mean_hours, median_hours,"
    " std_hours, min_hours, max_hours, ticket_count FROM o "
    "UNION ALL SELECT 'application', application, mean_hours, median_hours, std_hours, min_hours,"
    " max_hours, ticket_count FROM a "
    "UNION ALL SELECT 'priority', priority, mean_hours, median_hours, std_hours, min_hours,"
    " max_hours, ticket_count FROM p")

RESOLUTION_PERCENTILES_SQL = f"""
WITH timed AS (SELECT {_H} AS h FROM tickets WHERE resolved IS NOT NULL AND created IS NOT NULL)
SELECT avg(h) AS mean_hours, quantile_cont(h, 0.5) AS median_hours, stddev_samp(h) AS std_hours,
       min(h) AS min_hours, max(h) AS max_hours, count(*) AS ticket_count,
       quantile_cont(h, 0.25) AS p25_hours, quantile_cont(h, 0.75) AS p75_hours,
       quantile_cont(h, 0.9) AS p90_hours, quantile_cont(h, 0.95) AS p95_hours
FROM timed HAVING count(*) > 0
"""

RESOLUTION_HISTOGRAM_SQL = f"""
WITH timed AS (SELECT {_H} AS h FROM tickets WHERE resolved IS NOT NULL AND created IS NOT NULL),
b0 AS (SELECT min(h) AS lo0, max(h) AS hi0 FROM timed HAVING count(*) > 0),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
w AS (SELECT lo, hi, (hi - lo) / 50 AS w FROM b),
c AS (SELECT CAST(least(floor((h - lo) / w), 49) AS INTEGER) AS bin, count(*) AS n
      FROM timed, w GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * w AS lower_hours, lo + (g.bin + 1) * w AS upper_hours,
       CAST(coalesce(c.n, 0) AS BIGINT) AS ticket_count
FROM (SELECT range AS bin FROM range(50)) g CROSS JOIN w LEFT JOIN c ON c.bin = g.bin
"""

_FENCES_SQL = f"""
timed AS (SELECT issue_id, issue_key, {_H} AS h FROM tickets
          WHERE resolved IS NOT NULL AND created IS NOT NULL),
q AS (SELECT quantile_cont(h, 0.25) AS q1, quantile_cont(h, 0.5) AS median_hours,
             quantile_cont(h, 0.75) AS q3 FROM timed HAVING count(*) > 0),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
"""

RESOLUTION_BOX_SUMMARY_SQL = "WITH " + _FENCES_SQL + """
SELECT q1, median_hours, q3,
       least(min(h) FILTER (WHERE h >= lf), q1) AS whisker_low,
       greatest(max(h) FILTER (WHERE h <= hf), q3) AS whisker_high,
       count(*) FILTER (WHERE h < lf OR h > hf) AS outlier_count
FROM timed, f GROUP BY q1, median_hours, q3
"""

RESOLUTION_OUTLIERS_SQL = "WITH " + _FENCES_SQL + """
SELECT issue_id, issue_key, h AS resolution_hours,
       CASE WHEN h < lf THEN 'low' ELSE 'high' END AS side
FROM timed, f WHERE h < lf OR h > hf
"""

MEAN_RESOLUTION_BY_PRIORITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg({_H}), priority) AS INTEGER) AS prio_rank,
       priority, avg({_H}) AS mean_hours
FROM tickets WHERE resolved IS NOT NULL AND created IS NOT NULL AND priority IS NOT NULL
GROUP BY priority
"""

SLOWEST_APPLICATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg({_H}) DESC, application) AS INTEGER) AS app_rank,
       application, avg({_H}) AS mean_hours
FROM tickets WHERE resolved IS NOT NULL AND created IS NOT NULL AND application IS NOT NULL
GROUP BY application ORDER BY app_rank LIMIT 10
"""

_SETS = ", ".join(DRIVER_COLUMNS)
RESOLUTION_DRIVERS_SQL = f"""
WITH timed AS (SELECT *, {_H} AS h FROM tickets WHERE {_H} > 0),
g AS (SELECT concat_ws(',', {", ".join(f"CASE grouping({c}) WHEN 0 THEN '{c}' END" for c in DRIVER_COLUMNS)}) AS fixed_columns,
             4 - {" - ".join(f"grouping({c})" for c in DRIVER_COLUMNS)} AS fixed, {_SETS}, count(*) AS ticket_count, avg(h) AS mean_hours,
             round_even((sum(h) - count(*) * (SELECT avg(h) FROM timed)) * 100, 0) / 100 AS excess_hours
      FROM timed GROUP BY CUBE ({_SETS}))
SELECT CAST(row_number() OVER (ORDER BY excess_hours DESC, fixed, fixed_columns, {", ".join(f"{c} NULLS LAST" for c in DRIVER_COLUMNS)}) AS INTEGER)
       AS driver_rank, fixed_columns, {_SETS}, ticket_count, mean_hours, excess_hours
FROM g WHERE ticket_count > 10 AND fixed > 0 AND excess_hours > 0 ORDER BY driver_rank LIMIT 50
"""
