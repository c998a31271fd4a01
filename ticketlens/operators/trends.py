"""Ticket volume over time: months, weekdays, hours and month-by-type grids.

Rows without a creation time are left out everywhere. Months are
``yyyy-MM`` text, so text order is time order. Counting happens per
(month, label) with map-side partial counts; the last-N-months cut and the
per-month top-N run on those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.columns import WEEKDAY_NAMES, period
from ticketlens.functions.ranking import count_order, top_n_per_group
from ticketlens.operators.versions import TICKET_DEDUP_SQL
from ticketlens.sources.storage import materialize


def _created(t: DataFrame) -> DataFrame:
    return t.where(F.col("created").isNotNull())


def month_counts(t: DataFrame) -> DataFrame:
    """Rows per creation month."""
    return _created(t).groupBy(period().alias("period")).agg(
        F.count(F.lit(1)).alias("total_tickets"))


def monthly_volume(t: DataFrame, last: int | None = 24) -> DataFrame:
    """Rows per month for the ``last`` observed months, with the number of months in all."""
    counts = month_counts(t)
    total = counts.agg(F.count(F.lit(1))).scalar()
    kept = counts if last is None else counts.orderBy(F.col("period").desc()).limit(last)
    return kept.select("period", "total_tickets", total.alias("total_periods"))


def _monthly_top(t: DataFrame, label: str, rank_col: str, last: int | None, top: int) -> DataFrame:
    months = monthly_volume(t, last).select("period")                # at most ``last`` rows
    rows = _created(t).where(F.col(label).isNotNull()).select(period().alias("period"), label)
    counts = rows.groupBy("period", label).agg(F.count(F.lit(1)).alias("ticket_count"))
    counts = counts.join(F.broadcast(months), "period", "left_semi")
    ranked = top_n_per_group(counts, ["period"], count_order("ticket_count", label), top, rank_col)
    return ranked.select("period", rank_col, label, "ticket_count")


def monthly_top_issues(t: DataFrame, last: int | None = 24, top: int = 3) -> DataFrame:
    """The ``top`` commonest issue types in each kept month."""
    return _monthly_top(t, "issue_type", "issue_rank", last, top)


def monthly_top_applications(t: DataFrame, last: int | None = 24, top: int = 3) -> DataFrame:
    """The ``top`` commonest applications in each kept month."""
    return _monthly_top(t, "application", "app_rank", last, top)


def weekday_volume(t: DataFrame) -> DataFrame:
    """Rows per weekday, always seven rows from Monday, zero-filled."""
    spark = t.sparkSession
    counts = _created(t).groupBy(F.weekday("created").alias("day_index")).agg(
        F.count(F.lit(1)).alias("n"))
    days = spark.range(7).select(F.col("id").cast("int").alias("day_index"))
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    out = days.join(counts, "day_index", "left")
    return out.select("day_index", F.element_at(names, F.col("day_index") + 1).alias("day_name"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("ticket_count"))


def hourly_volume(t: DataFrame) -> DataFrame:
    """Rows per hour of day, observed hours only."""
    return _created(t).groupBy(F.hour("created").alias("created_hour")).agg(
        F.count(F.lit(1)).alias("ticket_count"))


def peak_times(t: DataFrame) -> DataFrame:
    """Busiest weekday (ties to the earliest from Monday) and busiest hour (ties to the lowest)."""
    rows = _created(t).select(F.weekday("created").alias("d"), F.hour("created").alias("h"))
    by_day = rows.groupBy("d").agg(F.count(F.lit(1)).alias("n"))
    by_hour = rows.groupBy("h").agg(F.count(F.lit(1)).alias("n"))
    day = by_day.agg(F.min_by("d", F.struct(-F.col("n"), F.col("d")))).scalar()
    hour = by_hour.agg(F.min_by("h", F.struct(-F.col("n"), F.col("h")))).scalar()
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return t.sparkSession.range(1).select(
        F.element_at(names, day + 1).alias("peak_day"), hour.alias("peak_hour")).where(
        F.col("peak_hour").isNotNull())


def issue_type_monthly_matrix(t: DataFrame, types=None) -> DataFrame:
    """Month-by-type counts as a full zero-filled grid in long form.

    The result is by definition every (month, type) pair of the observed
    months and types, so the grid is the product of those two aggregated
    label sets (their sizes are the numbers of months and of types), and the
    counts are joined onto it. ``types`` restricts the grid to chosen types.
    """
    rows = _created(t).where(F.col("issue_type").isNotNull())
    if types is not None:
        rows = rows.where(F.col("issue_type").isin(*types))
    rows = rows.select(period().alias("period"), "issue_type")
    counts = rows.groupBy("period", "issue_type").agg(F.count(F.lit(1)).alias("n"))
    months = counts.select("period").distinct()
    types = counts.select("issue_type").distinct()
    grid = months.crossJoin(types)
    out = grid.join(counts, ["period", "issue_type"], "left")
    return out.select("period", "issue_type", F.coalesce("n", F.lit(0)).cast("long").alias("ticket_count"))


def issue_type_comparison(t: DataFrame, types=("Bug", "Feature Request"),
                          names=("bug", "feature_request")) -> DataFrame:
    """Monthly counts of the chosen types side by side, months with a typed row."""
    rows = _created(t).select(period().alias("period"), "issue_type")
    agg = rows.groupBy("period").agg(
        F.count("issue_type").alias("_typed"),
        *[F.count_if(F.col("issue_type") == ty).alias(n) for ty, n in zip(types, names)])
    return agg.where(F.col("_typed") > 0).select("period", *names)


def approx_dimension_cardinality(t: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact rows and sketch estimates of distinct assignees and applications."""
    rows = _created(t).select(period().alias("period"), "assignee", "application")
    return rows.groupBy("period").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.approx_count_distinct("assignee", rsd).alias("approx_assignees"),
        F.approx_count_distinct("application", rsd).alias("approx_applications"))


def monthly_volume_forecast(t: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast the next ``horizon`` months from the monthly history.

    The model is a least-squares linear trend over the month index (growth)
    times a multiplicative seasonal index per calendar month (the mean ratio
    of observed volume to trend in that month of the year). The months are a
    small aggregate, written once; trend and seasonal factors are Spark
    aggregates over it.
    Months before the last observed one with no tickets count as zero.
    """
    spark = t.sparkSession
    counts = materialize(month_counts(t).select(
        (F.substring("period", 1, 4).cast("int") * 12
         + F.substring("period", 6, 2).cast("int") - 1).alias("m"),
        F.col("total_tickets").cast("double").alias("y")))
    span = counts.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    # One row per month from the first to the last observed month.
    months = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("m"))
    series = months.join(counts, "m", "left").select(
        "m", F.coalesce("y", F.lit(0.0)).alias("y"))
    fit = series.agg(F.regr_slope("y", "m").alias("slope"), F.regr_intercept("y", "m").alias("icpt"))
    slope = F.coalesce(fit.select("slope").scalar(), F.lit(0.0))
    icpt = F.coalesce(fit.select("icpt").scalar(), series.agg(F.avg("y")).scalar())
    trend = icpt + slope * F.col("m")
    seasonal = series.select((F.col("m") % 12).alias("moy"),
                             F.when(trend > 0, F.col("y") / trend).alias("ratio")).groupBy("moy").agg(
        F.coalesce(F.avg("ratio"), F.lit(1.0)).alias("season"))
    future = spark.range(1, horizon + 1).select((F.col("id").cast("int") + hi).alias("m"))
    out = future.join(seasonal, (F.col("m") % 12) == F.col("moy"), "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("m") / 12).cast("int"),
                        (F.col("m") % 12 + 1).cast("int")).alias("period"),
        (F.col("m") - hi).cast("int").alias("months_ahead"),
        F.greatest(F.lit(0.0), trend).alias("trend_tickets"),
        F.coalesce("season", F.lit(1.0)).alias("seasonal_index"),
        F.greatest(F.lit(0.0), trend * F.coalesce("season", F.lit(1.0))).alias("forecast_tickets"))
    return out.where(hi.isNotNull())


def backlog_history(issues: DataFrame) -> DataFrame:
    """Issues opened and closed in every month and those open at its end.

    ``issues`` has one row per issue. An issue without ``created`` is left out;
    one resolved before it was created closes when it opens. An issue is an opening
    and perhaps a closing, summed by month along a calendar without gaps.
    """
    closed = F.when(F.col("resolved").isNotNull(), F.greatest("created", "resolved"))
    events = _created(issues).select(F.inline(F.array(
        F.struct(F.trunc("created", "month").alias("month"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.trunc(closed, "month").alias("month"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))))
    counts = materialize(events.where("month is not null").groupBy("month").agg(
        F.sum("opened").alias("opened_count"), F.sum("closed").alias("closed_count")))
    months = counts.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    # One row per calendar month.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = months.join(counts, "month", "left").fillna(0, ["opened_count", "closed_count"])
    return filled.select(period("month").alias("period"), "opened_count", "closed_count",
                         F.sum(F.col("opened_count") - F.col("closed_count")).over(so_far).alias("open_at_end"))


_PERIOD = "strftime(created, '%Y-%m')"

# SQL stating the expected result (DuckDB) over a view named ``tickets``.
MONTHLY_VOLUME_SQL = f"""
WITH c AS (SELECT {_PERIOD} AS period, count(*) AS total_tickets FROM tickets
           WHERE created IS NOT NULL GROUP BY 1)
SELECT period, total_tickets, (SELECT count(*) FROM c) AS total_periods
FROM c ORDER BY period DESC LIMIT 24
"""


def _monthly_top_sql(label: str, rank: str) -> str:
    return f"""
WITH m AS (SELECT period FROM ({MONTHLY_VOLUME_SQL})),
c AS (SELECT {_PERIOD} AS period, {label}, count(*) AS ticket_count FROM tickets
      WHERE created IS NOT NULL AND {label} IS NOT NULL GROUP BY 1, 2),
r AS (SELECT period, CAST(row_number() OVER (PARTITION BY period ORDER BY ticket_count DESC, {label})
             AS INTEGER) AS {rank}, {label}, ticket_count FROM c WHERE period IN (SELECT period FROM m))
SELECT * FROM r WHERE {rank} <= 3
"""


MONTHLY_TOP_ISSUES_SQL = _monthly_top_sql("issue_type", "issue_rank")
MONTHLY_TOP_APPLICATIONS_SQL = _monthly_top_sql("application", "app_rank")

WEEKDAY_VOLUME_SQL = """
WITH c AS (SELECT (isodow(created) - 1) AS d, count(*) AS n FROM tickets
           WHERE created IS NOT NULL GROUP BY 1),
days AS (SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
                               (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) v(day_index, day_name))
SELECT CAST(day_index AS INTEGER) AS day_index, day_name, CAST(coalesce(n, 0) AS BIGINT) AS ticket_count
FROM days LEFT JOIN c ON c.d = days.day_index
"""

HOURLY_VOLUME_SQL = """
SELECT CAST(hour(created) AS INTEGER) AS created_hour, count(*) AS ticket_count FROM tickets
WHERE created IS NOT NULL GROUP BY 1
"""

PEAK_TIMES_SQL = """
WITH d AS (SELECT isodow(created) - 1 AS d, count(*) AS n FROM tickets WHERE created IS NOT NULL GROUP BY 1),
h AS (SELECT hour(created) AS h, count(*) AS n FROM tickets WHERE created IS NOT NULL GROUP BY 1),
pd AS (SELECT d FROM d ORDER BY n DESC, d LIMIT 1),
ph AS (SELECT h FROM h ORDER BY n DESC, h LIMIT 1)
SELECT ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][pd.d + 1] AS peak_day,
       CAST(ph.h AS INTEGER) AS peak_hour FROM pd, ph
"""

ISSUE_TYPE_MONTHLY_MATRIX_SQL = f"""
WITH c AS (SELECT {_PERIOD} AS period, issue_type, count(*) AS n FROM tickets
           WHERE created IS NOT NULL AND issue_type IS NOT NULL GROUP BY 1, 2),
g AS (SELECT m.period, t.issue_type FROM (SELECT DISTINCT period FROM c) m,
      (SELECT DISTINCT issue_type FROM c) t)
SELECT g.period, g.issue_type, CAST(coalesce(c.n, 0) AS BIGINT) AS ticket_count
FROM g LEFT JOIN c ON c.period = g.period AND c.issue_type = g.issue_type
"""

ISSUE_TYPE_COMPARISON_SQL = f"""
SELECT {_PERIOD} AS period,
       count(*) FILTER (WHERE issue_type = 'Bug') AS bug,
       count(*) FILTER (WHERE issue_type = 'Feature Request') AS feature_request
FROM tickets WHERE created IS NOT NULL GROUP BY 1 HAVING count(issue_type) > 0
"""

APPROX_DIMENSION_CARDINALITY_SQL = f"""
SELECT {_PERIOD} AS period, count(*) AS ticket_count,
       count(DISTINCT assignee) AS approx_assignees, count(DISTINCT application) AS approx_applications
FROM tickets WHERE created IS NOT NULL GROUP BY 1
"""

BACKLOG_HISTORY_SQL = f"""
WITH i AS (SELECT date_trunc('month', created) AS opened, date_trunc('month', greatest(created, resolved)) AS closed
           FROM ({TICKET_DEDUP_SQL}) WHERE created IS NOT NULL AND resolved IS NOT NULL
           UNION ALL SELECT date_trunc('month', created), NULL FROM ({TICKET_DEDUP_SQL})
           WHERE created IS NOT NULL AND resolved IS NULL),
m AS (SELECT unnest(generate_series(min(opened)::TIMESTAMP, greatest(max(opened), max(closed))::TIMESTAMP, INTERVAL 1 MONTH)) AS month FROM i)
SELECT strftime(month, '%Y-%m') AS period, (SELECT count(*) FROM i WHERE opened = month) AS opened_count,
       (SELECT count(*) FROM i WHERE closed = month) AS closed_count,
       (SELECT count(*) FROM i WHERE opened <= month AND (closed IS NULL OR closed > month)) AS open_at_end
FROM m
"""
