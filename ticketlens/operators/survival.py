"""How long issues take when those still open count too.

An issue that is still open has lasted at least until now. The share of issues
still open after a time is estimated as the product, over all durations at which
issues ended, of the share that did not end then among those that lasted so
long (the Kaplan-Meier estimate). Numbers of issues and products are first
taken for every day of duration and then within the days, so that an
application with most of the issues is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.columns import MICROS_PER_HOUR, micros_between

MICROS_PER_DAY = 24 * MICROS_PER_HOUR
#: A share so little above one half still counts as one half.
NEARLY = 1e-9


def duration_counts(issues: DataFrame, as_of: str) -> DataFrame:
    """``application, lasted, issues, ended``: issues by microseconds from their creation to their end or ``as_of``."""
    now = F.lit(as_of).cast("timestamp_ntz")
    ended = F.col("resolved").isNotNull() & (F.col("resolved") <= now)
    timed = issues.where("created is not null").select(
        "application", ended.alias("has_ended"), F.when(ended, F.col("resolved")).otherwise(now).alias("until"), "created")
    lasted = timed.select("application", "has_ended", micros_between("created", "until").alias("lasted")).where("lasted > 0")
    return lasted.groupBy("application", "lasted").agg(F.count(F.lit(1)).alias("issues"), F.count_if("has_ended").alias("ended"))


def _join_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    days = days.withColumnsRenamed({"application": "_of", "day": "_day"})
    return rows.join(days, F.col("application").eqNullSafe(F.col("_of")) & (F.col("day") == F.col("_day"))).drop("_of", "_day")


def survival_curves(counts: DataFrame) -> DataFrame:
    """``application, lasted, at_risk, ended, open_share``: one row for each duration at which issues ended."""
    rows = counts.withColumn("day", F.floor(F.col("lasted") / F.lit(MICROS_PER_DAY)))
    of_app, of_day = Window.partitionBy("application").orderBy("day"), Window.partitionBy("application", "day").orderBy("lasted")
    # Every frame starts at the first row: Spark keeps a running value for those, but adds up all others anew for each row.
    before, so_far = (Window.unboundedPreceding, -1), (Window.unboundedPreceding, Window.currentRow)
    from_day = F.sum("of_day").over(Window.partitionBy("application").orderBy(F.desc("day")).rowsBetween(*so_far))
    longer = rows.groupBy("application", "day").agg(F.sum("issues").alias("of_day")).select("application", "day", from_day.alias("from_day"))
    at_risk = F.col("from_day") - F.sum("issues").over(of_day.rowsBetween(*so_far)) + F.col("issues")
    steps = _join_days(rows, longer).withColumn("at_risk", at_risk).where("ended > 0").withColumn(
        "stays", 1 - F.col("ended") / F.col("at_risk"))
    earlier = F.coalesce(F.product("of_day").over(of_app.rowsBetween(*before)), F.lit(1.0))
    shares = steps.groupBy("application", "day").agg(F.product("stays").alias("of_day")).select(
        "application", "day", earlier.alias("earlier"))
    within = F.product("stays").over(of_day.rowsBetween(*so_far))
    return _join_days(steps, shares).select("application", "lasted", "at_risk", "ended", (F.col("earlier") * within).alias("open_share"))


def resolution_survival(counts: DataFrame, curves: DataFrame, after_hours=(24, 72, 720)) -> DataFrame:
    """Per application: issues, ended ones, median duration, and the share still open after some hours."""
    groups = counts.groupBy("application").agg(F.sum("issues").alias("issue_count"), F.sum("ended").alias("ended_count"))
    read = curves.groupBy(F.col("application").alias("_of")).agg(
        (F.min(F.when(F.col("open_share") <= 0.5 + NEARLY, F.col("lasted"))) / float(MICROS_PER_HOUR)).alias("median_hours"),
        *[F.min(F.when(F.col("lasted") <= h * MICROS_PER_HOUR, F.col("open_share"))).alias(f"open_after_{h}h") for h in after_hours])
    return groups.join(read, F.col("application").eqNullSafe(F.col("_of")), "left").select(
        "application", "issue_count", "ended_count", "median_hours",
        *[F.coalesce(f"open_after_{h}h", F.lit(1.0)).alias(f"open_after_{h}h") for h in after_hours])
