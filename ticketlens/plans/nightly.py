"""The daily run: merge what arrived into the ticket table, then report every application.

Export records that are bad or name no issue are set aside with a reason. All
others compete with the tickets and the update feed for the newest version of
their issue. Everything follows from the input tables, so a second run over the
same input writes the same table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.columns import MICROS_PER_HOUR, duration_micros, is_open, is_stale, round2, stale_cutoff
from ticketlens.functions.quantiles import exact_quantiles
from ticketlens.sources.exports import null_missing, quarantined, validate_records


def check_records(fields: DataFrame) -> DataFrame:
    """Raw export fields with the ``reason`` why a record is set aside; null for those that take part."""
    number = null_missing(F.col("Issue_id")).try_cast("bigint")
    return validate_records(fields).withColumn("reason", F.coalesce("reason", F.when(number.isNull(), F.lit("missing_issue_id"))))


def set_aside(checked: DataFrame) -> DataFrame:
    """The records that do not take part, with their reason."""
    return quarantined(checked)


def application_status(issues: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Load, speed and stale work of every application; null is one application.

    ``opened_count`` and ``resolved_count`` cover the last ``days`` before ``as_of``.
    """
    now, since = F.lit(as_of).cast("timestamp_ntz"), stale_cutoff(as_of, days)
    recent = lambda c: F.count_if((F.col(c) >= since) & (F.col(c) < now))
    counts = issues.groupBy("application").agg(
        F.count(F.lit(1)).alias("issue_count"), F.count_if(is_open()).alias("open_count"), F.count_if(is_stale(as_of, days)).alias("stale_count"),
        recent("created").alias("opened_count"), recent("resolved").alias("resolved_count"))
    timed = issues.select("application", duration_micros().alias("lasted")).where("lasted > 0")
    medians = exact_quantiles(timed, ["application"], "lasted", [0.5], ["median"]).select(F.col("application").alias("_of"), "median")
    return counts.join(medians, F.col("application").eqNullSafe(F.col("_of")), "left").select(
        *counts.columns, round2(F.col("median") / float(MICROS_PER_HOUR)).alias("median_hours"))
