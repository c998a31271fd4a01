"""The prepared ticket table the analyses share: durations, calendar fields, priority class.

Preparing is a projection (no shuffle). It is worth materializing once when
many analyses read the same input: ``materialize`` writes the prepared
columns to the shared checkpoint folder and cuts the lineage there.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.functions.columns import (day_name, duration_micros, period, priority_class,
                                          resolution_hours)
from ticketlens.sources import storage
from ticketlens.sources.exports import parse_timestamp

TICKET_ROLES = ("issue_key", "issue_type", "application", "priority", "status", "assignee",
                "created", "updated", "resolved")


def bind_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Give source columns their ticket roles: ``mapping`` is role -> source column.

    Roles not in ``mapping`` keep a column of the same name when there is one;
    a column that already has a mapped role's name is replaced.
    Raises when a mapped source column is missing.
    """
    missing = [src for src in mapping.values() if src not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    renamed = {src: role for role, src in mapping.items()}
    kept = [c for c in df.columns if c in renamed or c not in mapping]
    return df.select(*[F.col(f"`{c}`").alias(renamed.get(c, c)) for c in kept])


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Replace each space, '/' and '-' in column names by '_' (case kept); fail on a clash."""
    names = [re.sub(r"[ /-]", "_", c) for c in df.columns]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"column names that normalize to the same name: {clashes}")
    return df.toDF(*names)


def parse_timestamps(df: DataFrame, columns=("created", "updated", "resolved")) -> DataFrame:
    """Turn text timestamp columns into ``timestamp_ntz`` (export formats; bad values null).

    Columns that are already timestamps are cast to ``timestamp_ntz``;
    absent columns are skipped.
    """
    out = df
    for c in columns:
        if c not in df.columns:
            continue
        kind = df.schema[c].dataType
        if isinstance(kind, T.StringType):
            out = out.withColumn(c, parse_timestamp(F.col(c)))
        elif not isinstance(kind, T.TimestampNTZType):
            out = out.withColumn(c, F.col(c).cast("timestamp_ntz"))
    return out


def assigned_tickets(t: DataFrame, exclude=()) -> DataFrame:
    """Rows with an assignee, without the given placeholder names (e.g. 'unassigned')."""
    keep = F.col("assignee").isNotNull()
    if exclude:
        keep = keep & ~F.col("assignee").isin(*exclude)
    return t.where(keep)


def timed_tickets(t: DataFrame, positive_only: bool = True) -> DataFrame:
    """Rows with a duration: positive only (chunked convention) or any sign (in-memory)."""
    us = duration_micros()
    return t.where(us > 0) if positive_only else t.where(us.isNotNull())


PREPARED_COLUMNS = ("resolution_hours", "resolution_days", "created_year", "created_month",
                    "created_hour", "created_day_of_week", "period", "priority_class")


def add_prepared_columns(t: DataFrame) -> DataFrame:
    """All ticket columns plus duration, calendar fields and priority class."""
    h = resolution_hours()
    c = F.col("created")
    return t.select(
        "*",
        h.alias("resolution_hours"),
        (h / 24.0).alias("resolution_days"),
        F.year(c).alias("created_year"),
        F.month(c).alias("created_month"),
        F.hour(c).alias("created_hour"),
        day_name(c).alias("created_day_of_week"),
        period(c).alias("period"),
        priority_class().alias("priority_class"))


def prepare_tickets(t: DataFrame) -> DataFrame:
    """``issue_id`` and the derived columns, one row per ticket row."""
    return add_prepared_columns(t).select("issue_id", *PREPARED_COLUMNS)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the copy."""
    return storage.materialize(df)


# SQL stating the expected result (DuckDB) over a view named ``tickets``.
PREPARE_TICKETS_SQL = """
SELECT issue_id,
       (epoch_us(resolved) - epoch_us(created)) / 3600000000.0 AS resolution_hours,
       (epoch_us(resolved) - epoch_us(created)) / 3600000000.0 / 24 AS resolution_days,
       CAST(year(created) AS INTEGER) AS created_year,
       CAST(month(created) AS INTEGER) AS created_month,
       CAST(hour(created) AS INTEGER) AS created_hour,
       dayname(created) AS created_day_of_week,
       strftime(created, '%Y-%m') AS period,
       CASE WHEN contains(lower(priority), 'high') OR contains(lower(priority), 'critical')
                 OR contains(lower(priority), 'urgent') THEN 'high'
            WHEN contains(lower(priority), 'low') THEN 'low' END AS priority_class
FROM tickets
"""
