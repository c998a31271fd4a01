"""Profiling of a ticket table before analysis, and the report's headline figures.

The profile covers the whole table, not a sample: null counts are one
aggregation over all columns, the schema comes from the table's metadata,
and the date range is the span of the first column whose name marks it as a
date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.functions.columns import DATE_NAME_WORDS, iso_date
from ticketlens.functions.ranking import top_n

_SCHEMA_ROW = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("data_type", T.StringType(), False),
])


def profile_schema(df: DataFrame) -> DataFrame:
    """Columns with their 1-based position and simple type string (table metadata)."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, _SCHEMA_ROW)


def profile_nulls(df: DataFrame) -> DataFrame:
    """Null count of every column, from one aggregation over the whole table."""
    names = df.columns
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(names)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
        for i, c in enumerate(names)])))


def date_column_names(df: DataFrame) -> list[str]:
    """Names whose lower-cased text contains a date word, in table order."""
    return [c for c in df.columns if any(w in c.lower() for w in DATE_NAME_WORDS)]


def profile_date_columns(df: DataFrame) -> DataFrame:
    """Columns flagged as dates by name, with their positions."""
    schema = profile_schema(df)
    flagged = set(date_column_names(df))
    return schema.where(F.col("column_name").isin(*flagged) if flagged else F.lit(False)).select(
        "position", "column_name")


def data_info(df: DataFrame) -> DataFrame:
    """Type, null count and date-name flag of every column."""
    schema = profile_schema(df)
    nulls = profile_nulls(df)
    flagged = set(date_column_names(df))
    out = schema.join(nulls, "column_name")        # one row per column on both sides
    return out.select("position", "column_name", "data_type", "null_count",
                      (F.col("column_name").isin(*flagged) if flagged else F.lit(False))
                      .alias("is_date_column"))


def date_range_text(df: DataFrame):
    """'YYYY-MM-DD to YYYY-MM-DD' of the first date-named column, as a scalar column."""
    names = date_column_names(df)
    if not names:
        return F.lit("Unknown")
    first = names[0]
    c = F.col(f"`{first}`")
    if not isinstance(df.schema[first].dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        c = F.try_to_timestamp(c.cast("string")).cast("timestamp_ntz")
    span = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi")).select(
        F.when(F.col("lo").isNotNull(),
               F.concat(iso_date("lo"), F.lit(" to "), iso_date("hi"))).otherwise(F.lit("Unknown")))
    return span.scalar()


def profile_date_range(df: DataFrame) -> DataFrame:
    """The date range of the first date-named column, or 'Unknown'."""
    return df.sparkSession.range(1).select(date_range_text(df).alias("date_range"))


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by created (nulls last), issue_id, updated (nulls first)."""
    order = [F.col("created").asc_nulls_last(), F.col("issue_id").asc(),
             F.col("updated").asc_nulls_first()]
    return top_n(df, order, n, "row_no")


def overview(t: DataFrame) -> DataFrame:
    """Tickets, creation span, resolved, pending and the unrounded resolution rate."""
    agg = t.agg(F.count(F.lit(1)).alias("total_tickets"),
                F.min("created").alias("first_created"),
                F.max("created").alias("last_created"),
                F.count("resolved").alias("total_resolved"))
    return agg.select("total_tickets", "first_created", "last_created", "total_resolved",
                      F.try_divide(100.0 * F.col("total_resolved"), F.col("total_tickets"))
                      .alias("resolution_rate"),
                      (F.col("total_tickets") - F.col("total_resolved")).alias("pending_tickets"))


def headline_metrics(t: DataFrame, more_than: int = 10) -> DataFrame:
    """Title-page figures: exact ticket count, date range, applications, active team size."""
    apps = t.agg((F.count_distinct("application")
                  + F.max(F.when(F.col("application").isNull(), 1).otherwise(0))).alias("a"))
    team = t.where(F.col("assignee").isNotNull()).groupBy("assignee").agg(
        F.count(F.lit(1)).alias("n")).agg(F.count_if(F.col("n") > more_than))
    total = t.agg(F.count(F.lit(1)))
    return t.sparkSession.range(1).select(
        total.scalar().alias("total_tickets"),
        date_range_text(t).alias("date_range"),
        F.coalesce(apps.scalar(), F.lit(0)).cast("long").alias("total_applications"),
        team.scalar().alias("team_size"))


# SQL stating the expected result (DuckDB) over a view named ``tickets``.
OVERVIEW_SQL = """
SELECT count(*) AS total_tickets, min(created) AS first_created, max(created) AS last_created,
       count(resolved) AS total_resolved,
       100.0 * count(resolved) / nullif(count(*), 0) AS resolution_rate,
       count(*) - count(resolved) AS pending_tickets
FROM tickets
"""

PROFILE_DATE_RANGE_SQL = """
SELECT coalesce(strftime(min(created), '%Y-%m-%d') || ' to ' || strftime(max(created), '%Y-%m-%d'),
                'Unknown') AS date_range FROM tickets
"""

HEADLINE_METRICS_SQL = """
SELECT (SELECT count(*) FROM tickets) AS total_tickets,
       (SELECT coalesce(strftime(min(created), '%Y-%m-%d') || ' to ' || strftime(max(created), '%Y-%m-%d'),
                        'Unknown') FROM tickets) AS date_range,
       (SELECT count(DISTINCT application) + max(CASE WHEN application IS NULL THEN 1 ELSE 0 END)
        FROM tickets) AS total_applications,
       (SELECT count(*) FROM (SELECT assignee FROM tickets WHERE assignee IS NOT NULL
                              GROUP BY assignee HAVING count(*) > 10)) AS team_size
"""

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created NULLS LAST, issue_id, updated NULLS FIRST) AS INTEGER)
       AS row_no, *
FROM tickets ORDER BY row_no LIMIT 5
"""
