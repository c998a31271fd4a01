"""Tickets per creation month, counted from the ticket table read as a stream.

The count is a streaming aggregation keyed by month. No watermark is set on
purpose: a ticket created long before the rows read so far still updates its
month, and the state holds one counter per month, which stays small. Each
micro-batch's updated months replace their values in a small count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlens.functions.columns import period
from ticketlens.streaming import feeds


def month_counts(tickets: DataFrame) -> DataFrame:
    """Running count per creation month (rows without ``created`` are left out)."""
    return tickets.where(F.col("created").isNotNull()).groupBy(
        period().alias("period")).agg(F.count(F.lit(1)).alias("ticket_count"))


def monthly_volume_query(tickets: DataFrame, counts_root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        feeds.upsert_rows(batch.select("period", "ticket_count"), batch_id, counts_root, "period")

    writer = (month_counts(tickets).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_monthly_volume(spark: SparkSession, counts_root: str) -> DataFrame:
    table = feeds.read_rows(spark, counts_root, "period")
    if table is None:
        return spark.createDataFrame([], "period string, ticket_count long")
    return table.select("period", F.col("ticket_count").cast("long").alias("ticket_count"))


# SQL stating the expected result (DuckDB) over a view named ``tickets``.
STREAMING_MONTHLY_VOLUME_SQL = """
SELECT strftime(created, '%Y-%m') AS period, count(*) AS ticket_count FROM tickets
WHERE created IS NOT NULL GROUP BY 1
"""
