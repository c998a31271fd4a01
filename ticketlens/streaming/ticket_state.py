"""Current state of every issue, and issue counts per status, from the update feed stream.

A streaming ``max_by`` aggregation keeps the newest version of each issue in
Spark's state store (newest ``updated``, null lowest, ties to the later
``exported_at``): late versions lose to the state and repeats change nothing.
Each micro-batch upserts the issues that it touched into a table with one row
per issue. The status counts keep such a table of statuses alone and count it
after every micro-batch, so an issue that moves leaves its old count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlens.sources import storage
from ticketlens.streaming import feeds

STATE_COLUMNS = ("issue_id", "issue_key", "issue_type", "application", "priority", "status",
                 "assignee", "created", "updated", "resolved", "exported_at")


def version_order() -> F.Column:
    """Ordering of versions: known update first, then newest update, then latest export."""
    return F.struct(F.col("updated").isNotNull().alias("_known"), F.col("updated").alias("_u"),
                    F.col("exported_at").alias("_e"))


def newest_versions(feed: DataFrame, columns=STATE_COLUMNS) -> DataFrame:
    """One row per issue_id with its newest version (a streaming or batch aggregation)."""
    best = feed.groupBy("issue_id").agg(F.max_by(F.struct(*columns), version_order()).alias("_w"))
    return best.select(*[F.col(f"_w.{c}").alias(c) for c in columns])


def _start(versions: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool) -> StreamingQuery:
    writer = (versions.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ticket_state_query(feed: DataFrame, state_root: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream that maintains the current issue table under ``state_root``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        feeds.upsert_rows(batch, batch_id, state_root, "issue_id")

    return _start(newest_versions(feed), sink, checkpoint, available_now)


def read_ticket_state(spark: SparkSession, state_root: str, like: DataFrame) -> DataFrame:
    """The current issue table; empty, with the columns of ``like``, before the first batch."""
    table = feeds.read_rows(spark, state_root, "issue_id")
    return like.select(*STATE_COLUMNS).limit(0) if table is None else table


def status_count_query(feed: DataFrame, counts_root: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the number of issues currently in each status."""
    issues = f"{counts_root}/issues"

    def sink(batch: DataFrame, batch_id: int) -> None:
        feeds.upsert_rows(batch, batch_id, issues, "issue_id")
        statuses = feeds.read_rows(batch.sparkSession, issues, "issue_id")
        storage.write_version(statuses.groupBy("status").agg(F.count(F.lit(1)).alias("issue_count")),
                              f"{counts_root}/counts")

    return _start(newest_versions(feed, ("issue_id", "status")), sink, checkpoint, available_now)


def read_status_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """Issues per current status; statuses with no issues are left out."""
    table = storage.read_version(spark, f"{counts_root}/counts")
    return spark.createDataFrame([], "status string, issue_count long") if table is None else table


# SQL stating the expected result (DuckDB) over a view named ``ticket_updates``.
_NEWEST = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY issue_id ORDER BY (updated IS NOT NULL) DESC,
                               updated DESC, exported_at DESC) AS rn
  FROM ticket_updates) WHERE rn = 1
"""

STREAMING_TICKET_STATE_SQL = _NEWEST

STREAMING_STATUS_COUNTS_SQL = f"""
SELECT status, count(*) AS issue_count FROM ({_NEWEST}) GROUP BY status
"""
