"""Readers for the ticket tables kept as Parquet.

A tables folder holds one Parquet dataset per table (``tickets.parquet``,
``ticket_updates.parquet``, ``export_files.parquet``). Reads are lazy and
columnar: Catalyst prunes columns and pushes filters into the scan, so an
analysis that needs four columns reads four columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TICKET_COLUMNS = ("issue_id", "issue_key", "issue_type", "application", "priority", "status",
                  "assignee", "created", "updated", "resolved", "summary", "labels", "time_spent")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged ticket table: one row per ticket version as last exported."""
    return read_table(spark, tables_dir, "tickets")


def read_ticket_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed of later ticket versions, in arrival order."""
    return read_table(spark, tables_dir, "ticket_updates")


def read_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw CSV export files as landed: ``file_name``, ``exported_at``, ``content``."""
    return read_table(spark, tables_dir, "export_files")
