"""Loading tickets into, and reading them from, an external relational database.

``jdbc_export`` replaces a database table with every ticket row (repeats
included; the ``labels`` list is not exported). Each Spark partition writes
its rows over its own connection in batches, so the load is parallel up to
``num_partitions`` connections. ``jdbc_scan`` reads the table back in
parallel slices of a numeric column when bounds are given, and restores the
canonical column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXPORT_COLUMNS = ("issue_id", "issue_key", "issue_type", "application", "priority", "status",
                  "assignee", "created", "updated", "resolved", "summary", "time_spent")


def jdbc_export(t: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10_000, num_partitions: int | None = None,
                truncate: bool = False) -> None:
    """Replace ``table`` at ``url`` with the scalar ticket columns of ``t``.

    ``truncate`` keeps the existing table definition and empties it instead
    of dropping and recreating it.
    """
    out = t.select(*[c for c in EXPORT_COLUMNS if c in t.columns])
    if num_partitions:
        out = out.repartition(num_partitions)
    (out.write.mode("overwrite")
     .option("batchsize", batch_size)
     .option("truncate", str(truncate).lower())
     .jdbc(url, table, properties=properties or {}))


def jdbc_scan(spark: SparkSession, url: str, table: str, columns=None,
              properties: dict | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read ``table`` (optionally only ``columns``), split on ``partition_column`` if given."""
    props = dict(properties or {})
    if partition_column is not None:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions or 1,
                             properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    by_lower = {c.lower(): c for c in df.columns}
    wanted = columns or [c for c in EXPORT_COLUMNS if c in by_lower]
    return df.select(*[df[by_lower.get(c.lower(), c)].alias(c) for c in wanted])
