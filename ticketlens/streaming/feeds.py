"""Streaming sources and exactly-once sinks shared by the streaming jobs.

Sources are Spark's file stream source over a table folder. Sinks keep a table
of the newest row for each key. A micro-batch holds only the rows that changed
and is written as it is, below its batch id; a batch that Spark replays after a
failure replaces itself. Readers take the newest row of each key. From time to
time the table is written whole, so that readers need only the batches since.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.sources import storage
from ticketlens.sources.tables import table_path

#: Micro-batches after which a keyed table is written whole.
BATCHES_KEPT = 20


def _is_folder(spark: SparkSession, tables_dir: str, name: str) -> bool:
    return f"{name}.parquet" in storage.list_dirs(spark, tables_dir)


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of table ``name`` from a tables folder.

    A table stored as a folder is streamed directly; a table stored as one
    file is streamed from its parent folder with a file-name filter.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, tables_dir, name):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def state_folder(spark: SparkSession, root: str, tables_dir: str, name: str) -> str:
    """The folder below ``root`` for the state of a stream over table ``name``.

    A file stream never reads a name twice. New files continue the state; when a
    file that was there has changed or is gone, the stream starts afresh.
    """
    folder = table_path(tables_dir, name) if _is_folder(spark, tables_dir, name) else tables_dir
    files = {f["name"]: [f["size"], f["mtime"]] for f in storage.list_files(spark, folder)
             if folder != tables_dir or f["name"] == f"{name}.parquet"}
    known = storage.read_json(spark, f"{root}/_SOURCE.json")
    if known is None or any(files.get(file) != state for file, state in known["files"].items()):
        known = {"run": uuid.uuid4().hex}
    storage.write_json(spark, f"{root}/_SOURCE.json", known | {"files": files})
    return f"{root}/{known['run']}"


def upsert_rows(batch: DataFrame, batch_id: int, root: str, key: str) -> None:
    """Add one micro-batch to a keyed table, exactly once per batch id.

    A row of the batch replaces the table's row of the same key; a null key is
    a key like any other. The batch holds at most one row per key.
    """
    if any(int(b) > batch_id for b in storage.list_dirs(batch.sparkSession, f"{root}/batches")):
        return   # applied long ago
    batch.write.mode("overwrite").parquet(f"{root}/batches/{batch_id:012d}")
    if batch_id % BATCHES_KEPT == BATCHES_KEPT - 1:
        storage.write_version(read_rows(batch.sparkSession, root, key), root, manifest={"batch_id": batch_id})


def read_rows(spark: SparkSession, root: str, key: str) -> DataFrame | None:
    """The newest row of every key; None before the first batch."""
    whole = storage.current_version(spark, root)
    done = storage.read_json(spark, f"{whole}/_MANIFEST.json")["batch_id"] if whole else -1
    later = [b for b in storage.list_dirs(spark, f"{root}/batches")
             if int(b) > done and storage.exists(spark, f"{root}/batches/{b}/_SUCCESS")]
    parts = [spark.read.parquet(whole).withColumn("_batch", F.lit(done))] if whole else []
    parts += [spark.read.parquet(f"{root}/batches/{b}").withColumn("_batch", F.lit(int(b))) for b in later]
    if not parts:
        return None
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    columns = [c for c in rows.columns if c != "_batch"]
    return rows.groupBy(key).agg(F.max_by(F.struct(*columns), "_batch").alias("_row")).select("_row.*")
