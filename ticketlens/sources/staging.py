"""Staging raw CSV exports into a columnar table, and loading them incrementally.

* ``stage_tickets`` converts all exports once into a Parquet table, replacing
  the previous version atomically and recording each source file's size and
  modification time in the version's manifest.
* ``load_staged_tickets`` returns tickets from the staged copy, restaging
  when the copy is absent, incomplete or older than its sources; in
  automatic mode it stages only sources above 1 GiB.
* ``incremental_export_load`` appends the files not loaded yet, each into its
  own partition, and logs them in arrival order once their records are
  committed, so a restarted run never writes a record twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ticketlens.sources import storage
from ticketlens.sources.exports import csv_ingest, read_export_fields, read_present_columns, type_records

STAGING_THRESHOLD_BYTES = 1 << 30   # stage automatically above 1 GiB


def source_manifest(spark: SparkSession, source_folder: str) -> list[dict]:
    """Name, size and modification time of every source file."""
    return storage.list_files(spark, source_folder)


def _read_exports(spark: SparkSession, source_folder: str, columns: dict[str, str] | None) -> DataFrame:
    if columns is None:
        return csv_ingest(spark, source_folder)
    return read_present_columns(spark, source_folder, columns)


def stage_tickets(spark: SparkSession, source_folder: str, staged_root: str,
                  columns: dict[str, str] | None = None) -> DataFrame:
    """Write all exports of ``source_folder`` as a new staged version; return it read back."""
    manifest = {"source": source_folder, "files": source_manifest(spark, source_folder), "columns": columns}
    path = storage.write_version(_read_exports(spark, source_folder, columns), staged_root, manifest=manifest)
    return spark.read.parquet(path)


def default_staged_root(source_folder: str) -> str:
    return source_folder.rstrip("/") + ".staged"


def staged_copy_is_current(spark: SparkSession, source_folder: str, staged_root: str,
                           columns: dict[str, str] | None = None) -> str | None:
    """Path of a complete staged version whose manifest matches the sources, else None."""
    path = storage.current_version(spark, staged_root)
    if path is None:
        return None
    manifest = storage.read_json(spark, f"{path}/_MANIFEST.json")
    if not manifest or manifest.get("columns") != columns \
            or manifest.get("files") != source_manifest(spark, source_folder):
        return None
    return path


def load_staged_tickets(spark: SparkSession, source_folder: str, mode: str = "auto",
                        staged_root: str | None = None,
                        threshold_bytes: int = STAGING_THRESHOLD_BYTES,
                        columns: dict[str, str] | None = None) -> DataFrame:
    """Tickets of ``source_folder``, through the staged copy when staging applies.

    ``mode`` is ``auto`` (stage above ``threshold_bytes``), ``forced`` or
    ``off``. A current complete copy is reused without reading the CSV.
    Every file must have all ticket columns, unless ``columns`` is given: then
    those that exist are read, from the headers that it names.
    """
    if mode not in ("auto", "forced", "off"):
        raise ValueError(f"unknown staging mode {mode!r}")
    size = sum(f["size"] for f in source_manifest(spark, source_folder))
    if mode == "off" or (mode == "auto" and size <= threshold_bytes):
        return _read_exports(spark, source_folder, columns)
    root = staged_root or default_staged_root(source_folder)
    current = staged_copy_is_current(spark, source_folder, root, columns)
    if current is not None:
        return spark.read.parquet(current)
    return stage_tickets(spark, source_folder, root, columns)


RECORD_SCHEMA = """file_name string, record_no long, issue_key string, issue_id long, issue_type string,
    application string, priority string, status string, assignee string, created timestamp_ntz,
    updated timestamp_ntz, resolved timestamp_ntz, summary string"""

LOG_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("exported_at", T.TimestampNTZType(), True),
    T.StructField("records_loaded", T.LongType(), False),
])


def read_load_log(spark: SparkSession, log_path: str) -> DataFrame:
    if not storage.exists(spark, log_path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)


def incremental_export_load(spark: SparkSession, files: DataFrame, source_folder: str, target_root: str) -> DataFrame:
    """Append export files to ``target_root/data``; return their load log, kept in arrival order.

    ``files`` lists the arriving files (``file_name``, ``exported_at``) whose
    content lies in ``source_folder``. All files not logged yet are parsed in one
    pass, and each one's records replace that file's partition, so that a run
    stopped before it logged them is redone without doubling any. The log
    follows ``exported_at``, then ``file_name``; files that ``files`` no longer
    lists stay in it but are not returned.
    """
    log_path = f"{target_root}/log"
    logged = read_load_log(spark, log_path).select("file_name")
    pending = storage.materialize(files.select("file_name", "exported_at").join(logged, "file_name", "left_anti"))
    paths = [f"{source_folder.rstrip('/')}/{r.file_name}" for r in pending.select("file_name").collect()]
    if paths:
        fields, read = read_export_fields(spark, paths)
        (type_records(fields).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_name").parquet(f"{target_root}/data"))
        (pending.join(read, "file_name").selectExpr("file_name", "exported_at", "records AS records_loaded")
         .orderBy("exported_at", "file_name").coalesce(1).write.mode("append").parquet(log_path))
    return read_load_log(spark, log_path).join(files.select("file_name"), "file_name", "left_semi")


def read_incremental_table(spark: SparkSession, target_root: str) -> DataFrame:
    """Records appended so far by ``incremental_export_load``."""
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{target_root}/data")
