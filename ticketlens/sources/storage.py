"""File-system helpers over Hadoop's FileSystem API (local, HDFS, object stores).

Used for the small metadata files the jobs keep next to their tables: a
pointer to the current version of a table, completion marks, manifests of
source files and load logs. Table data itself is always written by Spark.

A table kept "in versions" is a folder holding one sub-folder per complete
write and a ``_CURRENT`` file naming the live one. Writers create a new
version and then replace the pointer, so readers see the old or the new
table, never a mix.
"""

from __future__ import annotations

import atexit
import json
import time
import uuid

from py4j.protocol import Py4JError
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """The complete address of a path, so that executors never take it for one on their own disks."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def open_system(address: str) -> tuple[pafs.FileSystem, str]:
    """pyarrow's file system for a complete address, and the path within it."""
    scheme, _, rest = address.partition(":")
    if scheme in ("s3a", "s3n"):
        address = f"s3:{rest}"
    elif scheme == "file":
        address = f"file:///{rest.lstrip('/')}"
    return pafs.FileSystem.from_uri(address)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str) -> list[dict]:
    """Plain files directly inside ``folder``: name, size, modification time (ms)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if st.isFile():
            name = st.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            out.append({"name": name, "size": int(st.getLen()), "mtime": int(st.getModificationTime())})
    return sorted(out, key=lambda f: f["name"])


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file so that it appears whole: temporary name, then rename."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(tmp, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    jvm_fs = jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(jvm_fs.Options.Rename, 1)
    overwrite[0] = jvm_fs.Options.Rename.OVERWRITE
    context = jvm_fs.FileContext.getFileContext(p.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    # An overwriting rename replaces the old file in one step: readers never miss it.
    context.rename(fs.makeQualified(tmp), fs.makeQualified(p), overwrite)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str):
    text = read_text(spark, path)
    return None if text is None else json.loads(text)


def write_json(spark: SparkSession, path: str, value) -> None:
    write_text(spark, path, json.dumps(value, sort_keys=True))


# Versioned tables.
POINTER = "_CURRENT"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the live version of a versioned table, if any complete one exists."""
    name = read_text(spark, f"{root}/{POINTER}")
    if not name:
        return None
    path = f"{root}/{name.strip()}"
    return path if exists(spark, f"{path}/_SUCCESS") else None


def write_version(df: DataFrame, root: str, fmt: str = "parquet", partition_by=(),
                  manifest: dict | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and make it live.

    The optional ``manifest`` is stored inside the version before the pointer
    moves, so a live version always carries its manifest. A version that this
    process wrote and replaced is deleted when the process ends.
    """
    spark = df.sparkSession
    name = f"v-{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/{name}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    if manifest is not None:
        write_json(spark, f"{path}/_MANIFEST.json", manifest)
    write_text(spark, f"{root}/{POINTER}", name)
    if root in _LIVE:
        _COPIES.append(_fs(spark, _LIVE[root]))
    _LIVE[root] = path
    return path


def read_version(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame | None:
    path = current_version(spark, root)
    return None if path is None else spark.read.format(fmt).load(path)


_COPIES: list[tuple] = []  # file system and path of the copies and replaced versions that this process made
_LIVE: dict[str, str] = {}  # the version that this process wrote last, by table


@atexit.register
def remove_copies() -> None:
    """Delete this process's ``materialize`` copies and the table versions that it wrote and replaced."""
    while _COPIES:
        fs, path = _COPIES.pop()
        try:
            fs.delete(path, True)
        except (Py4JError, OSError):  # Spark's process has ended already
            return


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder; continue from it.

    The written copy is columnar (later scans read only the columns they
    need), survives the loss of executors, cuts the lineage, and is computed
    exactly once: every later use sees the same rows, even where the plan
    that produced them (sampling, read order) could differ between runs. The
    copy is deleted when the process ends.
    """
    from ticketlens.session import checkpoint_root
    path = f"{checkpoint_root(df.sparkSession)}/ticketlens/materialized/{uuid.uuid4().hex}"
    _COPIES.append(_fs(df.sparkSession, path))
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
