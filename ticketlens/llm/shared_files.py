"""Files that tasks write to and read from the shared folder themselves.

Formats that Spark has no writer for are written by tasks through pyarrow's
file systems. The folder's address is completed on the driver, so executors
never take a path without a scheme for one on their own disks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ticketlens.session import checkpoint_root
from ticketlens.sources import storage
from ticketlens.sources.storage import open_system


def new_folder(spark: SparkSession, kind: str) -> str:
    """The complete address of a new folder on the shared storage."""
    return storage.qualified(spark, f"{checkpoint_root(spark)}/ticketlens/{kind}/{uuid.uuid4().hex}")


@contextmanager
def whole_file(folder: str, name: str) -> Iterator:
    """Write a file under a temporary name; it gets its own name when it is complete.

    A task that is run again writes the same bytes and replaces the file. What
    a failed attempt left is deleted.
    """
    system, path = open_system(folder)
    system.create_dir(path, recursive=True)
    attempt = f"{path}/.{name}.{uuid.uuid4().hex}"
    try:
        with system.open_output_stream(attempt) as out:
            yield out
    except BaseException:
        system.delete_file(attempt)
        raise
    system.move(attempt, f"{path}/{name}")
