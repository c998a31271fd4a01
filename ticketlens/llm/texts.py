"""What the text operators share: reading a table's columns, words, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketlens.sources.tables import read_table

#: Rows handled together inside a task; Arrow batches are cut into slices of this many rows.
SLICE_ROWS = 1000


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document table: ``doc_id, text, lang, source, n_chars``."""
    return read_table(spark, tables_dir, "documents")


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: runs of anything but space and the characters 9 to 13."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def id_bucket(column: str, buckets: int):
    """A stable bucket of a row id: CRC-32 of its decimal text, modulo ``buckets``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % buckets


def map_slices(df: DataFrame, fn: Callable[..., dict], schema: str) -> DataFrame:
    """Apply ``fn`` to slices of the rows; it takes each column as a list and returns new ones.

    Slices keep memory in proportion to a thousand texts, however large the
    Arrow batches are.
    """
    target = StructType.fromDDL(schema)
    arrow = to_arrow_schema(target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                made = fn(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, target)


def keep_rows(df: DataFrame, keep: Callable[[list], list[bool]], column: str = "text") -> DataFrame:
    """The rows for whose ``column`` values ``keep`` says true, with all columns, without moving any."""
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                yield part.filter(pa.array(keep(part.column(at).to_pylist()), pa.bool_()))

    return df.mapInArrow(run, df.schema)
