"""Records of CSV files, found by many tasks for each file.

A quoted field can hold line breaks, so a line tells only together with all
lines before it whether it starts a record: it does if the quotes so far are
even in number. Spark hands out a file in parts. Every task counts the quotes
of its part and notes, for each line, what it would be after an even and after
an odd number of quotes. Summed over the parts of a file (one row a part), the
counts tell which of the two is right. Nearly all records are one line and stay
where they are; only lines of longer records are brought together.

Quotes have to be written as CSV writers do: around a field, and doubled within
it. Blank lines between records are skipped. Lines end with LF or CRLF, as the
first record of the file does; line breaks within fields stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.sources import storage

_LINES = """file_name string, part long, value string, line long, odd int, inside int, blank boolean,
    ends_cr boolean, begun_even long, begun_odd long"""


def _note_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each part; count quotes and the records begun so far, for both cases.

    ``inside`` is the parity of the quotes that the part has before the line.
    """
    at, line, quotes, begun = None, 0, 0, [0, 0]
    for batch in batches:
        value, names, parts = batch.column("value"), batch.column("file_name"), batch.column("part").to_numpy()
        found = pc.count_substring(value, '"').to_numpy().astype(np.int64)
        blank = pc.or_(pc.equal(value, ""), pc.equal(value, "\r"))
        is_blank = blank.to_numpy(zero_copy_only=False)
        codes = names.dictionary_encode().indices.to_numpy()
        changes = np.flatnonzero((np.diff(parts) != 0) | (np.diff(codes) != 0)) + 1
        cuts = [0, *changes.tolist(), batch.num_rows]
        lines, inside = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        counts = np.zeros((2, len(parts)), np.int64)
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if (key := (names[start].as_py(), parts[start])) != at:
                at, line, quotes, begun = key, 0, 0, [0, 0]
            run = slice(start, end)
            total = quotes + np.cumsum(found[run])
            lines[run], inside[run] = line + np.arange(end - start), (total - found[run]) % 2
            for parity in (0, 1):
                counts[parity, run] = begun[parity] + np.cumsum((inside[run] == parity) & ~is_blank[run])
            line, quotes, begun = line + end - start, int(total[-1]), counts[:, end - 1].tolist()
        yield pa.RecordBatch.from_arrays(
            [names, batch.column("part"), value, pa.array(lines), pa.array((found % 2).astype(np.int32)),
             pa.array(inside.astype(np.int32)), blank, pc.ends_with(value, "\r"), pa.array(counts[0]), pa.array(counts[1])],
            names=["file_name", "part", "value", "line", "odd", "inside", "blank", "ends_cr", "begun_even", "begun_odd"])


def _parts(lines: DataFrame) -> DataFrame:
    """One row a part: parity of the quotes and number of records before it, records of its file, line ends."""
    ends_header = (F.col("part") == 0) & (F.col("begun_even") == 1) & (F.col("inside") == F.col("odd")) & ~F.col("blank")
    sums = lines.groupBy("file_name", "part").agg(
        F.sum("odd").alias("odd"), F.max("begun_even").alias("even_begun"), F.max("begun_odd").alias("odd_begun"),
        F.max(ends_header & F.col("ends_cr")).alias("header_cr"))
    file = Window.partitionBy("file_name")
    before = file.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begun = F.when(F.col("parity") == 0, F.col("even_begun")).otherwise(F.col("odd_begun"))
    return (sums.withColumn("parity", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2).withColumn("begun", begun)
            .select("file_name", "part", "parity", F.coalesce(F.sum("begun").over(before), F.lit(0)).alias("begun_before"),
                    F.sum("begun").over(file).alias("records"), F.max("header_cr").over(file).alias("crlf")))


def read_records(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(records, files)``: each record's ``file_name, record_no, text``, and each file's ``file_name, records``.

    Records are numbered from 1 in the order of their file. The noted lines are
    written once, so the parts are the same for every later step.
    """
    source = spark.read.option("lineSep", "\n").text(paths).select(
        "value", F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("part"))
    lines = storage.materialize(source.mapInArrow(_note_lines, _LINES))
    parts = storage.materialize(_parts(lines))
    # One short row for every part of a file (128 MB by default): 100 TB have under a million.
    placed = lines.join(F.broadcast(parts), ["file_name", "part"]).select(
        "file_name", "part", "line", "value", "crlf", "blank", (F.col("inside") == F.col("parity")).alias("starts"), "odd",
        (F.col("begun_before") + F.when(F.col("parity") == 0, F.col("begun_even")).otherwise(F.col("begun_odd"))).alias("record_no"))
    single = F.col("starts") & (F.col("odd") == 0)
    pieces = F.array_sort(F.collect_list(F.struct("part", "line", "value")))
    longer = placed.where(~single).groupBy("file_name", "record_no", "crlf").agg(
        F.array_join(F.transform(pieces, lambda piece: piece["value"]), "\n").alias("value"))
    columns = ["file_name", "record_no", "crlf", "value"]
    whole = placed.where(single & ~F.col("blank")).select(*columns).unionByName(longer.select(*columns))
    text = F.when(F.col("crlf") & F.col("value").endswith("\r"), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    return (whole.select("file_name", "record_no", text.alias("text")),
            parts.groupBy("file_name").agg(F.max("records").alias("records")).where("records > 0"))


def split_fields(text: Column, width: int) -> Column:
    """The first ``width`` fields of a record as an array of strings; null where a record has fewer."""
    names = [f"c{i}" for i in range(width)]
    options = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "emptyValue": ""}
    record = F.from_csv(text, ", ".join(f"{n} string" for n in names), options)
    return F.array(*[record[n] for n in names])
