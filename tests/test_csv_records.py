"""CSV records read by many tasks against Python's csv module, over files cut into small parts."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest
from pyspark.sql import functions as F

from ticketlens.sources import exports
from ticketlens.sources.csv_records import read_records, split_fields


@pytest.fixture()
def small_parts(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def made_up_file(seed: int, end: str) -> str:
    """Fields with commas, quotes and line breaks of any kind, and blank lines between records."""
    rng = random.Random(seed)
    pieces = ["a", "bc", " ", ",", '"', "\n", "\r\n", "é", "字", '""', "\n\n", "long " * 40]
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator=end)
    for _ in range(120):
        writer.writerow(["x" + "".join(rng.choices(pieces, [9, 9, 5, 2, 2, 2, 1, 2, 1, 1, 1, 1], k=rng.randrange(6))) for _ in range(4)])
        if rng.random() < 0.1:
            out.write(end)
    return out.getvalue()


def test_parts_of_a_file_give_its_records(spark, scratch, small_parts):
    texts = {f"f{i}.csv": made_up_file(i, "\r\n" if i % 2 else "\n") for i in range(4)} | {"empty.csv": "", "blank.csv": "\n\n"}
    texts["open.csv"] = 'a,b\n1,"never closed\n2,3'
    for name, text in texts.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    records, files = read_records(spark, [os.path.join(scratch, name) for name in texts])
    assert spark.read.text(os.path.join(scratch, "f1.csv")).select(F.col("_metadata.file_block_start")).distinct().count() > 5
    got = {(r.file_name, r.record_no): r.fields for r in records.select(
        "file_name", "record_no", split_fields(F.col("text"), 4).alias("fields")).collect()}
    want = {}
    for name, text in texts.items():
        rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
        want |= {(name, i): row + [None] * (4 - len(row)) for i, row in enumerate(rows, 1)}
    assert got == want
    assert {r.file_name: r.records for r in files.collect()} == {
        name: sum(n == name for n, _ in want) for name in texts if name not in ("empty.csv", "blank.csv")}


def test_quoted_headers_in_a_file_with_crlf(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w", newline="") as file:
        file.write('"Status","Issue Key","Summary"\r\nOpen,A-1,\r\nDone,A-2,"x\r\ny"\r\n')
    rows = exports.read_present_columns(spark, scratch).orderBy("record_no").collect()
    assert [(r.status, r.issue_key, r.summary) for r in rows] == [("Open", "A-1", None), ("Done", "A-2", "x\r\ny")]
