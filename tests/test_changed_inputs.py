"""Jobs that keep state, run again after their tables were replaced."""

from __future__ import annotations

import os
import shutil

import pytest

from ticketlens import jobs
from ticketlens.streaming import feeds


@pytest.fixture()
def tables(scratch, tiny_dir):
    for name in ("tickets", "ticket_updates", "export_files"):
        shutil.copy(os.path.join(tiny_dir, f"{name}.parquet"), scratch)
    return scratch


def replace(source, tables, name):
    os.chmod(os.path.join(tables, f"{name}.parquet"), 0o644)
    shutil.copyfile(os.path.join(source, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))


def test_streams_notice_replaced_files(spark, tables, small_dir):
    streams = {"tickets": [jobs.streaming_monthly_volume], "ticket_updates": [jobs.streaming_ticket_state, jobs.streaming_status_counts]}
    for name, found in streams.items():
        for job in found:
            job(spark, tables).collect()
        replace(small_dir, tables, name)
        for job in found:
            assert sorted(map(tuple, job(spark, tables).collect()), key=repr) == sorted(map(tuple, job(spark, small_dir).collect()), key=repr)


def test_load_log_has_the_files_that_are_there(spark, tables, small_dir):
    jobs.incremental_export_load(spark, tables).collect()
    replace(small_dir, tables, "export_files")
    names = {r.file_name for r in spark.read.parquet(f"{tables}/export_files.parquet").select("file_name").collect()}
    assert {r.file_name for r in jobs.incremental_export_load(spark, tables).collect()} == names


def test_keyed_table_over_many_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(feeds, "BATCHES_KEPT", 3)
    root, want = os.path.join(scratch, "table"), {}
    assert feeds.read_rows(spark, root, "k") is None
    for batch_id in [0, 1, 1, 2, 2, 3, 4]:                          # some are replayed
        rows = [(k, f"v{batch_id}") for k in (batch_id % 3, None, 10 + batch_id)]
        feeds.upsert_rows(spark.createDataFrame(rows, "k int, v string"), batch_id, root, "k")
        want |= dict(rows)
        assert {r.k: r.v for r in feeds.read_rows(spark, root, "k").collect()} == want
