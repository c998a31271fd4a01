"""CSV exports: reading, typing, validation and parse reports against a plain-Python reading."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re

import pytest

from ticketlens import jobs
from ticketlens.sources import exports

TOKENS = set(exports.MISSING_TOKENS) | {""}
MONTHS = {m: i + 1 for i, m in enumerate(exports.MONTHS)}


def parse_ts(text):
    """Plain-Python reading of the two timestamp formats."""
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", text)
    try:
        if m:
            return dt.datetime(*map(int, m.groups()))
        m = re.fullmatch(r"(\d{1,2})/([A-Za-z]{3})/(\d{2}) (\d{1,2}):(\d{2}) ([AaPp][Mm])", text)
        if m:
            d, mon, yy, h, mi, ampm = m.groups()
            h = int(h)
            if not 1 <= h <= 12 or mon.lower() not in MONTHS:
                return None
            h = h % 12 + (12 if ampm.lower() == "pm" else 0)
            return dt.datetime(2000 + int(yy), MONTHS[mon.lower()], int(d), h, int(mi))
    except ValueError:
        return None
    return None


def python_records(export_rows):
    out = {}
    for r in export_rows:
        rows = [x for x in csv.reader(io.StringIO(r.content, newline="")) if x]
        header = [exports.normalize_name(h) for h in rows[0]]
        for no, rec in enumerate(rows[1:], 1):
            raw = {h: (rec[header.index(h)] if header.index(h) < len(rec) else None)
                   for h in exports.BOUND_HEADERS}
            out[(r.file_name, no)] = raw
    return out


def null_missing(v):
    return None if v is None or v in TOKENS else v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from conftest import data_root
    return os.path.join(data_root(), request.param)


def test_csv_ingest_matches_python_reading(spark, folder):
    expected = python_records(spark.read.parquet(f"{folder}/export_files.parquet").collect())
    got = {(r.file_name, r.record_no): r for r in jobs.csv_ingest(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, raw in expected.items():
        row = got[key]
        assert row.issue_key == null_missing(raw["Issue_Key"])
        assert row.summary == null_missing(raw["Summary"])
        assert row.status == null_missing(raw["Status"])
        assert row.assignee == null_missing(raw["Assignee"])
        iid = null_missing(raw["Issue_id"])
        assert row.issue_id == (int(iid) if iid is not None and re.fullmatch(r"\s*[+-]?\d+\s*", iid)
                                else None)
        for h in exports.TIMESTAMP_COLUMNS:
            assert row[h.lower()] == parse_ts(null_missing(raw[h])), (key, h, raw[h])


def test_date_parse_report_counts(spark, folder):
    export_rows = spark.read.parquet(f"{folder}/export_files.parquet").collect()
    expected = {}
    for r in export_rows:
        for h in exports.TIMESTAMP_COLUMNS:
            expected[(r.file_name, h)] = [0, 0, 0]
    for (file_name, _), raw in python_records(export_rows).items():
        for h in exports.TIMESTAMP_COLUMNS:
            v = raw[h]
            slot = 0 if null_missing(v) is None else (1 if parse_ts(v) else 2)
            expected[(file_name, h)][slot] += 1
    got = {(r.file_name, r.column_name): [r.missing_count, r.parsed_count, r.failed_count]
           for r in jobs.date_parse_report(spark, folder).collect()}
    assert got == expected


def test_export_validation_reasons(spark, folder):
    export_rows = spark.read.parquet(f"{folder}/export_files.parquet").collect()
    expected = {}
    for key, raw in python_records(export_rows).items():
        k = null_missing(raw["Issue_Key"])
        created = raw["Created"]
        if k is None:
            reason = "missing_key"
        elif not re.fullmatch(r"[A-Z][A-Z0-9]*-[0-9]+", k):
            reason = "malformed_key"
        elif null_missing(created) is not None and parse_ts(created) is None:
            reason = "bad_created"
        else:
            continue
        expected[key] = (k, null_missing(created), reason)
    got = {(r.file_name, r.record_no): (r.issue_key, r.raw_created, r.reason)
           for r in jobs.export_validation(spark, folder).collect()}
    assert got == expected
    summary = jobs.validate_exports(spark, folder)["counts"]
    assert summary["read"] == len(python_records(export_rows))
    assert summary["quarantined"] == len(expected)
    assert summary["accepted"] + summary["quarantined"] == summary["read"]


def test_profile_size(spark, folder):
    export_rows = spark.read.parquet(f"{folder}/export_files.parquet").collect()
    size = sum(len(r.content.encode("utf-8")) for r in export_rows)
    row = jobs.profile_size(spark, folder).collect()[0]
    assert row.size_bytes == size
    assert row.row_count == len(python_records(export_rows))
    assert row.size_mb == pytest.approx(size / 2 ** 20)
    assert row.staging_advised is False


def test_timestamp_formats(spark):
    # Made-up timestamp texts for the test, valid and deliberately broken.
    cases = ["2024-01-31 23:59:59", "2024-02-30 10:00:00", "8/Jul/21 5:34 PM", "12/Jan/24 12:05 AM",
             "12/Jan/24 12:05 PM", "31/02/2025", "TBD", "not a date", "1/jul/21 1:00 am",
             "2024-01-01 10:00:60", " 2024-01-01 10:00:00", "13/Foo/21 1:00 PM", "5/May/21 13:00 PM",
             "2024-02-29 00:00:00", "2023-02-29 00:00:00", "2024-01-01 24:00:00", "2024-01-01 10:60:00", "2024-01-01 10:00",
             "2024-01-01T10:00:00", "2024-01-01 10:00:00Z", "09/DEC/09 09:59 Pm", "29/Feb/23 1:00 PM", "5/May/21 0:30 AM",
             "5/May/21 00:30 AM", "5/May/21 1:60 AM", "5/May/21 10:07 AM ", "31/Dec/99 11:59 PM"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r.t for r in df.select(exports.parse_timestamp(df.s).alias("t")).collect()]
    assert got == [parse_ts(c) for c in cases]


def test_typing_is_compiled(spark, scratch, capsys):
    # Java only interprets a method of over 8000 bytes, which costs several times as much for every record.
    columns = ", ".join(f"{h} string" for h in exports.BOUND_HEADERS)
    path = os.path.join(scratch, "fields")
    spark.createDataFrame([], f"file_name string, record_no long, {columns}").write.parquet(path)
    exports.type_records(spark.read.parquet(path)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_header_only_and_crlf_files(spark, scratch):
    # Made-up export files for the test: one header-only file and one with CRLF
    # line ends, a quoted line break and a reordered, dashed header.
    header = "Issue Key,Issue id,Issue Type,Application,Priority,Status,Assignee,Created,Updated,Resolved,Summary"
    dashed = "Summary,Issue-Key,Status,Priority,Issue-Type,Assignee,Application,Created,Resolved,Updated,Issue id,Extra"
    rows = [("a.csv", dt.datetime(2025, 1, 1), header + "\n"),
            ("b.csv", dt.datetime(2025, 1, 2),
             dashed + "\r\n" + '"two\r\nlines, ""quoted""",AB-1,Open,High,Bug,ana,Portal,'
             '2024-01-01 00:00:00,,N/A,7,x\r\n' + "plain,AB-2,NULL,Low,Task,bo,,1/Feb/24 3:04 PM,,,8,y\r\n")]
    df = spark.createDataFrame(rows, "file_name string, exported_at timestamp_ntz, content string")
    folder = os.path.join(scratch, "landed")
    exports.land_export_files(df, folder).collect()
    recs = exports.csv_ingest(spark, folder).orderBy("file_name", "record_no").collect()
    assert [(r.file_name, r.record_no) for r in recs] == [("b.csv", 1), ("b.csv", 2)]
    assert recs[0].summary == 'two\r\nlines, "quoted"'
    assert recs[0].issue_key == "AB-1" and recs[0].issue_id == 7 and recs[0].resolved is None
    assert recs[1].status is None and recs[1].application is None
    assert recs[1].created == dt.datetime(2024, 2, 1, 15, 4)
    fields, files = exports.read_export_fields(spark, folder)
    assert {r.file_name: r.records for r in files.collect()} == {"a.csv": 0, "b.csv": 2}


def test_missing_bound_header_fails(spark, scratch):
    # Made-up export file without an Assignee column.
    content = "Issue Key,Issue id,Issue Type,Application,Priority,Status,Created,Updated,Resolved,Summary\n"
    df = spark.createDataFrame([("c.csv", dt.datetime(2025, 1, 1), content)],
                               "file_name string, exported_at timestamp_ntz, content string")
    folder = os.path.join(scratch, "landed")
    exports.land_export_files(df, folder).collect()
    with pytest.raises(ValueError, match="lack a bound header"):
        exports.csv_ingest(spark, folder).collect()


def test_normalize_headers_collision_fails(spark):
    # Made-up header where two names normalize alike.
    df = spark.createDataFrame([("d.csv", dt.datetime(2025, 1, 1), "Issue Key,Issue-Key\n")],
                               "file_name string, exported_at timestamp_ntz, content string")
    with pytest.raises(ValueError, match="normalize to the same name"):
        exports.normalize_headers(df)


def test_field_text_is_kept_and_files_are_checked(spark, scratch):
    """Made-up exports: many columns, CRs that belong to a field, blank lines, an empty file."""
    head = ",".join([*exports.BOUND_HEADERS, *[f"Extra {i}" for i in range(150)]])
    bound = ["AB-1", "1", "Bug", "App", "High", "Open", "ann", "2024-01-02 03:04:05", "", "", "ends in CR\r"]
    files = {"lf.csv": f"{head}\n" + ",".join([*bound, *[""] * 150]) + "\n",
             "crlf.csv": (",".join(exports.BOUND_HEADERS) + "\r\n\r\nAB-2,2,,,,,,\"2024-01-02 03:04:05\n\",,,last\r\n\r\n"
                          "AB-3,3,,,,,,,,,\r\n")}
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w", newline="", encoding="utf-8") as out:
            out.write(text)
    got = exports.csv_ingest(spark, scratch)
    setting = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")  # the cluster changes between planning and running
    rows = {r.issue_key: r for r in got.collect()}
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism") if setting is None else \
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", setting)
    assert sorted((k, r.record_no) for k, r in rows.items()) == [("AB-1", 1), ("AB-2", 1), ("AB-3", 2)]
    assert rows["AB-1"].summary == "ends in CR\r" and rows["AB-2"].summary == "last"
    assert rows["AB-3"].summary is None and rows["AB-2"].created is None and rows["AB-1"].created is not None
    open(f"{scratch}/empty.csv", "w").close()
    with pytest.raises(ValueError, match="empty"):
        exports.csv_ingest(spark, scratch)
