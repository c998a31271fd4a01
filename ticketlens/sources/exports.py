"""Raw CSV ticket exports: landing, reading, header binding and typing.

An export file has a header line, comma separators, double-quote quoting with
doubled inner quotes, quoted line breaks and LF or CRLF line ends. Header
spellings differ between files (``Issue Key``, ``Issue_Key``, ``Issue-Key``)
and so does the column order, so every file binds its own columns by the
normalized header name.

All files are read in one pass, each by as many tasks as it has parts
(``ticketlens.sources.csv_records``). The first record of a file is its header.
A table of header positions (one row per file) is joined back to bind values, so
files with different layouts are read together.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.sources import storage
from ticketlens.sources.csv_records import read_records, split_fields

# Header names the readers bind, in their normalized spelling; each becomes the
# lower-case column of the same name.
BOUND_HEADERS = ("Issue_Key", "Issue_id", "Issue_Type", "Application", "Priority", "Status",
                 "Assignee", "Created", "Updated", "Resolved", "Summary")

# Field texts that stand for a missing value (besides the empty field).
MISSING_TOKENS = ("N/A", "NA", "n/a", "None", "null", "NULL", "NaN", "nan", "#N/A", "<NA>",
                  "-NaN", "-nan", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")

# English month abbreviations for the tracker's 'd/MMM/yy h:mm a' format.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

TIMESTAMP_COLUMNS = ("Created", "Updated", "Resolved")

RECORD_COLUMNS = ("file_name", "record_no", "issue_key", "issue_id", "issue_type", "application",
                  "priority", "status", "assignee", "created", "updated", "resolved", "summary")

_ISO = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
_TRACKER = r"^(\d{1,2})/([A-Za-z]{3})/(\d{2}) (0?[1-9]|1[0-2]):(\d{2}) ([AaPp][Mm])\z"


def normalize_name(name: str) -> str:
    """Replace each space, '/' and '-' by '_', keeping case and everything else."""
    return re.sub(r"[ /-]", "_", name)


def normalize_name_col(c: Column) -> Column:
    return F.translate(c, " /-", "___")


def is_missing(c: Column) -> Column:
    """Empty field or one of the missing-value tokens."""
    return c.isNull() | c.isin("", *MISSING_TOKENS)


def null_missing(c: Column) -> Column:
    return F.when(~is_missing(c), c)


def parse_timestamp(c: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' or 'd/MMM/yy h:mm a' into ``timestamp_ntz``; else null.

    A pattern test tells the format. Spark casts the first one; the fields of the
    second are cut out by their places and assembled with
    ``try_make_timestamp_ntz``. Impossible dates (31 February) give null and no
    session time zone is involved.
    """
    day, year = F.substring_index(c, "/", 1), F.substring(F.substring_index(c, "/", -1), 1, 2)
    months = F.array(*[F.lit(m) for m in MONTHS])
    month = F.array_position(months, F.lower(F.substring(F.substring_index(c, "/", 2), -3, 3)))
    # From the end: AM or PM, the minutes, and an hour of one or two digits.
    pm, minute, hour12 = F.lower(F.substring(c, -2, 2)) == "pm", F.substring(c, -5, 2), F.trim(F.substring(c, -8, 2))
    hour = hour12.cast("int") % 12 + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    tracker = F.try_make_timestamp_ntz(F.lit(2000) + year.cast("int"), month.cast("int"), day.cast("int"), hour,
                                       minute.cast("int"), F.lit(0).cast("decimal(8,6)"))
    return F.when(c.rlike(_ISO), c.try_cast("timestamp_ntz")).when(c.rlike(_TRACKER), tracker)


# ---------------------------------------------------------------------------
# Landing: export rows written as files.


def land_export_files(export_files: DataFrame, folder: str) -> DataFrame:
    """Write each export's content unchanged as ``folder/<file_name>``.

    Files are written by the executors, each task writing the files of its
    rows one row at a time (a row holds a whole file, so rows are streamed
    rather than batched); a file appears under its name only once complete,
    and a retried task writes the same bytes again. An identical file already
    there is left untouched. Returns one row per file with its byte size; the
    write happens when that result is evaluated.
    """
    target = storage.qualified(export_files.sparkSession, folder.rstrip("/"))

    def write(rows):
        import pyarrow.fs as pafs
        fs, base = storage.open_system(target)
        fs.create_dir(base, recursive=True)
        for name, content in rows:
            data = content.encode("utf-8")
            path = f"{base}/{name}"
            info = fs.get_file_info(path)
            same = False
            if info.type == pafs.FileType.File and info.size == len(data):
                with fs.open_input_stream(path) as existing:
                    same = existing.read() == data
            if not same:
                # Write under a hidden name, then rename: readers see whole files only.
                tmp = f"{base}/.{name}.{uuid.uuid4().hex}.tmp"
                with fs.open_output_stream(tmp) as out:
                    out.write(data)
                fs.move(tmp, path)
            yield name, len(data)

    # Per-partition file writing is imperative work on whole rows: the RDD API
    # streams them one at a time.
    written = export_files.select("file_name", "content").rdd.mapPartitions(write)
    return export_files.sparkSession.createDataFrame(written, "file_name string, size_bytes long")


# ---------------------------------------------------------------------------
# Reading.


def _header_of(bound: str, columns: dict[str, str] | None) -> str:
    """The normalized header that holds a bound column; ``columns`` may name another one."""
    return normalize_name((columns or {}).get(bound.lower(), bound))


def _export_headers(records: DataFrame, files: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """One row per export file: record count, normalized header names and the places of the bound ones."""
    first = storage.materialize(records.where("record_no = 1").select("file_name", "text"))
    # A header has at most one column more than it has commas.
    width = (first.agg(F.max(F.length("text") - F.length(F.replace("text", F.lit(","), F.lit(""))))).first()[0] or 0) + 1
    names = split_fields(F.col("text"), width)
    filled = F.array_max(F.transform("names", lambda x, i: F.when(x.isNotNull(), i + 1)))
    header = F.transform(F.slice("names", 1, F.coalesce(filled, F.lit(1))), normalize_name_col)
    named = first.select("file_name", names.alias("names")).join(files, "file_name").select(
        "file_name", (F.col("records") - 1).alias("records"), header.alias("header"))
    return storage.materialize(named.select(
        "*", *[F.coalesce(F.array_position(F.col("header"), _header_of(h, columns)), F.lit(0)).cast("int").alias(f"_pos_{h}")
               for h in BOUND_HEADERS]))


def read_export_fields(spark: SparkSession, folder, require_headers: bool = True,
                       columns: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Read every CSV file of ``folder`` (a folder or a list of file paths) as raw fields.

    Returns ``(records, files)``: ``records`` has ``file_name``, ``record_no``
    (from 1 in file order) and one raw string column per bound header, named
    by the normalized header; ``files`` has one row per file with its header
    names and record count. Raises when a file lacks a bound header and
    ``require_headers`` is set. ``columns`` gives the header of a ticket column
    (``{"application": "Component"}``) where it is not the usual one.

    Large files are read by many tasks (see ``ticketlens.sources.csv_records``).
    """
    if isinstance(folder, str):
        folder = [f"{folder.rstrip('/')}/{f['name']}" for f in storage.list_files(spark, folder)]
    if not folder:
        return _no_records(spark)
    found, counts = read_records(spark, folder)
    files = _export_headers(found, counts, columns)
    if require_headers:
        bad = files.where(F.greatest(*[F.col(f"_pos_{h}") == 0 for h in BOUND_HEADERS]))
        names = [r.file_name for r in bad.select("file_name").limit(5).collect()]
        if names:
            raise ValueError(f"export files lack a bound header: {names}")
        if files.count() < len(folder):
            raise ValueError(f"{len(folder) - files.count()} export files are empty and lack every bound header")
    width = files.agg(F.max(F.greatest(*[F.col(f"_pos_{h}") for h in BOUND_HEADERS]))).first()[0] or 1
    body = found.where("record_no > 1").withColumn("_fields", split_fields(F.col("text"), width)).join(
        files.drop("records", "header"), "file_name")
    records = body.select(
        "file_name", (F.col("record_no") - 1).alias("record_no"),
        *[F.when(F.col(f"_pos_{h}") > 0, F.get("_fields", F.col(f"_pos_{h}") - 1)).alias(h) for h in BOUND_HEADERS])
    return records, files.select("file_name", "records", "header")


def _no_records(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    fields = T.StructType([T.StructField("file_name", T.StringType()),
                           T.StructField("record_no", T.LongType())]
                          + [T.StructField(h, T.StringType()) for h in BOUND_HEADERS])
    files = T.StructType([T.StructField("file_name", T.StringType()),
                          T.StructField("records", T.LongType()),
                          T.StructField("header", T.ArrayType(T.StringType()))])
    return spark.createDataFrame([], fields), spark.createDataFrame([], files)


def type_records(fields: DataFrame) -> DataFrame:
    """Typed ticket records from raw bound fields (tokens to null, timestamps parsed)."""
    def text(h):
        return null_missing(F.col(h))
    return fields.select(
        "file_name", "record_no",
        text("Issue_Key").alias("issue_key"),
        text("Issue_id").try_cast("bigint").alias("issue_id"),
        text("Issue_Type").alias("issue_type"),
        text("Application").alias("application"),
        text("Priority").alias("priority"),
        text("Status").alias("status"),
        text("Assignee").alias("assignee"),
        # No missing-value token has the form of a timestamp.
        *[parse_timestamp(F.col(h)).alias(h.lower()) for h in TIMESTAMP_COLUMNS],
        text("Summary").alias("summary"))


def csv_ingest(spark: SparkSession, folder) -> DataFrame:
    """Typed ticket records of every CSV export in ``folder``, one row per record."""
    fields, _ = read_export_fields(spark, folder)
    return type_records(fields)


def read_present_columns(spark: SparkSession, folder, columns: dict[str, str] | None = None) -> DataFrame:
    """Typed records with the ticket columns that at least one file has.

    ``columns`` maps ticket columns to headers, as in ``read_export_fields``.
    Raises when it names an unknown column or a header that no file has, and
    when no ticket column is found at all.
    """
    columns = columns or {}
    unknown = sorted(set(columns) - {h.lower() for h in BOUND_HEADERS})
    if unknown:
        raise ValueError(f"no such ticket columns: {unknown}")
    fields, files = read_export_fields(spark, folder, require_headers=False, columns=columns)
    found = files.agg(*[F.max(F.array_contains("header", _header_of(h, columns))).alias(h.lower())
                        for h in BOUND_HEADERS]).first().asDict()
    absent = [name for name, there in found.items() if not there]
    if len(absent) == len(found) or set(absent) & set(columns):
        raise ValueError(f"headers not found for: {sorted(set(absent) & set(columns)) or absent}")
    return type_records(fields).drop(*absent)


# What a field can hold besides a timestamp or a truth value.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

FIELD_KINDS = ("missing", "integer", "decimal", "boolean", "timestamp", "text")


def field_kind(c: Column) -> Column:
    """What a raw field holds: the first of ``FIELD_KINDS`` that fits."""
    return (F.when(is_missing(c), "missing")
            .when(c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull(), "integer")
            .when(c.rlike(DECIMAL_PATTERN), "decimal")
            .when(F.lower(c).isin("true", "false"), "boolean")
            .when(parse_timestamp(c).isNotNull(), "timestamp").otherwise("text"))


def export_column_types(spark: SparkSession, folder) -> DataFrame:
    """Kinds of fields in every column of the CSV files, over all records, and the type that holds them all.

    Columns are named by their normalized header; ``folder`` is a folder or a list of paths.
    """
    if isinstance(folder, str):
        folder = [f"{folder.rstrip('/')}/{f['name']}" for f in storage.list_files(spark, folder)]
    found, counts = read_records(spark, folder) if folder else (None, None)
    if found is None:
        return spark.createDataFrame([], "column_name string, file_count long, " + "".join(
            f"{k}_count long, " for k in FIELD_KINDS) + "data_type string")
    files = _export_headers(found, counts).select("file_name", "header")
    width = files.agg(F.max(F.size("header"))).first()[0] or 1
    cells = found.where("record_no > 1").select("file_name", split_fields(F.col("text"), width).alias("fields")).join(files, "file_name").select(
        F.inline(F.arrays_zip(F.col("header").alias("column_name"), F.slice("fields", 1, F.size("header")).alias("field"))))
    kinds = cells.select("column_name", field_kind(F.col("field")).alias("kind")).groupBy("column_name").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in FIELD_KINDS])
    columns = files.select(F.explode("header").alias("column_name")).groupBy("column_name").agg(F.count(F.lit(1)).alias("file_count"))
    filled = columns.join(kinds, "column_name", "left").fillna(0)
    held = sum(F.col(k) for k in FIELD_KINDS[1:])
    data_type = (F.when(held == 0, None).when(F.col("integer") == held, "bigint")
                 .when(F.col("integer") + F.col("decimal") == held, "double").when(F.col("boolean") == held, "boolean")
                 .when(F.col("timestamp") == held, "timestamp_ntz").otherwise("string"))
    return filled.select("column_name", "file_count", *[F.col(k).alias(f"{k}_count") for k in FIELD_KINDS], data_type.alias("data_type"))


def normalize_headers(export_files: DataFrame) -> DataFrame:
    """Each file's header columns, as written and normalized; fails on a collision.

    Headers are taken from the first line of each file's content and split
    on commas (header names carry no quotes).
    """
    first = F.regexp_replace(F.substring_index(F.col("content"), "\n", 1), "\r$", "")
    cols = export_files.select("file_name", F.posexplode(F.split(first, ",")).alias("pos", "source_header"))
    out = cols.select("file_name", (F.col("pos") + 1).cast("int").alias("position"), "source_header",
                      normalize_name_col(F.col("source_header")).alias("column_name"))
    clashes = out.groupBy("file_name", "column_name").count().where(F.col("count") > 1).limit(5).collect()
    if clashes:
        raise ValueError(f"headers that normalize to the same name: "
                         f"{[(r.file_name, r.column_name) for r in clashes]}")
    return out


def date_parse_report(fields: DataFrame, files: DataFrame) -> DataFrame:
    """Per file and timestamp column: missing, parsed and failed field counts."""
    per = fields.select("file_name", F.inline(F.array(*[
        F.struct(F.lit(h).alias("column_name"), F.col(h).alias("raw")) for h in TIMESTAMP_COLUMNS])))
    missing = is_missing(F.col("raw"))
    parsed = ~missing & parse_timestamp(F.col("raw")).isNotNull()
    counts = per.groupBy("file_name", "column_name").agg(
        F.count_if(missing).alias("missing_count"),
        F.count_if(parsed).alias("parsed_count"),
        F.count_if(~missing & ~parsed).alias("failed_count"))
    grid = files.select("file_name", F.explode(F.array(*[F.lit(h) for h in TIMESTAMP_COLUMNS]))
                        .alias("column_name"))
    out = grid.join(counts, ["file_name", "column_name"], "left")
    return out.select("file_name", "column_name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("missing_count", "parsed_count", "failed_count")])


# A well-formed key: capitals and digits starting with a capital, a hyphen, digits.
ISSUE_KEY_PATTERN = r"^[A-Z][A-Z0-9]*-[0-9]+\z"


def validate_records(fields: DataFrame) -> DataFrame:
    """Raw fields plus ``reason`` (null for a good record), checked in order.

    ``missing_key``: the key is a missing value; ``malformed_key``: it does not
    match the key pattern; ``bad_created``: Created holds text that does not
    parse.
    """
    key = null_missing(F.col("Issue_Key"))
    created = F.col("Created")
    reason = (F.when(key.isNull(), F.lit("missing_key"))
              .when(~key.rlike(ISSUE_KEY_PATTERN), F.lit("malformed_key"))
              .when(~is_missing(created) & parse_timestamp(created).isNull(), F.lit("bad_created")))
    return fields.withColumn("reason", reason)


def quarantined(checked: DataFrame) -> DataFrame:
    """Bad records with their first failing reason."""
    return checked.where(F.col("reason").isNotNull()).select(
        "file_name", "record_no", null_missing(F.col("Issue_Key")).alias("issue_key"),
        null_missing(F.col("Created")).alias("raw_created"), "reason")


def accepted(checked: DataFrame) -> DataFrame:
    """Good records, typed."""
    return type_records(checked.where(F.col("reason").isNull()).drop("reason"))


# SQL stating the expected result (DuckDB) over a view named ``export_files``.
NORMALIZE_HEADERS_SQL = """
WITH h AS (SELECT file_name,
                  string_split(regexp_replace(split_part(content, chr(10), 1), chr(13) || '$', ''), ',')
                  AS names FROM export_files)
SELECT file_name, CAST(i AS INTEGER) AS position, names[i] AS source_header,
       regexp_replace(names[i], '[ /-]', '_', 'g') AS column_name
FROM h, range(1, len(names) + 1) r(i)
"""
