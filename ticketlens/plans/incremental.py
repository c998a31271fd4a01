"""A report kept up to date from partial results of each export file.

Every file is read once. What it adds to the report is stored: exact counts and
sums, a sketch of its issue keys and one of its resolution times, for each value
of each section. The report merges the parts of the files that are there now. A
file that is new or has changed is read; the parts of changed and removed files
are no longer used. Which part belongs to a file is written last, so a run that
was stopped is simply done again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.columns import MICROS_PER_HOUR, duration_micros, period
from ticketlens.sources import storage
from ticketlens.sources.exports import csv_ingest

SECTIONS = ("issue_type", "application", "priority", "status", "assignee")
#: Sizes of the sketches: about 0.8 % standard error of issues, and 0.4 % of ranks.
ISSUE_SKETCH, HOURS_SKETCH = 14, 800


def partial_results(records: DataFrame) -> DataFrame:
    """What every file adds to each value of each section; ``created`` counts by month."""
    lasted = duration_micros()
    positive = F.when(lasted > 0, lasted)
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("section"), F.col(c).alias("value")) for c in SECTIONS],
                              F.struct(F.lit("period").alias("section"), period().alias("value"))))
    return records.select("file_name", "issue_key", "resolved", positive.alias("lasted"), values).groupBy("file_name", "section", "value").agg(
        F.count(F.lit(1)).alias("records"), F.count("resolved").alias("resolved"), F.count("lasted").alias("timed"),
        F.sum(F.col("lasted").cast("decimal(38,0)")).alias("micros"), F.hll_sketch_agg("issue_key", ISSUE_SKETCH).alias("issues"),
        F.kll_sketch_agg_bigint("lasted", HOURS_SKETCH).alias("hours"))


def merged_report(parts: DataFrame) -> DataFrame:
    """``section, value, record_count, resolved_count, mean_hours, issue_count, median_hours`` over all parts."""
    sums = parts.groupBy("section", "value").agg(
        F.sum("records").alias("record_count"), F.sum("resolved").alias("resolved_count"), F.sum("timed").alias("timed"),
        F.sum("micros").alias("micros"), F.hll_sketch_estimate(F.hll_union_agg("issues")).alias("issue_count"),
        F.kll_merge_agg_bigint(F.when(F.col("timed") > 0, F.col("hours")), HOURS_SKETCH).alias("hours"))
    mean = F.try_divide("micros", "timed").cast("double") / float(MICROS_PER_HOUR)
    median = F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_bigint("hours", F.lit(0.5)) / float(MICROS_PER_HOUR))
    return sums.select("section", "value", "record_count", "resolved_count", mean.alias("mean_hours"), "issue_count", median.alias("median_hours"))


def incremental_report(spark: SparkSession, folder: str, root: str, names: set[str] | None = None) -> DataFrame:
    """The report of the CSV files in ``folder`` (only those in ``names``, if given), with parts kept below ``root``.

    A file counts as changed when its size or modification time has.
    """
    folder = folder.rstrip("/")
    files = {f["name"]: [f["size"], f["mtime"]] for f in storage.list_files(spark, folder) if names is None or f["name"] in names}
    known = storage.read_json(spark, f"{root}/_FILES.json") or {}
    used = {name: known[name] for name, state in files.items() if known.get(name, [None])[0] == state}
    if new := sorted(set(files) - set(used)):
        run = uuid.uuid4().hex
        partial_results(csv_ingest(spark, [f"{folder}/{name}" for name in new])).write.parquet(f"{root}/parts/{run}")
        used |= {name: [files[name], run] for name in new}
    storage.write_json(spark, f"{root}/_FILES.json", used)
    if not used:
        return merged_report(partial_results(csv_ingest(spark, [])))
    current = spark.createDataFrame([(name, run) for name, (_, run) in used.items()], "file_name string, run string")
    parts = spark.read.parquet(*[f"{root}/parts/{run}" for run in sorted({run for _, run in used.values()})])
    of_run = F.regexp_extract(F.col("_metadata.file_path"), "/parts/([0-9a-f]{32})/", 1)
    return merged_report(parts.withColumn("run", of_run).join(current, ["file_name", "run"], "left_semi"))
