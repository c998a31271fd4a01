"""Ticket versions: duplicates, deduplication and upserts of newer versions.

A ticket can arrive several times: exact repeats, and versions of the same
issue with a later update. Every operator here picks one winner per issue
with ``max_by`` over an ordering struct. ``max_by`` is an ordinary
aggregate with map-side partial results, so an issue sent a million times
costs one partial row per task, not a million-row group.

The ordering struct always starts with "``updated`` is known", so a null
update ranks below every timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARED_COLUMNS = ("issue_id", "issue_key", "issue_type", "application", "priority", "status",
                  "assignee", "created", "updated", "resolved")


def _newest(rows: DataFrame, key: str, order: list[Column], carry: list[str]) -> DataFrame:
    """One row per ``key``: the values of ``carry`` from the row greatest in ``order``."""
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    best = rows.groupBy(key).agg(F.max_by(F.struct(*carry), ordering).alias("_w"))
    return best.select(*[F.col(f"_w.{c}").alias(c) for c in carry])


def _updated_order(updated: str = "updated") -> list[Column]:
    return [F.col(updated).isNotNull(), F.col(updated)]


def ticket_dedup(t: DataFrame) -> DataFrame:
    """One row per issue_id: its row with the greatest ``updated`` (null lowest)."""
    return _newest(t, "issue_id", _updated_order(), t.columns)


def duplicate_issue_keys(t: DataFrame) -> DataFrame:
    """Keys in more than one row, with row count, distinct versions and update span.

    Versions are counted by first collapsing identical rows per key (all
    columns, nulls equal), then counting those per key.
    """
    rows = t.where(F.col("issue_key").isNotNull())
    versions = rows.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy("issue_key").agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("version_count"),
        F.min("updated").alias("first_updated"),
        F.max("updated").alias("last_updated"))
    return per_key.where(F.col("row_count") > 1).select(
        "issue_key", F.col("row_count").cast("long").alias("row_count"), "version_count",
        "first_updated", "last_updated")


def ticket_upsert(staged: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge a feed of versions into staged tickets: the newest version per issue_id wins.

    At equal ``updated`` a feed row beats a staged row and the later
    ``exported_at`` wins among feed rows. ``exported_at`` is the winner's,
    null for staged rows. Applying the same feed again changes nothing.
    """
    has_export = "exported_at" in staged.columns
    old = staged.select(*SHARED_COLUMNS,
                        (F.col("exported_at") if has_export else F.lit(None).cast("timestamp_ntz"))
                        .alias("exported_at"),
                        (F.col("exported_at").isNotNull() if has_export else F.lit(False))
                        .alias("_from_feed"))
    new = feed.select(*SHARED_COLUMNS, "exported_at", F.lit(True).alias("_from_feed"))
    order = _updated_order() + [F.col("_from_feed"), F.col("exported_at")]
    return _newest(old.unionByName(new), "issue_id", order, [*SHARED_COLUMNS, "exported_at"])


def export_merge(staged: DataFrame, records: DataFrame, exports: DataFrame) -> DataFrame:
    """Upsert accepted export records into staged tickets by issue_key.

    ``records`` are accepted export records (``file_name``, ``record_no`` and
    the ticket columns); ``exports`` gives each file's ``exported_at``. The
    newest ``updated`` wins (null lowest); at equal ``updated`` an export
    record beats a staged row, then the later file (``exported_at``, then
    ``file_name``) and the higher ``record_no``. ``origin`` is 'staged' or
    the winning record's file. Staged rows with a null key drop out.
    """
    has_origin = "origin" in staged.columns
    old = staged.where(F.col("issue_key").isNotNull()).select(
        *SHARED_COLUMNS,
        (F.coalesce(F.col("origin"), F.lit("staged")) if has_origin else F.lit("staged")).alias("origin"),
        F.lit(0).alias("_src"), F.lit(None).cast("timestamp_ntz").alias("_at"),
        F.lit(None).cast("string").alias("_file"), F.lit(None).cast("long").alias("_rec"))
    files = exports.select("file_name", F.col("exported_at").alias("_at"))
    new = records.where(F.col("issue_key").isNotNull()).join(files, "file_name", "left").select(
        *SHARED_COLUMNS, F.col("file_name").alias("origin"), F.lit(1).alias("_src"), "_at",
        F.col("file_name").alias("_file"), F.col("record_no").alias("_rec"))
    order = _updated_order() + [F.col("_src"), F.col("_at"), F.col("_file"), F.col("_rec")]
    return _newest(old.unionByName(new), "issue_key", order, [*SHARED_COLUMNS, "origin"]).select(
        "issue_key", *[c for c in SHARED_COLUMNS if c != "issue_key"], "origin")


def merge_sources(tickets: DataFrame, feed: DataFrame, records: DataFrame, exports: DataFrame) -> DataFrame:
    """One row per issue_id: its newest version among tickets, feed and export records.

    At equal ``updated`` an export record beats a feed row, and that a ticket row.
    Then the later file (``exported_at``, ``file_name``) and the higher record win
    among records, and the latest ``exported_at`` among feed rows. Records
    without an issue_id do not take part.
    """
    def source(rows, rank, at=None, file=None, record=None):
        empty = {"at": "timestamp_ntz", "file": "string", "record": "long"}
        given = {"at": at, "file": file, "record": record}
        return rows.select(*SHARED_COLUMNS, F.lit(rank).alias("_rank"),
                           *[(F.col(given[k]) if given[k] else F.lit(None).cast(kind)).alias(f"_{k}") for k, kind in empty.items()])

    known = records.where("issue_id is not null").join(exports.select("file_name", "exported_at"), "file_name", "left")
    rows = (source(tickets, 0).unionByName(source(feed, 1, "exported_at"))
            .unionByName(source(known, 2, "exported_at", "file_name", "record_no")))
    return _newest(rows, "issue_id", _updated_order() + [F.col(c) for c in ("_rank", "_at", "_file", "_record")], list(SHARED_COLUMNS))


#: Columns whose values are compared between two states of the tickets.
COMPARED = ("issue_type", "application", "priority", "status", "assignee")


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Issues and unresolved issues with each value before and after, and the difference.

    Both arguments have one row per issue. The two states are counted together,
    in one aggregation over all compared columns; null is a value.
    """
    columns = [*COMPARED, "resolved"]
    both = before.select(*columns, F.lit(False).alias("later")).unionByName(after.select(*columns, F.lit(True).alias("later")))
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in COMPARED]))
    later, is_open = F.col("later"), F.col("resolved").isNull()
    counts = both.select(values, "later", "resolved").groupBy("dimension", "value").agg(
        F.count_if(~later).alias("issues_before"), F.count_if(later).alias("issues_after"),
        F.count_if(~later & is_open).alias("open_before"), F.count_if(later & is_open).alias("open_after"))
    return counts.withColumn("issues_change", F.col("issues_after") - F.col("issues_before"))


# SQL stating the expected result (DuckDB) over views named ``tickets`` and ``ticket_updates``.
TICKET_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY issue_id
                               ORDER BY (updated IS NOT NULL) DESC, updated DESC) AS rn
  FROM tickets) WHERE rn = 1
"""

DUPLICATE_ISSUE_KEYS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM tickets WHERE issue_key IS NOT NULL
           GROUP BY ALL)
SELECT issue_key, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS version_count,
       min(updated) AS first_updated, max(updated) AS last_updated
FROM v GROUP BY issue_key HAVING sum(n) > 1
"""

TICKET_UPSERT_SQL = """
WITH c AS (
  SELECT issue_id, issue_key, issue_type, application, priority, status, assignee, created, updated,
         resolved, CAST(NULL AS TIMESTAMP) AS exported_at, 0 AS src FROM tickets
  UNION ALL
  SELECT issue_id, issue_key, issue_type, application, priority, status, assignee, created, updated,
         resolved, exported_at, 1 AS src FROM ticket_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY issue_id ORDER BY (updated IS NOT NULL) DESC,
                                   updated DESC, src DESC, exported_at DESC NULLS LAST) AS rn FROM c)
SELECT issue_id, issue_key, issue_type, application, priority, status, assignee, created, updated,
       resolved, exported_at FROM r WHERE rn = 1
"""

REPORT_CHANGES_SQL = f"""
WITH s AS (SELECT issue_type, application, priority, status, assignee, resolved, 0 AS later FROM ({TICKET_DEDUP_SQL})
           UNION ALL SELECT issue_type, application, priority, status, assignee, resolved, 1 FROM ({TICKET_UPSERT_SQL})),
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS dimension, {c} AS value, resolved, later FROM s" for c in COMPARED)})
SELECT dimension, value, count(*) FILTER (WHERE later = 0) AS issues_before, count(*) FILTER (WHERE later = 1) AS issues_after,
       count(*) FILTER (WHERE later = 0 AND resolved IS NULL) AS open_before,
       count(*) FILTER (WHERE later = 1 AND resolved IS NULL) AS open_after,
       CAST(sum(CASE later WHEN 1 THEN 1 ELSE -1 END) AS BIGINT) AS issues_change
FROM v GROUP BY dimension, value
"""
