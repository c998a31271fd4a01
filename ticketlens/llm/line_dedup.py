"""Line dedup that can be undone: repeated lines go, and come back when documents are deleted.

An index keeps which documents hold which lines, exact counts of documents for
every line, and cuckoo filters of the lines that are repeated often enough to
be dropped. Documents can be added and deleted at any time: counts change by the
lines of these documents alone, and only lines that cross the limit enter or
leave a filter. Every filter holds one shard of the keys, so none grows with the
corpus as long as the index has enough shards.

To drop lines, the lines of the documents are dealt out by shard and stream
past its filter. The few that it lets through are looked up in the exact
counts, so that no line is ever dropped by mistake. A line that is everywhere is
spread over many tasks, and its documents are never gathered in one place.

A line's key is the line without white space at its ends, ASCII letters in lower
case. Short keys are never dropped. The document with the largest id that holds
a repeated line keeps it.

Defined cases: a null text has one empty line, as the empty text has. Rows that repeat an
id count as documents of their own; if their id is the largest, all of them keep
the line. Null ids are smaller than all others. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ticketlens.llm import cuckoo
from ticketlens.llm.texts import map_slices, read_documents
from ticketlens.sources.storage import materialize

#: Code points that a key has at least, and documents that hold it, for its lines to be dropped.
SHORTEST_KEY, LEAST_DOCUMENTS = 20, 3
#: Repeated lines in a shard when an index is made.
SHARD_KEYS = 200_000
#: Tasks among which a shard's lines are spread.
SPREAD = 64

FILTERS = "shard int, filter binary"


@dataclass(frozen=True)
class LineIndex:
    """``lines`` (doc_id, key), ``counts`` (key, documents, last_id) and ``filters`` (shard, filter)."""

    lines: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    least: int


def line_keys(lines: list[bytes]) -> list[bytes | None]:
    """A digest of each line's key; none for short keys."""
    found = []
    for line in lines:
        key = line.strip().lower()
        long = len(key) >= SHORTEST_KEY and (len(key) >= 4 * SHORTEST_KEY or len(key.decode("utf-8", "surrogatepass")) >= SHORTEST_KEY)
        found.append(xxh3_128_digest(key) if long else None)
    return found


def _split(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split(b"\n")


def document_lines(documents: DataFrame) -> DataFrame:
    """``doc_id, key``: one row for every document and line key that it holds."""
    def run(ids, texts):
        return {"doc_id": ids, "keys": [list(set(line_keys(_split(text))) - {None}) for text in texts]}

    return map_slices(documents.select("doc_id", "text"), run, "doc_id long, keys array<binary>").select(
        "doc_id", F.explode("keys").alias("key"))


def _counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last_id"))


def _shard(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def _numbers(keys) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


def _build(shard: tuple, keys: pd.DataFrame) -> pd.DataFrame:
    """A new filter for all keys of a shard."""
    room = len(keys)
    while not cuckoo.insert(filled := cuckoo.new_filter(room), _numbers(keys["key"])):
        room *= 2
    return pd.DataFrame({"shard": [shard[0]], "filter": [filled.tobytes()]})


def _change(shard: tuple, filters: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter after keys came (``repeated``) or went; no filter if there was none or it is full."""
    held = filters["filter"].iloc[0] if len(filters) else None
    if held is not None and len(keys):
        filled = np.frombuffer(held, np.uint16).reshape(-1, cuckoo.SLOTS).copy()
        cuckoo.remove(filled, _numbers(keys["key"][~keys["repeated"]]))
        held = filled.tobytes() if cuckoo.insert(filled, _numbers(keys["key"][keys["repeated"]])) else None
    return pd.DataFrame({"shard": [shard[0]], "filter": [held]})


def _with_counts(index: LineIndex, lines: DataFrame, changed: DataFrame) -> LineIndex:
    """The index with ``lines``, and new counts for the ``changed`` keys (0 documents: no longer there)."""
    old = index.counts.select("key", F.col("documents").alias("before"), F.col("last_id").alias("last_before"))
    both = materialize(old.join(changed, "key", "full").select(
        "key", F.coalesce("documents", "before").alias("documents"),
        F.when(F.col("documents").isNull(), F.col("last_before")).otherwise(F.col("last_id")).alias("last_id"),
        (F.coalesce("before", F.lit(0)) >= index.least).alias("was")))
    repeated = F.col("documents") >= index.least
    crossed = both.where(repeated != F.col("was")).select(_shard(index.shards).alias("shard"), "key", repeated.alias("repeated"))
    filters = materialize(index.filters.groupBy("shard").cogroup(crossed.groupBy("shard")).applyInPandas(_change, FILTERS))
    # Shards that are new or full get a filter made from the exact counts.
    missing = filters.where("filter is null").select("shard")
    rebuilt = (both.where(repeated).select(_shard(index.shards).alias("shard"), "key").join(F.broadcast(missing), "shard")
               .groupBy("shard").applyInPandas(_build, FILTERS))
    return replace(index, lines=lines, counts=both.where("documents > 0").drop("was"),
                   filters=materialize(filters.where("filter is not null").unionByName(rebuilt)))


def new_index(documents: DataFrame, least: int = LEAST_DOCUMENTS, shard_keys: int = SHARD_KEYS) -> LineIndex:
    """The index of some documents, with a shard for every ``shard_keys`` repeated lines."""
    lines = materialize(document_lines(documents))
    counts = materialize(_counts(lines))
    shards = 1 + counts.where(F.col("documents") >= least).count() // shard_keys
    filters = (counts.where(F.col("documents") >= least).select(_shard(shards).alias("shard"), "key")
               .groupBy("shard").applyInPandas(_build, FILTERS))
    return LineIndex(lines, counts, materialize(filters), shards, least)


def add_documents(index: LineIndex, documents: DataFrame) -> LineIndex:
    """The index after documents came; it changes by their lines alone."""
    new = materialize(document_lines(documents))
    old = index.counts.select("key", F.col("documents").alias("before"), F.col("last_id").alias("last_before"))
    changed = _counts(new).join(old, "key", "left").select(
        "key", (F.col("documents") + F.coalesce("before", F.lit(0))).alias("documents"),
        F.greatest("last_id", "last_before").alias("last_id"))
    return _with_counts(index, index.lines.unionByName(new), changed)


def delete_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index as if the documents with these ``doc_id`` had never come."""
    ids = ids.select(F.col("doc_id").alias("gone")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("gone"))
    touched = index.lines.join(ids, same, "left_semi").select("key").distinct()
    left = materialize(index.lines.join(ids, same, "left_anti"))
    changed = touched.join(_counts(left.join(touched, "key", "left_semi")), "key", "left").select(
        "key", F.coalesce("documents", F.lit(0)).alias("documents"), "last_id")
    return _with_counts(index, left, changed)


def _let_through(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that their shard's filter may hold; a filter comes before the lines of its shard."""
    filled, at = None, None
    for batch in rows:
        groups = batch.column("shard").to_numpy() * SPREAD + batch.column("part").to_numpy()
        keep = np.zeros(batch.num_rows, bool)
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            held = batch.column("filter")[start].as_py()
            if groups[start] != at:
                filled, at = None, groups[start]
            if held is not None:
                filled = np.frombuffer(held, np.uint16).reshape(-1, cuckoo.SLOTS)
                start += 1
            if filled is not None and start < end:
                keep[start:end] = cuckoo.holds(filled, _numbers(batch.column("key").slice(start, end - start).to_pylist()))
        yield batch.filter(pa.array(keep)).select(["doc_id", "key", "part"])


def dropped_keys(index: LineIndex) -> DataFrame:
    """``doc_id, keys``: the keys whose lines a document loses."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    filters = index.filters.select("shard", parts.alias("part"), F.lit(None).cast("long").alias("doc_id"),
                                   F.lit(None).cast("binary").alias("key"), "filter")
    lines = index.lines.select(_shard(index.shards).alias("shard"),
                               F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int").alias("part"), "doc_id", "key", F.lit(None).cast("binary").alias("filter"))
    dealt = filters.unionByName(lines).repartition("shard", "part").sortWithinPartitions(
        "shard", "part", F.col("filter").isNull())
    maybe = dealt.mapInArrow(_let_through, "doc_id long, key binary, part int")
    exact = index.counts.where(F.col("documents") >= index.least).select("key", "last_id", parts.alias("part"))
    return (maybe.join(exact, ["key", "part"]).where(~F.col("doc_id").eqNullSafe(F.col("last_id")))
            .groupBy("doc_id").agg(F.collect_set("key").alias("keys")))


def drop_repeated_lines(documents: DataFrame, index: LineIndex) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: the lines that each document keeps; the index holds the documents."""
    def run(ids, texts, dropped):
        kept, before, after = [], [], []
        for text, keys in zip(texts, dropped):
            lines = _split(text)
            before.append(len(lines))
            if keys:
                keys = set(keys)
                lines = [line for line, key in zip(lines, line_keys(lines)) if key not in keys]
            after.append(len(lines))
            kept.append(b"\n".join(lines).decode("utf-8", "surrogatepass"))
        return {"doc_id": ids, "text": kept, "n_lines": before, "n_dropped": [b - a for b, a in zip(before, after)]}

    keys = dropped_keys(index).select(F.col("doc_id").alias("of"), "keys")
    found = documents.select("doc_id", "text").join(keys, F.col("doc_id").eqNullSafe(F.col("of")), "left")
    return map_slices(found.select("doc_id", "text", "keys"), run, "doc_id long, text string, n_lines long, n_dropped long")


def line_dedup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before and after, and a digest of what is kept, for every document."""
    documents = read_documents(spark, tables_dir)
    return drop_repeated_lines(documents, new_index(documents)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
