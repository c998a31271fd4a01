"""Near-duplicate groups: SimHash fingerprints linked within a Hamming distance by vantage-point trees.

A shallow tree, grown on a bounded sample of fingerprints, deals all distinct
fingerprints to shards: each node compares the distance to a vantage point
with a threshold. By the triangle inequality only fingerprints whose distance
lies within the search radius of the threshold can have partners on the other
side, so just those also visit the neighbouring shards. Inside a shard the same
splitting continues until the blocks are small enough to compare outright. The
search is exact. Links leave a shard as stars, never as all pairs of a group.

Defined cases: null and empty texts and texts without words have fingerprint
zero and are linked like any other. Exact copies share a fingerprint and meet
as one point. Repeated rows each get a row. Extra columns are ignored.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.components import connected_components
from ticketlens.llm.texts import free_name, map_slices, read_documents
from ticketlens.sources.storage import materialize

SHINGLE_WORDS, MAX_DISTANCE, HASH_SEED = 3, 2, 42
#: Fingerprints a shard should hold, and how many of each future shard the tree is grown on, up to a total.
SHARD_POINTS, SAMPLE_PER_SHARD, SAMPLE_POINTS = 8192, 200, 1 << 16
#: Blocks of a shard up to this size are compared outright.
BLOCK_POINTS = 256


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, ASCII letters in lower case."""
    tokens = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = [e - 1 for e in accumulate(len(t) + 1 for t in tokens)]
    starts = [0] + [e + 1 for e in ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle - 1:])] \
        or [digest(joined, HASH_SEED)]
    found = np.array(hashes, ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(found), 65536):
        ones += np.unpackbits(found[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(found)).tobytes(), "big")


def fingerprint_documents(documents: DataFrame, shingle: int = SHINGLE_WORDS, labels: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, point`` of every document; ``point`` is the fingerprint as a signed long.

    The string columns named in ``labels`` are kept behind them.
    """
    def run(ids, texts, *kept):
        prints = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
        return {"doc_id": ids, "point": prints.view(np.int64)} | dict(zip(labels, kept))

    return map_slices(documents.select("doc_id", "text", *labels), run,
                      ", ".join(["doc_id long, point long", *(f"{name} string" for name in labels)]))


def _distance(a: np.ndarray, b) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of signed numbers it would count the absolute value's bits


class VantageTree:
    """Routes fingerprints to numbered shards; grown on a sample.

    Where few sampled points are left, both sides of a split go on with all of
    them and the same next split. So the tree stays as small as its sample,
    however many shards it has.
    """

    def __init__(self, sample: np.ndarray, depth: int):
        self.root = self._grow(sample, depth)

    def _grow(self, points: np.ndarray, depth: int):
        if not depth or len(points) < 2:
            return None
        away = _distance(points, points[0])
        limit = int(np.median(away))
        near = away <= limit
        if near.all():
            limit, near = limit - 1, away < limit
        if len(points) <= SAMPLE_PER_SHARD:
            both = self._grow(np.roll(points, -1), depth - 1)
            return points[0], limit, both, both
        return points[0], limit, self._grow(points[near], depth - 1), self._grow(points[~near], depth - 1)

    def route(self, points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row number, shard and whether it is the row's home, for every shard a row must visit.

        Of two shards that hold partners the lower one's fingerprint visits the
        higher one, so later shards are enough.
        """
        found = []

        def walk(node, shard, rows, home):
            if node is None:
                found.append((rows, np.full(len(rows), shard), home))
            elif len(rows):
                vantage, limit, near, far = node
                away = _distance(points[rows], vantage)
                inside = away <= limit
                near_too = away <= limit + radius
                far_too = away + radius > limit
                walk(near, 2 * shard, rows[near_too], home[near_too] & inside[near_too])
                walk(far, 2 * shard + 1, rows[far_too], home[far_too] & ~inside[far_too])

        walk(self.root, 1, np.arange(len(points)), np.ones(len(points), bool))
        rows, shard, home = (np.concatenate([f[i] for f in found]) for i in range(3))
        own = np.zeros(len(points), np.int64)
        own[rows[home]] = shard[home]
        later = shard >= own[rows]
        return rows[later], shard[later], home[later]


class _Groups:
    """Union-find over row numbers."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def find(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        for i, j in zip(a.tolist(), b.tolist()):
            i, j = self.find(i), self.find(j)
            self.parent[max(i, j)] = min(i, j)

    def tops(self, rows: np.ndarray) -> np.ndarray:
        found = self.parent[rows]
        while (self.parent[found] != found).any():
            found = self.parent[found]
        return found


def link_within(points: np.ndarray, radius: int, groups: _Groups, home: np.ndarray) -> None:
    """Join every two rows of ``points`` within ``radius``, at least one of them at home."""
    def compare(queries, data):
        near = _distance(points[queries][:, None], points[data][None, :]) <= radius
        hits = near.any(1)
        queries, near = queries[hits], near[hits]
        if not len(queries):
            return
        groups.join(queries, data[near.argmax(1)])
        # What the first partners did not already connect.
        while True:
            apart = near & (groups.tops(queries)[:, None] != groups.tops(data)[None, :])
            rows = np.flatnonzero(apart.any(1))
            if not len(rows):
                return
            groups.join(queries[rows], data[apart[rows].argmax(1)])

    def walk(queries, data):
        if not len(queries) or not len(data):
            return
        if len(data) <= BLOCK_POINTS:
            for at in range(0, len(queries), 4096):
                compare(queries[at:at + 4096], data)
            return
        for vantage in points[data[[0, len(data) // 2, -1]]]:
            away = _distance(points[data], vantage)
            limit = int(np.median(away))
            near = away <= limit
            if near.all():
                limit, near = limit - 1, away < limit
            if near.any():
                break
        else:
            for at in range(0, len(data), BLOCK_POINTS):
                walk(queries, data[at:at + BLOCK_POINTS])
            return
        asked = _distance(points[queries], vantage)
        walk(queries[asked <= limit + radius], data[near])
        walk(queries[asked + radius > limit], data[~near])

    walk(np.arange(len(points)), np.flatnonzero(home))


def near_duplicate_groups(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Rows of ``(doc_id, point)`` with their ``component_id`` and ``component``; other columns are kept.

    ``component_id`` is the smallest id reachable over links of at most
    ``radius`` differing bits, the row's own included. ``component`` is one of
    the group's fingerprints and names the group even where no row has an id.
    """
    prints = materialize(prints)
    points = materialize(prints.groupBy("point").agg(F.min("doc_id").alias("first_id")))
    count = points.count()
    depth = max(0, int(np.ceil(np.log2(max(count, 1) / SHARD_POINTS))))
    sample = [r.point for r in points.select("point").orderBy(F.xxhash64("point"), "point")
              .limit(min(SAMPLE_PER_SHARD << depth, SAMPLE_POINTS)).collect()] if depth else []
    tree = VantageTree(np.array(sample, np.int64), depth)

    def deal(column):
        rows, shard, home = tree.route(np.array(column, np.int64), radius)
        return {"shard": shard, "point": np.array(column, np.int64)[rows], "home": home}

    def link(shard: pa.Table) -> pa.Table:
        values, home = shard["point"].to_numpy(), shard["home"].to_numpy()
        order = np.lexsort((values, ~home))  # residents first, so that they top their groups
        values, home = values[order], home[order]
        groups = _Groups(len(values))
        link_within(values, radius, groups, home)
        tops = groups.tops(np.arange(len(values)))
        linked = np.bincount(tops, minlength=len(values))[tops] > 1
        return pa.table({"a": values[linked], "b": values[tops[linked]], "home": home[linked]})

    links = materialize(map_slices(points.select("point"), deal, "shard long, point long, home boolean")
                        .groupBy("shard").applyInArrow(link, "a long, b long, home boolean"))
    # A visitor's group in another shard is linked to the group that it tops or joins at home.
    own = links.where("home").select("a", F.col("b").alias("top"))
    visits = links.where("not home").join(own, "a", "left").select(F.coalesce("top", "a").alias("a"), "b")
    merged = connected_components(visits)
    tops = own.select("a", "top").unionByName(links.where("not home").select("a", F.col("a").alias("top"))
                                              .join(own.select("a"), "a", "left_anti").distinct())
    grouped = materialize(tops.join(merged, tops.top == merged.node, "left")
                          .select(F.col("a").alias("point"), F.coalesce("component", "top").alias("component")))
    least = materialize(grouped.join(points, "point").groupBy("component")
                        .agg(F.min("first_id").alias("component_id")))
    known = materialize(points.join(materialize(grouped.join(least, "component")), "point", "left")
                        .select("point", F.coalesce("component_id", "first_id").alias("component_id"),
                                F.coalesce("component", "point").alias("component")))
    return prints.join(known, "point").select(*prints.columns, "component_id", "component")


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(fingerprint_documents(read_documents(spark, tables_dir)))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_groups(documents: DataFrame) -> DataFrame:
    """One row of every near-duplicate group, all columns kept: the one with the smallest id.

    Rows without an id come after all others of their group. Rows that share an
    id, or have none, are told apart by their texts.
    """
    # Id and digest of the text; rows that agree in both are copies.
    row = free_name(documents, "row_key")
    keyed = documents.withColumn(row, F.concat_ws(" ", F.col("doc_id").cast("string"), F.md5("text")))
    rows = keyed.select("doc_id", "text", F.col(row).alias("row_key"))
    groups = near_duplicate_groups(fingerprint_documents(rows, labels=("row_key",)))
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "point", "row_key")
    kept = materialize(groups.groupBy("component").agg(F.min(order).alias("first")).select(F.col("first.row_key").alias(row)))
    return keyed.join(kept, row, "left_semi").dropDuplicates([row]).select(*documents.columns)
