"""The trie of conversation prefixes: what conversations share from their first turn on.

A node is a distinct sequence of first turns; its members are the conversations
that start with it. One ``ROLLUP`` over columns of turn ids groups all prefixes
of a stretch of turns together. Longer conversations go on in further rows,
which are grouped below the node that the stretch before them ended at.

A node is named by its smallest member and its depth. A member that is the
smallest at some depth is so at all greater depths of its own, so every
conversation owns the lower end of its path. What is summed over a subtree is
therefore summed over members: each brings what it owns, and a second rollup
gives all subtrees at once, however deep the trie is.

Members that end at a node are put in order in bounded runs of ids, and a
node's runs pass through a digest one after another, so none is held whole.

Defined cases: turns are ordered by ``turn`` (null first), then by role and text;
null roles and texts count as empty. Repeated rows are turns of their own. Turns
without a conversation id are left out. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.sources.storage import materialize

#: Turns in a stretch: columns of one rollup.
WIDTH = 8
#: Neighbouring conversation ids that are put in order together.
RUN_IDS = 1 << 16

ROLLUP = f"""
    SELECT conv_id, stretch * {WIDTH} + level AS depth, {{names}} FROM (
        SELECT stretch, {WIDTH} - bit_count(grouping_id()) AS level, min(turns) AS shortest, min(conv_id) AS conv_id, {{sums}}
        FROM {{stretches}}
        GROUP BY stretch, above_a, above_b, ROLLUP ({', '.join(f't{i}' for i in range(WIDTH))}))
    WHERE shortest >= level AND (level > 0 OR stretch = 0)
"""


def _number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, turn_id, words`` and the keys of the prefix above the turn and up to it.

    A prefix's key is the exclusive or of its turns' hashes, which depend on the depth: 128 bits in two columns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    narrow = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(text).alias("order"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("turn_id"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "order", "turn_id")
    numbered = narrow.withColumn("depth", F.row_number().over(order))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for half, name in enumerate("ab"):
        step = F.xxhash64(F.lit(half), "depth", "turn_id")
        numbered = (numbered.withColumn(f"key_{name}", F.bit_xor(step).over(so_far))
                    .withColumn(f"above_{name}", F.col(f"key_{name}").bitwiseXOR(step)))
    return numbered.drop("turn", "role", "order")


def _stretches(numbered: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every ``WIDTH`` turns of a conversation, with a column for each turn."""
    slot = (F.col("depth") - 1) % WIDTH
    rows = numbered.groupBy("conv_id", ((F.col("depth") - 1) / WIDTH).cast("int").alias("stretch")).agg(
        F.count(F.lit(1)).alias("turns"), F.min_by("above_a", "depth").alias("above_a"),
        F.min_by("above_b", "depth").alias("above_b"), *[F.max(F.when(slot == i, F.col("turn_id"))).alias(f"t{i}") for i in range(WIDTH)])
    silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(
        numbered.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    return rows.unionByName(silent.select("conv_id", *[F.lit(0).alias(c) for c in ("stretch", "turns", "above_a", "above_b")]),
                            allowMissingColumns=True)


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's runs, which arrive in order; a run at a time is in memory."""
    at, digest = None, None
    names = ["end_a", "end_b", "ends_sha256"]
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if (a, b) == at:
                digest.update(b",")
            else:
                if at:
                    done.append((*at, digest.hexdigest()))
                at, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
    if at:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*at, digest.hexdigest())], names=names)


def _end_digests(numbered: DataFrame, stretches: DataFrame) -> DataFrame:
    """``end_a, end_b, ends_sha256``: the members that end at a node, by the node's key."""
    last = numbered.groupBy("conv_id").agg(F.max_by(F.struct("key_a", "key_b"), "depth").alias("k"))
    ends = last.select("conv_id", "k.*").unionByName(
        stretches.where("turns = 0").select("conv_id", F.lit(0).alias("key_a"), F.lit(0).alias("key_b")))
    run = F.floor(F.col("conv_id") / RUN_IDS)
    runs = ends.groupBy(F.col("key_a").alias("end_a"), F.col("key_b").alias("end_b"), run.alias("run")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    dealt = runs.repartition("end_a", "end_b").sortWithinPartitions("end_a", "end_b", "run")
    return dealt.select("end_a", "end_b", "ids").mapInArrow(_digest_runs, "end_a long, end_b long, ends_sha256 string")


def _rolled_up(stretches: DataFrame, **sums: str) -> DataFrame:
    """``conv_id, depth`` of every node and sums over its members."""
    query = ROLLUP.replace("{names}", ", ".join(sums)).replace("{sums}", ", ".join(f"{what} AS {name}" for name, what in sums.items()))
    return stretches.sparkSession.sql(query, stretches=stretches)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` lists the ``conv_id`` of all conversations, if some may have no turns.
    ``n_leaves`` counts the nodes without children in a node's subtree, and ``saved_tokens``
    the words of turns there that are computed once instead of once for every member.
    """
    numbered = materialize(_number_turns(turns))
    stretches = materialize(_stretches(numbered, turns if conversations is None else conversations))
    found = _rolled_up(stretches, n_convs="count(*)").join(numbered.drop("turn_id"), ["conv_id", "depth"], "left")
    own = Window.partitionBy("conv_id")
    upwards = own.orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    saved = (F.col("n_convs") - 1) * F.coalesce("words", F.lit(0))
    nodes = materialize(found.withColumn("below", F.sum(saved).over(upwards)).withColumn("first", F.min("depth").over(own))
                        .fillna(0, ["key_a", "key_b", "above_a", "above_b"]))

    # Below its first node a conversation is its own parent; that node hangs on another one's path.
    hung = nodes.where("depth = first and depth > 1").select("conv_id", "depth", "above_a", "above_b")
    onto = nodes.select(F.col("conv_id").alias("onto"), (F.col("depth") + 1).alias("depth"),
                        F.col("key_a").alias("above_a"), F.col("key_b").alias("above_b"))
    parents = hung.join(onto, ["above_a", "above_b", "depth"]).select("conv_id", "depth", "onto")
    root = nodes.where("depth = 0").select("conv_id").scalar()
    linked = materialize(nodes.join(parents, ["conv_id", "depth"], "left").withColumn(
        "parent_conv_id", F.when(F.col("depth") == 1, root).when(F.col("depth") > F.col("first"), F.col("conv_id")).otherwise(F.col("onto"))))
    children = linked.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    counted = materialize(linked.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]))

    brought = counted.groupBy("conv_id").agg(F.max("below").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    sums = _rolled_up(stretches.join(brought, "conv_id", "left"), n_leaves="sum(leaves)", all_saved="sum(saved)")
    return (counted.join(sums, ["conv_id", "depth"]).join(brought.select("conv_id", "saved"), "conv_id")
            .join(_end_digests(numbered, stretches), (F.col("key_a") == F.col("end_a")) & (F.col("key_b") == F.col("end_b")), "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("all_saved") - F.col("saved") + F.col("below")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
