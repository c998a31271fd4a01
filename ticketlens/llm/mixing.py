"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a target number of words in proportion to its weight, up to a
number of repeats of all it has; what a full source cannot take is shared anew
among the others. A source first gives all of its documents for every complete
epoch within its target. For the rest its documents are put in the order of
exponential keys (minus the logarithm of a uniform number, over the document's
quality weight), so that a document comes early with a chance in proportion to
its weight, and are taken until the words are spent. The last document taken
gives only the words that are still wanted.

The order needs no sort of a whole source: keys fall into narrow bins, bins
have running totals, and only the documents of one bin are put in order
together. Uniform numbers are hashes of ids, so every run draws alike.

Defined cases: null and empty texts have no words and are never taken. A null
source is a source of its own, in the last place. Rows that repeat an id are
documents of their own with equal keys. Extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm.texts import free_name, map_slices, read_documents, words
from ticketlens.sources.storage import materialize

#: Weights of the sources in code-point order, from the start again after the last.
WEIGHTS = (5, 2, 1)
#: Words of the mix over the words there are, and how often a source may repeat.
MIX_SHARE, MOST_EPOCHS = 1.5, 2
#: Bins of keys for every doubling of the key.
KEY_BINS = 4096
#: The quality weight of the most repetitive text.
LEAST_QUALITY = 0.05


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size, quality``: a text's words, and the share of them that are distinct."""
    def run(ids, sources, texts):
        found = [(len(w), len(set(w))) for w in map(words, texts)]
        return {"doc_id": ids, "source": sources, "size": [n for n, _ in found],
                "quality": [max(LEAST_QUALITY, d / n) if n else LEAST_QUALITY for n, d in found]}

    return map_slices(documents.select("doc_id", "source", "text"), run,
                      "doc_id long, source string, size long, quality double")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE,
                   most: float = MOST_EPOCHS) -> DataFrame:
    """``source, source_size, target`` from ``(source, source_size)``, one row for each source.

    With sources ordered by how soon they are full, the common level of words
    per weight follows from the first source that the level does not fill.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    fills = Window.orderBy("full_at", "place")
    before, after = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    levels = (sizes.withColumn("place", place).withColumn("weight", weight)
              .withColumn("most", F.col("source_size") * float(most))
              .withColumn("full_at", F.col("most") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(Window.partitionBy()) * float(share))
              .withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                          / F.sum("weight").over(after)))
    first = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level")))
    return levels.withColumn("common", first.over(Window.partitionBy())["level"]).select(
        "source", "source_size",
        F.when(F.col("common").isNull(), F.col("most"))
        .otherwise(F.least("most", F.col("common") * F.col("weight"))).alias("target"))


def mix_sources(documents: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE, most: float = MOST_EPOCHS,
                seed: int = 1) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: the words of every document that the mix takes."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = materialize(measure(documents).withColumn("key", -F.log(uniform) / F.col("quality"))
                        .withColumn("bin", F.floor(F.log2("key") * KEY_BINS)))
    bins = materialize(keyed.groupBy("source", "bin").agg(F.sum("size").alias("bin_size")))
    targets = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")),
                             weights, share, most)
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    # Sources are as many as the mix has weights for; a bin's running total covers at most one row a bin.
    placed = (bins.withColumn("bins_before", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)))
              .withColumnRenamed("source", "of").withColumnRenamed("bin", "at"))
    placed = materialize(placed.join(targets, placed.of.eqNullSafe(targets.source)).drop("source"))
    within = (Window.partitionBy("of", "at").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return (keyed.join(placed, keyed.source.eqNullSafe(placed.of) & (keyed.bin == placed["at"]))
            .withColumn("before", F.col("bins_before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
            .withColumn("epochs", epochs)
            .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size")
                     + F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before")))).alias("taken")))


def take_mix(documents: DataFrame, **options) -> DataFrame:
    """The mixed documents: a row for every time one is taken, all columns kept.

    Documents stay whole: one of which the mix wants only a part is taken with
    all its words, so a source can exceed its target by less than one document.
    Rows that repeat an id are taken alike.
    """
    of, times = free_name(documents, "taken_id"), free_name(documents, "taken_times")
    mix = materialize(mix_sources(documents, **options).where("taken > 0").groupBy(F.col("doc_id").alias(of)).agg(
        F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias(times)))
    repeats = F.explode(F.sequence(F.lit(1), times)).alias(times)
    return documents.join(mix, F.col("doc_id").eqNullSafe(F.col(of))).select(*documents.columns, repeats).drop(times)


def mixing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document under the default weights."""
    return mix_sources(read_documents(spark, tables_dir))
