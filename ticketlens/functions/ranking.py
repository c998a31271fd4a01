"""Ranking helpers for aggregated results.

Ticket rows are never ranked directly: operators aggregate first and rank the
aggregate, whose size is the vocabulary of the ranked label.

* ``top_n``         -- the first ``n`` rows in a total order. Spark plans this
  as ``TakeOrderedAndProject`` (a per-partition top-n, then a merge of at most
  ``n`` rows per partition), so the numbered result is bounded by ``n``.
* ``rank_all``      -- number every row in a total order without moving the
  data into one partition: a range-partitioned sort, a count per sorted
  partition (one row per partition), and an offset added to each row.
* ``top_n_per_group`` -- rank within groups; Spark inserts a
  ``WindowGroupLimit`` so each task keeps only ``n`` rows per group before
  the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.sources import storage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _cols(order: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_n(df: DataFrame, order: Sequence, n: int, rank_col: str) -> DataFrame:
    """Keep the first ``n`` rows in ``order`` and number them from 1.

    ``order`` must be a total order (a unique key as the last tie-breaker).
    """
    kept = df.orderBy(*_cols(order)).limit(n)
    # At most n rows reach this window, in one partition after the limit.
    ranked = kept.withColumn(rank_col, F.row_number().over(Window.orderBy(*_cols(order))))
    return ranked.select(rank_col, *[c for c in df.columns])


def rank_all(df: DataFrame, order: Sequence, rank_col: str) -> DataFrame:
    """Number every row of ``df`` from 1 in ``order`` (a total order).

    The sort is range-partitioned across the cluster and each row is tagged
    with its sorted partition and its place in it. The tagged rows (the
    ranked aggregate, not ticket rows) are written once, so the partition
    counts and the rows agree even if the sort's sampled boundaries would
    differ on a second evaluation. The counts (one row per partition) become
    starting offsets, and every row adds its offset to its place.
    """
    tagged = storage.materialize(
        df.orderBy(*_cols(order))
        .withColumn("_rank_part", F.spark_partition_id())
        .withColumn("_rank_id", F.monotonically_increasing_id()))
    sizes = tagged.groupBy("_rank_part").agg(F.count(F.lit(1)).alias("_rank_size"))
    # One row per partition of the sort: a bounded table.
    offsets = sizes.select(
        "_rank_part",
        (F.sum("_rank_size").over(Window.orderBy("_rank_part")
                                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_rank_size")).alias("_rank_offset"))
    local = F.col("_rank_id") - F.shiftleft(F.col("_rank_part").cast("long"), _LOCAL_BITS)
    ranked = (tagged.join(F.broadcast(offsets), "_rank_part")
              .withColumn(rank_col, (F.col("_rank_offset") + local + 1).cast("int")))
    return ranked.select(rank_col, *df.columns)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence, n: int | None,
                    rank_col: str) -> DataFrame:
    """Number rows within each group in ``order``; keep ranks up to ``n``."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if n is not None:
        ranked = ranked.where(F.col(rank_col) <= n)
    return ranked


def count_order(count_col: str, key: str, nulls_last: bool = True) -> list[Column]:
    """Order by a count descending, then the key ascending in code-point order."""
    k = F.col(key).asc_nulls_last() if nulls_last else F.col(key).asc_nulls_first()
    return [F.col(count_col).desc(), k]
