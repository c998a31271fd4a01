"""Exact and approximate quantiles per group, built to survive skewed groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task's memory, which fails when one application holds a third of the rows.
``exact_quantiles`` reads the rows once, counts them by group and value, and
looks the wanted ranks up in these counts in two steps:

1. counts of coarse ranges of values tell which range holds each wanted rank;
2. only the values of these ranges are put in order.

Counting combines map-side, and no step puts a whole group in order: a range
spans about 70 minutes, so durations of ten years fall into some 70,000. Values
must be integers (durations are exact microseconds); results are interpolated
linearly at position ``q * (n - 1)``, which is also the "middle value or mean
of the two middle values" median.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bits of a value within its range.
RANGE_BITS = 32


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact linear-interpolation quantiles of an integer column per group.

    Returns one row per group that has a non-null value: the group columns,
    ``_n`` (the count) and one double column per name. Null group values form
    their own group. With no group columns the result has one row (or none
    for empty input).
    """
    group = list(group_cols)
    keys = group or ["_all"]
    base = df.select(*([F.col(c) for c in group] or [F.lit(0).alias("_all")]), F.col(value_col).cast("long").alias("_v"))
    counts = base.where("_v is not null").groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_range", F.shiftright("_v", RANGE_BITS))

    def holding(ranks, end):
        """The wanted ranks that the rows up to ``end`` hold and those before them do not."""
        return F.filter(ranks, lambda r: (r >= end - F.col("_c")) & (r < end))

    so_far = (Window.unboundedPreceding, Window.currentRow)
    of_group = Window.partitionBy(*keys)
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_c").alias("_c")).select(
        "*", F.sum("_c").over(of_group).alias("_n"), F.sum("_c").over(of_group.orderBy("_range").rowsBetween(*so_far)).alias("_end"))
    positions = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    wanted = F.array_distinct(F.array(*[side(p).cast("long") for p in positions for side in (F.floor, F.ceil)]))
    located = ranges.withColumn("_ranks", holding(wanted, F.col("_end"))).where(F.size("_ranks") > 0).select(
        *[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_range").alias("_in"), "_n", "_ranks", (F.col("_end") - F.col("_c")).alias("_before"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys], F.col("_range") == F.col("_in"))
    within = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(*so_far)
    hits = counts.join(located, same).withColumn("_end", F.col("_before") + F.sum("_c").over(within)).select(
        *keys, "_n", "_v", F.explode(holding(F.col("_ranks"), F.col("_end"))).alias("_rank"))
    # At most two values for every wanted quantile.
    values = hits.groupBy(*keys, "_n").agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_vals"))
    cols = []
    for pos, name in zip(positions, names):
        lo, hi = (F.element_at("_vals", side(pos).cast("long")).cast("double") for side in (F.floor, F.ceil))
        cols.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    return values.select(*group, "_n", *cols)


def approx_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     probs: Sequence[float], names: Sequence[str],
                     relative_error: float = 0.001) -> DataFrame:
    """Approximate quantiles per group with Spark's mergeable quantile sketch.

    The rank error is at most ``relative_error * n``; the sketch is merged
    map-side, so memory per group is bounded whatever its size.
    """
    accuracy = int(math.ceil(1.0 / relative_error))
    q = F.percentile_approx(F.col(value_col), [float(p) for p in probs], accuracy)
    agg = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("ticket_count"), q.alias("_q"))
    return agg.select(*group_cols, "ticket_count",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
