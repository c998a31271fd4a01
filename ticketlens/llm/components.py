"""Connected components of a link table by alternating star contractions.

Every round links the neighbours of a node to the smallest node among them,
first for larger neighbours and then for smaller ones, until only stars are
left. Minima are combined before shuffling; the table of links is written each
round, which keeps plans short and lets Spark split the links of a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.sources.storage import materialize


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours (``both_ways``: only its larger ones) to its smallest neighbour or itself."""
    ways = links.select("a", "b")
    if both_ways:
        ways = ways.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    ways = materialize(ways)
    least = materialize(ways.groupBy("a").agg(F.min("b").alias("least"))
                        .select("a", F.least("a", "least").alias("least")))
    joined = ways.join(least, "a")
    if both_ways:
        found = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return found.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``): the smallest node reachable.

    Links with a null end and links of a node with itself are ignored; a node
    without other links is not returned.
    """
    links = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            break
        state, links = now, materialize(_stars(_stars(links, True), False))
    tops = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
