"""Connected components of a link table, by alternating star contractions.

Each round links every node's larger neighbours, then its smaller ones, to the
smallest node it knows. The links shrink to one star for each component after
a few rounds. Links stay in Spark; only their checksum reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexlink.runtime import cut_lineage


def _star(links: DataFrame, large: bool) -> DataFrame:
    """``links(a, b)`` point from each node ``a`` to neighbours ``b``."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    near = links.where("b > a" if large else "b < a").join(least, "a")
    moved = near.select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not large:
        moved = moved.unionByName(least.select("a", F.col("root").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` between longs give ``node`` and ``root``, the smallest node it is joined to.

    Nodes that are their own root are listed too; nodes without a link to
    another node are not.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = cut_lineage(_star(_star(both, large=True), large=False))
    members = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members.unionByName(members.select(F.col("root").alias("node"), "root").distinct())
