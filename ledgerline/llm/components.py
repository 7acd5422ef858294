"""Connected components of a link table, by alternating large-star and small-star steps.

Each step rewires every node towards the smallest node it knows, using only grouped minima and
joins, so neither a large component nor its hub ever has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored


def _towards_lowest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link every neighbour of a node (or every smaller one) to the node's lowest neighbour."""
    sides = links if only_smaller else links.union(links.select("low", "node"))
    # Stored first, so that a node with very many links can be split over the tasks of the join.
    lowest = stored(sides.groupBy("node").agg(F.min("low").alias("first"))
                    .withColumn("first", F.least("node", "first")), "lowest")
    moved = sides.join(lowest, "node")
    if only_smaller:
        moved = moved.select(F.col("low").alias("node"), F.col("first").alias("low")) \
            .union(lowest.select("node", F.col("first").alias("low")))
    else:
        moved = moved.where("low > node").select(F.col("low").alias("node"), F.col("first").alias("low"))
    return moved.where("node > low").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("node"), F.bit_xor(F.xxhash64("node", "low"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, root)`` for every linked node that is not itself the smallest of its component.

    Links with a null end and links of a node to itself are ignored.
    """
    current = stored(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low")).distinct(), "links")
    before, now = None, _state(current)
    while now != before:
        current = stored(_towards_lowest(_towards_lowest(current, False), True), "links")
        before, now = now, _state(current)
    return current.select("node", F.col("low").alias("root"))
