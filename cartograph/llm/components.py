"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.config import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of ``edges`` (``a``, ``b``) but the roots.

    Alternates two steps until nothing changes: larger neighbours move to a
    node's smallest neighbour, then smaller ones do.  Every step keeps the
    components and ends with one edge per node, so no node's neighbours are
    ever gathered in one place.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where(
        "node != root").distinct()
    links = checkpointed(links)
    before = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
        if not state[0] or state == before:
            return links
        before = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        links = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        lowest = links.groupBy("node").agg(F.min("root").alias("low"))
        moved = links.join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = checkpointed(
            moved.where("node != root").unionByName(lowest.withColumnRenamed("low", "root")).distinct())
