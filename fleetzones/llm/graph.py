"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetzones.llm.store import settled


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node
    of the edges ``a``, ``b``; edges with a null or equal ends are ignored.

    Alternates the large-star and small-star steps: neighbours larger than a
    node, then smaller ones, are attached to the least neighbour, until every
    node hangs on its root.  A node with many neighbours only ever takes part
    in minima and in joins whose large partitions Spark can split.
    """
    pairs = settled(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .where("a != b").distinct())
    before = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = settled(small.union(least).distinct())
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
