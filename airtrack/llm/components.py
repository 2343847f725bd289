"""Connected components of a graph of any size, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(``node``, ``root``) for every node with a link, except the roots; a root is its component's smallest node.

    Each step points a node's larger (then its smaller) neighbours at the smallest node it knows of, which
    halves distances to the root, so the number of rounds grows with the logarithm of the longest chain.  Every
    round is written to the shared checkpoint folder.  Links with a null end are ignored.
    """
    edges = (
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
        .distinct().checkpoint()
    )
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == state:
            return edges
        state = now
        ends = edges.union(edges.select("root", "node")).toDF("node", "other")
        lowest = ends.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        large = ends.join(lowest, "node").where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        lowest = large.groupBy("node").agg(F.min("other").alias("low"))
        small = large.join(lowest, "node").where("other <> low").select("other", "low")
        edges = small.union(lowest.select("node", "low")).toDF("node", "root").distinct().checkpoint()
