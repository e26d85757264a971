"""Connected components of a large graph, on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.sources.workspace import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point each node's neighbours (the larger ones, or all others) at the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    joined = links.join(least, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).where("a > b"))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)`` linked to a smaller one.

    Large-star and small-star steps alternate until nothing changes; then every
    node points straight at the smallest node that it can reach.  Links stay as
    many as they were or fewer, a well-linked node is reduced to its minimum
    before the shuffle, and each round is written to shared storage.  Links with
    a NULL end, and of a node to itself, are ignored.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, larger=True).distinct()
        edges = materialize(_star(large, larger=False).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
