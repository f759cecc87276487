"""Connected components of a graph of any size, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from huddle.config import storage_root


def components(links: DataFrame) -> DataFrame:
    """Columns (node, component): the least node reachable from each linked node.

    ``links`` has two columns of node numbers. Loops and repeated links do no harm; nodes
    without a link to another are left out. Each step ties every node to the least
    neighbour of its neighbour; the links never grow in number, and a node with very many
    neighbours is reduced to its least one before the join. Every round is checkpointed.
    """
    storage_root(links.sparkSession)  # sets the checkpoint folder where there is none
    a, b = links.columns
    stars = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint())
    state = None
    while True:
        # Large star: neighbours above a node go to the least of its neighbours and itself.
        least = stars.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
        large = (stars.join(least, "low", "left")
                 .select("high", F.coalesce("least", "low").alias("low")).distinct())
        # Small star: neighbours below a node, and the node, go to the least of them.
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        stars = (small.select("high", F.col("least").alias("low"))
                 .union(small.where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low")))
                 .distinct().checkpoint())
        now = stars.agg(F.count("*"), F.expr("sum(cast(xxhash64(high, low) as decimal(20, 0)))")).first()
        if now == state:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                stars.select("low", "low").distinct())
        state = now
