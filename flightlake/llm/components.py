"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(links: DataFrame) -> tuple:
    """Row count and order-free digest, equal for equal tables."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component.

    ``links`` has two columns of one orderable type, in any direction, repeats allowed.
    Returns (node, root) for every linked node other than roots. Each round points the
    neighbours of every node to the smallest of them (larger ones first, then smaller ones),
    which takes a number of rounds that grows with the logarithm of the longest path. Minima
    are pre-aggregated, so a node with very many links is no bottleneck. Each round is
    checkpointed, so a lost executor does not cost the earlier ones.
    """
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct().checkpoint()
    state = _state(now)
    while state[0]:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        if state == (state := _state(now)):
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
