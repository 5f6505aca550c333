"""Connected components of a link table, as alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelframe.session import cut_lineage


def _towards(pairs: DataFrame) -> DataFrame:
    """Each pair once as (high, low)."""
    return (pairs.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
            .filter("high <> low").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
        links.select(F.col("low").alias("node"), F.col("high").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return _towards(both.join(least, "node").filter("near > node")
                    .select(F.col("near").alias("high"), F.least("least", "node").alias("low")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    return _towards(links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
                    .union(least.select("high", F.col("least").alias("low"))))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; root is the smallest node it can reach.

    ``links`` has two columns of one orderable type, in any direction; self-links, repeated links
    and links with a null end are ignored, and an empty table gives an empty result. The links stay
    distributed: each step is two grouped minima and joins, its result is checkpointed to the shared
    folder, and the number of steps grows with the logarithm of a component's size.
    """
    a, b = links.columns
    now = cut_lineage(_towards(links.select(F.col(a).alias("high"), F.col(b).alias("low")).dropna()))
    print_of = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    before, mark = None, print_of(now)
    while mark != before and mark[0]:
        now = cut_lineage(_small_star(_large_star(now)))
        before, mark = mark, print_of(now)
    return now.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        now.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
