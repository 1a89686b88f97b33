"""Connected components of a large link table.

Alternates two steps that only ever point a node at a smaller neighbour, until every component
is a star around its smallest node. Each step is a grouped minimum and a join, so no component
is gathered in one place, and each round starts from checkpointed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.runtime import checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").where("a < b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    moved = links.join(least, "b").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return moved.union(least.select(F.col("least").alias("a"), "b")).where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links``, whose two columns name linked nodes.

    ``root`` is the smallest node that can be reached. Links to itself and repeated links
    change nothing, and an empty table gives an empty result.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    links = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = _small_star(_large_star(links)).checkpoint()
    leaves = links.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return leaves.union(links.select("a", "a").distinct())
