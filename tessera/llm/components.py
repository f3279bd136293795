"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import staged


def _least_neighbour(links: DataFrame) -> DataFrame:
    """(u, least): the smallest of u and its neighbours ``v`` in ``links``."""
    return links.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = links.union(links.select("v", "u"))
    return both.join(_least_neighbour(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them; u > v in ``links``."""
    joined = links.join(_least_neighbour(links), "u")
    own = joined.select("u", F.col("least").alias("v"))
    return joined.select(F.col("v").alias("u"), F.col("least").alias("v")).union(own).where("u <> v").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link: ``root`` is the smallest node reachable.

    ``links`` has long columns u and v. Each round replaces links by as many or fewer
    links to smaller nodes, so a node with many links never grows into all its pairs.
    Rounds are written to the shared checkpoint folder. An empty table gives no rows.
    """
    now = staged(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if mark == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(now.select("v", "v").distinct())
        before = mark
        now = staged(_small_star(_large_star(now)), "links")
