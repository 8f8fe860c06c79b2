"""Connected components of a link table, by alternating large and small stars.

Each pass moves links towards the smallest id in reach.  All work is joins and minima over
the link table; neither links nor components ever meet on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.llm.storage import saved


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.where("a is not null and b is not null and a <> b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    return _distinct_links(
        both.join(lowest, "a").where("b > a")
        .select(F.col("b").alias("a"), F.least("low", "a").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _distinct_links(moved.unionByName(lowest.select("a", F.col("low").alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)`` that is not its own component.

    ``component`` is the smallest id reachable.  Links with a null end and links of a node
    to itself count for nothing; repeated links do no harm.
    """
    links, before = saved(_distinct_links(links.select("a", "b")), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = saved(_small_star(_large_star(links)), "links")
