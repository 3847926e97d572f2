"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitframe.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node but the smallest of each component: node, component (that smallest node).

    ``edges`` has columns a and b. Each round turns the links of every node towards its
    smallest neighbour, first those to larger nodes, then those to smaller ones, until
    every component is a star. A round reads and writes each link once; a hub's links
    are met by its minimum in a join, never gathered.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = stored(links, "links"), None
    while (now := _signature(links)) != seen:
        seen = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        links = stored(small.select("a", F.col("low").alias("b"))
                       .unionByName(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                       .distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
