"""Connected components of a graph, without bringing its links together in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import saved


def _state(links: DataFrame) -> tuple:
    """Count and checksum of a set of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Each round hangs every node's larger neighbours, and then its smaller
    ones, under the smallest one known, until all links point at the names.
    The number of rounds grows with the logarithm of the graph's size.
    """
    links = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state, before = _state(links), None
    while state != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest-neighbours")
        hung = saved(both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        lowest = saved(hung.groupBy("a").agg(F.min("b").alias("low")), "lowest-neighbours")
        smaller = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
        links = saved(hung.join(lowest, "a").select(smaller.alias("a"), F.col("low").alias("b")).distinct(), "links")
        state, before = _state(links), state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
