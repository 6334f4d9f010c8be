"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteenwatch.llm.tables import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable by ``links`` (u, v), for every linked node.

    Links count in both directions; a link of a node with itself says nothing.
    Each turn hangs every node's larger neighbours, then its smaller ones, on
    the smallest node next to it, until each component is a star. The number of
    turns grows with the logarithm of the longest path. No links give no rows.
    """
    edges = stored(links.filter("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("root"))
        larger = both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("root").alias("v"))
        larger = larger.distinct()  # every u here is above its v
        smallest = larger.groupBy("u").agg(F.min("v").alias("root"))
        smaller = larger.join(smallest, "u").select(F.col("v").alias("u"), F.col("root").alias("v")).filter("u <> v")
        edges = stored(smaller.unionByName(smallest.withColumnRenamed("root", "v")).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
