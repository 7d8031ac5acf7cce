"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: columns ``node`` and ``root``."""
    found = stars(links)
    return found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())


def stars(links: DataFrame) -> DataFrame:
    """``components`` without a row for the smallest node of each component.

    ``links`` has columns ``a`` and ``b`` of one sortable type; direction, repeats
    and self-links do not matter.

    Every round hangs the larger neighbours of a node on its smallest one, then the
    smaller ones, which turns each component into a star in a number of rounds that
    grows with the logarithm of its size. Each round is written to shared storage.
    A hub costs one row per link: minima are combined before the shuffle, and the
    join back can be split by Spark.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(F.explode(F.array(F.struct("v", "low"), F.struct(F.col("u").alias("v"), "low"))).alias("e"))
        edges = saved(small.select(F.col("e.v").alias("u"), F.col("e.low").alias("v")).where("u != v").distinct(), "links")
        if _are_stars(edges):
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every ``u`` hangs on one ``v`` that hangs on nothing itself."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("hangs")), F.struct(F.col("v").alias("node"), F.lit(0).alias("hangs")))).alias("e"))
    uses = ends.groupBy("e.node").agg(F.sum("e.hangs").alias("hangs"), F.min("e.hangs").alias("least"))
    return uses.where("hangs > least").isEmpty()
