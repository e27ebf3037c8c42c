"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.session import stored_once


def _nearest(links: DataFrame) -> DataFrame:
    """Each (a, b) with the smallest end among ``a`` and all its partners as ``low``."""
    low = links.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("_a"), F.least("a", "low").alias("low"))
    return links.join(low, F.col("a") == F.col("_a")).select("a", "b", "low")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``; the root is the smallest node that can be reached.

    Alternates two steps that hang nodes on smaller ones (large star, small
    star) until the links no longer change, which takes few rounds even for long
    chains. Each round is written to the shared checkpoint folder.
    """
    links = stored_once(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _nearest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b").distinct()
        star = _nearest(large)
        small = star.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(star.select("a", F.col("low").alias("b")))
        links = stored_once(small.filter("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        state = now
