"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.llm.store import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Connect the larger (or smaller) neighbours of every node to its smallest neighbour."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    moved = both.where("b > a") if larger else both.unionByName(low.select("a", F.col("a").alias("b")))
    return (moved.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .where("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (a, b: long), root being the smallest node reached.

    Each step hangs neighbours below smaller ones until only stars are left; the number of
    steps grows with the logarithm of the longest chain. Every step is stored in the
    shared folder. Null ends are ignored; an empty table gives an empty table.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    state = None
    while True:
        links = stored(_stars(_stars(links, larger=True), larger=False), "links")
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
