"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) of all nodes in the links ``a``, ``b``, but for the roots.

    Every step points nodes at the smallest neighbour seen, which halves paths, so few steps are needed even for long
    chains.  Smallest neighbours are aggregated before the shuffle; no task holds all links of a node.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = stored(links.filter("a != b").select(high.alias("a"), low.alias("b")).distinct(), "links")
    state = None
    while state != (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        links = stored(small.select("x.*").filter("a != b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
