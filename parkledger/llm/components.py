"""Connected components of a table of links, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkledger.llm.runtime import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns node, component.

    `links` has columns a and b. In each turn every node links its larger
    neighbours to its smallest one, then every node links itself and its
    smaller neighbours to the smallest of them, until each component is a star
    around its smallest id. The number of turns grows with the logarithm of the
    longest path. Each turn writes its links to the shared storage, and only
    a count and a checksum reach the driver.
    """
    links = stored(links.filter("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    own = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(own)
