"""Connected components of a link table, with Spark joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shroud.llm.tables import materialize


def _nearest_low(pairs: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, itself included; ``pairs`` has ``u, v``."""
    return pairs.groupBy(F.col("u").alias("__u")).agg(F.least(F.min("v"), F.min("u")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a, b``); a component is named by its smallest node.

    Alternates two steps that hang nodes under ever smaller neighbours (large-star
    and small-star) until every component is a star around its smallest node. The
    number of rounds grows with the logarithm of the number of nodes.
    """
    edges = materialize(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links"
    )
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.where("v > u").join(_nearest_low(both), F.col("u") == F.col("__u"))
        large = large.select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy(F.col("u").alias("__u")).agg(F.min("v").alias("low"))
        joined = large.join(lowest, F.col("u") == F.col("__u"))
        small = joined.select(F.explode(F.array(F.struct("v", "low"), F.struct(F.col("u").alias("v"), "low"))).alias("e"))
        edges = materialize(small.select(F.col("e.v").alias("u"), F.col("e.low").alias("v")).where("u != v").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
