"""Distributed union-find: connected components of a table of links.

Alternates two rewritings of the links until nothing changes: every node tells
its larger neighbours, then its smaller ones, the smallest node it has seen.
Each round is two aggregations and two joins, and the links never outnumber the
input's, so neither nodes nor components reach the driver.  Rounds grow with the
logarithm of the longest chain.  Links are checkpointed each round: a lost
executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.config import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every node that is linked to a smaller one.

    ``links`` has columns ``a`` and ``b`` in either order; repeated links, links
    of a node with itself and links with a NULL end change nothing.
    ``component`` is the smallest id that can be reached.  The smallest node of
    each component has no row of its own.
    """
    checkpoint_root(links.sparkSession)
    links = (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        up = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        ends = F.explode(F.array(F.col("a"), F.col("b"))).alias("a")
        links = up.join(lowest, "a").select(ends, F.col("low").alias("b")).where("a != b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = state
