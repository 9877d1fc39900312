"""Transitive closure of a dependency graph held as an edge DataFrame.

Breadth-first expansion: every round joins the newest pairs with the edges,
keeps only pairs not seen before (a left-anti join), and stops when a round adds
nothing, so it ends on any graph, cycles included.  Because rounds go one edge
deeper at a time, the first round that finds a pair finds it at its least
depth.  Each round's result is written with ``checkpoint()`` to the shared
checkpoint folder, which keeps the plan short and survives executor loss.
The driver only sees one row count per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.config import checkpoint_root


# The pairs seen so far are a union of per-round checkpoints; every this many
# rounds the union is written as one checkpoint so the plan stays short.
COMPACT_EVERY = 8


def transitive_closure(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """All ``(node, ancestor, depth)`` pairs reachable along one or more edges.

    ``edges`` has one row per edge ``child -> parent``; duplicates are ignored.
    ``depth`` is the least number of edges on a path.  The search runs until no new pair appears.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = (
        edges.where(F.col(child).isNotNull() & F.col(parent).isNotNull())
        .select(F.col(child).alias("_c"), F.col(parent).alias("_p"))
        .distinct()
        .checkpoint()
    )
    frontier = e.select(F.col("_c").alias("node"), F.col("_p").alias("ancestor"), F.lit(1).alias("depth"))
    seen = frontier.checkpoint()
    frontier = seen
    rounds = 1
    while True:
        step = (
            frontier.join(e, frontier["ancestor"] == e["_c"])
            .select("node", F.col("_p").alias("ancestor"), (F.col("depth") + 1).alias("depth"))
            .distinct()
        )
        fresh = step.join(seen, ["node", "ancestor"], "left_anti").checkpoint()
        if fresh.isEmpty():
            break
        seen = seen.unionByName(fresh)
        rounds += 1
        if rounds % COMPACT_EVERY == 0:
            seen = seen.checkpoint()
        frontier = fresh
    return seen
