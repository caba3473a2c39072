"""Connected components of a link table, found by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesledger.plans.storage import store_once


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node in ``links`` (``a``, ``b``, both long).

    Each round hangs every node's neighbours on the smallest of them, first
    the larger neighbours, then the smaller ones, until all links of a
    component point at one node. That takes few rounds, also for long chains,
    and no task ever holds a whole component.
    """
    both = lambda pairs: pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = store_once(links.select("a", "b").filter("a != b").distinct())
    before = None
    while True:
        # Larger neighbours move to the smallest neighbour.
        around = both(links)
        lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = around.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Smaller neighbours, and the node itself, move there too.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        moved = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", F.col("low").alias("b")))
        links = store_once(moved.filter("a != b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before:
            break
        before = state
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
