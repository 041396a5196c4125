"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.common import saved


def _to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node it knows."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a")
    if upward:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        own = least.select("a", F.col("least").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For each linked node a, the smallest node b of its component (b itself has no row).

    `links` has two long columns a and b. Passes alternate between larger and
    smaller neighbours until nothing moves; their number grows with the
    logarithm of the longest chain.
    """
    now = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where("a != b").distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            return now
        seen = state
        now = saved(_to_smallest(_to_smallest(now, upward=True), upward=False), "links")
