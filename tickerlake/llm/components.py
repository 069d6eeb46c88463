"""Connected components of a graph by large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.batches import keep


def _to_least(edges: DataFrame, small: bool) -> DataFrame:
    """Link each node's neighbours (only the larger or only the smaller
    ones) to the least node among it and all of those it can use."""
    both = edges if small else edges.union(edges.select("b", "a"))
    least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least")).select("of", F.least("of", "least").alias("least"))
    joined = both.join(least, F.col("a") == F.col("of"))
    if small:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("of", "least"))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (``a``, ``b``, in any order) that isn't the
    least of its component: ``node`` and ``root``, the least one.

    Each round at least halves the distance to the root, so rounds grow with
    the logarithm of a component's size.  No edges give no rows.
    """
    now = keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    mark = None
    while True:
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == mark or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark, now = state, keep(_to_least(_to_least(now, small=False), small=True))
