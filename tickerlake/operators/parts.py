"""Dealing out large tables so that a task's share doesn't grow with them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def parts_of(df: DataFrame, most: int = 250_000) -> int:
    """The number of parts to deal ``df`` out into by ``repartition``, so that
    each has about ``most`` rows.

    Spark itself sizes the tasks after a shuffle by their compressed bytes.
    Price series compress so well that a task would then hold millions of
    rows, and sort and group them all in memory.  Small tables still get a
    task for each core.  Rows are counted, so ``df`` should be stored."""
    rows = df.count()
    return 1 + max(rows // most, min(df.sparkSession.sparkContext.defaultParallelism, 5 * rows // most))
