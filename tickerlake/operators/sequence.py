"""Windows over long ordered sequences without gathering a sequence into
one task.

A plain ``Window.partitionBy(name)`` sends every row of a name to one
task, and a window without a partition sends the whole table there.  When
one name (for example the NULL name of unlisted tickers) holds a large
share of the rows, that task becomes the job.  Here each row instead gets
its exact position in the sequence, computed from per-block counts, and
the sequence is cut into chunks of a fixed number of rows.  The last
``lookback`` rows of each chunk are copied into the next chunk, so any
window that looks back at most ``lookback`` rows gives exact results when
run per chunk.  Every task then holds at most ``chunk_rows + lookback``
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.sources.store import materialize

DEFAULT_CHUNK_ROWS = 1 << 16


def _null_safe_join(big: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    renamed = small.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in small.columns if c not in keys])
    cond = None
    for k in keys:
        c = big[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = c if cond is None else cond & c
    joined = big.join(renamed, cond, "inner")
    return joined.drop(*[f"_k_{k}" for k in keys])


def totals_before(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over all rows before this
    one by ``order``, whose values must differ and of which NULL is first.

    The sorted rows lie in ranges, one for each partition.  Only the sums of
    the ranges meet in one task.
    """
    first = F.col(order).asc_nulls_first()
    ranges = materialize(df.orderBy(first).withColumn("_range", F.spark_partition_id()))
    sums = ranges.groupBy("_range").agg(F.sum(value).alias("_all"))
    sums = sums.select("_range", (F.sum("_all").over(Window.orderBy("_range")) - F.col("_all")).alias("_earlier"))
    within = F.sum(value).over(Window.partitionBy("_range").orderBy(first)) - F.col(value)
    return ranges.withColumn("_within", within).join(sums, "_range").withColumn(name, F.col("_earlier") + F.col("_within")).select(*df.columns, name)


def sequence_positions(
    df: DataFrame,
    group_cols: list[str],
    block_col: str,
    tie_cols: list[str],
    outer_col: str | None = None,
) -> DataFrame:
    """Add ``_pos``: the 0-based position of each row in its sequence.

    Sequences are the groups of ``group_cols`` (or, with ``outer_col``, the
    whole table ordered by ``outer_col`` with NULLs first).  Inside a
    sequence rows are ordered by ``block_col`` and then ``tie_cols``, which
    must make the order total.  Positions come from per-block row counts
    (one row per group and block, for example per name and trading day),
    so no window ever spans a whole sequence; ranks inside one block are a
    window over that block only.
    """
    run = Window.unboundedPreceding, Window.currentRow
    if outer_col is not None:
        outer = df.groupBy(outer_col).agg(F.count(F.lit(1)).alias("_on"))
        outer = totals_before(outer, outer_col, "_on", "_ostart").drop("_on")
        blocks = df.groupBy(outer_col, block_col).agg(F.count(F.lit(1)).alias("_bn"))
        bw = Window.partitionBy(outer_col).orderBy(block_col).rowsBetween(*run)
        blocks = blocks.withColumn("_bstart", F.sum("_bn").over(bw) - F.col("_bn"))
        blocks = _null_safe_join(blocks, outer, [outer_col])
        blocks = blocks.select(outer_col, block_col, (F.col("_bstart") + F.col("_ostart")).alias("_start"))
        block_keys = [outer_col, block_col]
    else:
        blocks = df.groupBy(*group_cols, block_col).agg(F.count(F.lit(1)).alias("_bn"))
        bw = Window.partitionBy(*group_cols).orderBy(block_col).rowsBetween(*run)
        blocks = blocks.select(*group_cols, block_col, (F.sum("_bn").over(bw) - F.col("_bn")).alias("_start"))
        block_keys = [*group_cols, block_col]
    rank_w = Window.partitionBy(*block_keys).orderBy(*tie_cols)
    ranked = df.withColumn("_rank", F.row_number().over(rank_w) - 1)
    placed = _null_safe_join(ranked, blocks, block_keys)
    return placed.withColumn("_pos", F.col("_start") + F.col("_rank")).drop("_start", "_rank")


def chunk_sequence(positioned: DataFrame, lookback: int, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Cut positioned rows into chunks and copy each chunk's last
    ``lookback`` rows into the next chunk as ``_copy`` rows.

    Run windows partitioned by the sequence's group columns plus ``_chunk``
    and ordered by ``_pos``, then drop the ``_copy`` rows.
    """
    if lookback >= chunk_rows:
        raise ValueError("lookback must be smaller than chunk_rows")
    chunk = F.floor(F.col("_pos") / F.lit(chunk_rows)).cast("long")
    tail = (F.col("_pos") % F.lit(chunk_rows)) >= F.lit(chunk_rows - lookback)
    own = F.struct(chunk.alias("c"), F.lit(False).alias("copy"))
    nxt = F.struct((chunk + 1).alias("c"), F.lit(True).alias("copy"))
    homes = F.when(tail & F.lit(lookback > 0), F.array(own, nxt)).otherwise(F.array(own))
    out = positioned.withColumn("_home", F.explode(homes))
    return out.withColumn("_chunk", F.col("_home")["c"]).withColumn("_copy", F.col("_home")["copy"]).drop("_home")
