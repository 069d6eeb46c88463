"""Token totals for every context limit from one exact length histogram."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.batches import keep, map_texts
from tickerlake.llm.encoding import encoder

# Lengths that share one running sum; only the sums of blocks meet in one task.
BLOCK = 4096


def encoded_lengths(docs: DataFrame, spec: str, columns: list[str], text: str = "text") -> DataFrame:
    """``columns`` of each document and ``n_tokens``, the length of its whole text."""
    code = docs.sparkSession.sparkContext.broadcast(spec)

    def count(texts: list[bytes]) -> list[pa.Array]:
        encode = encoder(code.value).encode
        return [pa.array([len(encode(t.decode())) // 4 for t in texts], pa.int64())]

    return map_texts(docs, columns, text, "n_tokens long", count)


def length_histogram(lengths: DataFrame, by: list[str]) -> DataFrame:
    """For each group ``by`` and each length that occurs, what every limit
    from the next shorter length (exclusive) to this one (inclusive) needs.

    Columns: ``n_tokens``, ``documents`` of this length,
    ``documents_at_least`` and ``tokens_at_least`` (suffix sums),
    ``truncated_tokens`` (tokens left when texts are cut at ``n_tokens``),
    ``share_at_most`` (the quantile that this length is) and the group's
    ``all_documents`` and ``all_tokens``.  For a limit L between two
    lengths, take the row of the next longer one: of its group's tokens,
    ``all_tokens - tokens_at_least + L * documents_at_least`` are left.
    Empty texts have length 0.  No documents give no rows.
    """
    counted = keep(lengths.groupBy(*by, "n_tokens").agg(F.count("*").alias("documents")))
    sums = [F.sum("documents").alias("_documents"), F.sum(F.col("documents") * F.col("n_tokens")).alias("_tokens")]
    block = F.floor(F.col("n_tokens") / BLOCK).alias("_block")
    longer = Window.partitionBy(*by).orderBy(F.col("_block").desc())
    blocks = (
        counted.groupBy(*by, block).agg(*sums)
        .withColumn("_documents_after", F.sum("_documents").over(longer) - F.col("_documents"))
        .withColumn("_tokens_after", F.sum("_tokens").over(longer) - F.col("_tokens"))
        .withColumn("all_documents", F.sum("_documents").over(Window.partitionBy(*by)))
        .withColumn("all_tokens", F.sum("_tokens").over(Window.partitionBy(*by)))
        .drop("_documents", "_tokens")
    )
    rows = counted.withColumn("_block", block)
    same = F.col("r._block") == F.col("b._block")
    for c in by:
        same = same & F.col(f"r.{c}").eqNullSafe(F.col(f"b.{c}"))
    within = Window.partitionBy(*by, "_block").orderBy(F.col("n_tokens").desc())
    at_least = (
        rows.alias("r").join(blocks.alias("b"), same).select("r.*", "_documents_after", "_tokens_after", "all_documents", "all_tokens")
        .withColumn("documents_at_least", F.sum("documents").over(within) + F.col("_documents_after"))
        .withColumn("tokens_at_least", F.sum(F.col("documents") * F.col("n_tokens")).over(within) + F.col("_tokens_after"))
    )
    shorter = F.col("all_tokens") - F.col("tokens_at_least")
    return at_least.select(
        *by, "n_tokens", "documents", "documents_at_least", "tokens_at_least",
        (shorter + F.col("n_tokens") * F.col("documents_at_least")).alias("truncated_tokens"),
        (1 - (F.col("documents_at_least") - F.col("documents")) / F.col("all_documents")).alias("share_at_most"),
        "all_documents", "all_tokens",
    )


def token_counts(docs: DataFrame, spec: str, by: tuple[str, ...] = ("lang",), text: str = "text") -> DataFrame:
    """The length histogram of ``docs`` for each value of ``by`` (NULL is a
    group of its own), counted over whole texts."""
    return length_histogram(encoded_lengths(docs, spec, list(by), text), list(by))
