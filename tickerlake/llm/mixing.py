"""Source mixing to target weights by Sainte-Laguë apportionment.

A mix is made of blocks of equal size.  Sources get blocks by the highest
quotients target / (2 * blocks so far + 1), their shards get the source's
blocks the same way, and each shard fills its quota from its documents in a
seeded order, beginning anew where the quota exceeds the shard.  The last
block taken may end inside a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.batches import keep

# Words of a block, and of the shards that large sources are split into.
BLOCK_WORDS = 32
SHARD_WORDS = 1 << 20
MOST_REPEATS = 3


def apportion(rows: DataFrame, weight: str, blocks: str, order: list[str], by: list[str]) -> DataFrame:
    """``rows`` with ``quota``: their shares of ``blocks``, a column that is
    the same within each group ``by``, by the highest quotients.

    All quotients above a level give each row ``weight * level`` rounded.  A
    level half a block a row too low therefore gives all but one block a row
    for certain, and only the quotients of the rest need to be ranked.  Ties
    go to the first in ``order``.  Rows without weight get nothing.
    """
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    share = F.col(weight) / F.sum(weight).over(group)
    n = F.count("*").over(group)
    sure = F.greatest(F.floor(share * (F.col(blocks) - n / 2) + 0.5), F.lit(0))
    most = F.floor(share * (F.col(blocks) + n / 2) + 0.5) + 1
    based = rows.withColumn("_sure", F.when(F.col(weight) > 0, sure).otherwise(0).cast("long")).withColumn("_most", F.when(F.col(weight) > 0, most).otherwise(0).cast("long"))
    based = based.withColumn("_left", F.col(blocks) - F.sum("_sure").over(group))
    quotients = based.withColumn("_next", F.explode_outer(F.when(F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure"), F.col("_most") - 1))))
    ranks = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    quotient = F.col(weight) / (2 * F.col("_next") + 1)
    ranked = quotients.withColumn("_rank", F.row_number().over(ranks.orderBy(quotient.desc_nulls_last(), *order)))
    taken = F.count(F.when(F.col("_next").isNotNull() & (F.col("_rank") <= F.col("_left")), 1))
    return ranked.groupBy(*rows.columns).agg((F.first("_sure") + taken).alias("quota"))


def targets(sources: DataFrame, most: float = MOST_REPEATS) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``target``.

    Sources in code-point order, NULL last, weigh 1, 2, 3, 1, 2, 3 and so on
    and share the sum of all sizes.  None gets more than ``most`` times its
    size; what exceeds that goes to the others by weight until none is above.
    In ascending order of size to weight, the sources that end at their limit
    come first, so running sums find the level of the others.
    """
    everything = Window.partitionBy(F.lit(0))
    weighed = sources.withColumn("_weight", (F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    filling = everything.orderBy(F.col("source_size") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    weights = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    levelled = weighed.withColumn("_level", left / weights)
    free = F.col("_level") * F.col("_weight") <= most * F.col("source_size")
    level = F.max(F.when(free, F.struct(-F.col("source_size") / F.col("_weight"), "_level"))).over(everything)["_level"]
    return levelled.withColumn("target", F.least(F.coalesce(level * F.col("_weight"), most * F.col("source_size")), most * F.col("source_size")).cast("double")).select("source", "source_size", "target")


def words(text: Column) -> Column:
    """The number of words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0, block: int = BLOCK_WORDS, shard: int = SHARD_WORDS) -> DataFrame:
    """For each row: ``doc_id``, ``size`` in words, ``source_size``,
    ``target`` and ``taken``, the words that the mix takes of it, repeats
    counted, at most three times its size.

    The same rows and seed give the same mix.  Empty texts have size 0 and
    nothing is taken of them; repeated rows count each; an empty table gives
    no rows.
    """
    order = F.xxhash64(F.col(doc_id), F.lit(seed))
    sized = keep(docs.select(F.col(doc_id), F.col(source).alias("source"), words(F.col(text)).alias("size"), order.alias("_order")))
    sizes = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    whole = sizes.withColumn("_blocks", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block).cast("long"))
    quotas = keep(apportion(whole, "target", "_blocks", ["source"], []).withColumn("_shards", F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard)))
    same = F.col("d.source").eqNullSafe(F.col("q.source"))
    dealt = sized.alias("d").join(quotas.alias("q"), same).select("d.*", "source_size", "target", "quota", F.pmod(F.xxhash64("_order"), "_shards").alias("_shard"))
    shards = dealt.groupBy("source", "_shard").agg(F.sum("size").alias("_size"), F.first("quota").alias("_quota"))
    shares = apportion(shards, "_size", "_quota", ["_shard"], ["source"])
    # Rounding up must not repeat a document more often than allowed.
    wanted = F.least(F.col("quota") * block, MOST_REPEATS * F.col("_size"))
    shares = shares.select(F.col("source").alias("_source"), F.col("_shard").alias("_of"), "_size", wanted.alias("_wanted"))
    rows = dealt.drop("quota").join(shares, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_of")))
    ahead = F.sum("size").over(Window.partitionBy("source", "_shard").orderBy("_order", doc_id, "size")) - F.col("size")
    times = F.when(F.col("_size") > 0, F.floor(F.col("_wanted") / F.col("_size"))).otherwise(0)
    rest = F.col("_wanted") - times * F.col("_size") - F.col("_ahead")
    taken = times * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return rows.withColumn("_ahead", ahead).select(doc_id, "size", "source_size", "target", taken.cast("long").alias("taken"))
