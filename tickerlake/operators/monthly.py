"""Monthly part results of each ticker's closes, from which any span of whole
months is answered without reading the bars again.

Counts, sums, extremes and squared deviations of parts combine into exactly
those of the whole, so a span costs one row a month instead of one a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.splits import adjusted_closes

PARTS_TABLE = "gold.monthly_parts"
YEAR = 12
# Highs and lows that differ by a smaller share are equal but for rounding.
FLAT = 1e-9


def monthly_parts(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """One row per ticker and ``month`` (its first day) with a close, adjusted
    for splits: ``days``, ``high``, ``low``, ``total`` (sum of closes),
    ``deviation`` (squared distances from the month's mean) and ``last``
    (``stock_date`` and ``close`` of the latest day)."""
    closes = adjusted_closes(bars, splits).where("close IS NOT NULL")
    return closes.groupBy("ticker", F.trunc("stock_date", "month").cast("date").alias("month")).agg(
        F.count("*").alias("days"), F.max("close").alias("high"), F.min("close").alias("low"), F.sum("close").alias("total"),
        (F.var_pop("close") * F.count("*")).alias("deviation"), F.max(F.struct("stock_date", "close")).alias("last"),
    )


def trailing_ranges(parts: DataFrame, months: int = YEAR) -> DataFrame:
    """Per ticker and month with a close: ``days``, ``high``, ``low`` and
    ``mean_close`` over that month and the calendar months before it,
    ``months`` in all, the ``last_close`` and its ``position`` between low (0)
    and high (1), NULL where these are equal."""
    number = F.year("month") * YEAR + F.month("month")
    span = Window.partitionBy("ticker").orderBy(number).rangeBetween(1 - months, 0)
    over = parts.select(
        "ticker", "month", F.sum("days").over(span).alias("days"), F.max("high").over(span).alias("high"), F.min("low").over(span).alias("low"),
        (F.sum("total").over(span) / F.sum("days").over(span)).alias("mean_close"), F.col("last.close").alias("last_close"),
    )
    width = F.col("high") - F.col("low")
    return over.withColumn("position", F.when(width > FLAT * F.abs("low"), (F.col("last_close") - F.col("low")) / width))


def span_summary(parts: DataFrame, first: str, last: str) -> DataFrame:
    """Per ticker over the months ``first`` to ``last`` (each as ``yyyy-mm``):
    ``days``, ``high``, ``low``, ``mean_close``, ``last_close`` and
    ``volatility``, the sample standard deviation of the closes (NULL for a
    single day).  Tickers without a close in the span have no row."""
    chosen = parts.where(F.col("month").between(F.lit(f"{first}-01").cast("date"), F.lit(f"{last}-01").cast("date")))
    own = Window.partitionBy("ticker")
    mean = F.sum("total").over(own) / F.sum("days").over(own)
    between = F.col("days") * (F.col("total") / F.col("days") - F.col("mean_close")) ** 2
    return chosen.withColumn("mean_close", mean).groupBy("ticker", "mean_close").agg(
        F.sum("days").alias("days"), F.max("high").alias("high"), F.min("low").alias("low"), F.max("last")["close"].alias("last_close"),
        F.when(F.sum("days") > 1, F.sqrt(F.sum(F.col("deviation") + between) / (F.sum("days") - 1))).alias("volatility"),
    ).select("ticker", "days", "high", "low", "mean_close", "last_close", "volatility")
