"""Approximate per-group statistics with bounded error, cheap enough to run
for every group at once: quantiles with a rank-error bound and distinct
counts with a relative-error bound.  Both are mergeable sketches, so they
aggregate partially before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.indicators import daily_returns

# Rank error of the quantile sketch is 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_median_close(bars: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per ticker with a close: exact number of closes and an approximate
    median close, one of the ticker's own closes."""
    out = bars.groupBy("ticker").agg(
        F.count("close").alias("closes"),
        F.percentile_approx("close", 0.5, accuracy).alias("median_close"),
    )
    return out.where(F.col("closes") >= 1)


def approx_return_quantiles(bars: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per ticker with a daily return: the exact count and approximate 5th,
    50th and 95th percentiles of its daily close-to-close returns."""
    r = daily_returns(bars)
    q = F.percentile_approx("daily_return", [0.05, 0.5, 0.95], accuracy)
    out = r.groupBy("ticker").agg(F.count("daily_return").alias("returns"), q.alias("_q"))
    out = out.where(F.col("returns") >= 1)
    return out.select("ticker", "returns", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p05", "p50", "p95"))])


def approx_distinct_tickers(with_exchange: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per exchange and year: exact bars with a close and an estimate of the
    distinct tickers among them (at least 1)."""
    closes = with_exchange.where(F.col("close").isNotNull())
    out = closes.groupBy("exchange", F.year("stock_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.approx_count_distinct("ticker", rsd).alias("_est"),
    )
    return out.select("exchange", "year", "bars", F.greatest(F.col("_est"), F.lit(1)).cast("long").alias("approx_tickers"))
