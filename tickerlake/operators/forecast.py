"""Forecasts of how much tickers' prices will vary in a month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.splits import daily_returns

# A month counts this much of what the month after it does.
FADING = 0.9
# Weight of the mean of all tickers, in months of a ticker's own.
COMMON = 1.0


def volatility_forecasts(bars: DataFrame, splits: DataFrame, months: int = 12) -> DataFrame:
    """For each of the last ``months`` months and the one after them, every
    ticker with an earlier monthly volatility: ``ticker``, ``month``,
    ``actual``, ``forecast`` and ``plain``, the mean of all tickers before.

    A month's volatility is the sample standard deviation of its daily
    returns.  The forecast is the mean of the ticker's own earlier months, in
    which old months fade, drawn towards the mean of all tickers.  Each month
    adds to the sums of the months to come, so only months before it count.
    """
    month = F.trunc("stock_date", "month").cast("date")
    known = daily_returns(bars, splits).groupBy("ticker", month.alias("past")).agg(F.stddev_samp("daily_return").alias("actual")).where("actual IS NOT NULL")
    # One row: the months to forecast, from the latest bar on.
    span = bars.agg(F.max(month).alias("latest")).where("latest IS NOT NULL")
    wanted = span.select(F.explode(F.transform(F.sequence(F.lit(1 - months), F.lit(1)), lambda n: F.add_months("latest", n))).alias("month"))
    age = F.months_between("month", "past")
    earlier = known.join(F.broadcast(wanted), F.col("past") < F.col("month")).withColumn("_weight", F.pow(F.lit(FADING), age - 1))
    own = earlier.groupBy("ticker", "month").agg(
        F.sum("_weight").alias("_weights"), F.sum(F.col("_weight") * F.col("actual")).alias("_sum"),
        F.sum("actual").alias("_actuals"), F.count("*").alias("_months"),
    )
    common = own.groupBy("month").agg((F.sum("_actuals") / F.sum("_months")).alias("plain"))
    drawn = (F.col("_sum") + COMMON * F.col("plain")) / (F.col("_weights") + COMMON)
    forecasts = own.join(common, "month").select("ticker", "month", drawn.alias("forecast"), "plain")
    return forecasts.join(known.withColumnRenamed("past", "month"), ["ticker", "month"], "left").select("ticker", "month", "actual", "forecast", "plain")


def mean_errors(forecasts: DataFrame) -> DataFrame:
    """One row: the mean error of the forecasts and of the plain mean, over
    the months that have come."""
    return forecasts.agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"), F.avg(F.abs(F.col("plain") - F.col("actual"))).alias("plain_error"))
