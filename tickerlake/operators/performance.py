"""What tickers earned: against the market, by exchange, around splits, with
dividends and under a simple trading rule.  Prices are split-adjusted.

Windows run over one ticker's bars, at most one for each trading day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerlake.functions.parsing import PLAIN_DECIMAL_PATTERN, iso_date, plain_decimal
from tickerlake.functions.ratios import safe_ratio
from tickerlake.operators.splits import daily_returns, split_adjusted_bars, split_factors

# Market returns that differ by less are equal but for rounding.
SAME_RETURN = 1e-12


def by_day() -> WindowSpec:
    """A ticker's rows in order of their days."""
    return Window.partitionBy("ticker").orderBy("stock_date")


def price_history_gaps(bars: DataFrame) -> DataFrame:
    """Runs of trading days that a ticker lacks between its first and last
    close.  A trading day is one on which any ticker has a close.

    Days are numbered in order, so a gap is a jump between two closes of a
    ticker and no grid of tickers and days is needed.
    """
    closes = bars.where("close IS NOT NULL").select("ticker", "stock_date")
    # One row for each trading day.
    days = closes.select("stock_date").distinct().withColumn("day", F.row_number().over(Window.orderBy("stock_date")))
    before = F.lag("day").over(Window.partitionBy("ticker").orderBy("day"))
    jumps = closes.join(days, "stock_date").select("ticker", "day", before.alias("before")).where("day - before > 1")
    jumps = jumps.select("ticker", (F.col("before") + 1).alias("first"), (F.col("day") - 1).alias("last"))
    starts, ends = days.toDF("gap_start", "first"), days.toDF("gap_end", "last")
    missing = (F.col("last") - F.col("first") + 1).cast("long").alias("missing_days")
    return jumps.join(starts, "first").join(ends, "last").select("ticker", "gap_start", "gap_end", missing)


def market_beta(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Per ticker: the slope of its daily returns on the mean return of all
    tickers that day (``beta``) and what it earned beyond that (``alpha``),
    NULL with fewer than two returns or a market that never moved."""
    returns = daily_returns(bars, splits)
    market = returns.where("daily_return IS NOT NULL").groupBy("stock_date").agg(F.avg("daily_return").alias("_all"))
    both = returns.join(market, "stock_date", "left").withColumn("_market", F.when(F.col("daily_return").isNotNull(), F.col("_all")))
    sums = both.groupBy("ticker").agg(
        F.count("daily_return").alias("days"),
        F.when(F.max("_market") - F.min("_market") > SAME_RETURN, F.covar_pop("daily_return", "_market") / F.var_pop("_market")).alias("beta"),
        F.avg("daily_return").alias("_own"), F.avg("_market").alias("_mean"),
    )
    return sums.select("ticker", "days", "beta", (F.col("_own") - F.col("beta") * F.col("_mean")).alias("alpha"))


def exchange_monthly_returns(bars: DataFrame, splits: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Per exchange and month: the mean of its tickers' returns from month end
    to month end, weighted by the shares traded.  ``exchanges`` has one row
    for each ticker; the others form the NULL exchange."""
    month = F.trunc("stock_date", "month").cast("date").alias("month")
    price = F.when(F.col("close").isNotNull(), F.col("close").cast("double") * F.col("factor"))
    monthly = split_factors(bars, splits).withColumn("_price", price).groupBy("ticker", month).agg(
        F.max(F.when(F.col("_price").isNotNull(), F.struct("stock_date", "_price")))["_price"].alias("price"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("double").alias("weight"),
    )
    by_month = Window.partitionBy("ticker").orderBy("month")
    previous = F.when(F.add_months(F.lag("month").over(by_month), 1) == F.col("month"), F.lag("price").over(by_month))
    returns = monthly.withColumn("_return", safe_ratio("price", previous) - 1).where("_return IS NOT NULL")
    return returns.join(exchanges, "ticker", "left").groupBy("exchange", "month").agg(
        F.count("*").alias("tickers"), safe_ratio(F.sum(F.col("weight") * F.col("_return")), F.sum("weight")).alias("monthly_return")
    )


def crossover_backtest(bars: DataFrame, splits: DataFrame, short: int = 30, long: int = 180) -> DataFrame:
    """Per ticker: what holding it only after days on which its average over
    ``short`` days stood above that over ``long`` days would have earned,
    beside holding it throughout.  Costs and dividends are left out."""
    prices = split_adjusted_bars(bars.where("close > 0"), splits)
    above = F.avg("adj_close").over(by_day().rowsBetween(-short, 0)) > F.avg("adj_close").over(by_day().rowsBetween(-long, 0)) * (1 + 1e-9)
    growth = F.lead("adj_close").over(by_day()) / F.col("adj_close")
    steps = prices.select("ticker", "stock_date", "adj_close", F.when(above, growth).alias("_held"))
    return steps.groupBy("ticker").agg(
        F.count("*").alias("days"), F.count("_held").alias("days_held"),
        (F.coalesce(F.product("_held"), F.lit(1.0)) - 1).alias("strategy_return"),
        (F.max_by("adj_close", "stock_date") / F.min_by("adj_close", "stock_date") - 1).alias("holding_return"),
    )


def total_returns(long: DataFrame, splits: DataFrame) -> DataFrame:
    """Per ticker: the return over its raw history with dividends reinvested
    on their day, and from price alone.  Repeated rows count once, at the
    largest value; dividends on days without a close are left out."""
    def largest(label: str, value: F.Column) -> F.Column:
        return F.max(F.when(F.col("value_type") == label, value))

    text = F.trim("value")
    amount = F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.cast("double"))
    days = long.withColumn("stock_date", iso_date("variable")).where("stock_date IS NOT NULL").groupBy("ticker", "stock_date").agg(
        largest("4. close", plain_decimal("value")).cast("double").alias("close"),
        F.greatest(largest("7. dividend amount", amount), F.lit(0.0)).alias("dividend"),
    )
    prices = split_factors(days.where("close > 0"), splits).withColumn("_price", F.col("close") * F.col("factor"))
    before = F.lag("_price").over(by_day())
    grown = prices.withColumns({
        "_growth": (F.col("close") + F.col("dividend")) * F.col("factor") / before,
        "_paid": F.when(before.isNotNull() & (F.col("dividend") > 0), 1),
    })
    return grown.groupBy("ticker").agg(
        F.min("stock_date").alias("first_date"), F.max("stock_date").alias("last_date"), F.count("_paid").alias("dividends"),
        (F.max_by("_price", "stock_date") / F.min_by("_price", "stock_date") - 1).alias("price_return"),
        (F.coalesce(F.product("_growth"), F.lit(1.0)) - 1).alias("total_return"),
    )


def split_event_study(bars: DataFrame, splits: DataFrame, days: int = 20) -> DataFrame:
    """Mean price change from the day before a split to each of the ``days``
    before and after it, for forward and reverse splits."""
    prices = split_adjusted_bars(bars.where("close > 0"), splits).withColumn("place", F.row_number().over(by_day())).select("ticker", "stock_date", "place", "adj_close")
    kind = F.when(F.col("to_factor") > F.col("from_factor"), "forward").when(F.col("to_factor") < F.col("from_factor"), "reverse")
    events = splits.distinct().withColumn("kind", kind).where("kind IS NOT NULL")
    keys = ["ticker", "split_date", "from_factor", "to_factor", "kind"]
    first = events.join(prices.select("ticker", "stock_date", "place"), "ticker").where("stock_date >= split_date").groupBy(*keys).agg(F.min("place").alias("zero"))
    base = prices.select("ticker", (F.col("place") + 1).alias("zero"), F.col("adj_close").alias("_base"))
    offsets = first.join(base, ["ticker", "zero"]).withColumn("day_offset", F.explode(F.sequence(F.lit(-days), F.lit(days))))
    reached = offsets.withColumn("place", F.col("zero") + F.col("day_offset")).join(prices, ["ticker", "place"])
    return reached.groupBy("kind", "day_offset").agg(F.count("*").alias("events"), F.avg(F.col("adj_close") / F.col("_base") - 1).alias("mean_change"))
