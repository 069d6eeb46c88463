"""Analyses of the indicator table and of named bars.

Per-company analyses take bars that carry a ``name`` column (see
:func:`tickerlake.operators.names.with_names`); all NULL names form one
group and tickers sharing a name are pooled.  Aggregates are partial and
final, so hot groups combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.ratios import decimal_mean
from tickerlake.operators.indicators import daily_changes, daily_returns, lagged_returns
from tickerlake.schemas import TOTAL_TYPE


def price_summary(named: DataFrame, by: str = "name") -> DataFrame:
    """Mean, highest and lowest close and total volume per company."""
    return named.groupBy(by).agg(
        decimal_mean(F.sum("close"), F.count("close")).alias("avg_closing_price"),
        F.max("close").alias("max_closing_price"),
        F.min("close").alias("min_closing_price"),
        F.sum("volume").cast(TOTAL_TYPE).alias("total_trading_volume"),
    )


def monthly_price_summary(named: DataFrame, by: str = "name") -> DataFrame:
    """Mean, highest and lowest close, total volume and number of bars per
    company and calendar month (first day of the month)."""
    return named.groupBy(by, F.trunc("stock_date", "month").alias("month")).agg(
        decimal_mean(F.sum("close"), F.count("close")).alias("avg_closing_price"),
        F.max("close").alias("max_closing_price"),
        F.min("close").alias("min_closing_price"),
        F.sum("volume").cast(TOTAL_TYPE).alias("total_trading_volume"),
        F.count(F.lit(1)).alias("trading_days"),
    )


def trading_activity(named: DataFrame, by: str = "name") -> DataFrame:
    """Number of bars (all-NULL bars included) and mean daily volume."""
    return named.groupBy(by).agg(
        F.count(F.lit(1)).alias("trading_days"),
        decimal_mean(F.sum("volume"), F.count("volume")).alias("avg_daily_trading_volume"),
    )


def price_volatility(named: DataFrame, by: str = "name") -> DataFrame:
    """Sample standard deviation of the non-NULL closes per company."""
    c = F.col("close").cast("double")
    return named.groupBy(by).agg(F.when(F.count(c) >= 2, F.stddev_samp(c)).alias("volatility"))


def align_pair(named: DataFrame, a: str, b: str) -> DataFrame:
    """Rows of company ``a`` next to rows of company ``b`` on equal days."""
    left = named.where(F.col("name") == F.lit(a)).select(
        "stock_date", F.col("ticker").alias("ticker_a"), F.col("close").alias("close_a")
    )
    right = named.where(F.col("name") == F.lit(b)).select(
        "stock_date", F.col("ticker").alias("ticker_b"), F.col("close").alias("close_b")
    )
    return left.join(right, "stock_date").select("stock_date", "ticker_a", "close_a", "ticker_b", "close_b")


def pair_correlation(named: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson correlation of two companies' closes over every pair of a row
    of ``a`` and a row of ``b`` on the same day, both closes present;
    exactly one row, NULL below two pairs or when either side is constant.

    The pairs are never formed: per day, the counts and sums of each side's
    closes (in integer cents) give that day's contribution to the six pair
    sums, so a company with many tickers does not multiply rows.  Sums are
    exact decimals; only the final ratio is a double.
    """
    big = "decimal(38,0)"
    cents = (F.col("close") * 100).cast(big)
    sides = named.where(F.col("name").isin(a, b) & F.col("close").isNotNull())

    def side(name: str, value) -> F.Column:
        return F.sum(F.when(F.col("name") == F.lit(name), value)).cast(big)

    per_day = sides.groupBy("stock_date").agg(
        side(a, F.lit(1)).alias("na"), side(a, cents).alias("sa"), side(a, cents * cents).alias("qa"),
        side(b, F.lit(1)).alias("nb"), side(b, cents).alias("sb"), side(b, cents * cents).alias("qb"),
    ).fillna(0)
    c = F.col
    tot = per_day.agg(
        F.sum(c("na") * c("nb")).cast(big).alias("n"),
        F.sum(c("sa") * c("nb")).cast(big).alias("sx"),
        F.sum(c("na") * c("sb")).cast(big).alias("sy"),
        F.sum(c("qa") * c("nb")).cast(big).alias("sxx"),
        F.sum(c("na") * c("qb")).cast(big).alias("syy"),
        F.sum(c("sa") * c("sb")).cast(big).alias("sxy"),
    )
    cov = c("n") * c("sxy") - c("sx") * c("sy")
    va = c("n") * c("sxx") - c("sx") * c("sx")
    vb = c("n") * c("syy") - c("sy") * c("sy")
    corr = F.when(
        (c("n") >= 2) & (va > 0) & (vb > 0), cov.cast("double") / F.sqrt(va.cast("double") * vb.cast("double"))
    )
    return tot.select(corr.alias("correlation"))


def return_volatility(named: DataFrame, lag: int = 5, base_lag: int = 1) -> DataFrame:
    """Sample standard deviation of the lagged return per company over its
    whole history."""
    r = lagged_returns(named, lag, base_lag)
    v = F.col("lagged_return")
    return r.groupBy("name").agg(F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("volatility"))


def top_k(df: DataFrame, value: str, k: int, by: str = "name") -> DataFrame:
    """The ``k`` rows with the largest ``value`` (NULL last), ties broken by
    the smaller key (NULL key last)."""
    return df.orderBy(F.col(value).desc_nulls_last(), F.col(by).asc_nulls_last()).limit(k)


def most_volatile(named: DataFrame, k: int = 5) -> DataFrame:
    return top_k(return_volatility(named), "volatility", k)


def period_change(named: DataFrame, start: str, end: str) -> DataFrame:
    """Sum of day-to-day close changes per company inside [start, end].

    The period filter comes first, so a NULL bar between two closes loses
    two changes and the sum need not equal last minus first.
    """
    inside = named.where(F.col("stock_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    d = daily_changes(inside)
    return d.groupBy("name").agg(F.sum("daily_change").alias("cumulative_return"))


def top_performers(named: DataFrame, start: str, end: str, k: int = 10) -> DataFrame:
    return top_k(period_change(named, start, end), "cumulative_return", k)


def yearly_top_performers(named: DataFrame, k: int = 10) -> DataFrame:
    """For every calendar year with bars, the ``k`` companies with the
    largest summed close change within that year, ranked 1..k."""
    yearly = named.withColumn("year", F.year("stock_date"))
    # Changes restart every year: the sequence is (name, year).
    from tickerlake.operators.sequence import chunk_sequence, sequence_positions

    pos = chunk_sequence(sequence_positions(yearly, ["name", "year"], "stock_date", ["ticker"]), 1)
    w = Window.partitionBy("name", "year", "_chunk").orderBy("_pos")
    changes = pos.withColumn("_d", F.col("close") - F.lag("close", 1).over(w)).where(~F.col("_copy"))
    sums = changes.groupBy("year", "name").agg(F.sum("_d").alias("cumulative_return"))
    rw = Window.partitionBy("year").orderBy(F.col("cumulative_return").desc_nulls_last(), F.col("name").asc_nulls_last())
    ranked = sums.withColumn("rank", F.row_number().over(rw)).where(F.col("rank") <= k)
    return ranked.select("year", F.col("rank").cast("int"), "name", "cumulative_return")


def ticker_return_profile(bars: DataFrame) -> DataFrame:
    """Count, mean and sample standard deviation of each ticker's daily
    close-to-close returns."""
    r = F.col("daily_return")
    return daily_returns(bars).groupBy("ticker").agg(
        F.count(r).alias("returns"),
        F.avg(r).alias("mean_return"),
        F.when(F.count(r) >= 2, F.stddev_samp(r)).alias("return_stddev"),
    )


def ticker_history_span(bars: DataFrame) -> DataFrame:
    """First and last day, bars, all-NULL bars and bars with a close."""
    empty = F.col("open").isNull() & F.col("close").isNull() & F.col("high").isNull()
    empty = empty & F.col("low").isNull() & F.col("volume").isNull()
    return bars.groupBy("ticker").agg(
        F.min("stock_date").alias("first_date"),
        F.max("stock_date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(empty, 1)).alias("empty_bars"),
        F.count("close").alias("closes"),
    )


def shared_names(named: DataFrame) -> DataFrame:
    """Names given to two or more distinct tickers, with their bar count."""
    return (
        named.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.countDistinct("ticker").alias("tickers"), F.count(F.lit(1)).alias("bars"))
        .where(F.col("tickers") >= 2)
    )


def exchange_daily_volume(with_exchange: DataFrame) -> DataFrame:
    """Total volume and tickers with a close per exchange and trading day."""
    return with_exchange.groupBy("exchange", "stock_date").agg(
        F.sum("volume").cast(TOTAL_TYPE).alias("total_volume"),
        F.countDistinct(F.when(F.col("close").isNotNull(), F.col("ticker"))).alias("tickers"),
    )


def exchange_year_activity(with_exchange: DataFrame) -> DataFrame:
    """Distinct tickers, bars and total volume per exchange and year."""
    return with_exchange.groupBy("exchange", F.year("stock_date").cast("int").alias("year")).agg(
        F.countDistinct("ticker").alias("tickers"),
        F.count(F.lit(1)).alias("bars"),
        F.sum("volume").cast(TOTAL_TYPE).alias("total_volume"),
    )


def max_drawdown(closes: DataFrame) -> DataFrame:
    """Per ticker with a close: the deepest fall of close below its running
    peak, as a fraction (close / peak - 1, 0 when it never fell), with the
    trough day (the earliest, when several are equal) and the latest day on
    which the peak before it was reached.

    ``closes`` (ticker, stock_date, close) should be adjusted for splits,
    which are no falls.  The running peak is a per-ticker window with an unbounded-preceding
    frame, linear in the number of bars.
    """
    w = Window.partitionBy("ticker").orderBy("stock_date")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closes = closes.where(F.col("close").isNotNull()).select("ticker", "stock_date", "close")
    peak = F.max(F.struct("close", F.col("stock_date").alias("d"))).over(run)
    marked = closes.withColumn("_peak", peak)
    marked = marked.withColumn(
        "_dd", F.when(F.col("_peak")["close"] > 0, F.col("close").cast("double") / F.col("_peak")["close"].cast("double") - 1.0).otherwise(0.0)
    )
    worst = F.min(F.struct(F.col("_dd"), F.col("stock_date"), F.col("_peak")["d"].alias("peak_date")))
    out = marked.groupBy("ticker").agg(worst.alias("_w"))
    return out.select(
        "ticker",
        F.col("_w")["_dd"].alias("max_drawdown"),
        F.col("_w")["peak_date"].alias("peak_date"),
        F.col("_w")["stock_date"].alias("trough_date"),
    )
