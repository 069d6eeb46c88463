"""Analysis jobs over the cleaned bars, the company names and the
indicator table.

Company names: a ticker that was loaded (has a metadata row) takes the
smallest non-NULL name among the listing lines with exactly its symbol;
all other bars have a NULL name, and all NULL names form one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.jobs.inputs import Tables
from tickerlake.operators import analytics, indicators
from tickerlake.operators.names import with_exchanges, with_names
from tickerlake.plans.gold import gold_values

PAIR_A = "Quorvex Systems Inc"
PAIR_B = "Bellamont Foods Corp"
PERIOD = ("2023-01-01", "2023-12-31")
from tickerlake.operators.splits import adjusted_closes


def named_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return with_names(t.bars(), t.listing(), t.metadata())


def exchange_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return with_exchanges(t.bars(), t.listing(), t.metadata())


def run_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: mean, highest and lowest close and total volume."""
    return analytics.price_summary(named_bars(spark, data_dir))


def run_trading_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: number of bars on record and mean daily volume."""
    return analytics.trading_activity(named_bars(spark, data_dir))


def run_pair_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two companies' bars side by side on their common days."""
    return analytics.align_pair(named_bars(spark, data_dir), PAIR_A, PAIR_B)


def run_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of two companies' closing price levels; one row."""
    return analytics.pair_correlation(named_bars(spark, data_dir), PAIR_A, PAIR_B)


def run_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: sample standard deviation of the close."""
    return analytics.price_volatility(named_bars(spark, data_dir))


def run_return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: sample standard deviation of the five-row lagged return."""
    return analytics.return_volatility(named_bars(spark, data_dir))


def run_most_volatile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five companies with the highest lagged-return volatility."""
    return analytics.most_volatile(named_bars(spark, data_dir), 5)


def run_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: summed day-to-day close change during 2023."""
    return analytics.period_change(named_bars(spark, data_dir), *PERIOD)


def run_top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten companies with the largest summed close change in 2023."""
    return analytics.top_performers(named_bars(spark, data_dir), *PERIOD, k=10)


def run_yearly_top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every year, the ten companies with the largest summed change."""
    return analytics.yearly_top_performers(named_bars(spark, data_dir), 10)


def run_monthly_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and calendar month: close statistics and volume."""
    return analytics.monthly_price_summary(named_bars(spark, data_dir))


def run_lagged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and day: (close - close 5 rows back) / previous close."""
    r = indicators.lagged_returns(named_bars(spark, data_dir))
    return r.select("name", "ticker", "stock_date", "lagged_return")


def run_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and day: close minus the previous row's close."""
    r = indicators.daily_changes(named_bars(spark, data_dir))
    return r.select("name", "ticker", "stock_date", "daily_change")


def run_intraday_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar: percentage change from open to close."""
    bars = Tables(spark, data_dir).bars()
    return bars.select("ticker", "stock_date", indicators.intraday_change().alias("intra_day_evolution"))


def run_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and day: five trailing moving averages of close and the
    distance of close from each."""
    out = indicators.moving_averages(Tables(spark, data_dir).bars())
    return out.select(
        "ticker", "stock_date", "close", "ma_1d", "day_evolution", "ma_5d", "week_evolution", "ma_1m",
        "month_evolution", "ma_6m", "semester_evolution", "ma_1y", "year_evolution",
    )


def run_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and day: standard deviation of close over 31 rows."""
    out = indicators.rolling_volatility(Tables(spark, data_dir).bars())
    return out.select("ticker", "stock_date", "volatility_1m")


def run_ticker_return_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: count, mean and standard deviation of daily returns."""
    return analytics.ticker_return_profile(Tables(spark, data_dir).bars())


def run_ticker_history_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: first and last day, bars, empty bars and closes."""
    return analytics.ticker_history_span(Tables(spark, data_dir).bars())


def run_shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names held by more than one loaded ticker."""
    return analytics.shared_names(named_bars(spark, data_dir))


def run_exchange_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange and day: total volume and tickers with a close."""
    return analytics.exchange_daily_volume(exchange_bars(spark, data_dir))


def run_exchange_year_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange and year: tickers, bars and total volume."""
    return analytics.exchange_year_activity(exchange_bars(spark, data_dir))


def run_gold_values_global_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator table whose averages run over all companies in one
    sequence ordered by name and day."""
    t = Tables(spark, data_dir)
    return gold_values(t.bars(), t.listing(), t.metadata(), scope="global")


def run_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: deepest fall of close from its running peak."""
    t = Tables(spark, data_dir)
    return analytics.max_drawdown(adjusted_closes(t.bars(), t.splits()))
