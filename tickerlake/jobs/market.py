"""Jobs over splits and approximate statistics of the bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.jobs.analysis import exchange_bars
from tickerlake.jobs.inputs import Tables
from tickerlake.operators import forecast, monthly, performance, sketches, splits
from tickerlake.operators.names import ticker_exchanges
from tickerlake.sources.store import TableStore, materialize


def run_split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars restated as if every listed split had already happened."""
    t = Tables(spark, data_dir)
    return splits.split_adjusted_bars(t.bars(), t.splits())


def run_split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close jumps large enough to be splits, and whether they are listed."""
    t = Tables(spark, data_dir)
    return splits.split_candidates(t.bars(), t.splits())


def run_adjusted_return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: volatility of daily returns on split-adjusted closes."""
    t = Tables(spark, data_dir)
    return splits.adjusted_return_volatility(t.bars(), t.splits())


def run_approx_median_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: approximate median close with a bounded rank error."""
    return sketches.approx_median_close(Tables(spark, data_dir).bars())


def run_approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: approximate 5th, 50th and 95th return percentiles."""
    return sketches.approx_return_quantiles(Tables(spark, data_dir).bars())


def run_approx_distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange and year: approximate distinct tickers with a close."""
    return sketches.approx_distinct_tickers(exchange_bars(spark, data_dir))


def run_all_pairs_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of closes for every pair of tickers over shared days."""
    from tickerlake.operators.correlation import all_pairs_correlation

    return all_pairs_correlation(Tables(spark, data_dir).bars())


def run_return_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers grouped into eight clusters of alike daily returns."""
    from tickerlake.operators.clustering import return_clusters

    t = Tables(spark, data_dir)
    return return_clusters(splits.adjusted_closes(t.bars(), t.splits()), k=8)


def run_price_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of trading days to fetch again, per ticker."""
    return performance.price_history_gaps(Tables(spark, data_dir).bars())


def run_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: how its daily returns follow the market's."""
    t = Tables(spark, data_dir)
    return performance.market_beta(t.bars(), t.splits())


def run_exchange_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange and month: volume-weighted mean of monthly returns."""
    t = Tables(spark, data_dir)
    return performance.exchange_monthly_returns(t.bars(), t.splits(), ticker_exchanges(t.listing(), t.metadata()))


def run_crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: the return of a moving-average rule beside plain holding."""
    t = Tables(spark, data_dir)
    return performance.crossover_backtest(t.bars(), t.splits())


def run_total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: return over its raw history with and without dividends."""
    t = Tables(spark, data_dir)
    return performance.total_returns(t.values(), t.splits())


def run_split_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices move around splits once the split itself is taken out."""
    t = Tables(spark, data_dir)
    return performance.split_event_study(t.bars(), t.splits())


def run_volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: volatility forecasts for the last twelve months and the
    coming one, beside what came.  The mean errors are kept in the table
    ``gold.forecast_errors``."""
    t = Tables(spark, data_dir)
    found = materialize(forecast.volatility_forecasts(t.bars(), t.splits()))
    TableStore.fresh(spark, "volatility_forecast", catalog=True).overwrite("gold.forecast_errors", forecast.mean_errors(found))
    return found.drop("plain")


def run_trailing_year_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and month: high, low and mean of the past year, from stored
    monthly part results."""
    t, store = Tables(spark, data_dir), TableStore.fresh(spark, "trailing_year_ranges", catalog=True)
    return monthly.trailing_ranges(store.overwrite_bucketed(monthly.PARTS_TABLE, monthly.monthly_parts(t.bars(), t.splits())))
