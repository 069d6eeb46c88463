"""Data-quality and symbol-selection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.jobs.inputs import Tables
from tickerlake.operators import ingest, quality
from tickerlake.sources.store import TableStore


def run_raw_value_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw long rows that cannot be typed, written to a quarantine table."""
    bad = quality.quarantine_raw_values(Tables(spark, data_dir).values())
    return TableStore.fresh(spark, "raw_quarantine").overwrite("bronze.ticker_values_quarantine", bad)


def run_raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, counts of padding, unreadable, repeated and conflicting
    raw rows."""
    return quality.raw_quality_report(Tables(spark, data_dir).values())


def run_bar_sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose values are impossible or contradict each other."""
    return quality.bar_sanity_rules(Tables(spark, data_dir).bars())


def run_listing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing symbols on several lines and whether the lines disagree."""
    return quality.listing_conflicts(Tables(spark, data_dir).listing())


def run_delisted_trading_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars dated after their ticker's delisting date."""
    t = Tables(spark, data_dir)
    return quality.delisted_trading(t.bars(), t.listing())


def run_metadata_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active tickers' claimed last refresh against their latest bar."""
    t = Tables(spark, data_dir)
    return quality.metadata_freshness(t.metadata(), t.bars())


def run_watch_list_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watch-list symbols present in the listing."""
    return ingest.watch_list_symbols(Tables(spark, data_dir).listing())


def run_unseen_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed symbols that no load has attempted."""
    t = Tables(spark, data_dir)
    return ingest.unseen_symbols(t.listing(), t.metadata())


def run_next_ticker_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next batch of at most 20 unattempted symbols."""
    t = Tables(spark, data_dir)
    return ingest.next_batch(t.listing(), t.metadata(), 20)


def run_inactive_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols never attempted or left inactive, to be fetched again."""
    t = Tables(spark, data_dir)
    return ingest.retry_queue(t.listing(), t.metadata())
