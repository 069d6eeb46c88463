"""Resolution of a ticker's company name and exchange from the listing.

The listing is dirty: a symbol may appear on several lines.  A ticker
takes the smallest non-NULL name among the lines whose symbol equals it
exactly, and only when it has a metadata row (it was loaded).  Both
outputs hold one row per ticker, so joining them to bars never multiplies
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def company_names(listing: DataFrame, metadata: DataFrame) -> DataFrame:
    """(ticker, name) for every ticker with a metadata row; name NULL when
    no listing line with a non-NULL name matches."""
    names = listing.groupBy(F.col("symbol").alias("ticker")).agg(F.min("name").alias("name"))
    tickers = metadata.select("ticker").distinct()
    return tickers.join(names, "ticker", "left")


def listing_attributes(listing: DataFrame) -> DataFrame:
    """(ticker, name, exchange, asset_type) per listed symbol, from the line
    smallest by name (NULL names last), then exchange, then asset_type."""
    best = F.min(
        F.struct(
            F.col("name").isNull().alias("no_name"),
            F.col("name").alias("name"),
            F.col("exchange").alias("exchange"),
            F.col("asset_type").alias("asset_type"),
        )
    )
    return (
        listing.where(F.col("symbol").isNotNull())
        .groupBy(F.col("symbol").alias("ticker"))
        .agg(best.alias("_b"))
        .select("ticker", "_b.name", "_b.exchange", "_b.asset_type")
    )


def ticker_exchanges(listing: DataFrame, metadata: DataFrame) -> DataFrame:
    """(ticker, exchange) for every ticker with a metadata row."""
    tickers = metadata.select("ticker").distinct()
    return tickers.join(listing_attributes(listing).select("ticker", "exchange"), "ticker", "left")


def with_names(bars: DataFrame, listing: DataFrame, metadata: DataFrame) -> DataFrame:
    """Bars with their company name; NULL for tickers never loaded or not
    listed.  The name table has one row per loaded ticker, so adaptive
    execution broadcasts it when its measured size allows."""
    return bars.join(company_names(listing, metadata), "ticker", "left")


def with_exchanges(bars: DataFrame, listing: DataFrame, metadata: DataFrame) -> DataFrame:
    """Bars with the exchange of their ticker (NULL when unknown)."""
    return bars.join(ticker_exchanges(listing, metadata), "ticker", "left")
