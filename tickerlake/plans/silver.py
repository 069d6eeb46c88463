"""Silver: typed daily bars and the ticker dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerlake.operators.names import listing_attributes
from tickerlake.operators.refine import bars_from_long, bars_with_new
from tickerlake.operators.upsert import upsert
from tickerlake.schemas import BAR_COLUMNS, DIMENSION_COLUMNS
from tickerlake.sources.store import TableStore

BARS_TABLE = "silver.daily_bars"
DIMENSION_TABLE = "silver.ticker_dimension"
BAR_KEYS = ["ticker", "stock_date"]


def silver_values(long: DataFrame, keep_first: bool = False, more: dict[str, str] | None = None) -> DataFrame:
    """Typed bars from raw long rows, each ticker's days up to its first
    observed day dropped.  Keys are unique by construction."""
    return bars_from_long(long, keep_first, more)


def refresh_bars(store: TableStore, long: DataFrame, table: str = BARS_TABLE, more: dict[str, str] | None = None) -> DataFrame:
    """Upsert the bars the raw rows give into the bars table by ticker and
    day; created on the first run; a rerun changes nothing.  The table is
    kept in ticker buckets and only the buckets of tickers with raw rows
    are rewritten.

    ``more`` names further columns by field label, for fields that the quote
    service began to send later.  The table takes them up; bars from before
    have NULL there.  A later refresh without them leaves the columns and the
    values of all bars that it doesn't replace."""
    if not store.exists(table):
        return store.overwrite_bucketed(table, silver_values(long, more=more))
    return store.upsert_touched(table, long.select("ticker"), lambda current: bars_with_new(current, long, more))


def silver_metadata(metadata: DataFrame, listing: DataFrame) -> DataFrame:
    """Raw metadata enriched with the listing's name, exchange and asset
    type (NULL when unlisted); unlisted tickers stay."""
    return metadata.join(listing_attributes(listing), "ticker", "left").select(*DIMENSION_COLUMNS)


def refresh_dimension(store: TableStore, metadata: DataFrame, listing: DataFrame,
                      table: str = DIMENSION_TABLE) -> DataFrame:
    """Upsert the enriched metadata into the ticker dimension by ticker;
    created on the first run; a source repeating a ticker with different
    rows is rejected and leaves the table untouched."""
    fresh = silver_metadata(metadata, listing)
    if not store.exists(table):
        target = fresh.sparkSession.createDataFrame([], fresh.schema)
    else:
        target = store.read(table)
    return store.overwrite(table, upsert(target, fresh, ["ticker"]))


def upsert_bars(store: TableStore, source: DataFrame, table: str = BARS_TABLE) -> DataFrame:
    """Upsert bars by ticker and day: matched rows take every source column,
    unmatched source rows are inserted, nothing is deleted.  A source that
    repeats a key with different rows is rejected before anything is
    written, so the table stays untouched."""
    src = source.select(*BAR_COLUMNS)
    if not store.exists(table):
        return store.overwrite(table, upsert(src.sparkSession.createDataFrame([], src.schema), src, BAR_KEYS))
    return store.overwrite(table, upsert(store.read(table), src, BAR_KEYS))
