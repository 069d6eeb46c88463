"""Declared schemas, field labels and presets shared by every layer."""

from __future__ import annotations

# Sections of one quote-service reply.
META_SECTION = "Meta Data"
SERIES_SECTION = "Time Series (Daily)"

# Reply metadata keys and the raw metadata columns they fill.
META_FIELDS = {
    "1. Information": "information",
    "2. Symbol": "symbol",
    "3. Last Refreshed": "last_refreshed",
    "4. Output Size": "output_size",
    "5. Time Zone": "time_zone",
}

# Field labels of a daily bar and the typed column each becomes.
BAR_FIELDS = {
    "1. open": "open",
    "2. high": "high",
    "3. low": "low",
    "4. close": "close",
    "5. volume": "volume",
}

# Fields that only newer replies have.
NEWER_FIELDS = {"7. dividend amount": "dividend_amount", "8. split coefficient": "split_coefficient"}

MEASURES = ("open", "close", "high", "low", "volume")

# The fixed watch list of the first load.
WATCH_LIST = ("QRVX", "BLMT", "ZENK", "TAVO")

# Trailing moving-average frames: average column, deviation column and the
# number of preceding rows in the frame (an "N-day" frame holds N+1 rows).
MA_FRAMES = (
    ("ma_1d", "day_evolution", 1),
    ("ma_5d", "week_evolution", 5),
    ("ma_1m", "month_evolution", 30),
    ("ma_6m", "semester_evolution", 180),
    ("ma_1y", "year_evolution", 360),
)

PRICE_TYPE = "decimal(20,2)"
FACTOR_TYPE = "decimal(20,4)"
MEAN_TYPE = "decimal(24,6)"
TOTAL_TYPE = "decimal(30,2)"

LISTING_SCHEMA = (
    "symbol STRING, name STRING, exchange STRING, asset_type STRING, "
    "ipo_date STRING, delisting_date STRING, status STRING"
)
PAYLOAD_SCHEMA = (
    "fetch_id BIGINT, ticker STRING, body STRING, error STRING, fetched_at TIMESTAMP_NTZ"
)
VALUES_SCHEMA = "ticker STRING, value_type STRING, variable STRING, value STRING"
METADATA_SCHEMA = (
    "ticker STRING, information STRING, symbol STRING, last_refreshed STRING, "
    "output_size STRING, time_zone STRING, status STRING, loaded_at TIMESTAMP_NTZ"
)
BARS_SCHEMA = (
    "ticker STRING, stock_date DATE, open DECIMAL(20,2), close DECIMAL(20,2), "
    "high DECIMAL(20,2), low DECIMAL(20,2), volume DECIMAL(20,2)"
)
SPLITS_SCHEMA = "ticker STRING, split_date DATE, from_factor DOUBLE, to_factor DOUBLE"

METADATA_COLUMNS = (
    "ticker", "information", "symbol", "last_refreshed", "output_size",
    "time_zone", "status", "loaded_at",
)
BAR_COLUMNS = ("ticker", "stock_date", "open", "close", "high", "low", "volume")
VALUE_COLUMNS = ("ticker", "value_type", "variable", "value")
DIMENSION_COLUMNS = METADATA_COLUMNS + ("name", "exchange", "asset_type")
GOLD_COLUMNS = (
    "ticker", "name", "stock_date", "open", "close", "high", "low", "volume",
    "intra_day_evolution",
    "ma_1d", "day_evolution", "ma_5d", "week_evolution", "ma_1m", "month_evolution",
    "ma_6m", "semester_evolution", "ma_1y", "year_evolution",
)
