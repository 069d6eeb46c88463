"""DuckDB SQL stating what the analysis jobs return, over views named as
the project's tables.  Used by the tests to check the Spark jobs.

Decimal means are computed exactly in integer cents and rounded half up
to six places, so they match the decimal results digit for digit.
"""

# Company name of every loaded ticker, joined to every bar.
_NAMED = """
names AS (
  SELECT m.ticker, min(l.name) AS name
  FROM (SELECT DISTINCT ticker FROM ticker_metadata) m
  LEFT JOIN ticker_listing l ON l.symbol = m.ticker
  GROUP BY m.ticker
),
named AS (
  SELECT b.*, n.name FROM daily_bars b LEFT JOIN names n ON n.ticker = b.ticker
)"""

# Exchange of every loaded ticker: the listing line smallest by name
# (NULL last), then exchange, then asset type.
_EXCHANGES = """
best AS (
  SELECT symbol, exchange,
         row_number() OVER (PARTITION BY symbol ORDER BY name NULLS LAST, exchange, asset_type) AS rn
  FROM ticker_listing
),
ex AS (
  SELECT m.ticker, b.exchange
  FROM (SELECT DISTINCT ticker FROM ticker_metadata) m
  LEFT JOIN best b ON b.symbol = m.ticker AND b.rn = 1
),
ex_bars AS (
  SELECT d.*, ex.exchange FROM daily_bars d LEFT JOIN ex ON ex.ticker = d.ticker
)"""


def _mean(col: str, over: str = "") -> str:
    """Exact mean of a decimal(20,2) column, rounded half up to 6 places."""
    s = f"sum(CAST(round({col} * 100) AS HUGEINT)) {over}"
    n = f"count({col}) {over}"
    return (
        f"CAST(CAST((20000 * {s} + {n}) // NULLIF(2 * {n}, 0) AS DECIMAL(38,0)) "
        f"* CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(24,6))"
    )


PRICE_SUMMARY_SQL = f"""
WITH {_NAMED}
SELECT name, {_mean('close')} AS avg_closing_price,
       max(close) AS max_closing_price, min(close) AS min_closing_price,
       CAST(sum(volume) AS DECIMAL(30,2)) AS total_trading_volume
FROM named GROUP BY name
"""

TRADING_ACTIVITY_SQL = f"""
WITH {_NAMED}
SELECT name, count(*) AS trading_days, {_mean('volume')} AS avg_daily_trading_volume
FROM named GROUP BY name
"""

MONTHLY_PRICE_SUMMARY_SQL = f"""
WITH {_NAMED}
SELECT name, CAST(date_trunc('month', stock_date) AS DATE) AS month,
       {_mean('close')} AS avg_closing_price,
       max(close) AS max_closing_price, min(close) AS min_closing_price,
       CAST(sum(volume) AS DECIMAL(30,2)) AS total_trading_volume,
       count(*) AS trading_days
FROM named GROUP BY 1, 2
"""

PAIR_ALIGNMENT_SQL = f"""
WITH {_NAMED}
SELECT a.stock_date, a.ticker AS ticker_a, a.close AS close_a, b.ticker AS ticker_b, b.close AS close_b
FROM named a JOIN named b ON a.stock_date = b.stock_date
WHERE a.name = 'Quorvex Systems Inc' AND b.name = 'Bellamont Foods Corp'
"""

PERIOD_CHANGE_SQL = f"""
WITH {_NAMED},
p AS (SELECT * FROM named WHERE stock_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'),
d AS (SELECT name, close - lag(close) OVER (PARTITION BY name ORDER BY stock_date, ticker) AS d FROM p)
SELECT name, CAST(sum(d) AS DECIMAL(31,2)) AS cumulative_return FROM d GROUP BY name
"""

TOP_PERFORMERS_SQL = f"""
WITH pc AS ({PERIOD_CHANGE_SQL})
SELECT * FROM pc ORDER BY cumulative_return DESC NULLS LAST, name ASC NULLS LAST LIMIT 10
"""

YEARLY_TOP_PERFORMERS_SQL = f"""
WITH {_NAMED},
d AS (
  SELECT name, CAST(year(stock_date) AS INTEGER) AS year,
         close - lag(close) OVER (PARTITION BY name, year(stock_date) ORDER BY stock_date, ticker) AS d
  FROM named
),
s AS (SELECT year, name, CAST(sum(d) AS DECIMAL(31,2)) AS cumulative_return FROM d GROUP BY year, name),
r AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY cumulative_return DESC NULLS LAST,
                                        name ASC NULLS LAST) AS INTEGER) AS rank,
         name, cumulative_return
  FROM s
)
SELECT * FROM r WHERE rank <= 10
"""

LAGGED_RETURNS_SQL = f"""
WITH {_NAMED},
l AS (
  SELECT name, ticker, stock_date, close,
         lag(close, 5) OVER (PARTITION BY name ORDER BY stock_date, ticker) AS c5,
         lag(close, 1) OVER (PARTITION BY name ORDER BY stock_date, ticker) AS c1
  FROM named
)
SELECT name, ticker, stock_date,
       CASE WHEN c1 <> 0 THEN CAST(close - c5 AS DOUBLE) / CAST(c1 AS DOUBLE) END AS lagged_return
FROM l
"""

DAILY_CHANGES_SQL = f"""
WITH {_NAMED}
SELECT name, ticker, stock_date,
       close - lag(close) OVER (PARTITION BY name ORDER BY stock_date, ticker) AS daily_change
FROM named
"""

INTRADAY_CHANGES_SQL = """
SELECT ticker, stock_date,
       CASE WHEN open <> 0 THEN CAST(close - open AS DOUBLE) / CAST(open AS DOUBLE) * 100 END AS intra_day_evolution
FROM daily_bars
"""


def _ma(n: int) -> str:
    return _mean("close", f"OVER (PARTITION BY ticker ORDER BY stock_date ROWS BETWEEN {n} PRECEDING AND CURRENT ROW)")


def _evo(ma: str) -> str:
    return f"CASE WHEN {ma} <> 0 THEN CAST(close - {ma} AS DOUBLE) / CAST({ma} AS DOUBLE) * 100 END"


MOVING_AVERAGES_SQL = f"""
WITH m AS (
  SELECT ticker, stock_date, close, {_ma(1)} AS ma_1d, {_ma(5)} AS ma_5d, {_ma(30)} AS ma_1m,
         {_ma(180)} AS ma_6m, {_ma(360)} AS ma_1y
  FROM daily_bars
)
SELECT ticker, stock_date, close,
       ma_1d, {_evo('ma_1d')} AS day_evolution, ma_5d, {_evo('ma_5d')} AS week_evolution,
       ma_1m, {_evo('ma_1m')} AS month_evolution, ma_6m, {_evo('ma_6m')} AS semester_evolution,
       ma_1y, {_evo('ma_1y')} AS year_evolution
FROM m
"""

AVERAGE_CROSSINGS_SQL = f"""
WITH sided AS (
  SELECT ticker, stock_date, CASE WHEN close > ma_6m THEN 'up' ELSE 'down' END AS direction, close, ma_6m
  FROM ({MOVING_AVERAGES_SQL}) WHERE close <> ma_6m
),
turned AS (SELECT *, lag(direction) OVER (PARTITION BY ticker ORDER BY stock_date) AS earlier FROM sided)
SELECT ticker, stock_date, direction, close, ma_6m FROM turned WHERE direction <> earlier
"""

TICKER_HISTORY_SPAN_SQL = """
SELECT ticker, min(stock_date) AS first_date, max(stock_date) AS last_date, count(*) AS bars,
       count(*) FILTER (WHERE open IS NULL AND close IS NULL AND high IS NULL AND low IS NULL
                        AND volume IS NULL) AS empty_bars,
       count(close) AS closes
FROM daily_bars GROUP BY ticker
"""

SHARED_NAMES_SQL = f"""
WITH {_NAMED}
SELECT name, count(DISTINCT ticker) AS tickers, count(*) AS bars
FROM named WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT ticker) >= 2
"""

EXCHANGE_DAILY_VOLUME_SQL = f"""
WITH {_EXCHANGES}
SELECT exchange, stock_date, CAST(sum(volume) AS DECIMAL(30,2)) AS total_volume,
       count(DISTINCT CASE WHEN close IS NOT NULL THEN ticker END) AS tickers
FROM ex_bars GROUP BY exchange, stock_date
"""

EXCHANGE_YEAR_ACTIVITY_SQL = f"""
WITH {_EXCHANGES}
SELECT exchange, CAST(year(stock_date) AS INTEGER) AS year, count(DISTINCT ticker) AS tickers,
       count(*) AS bars, CAST(sum(volume) AS DECIMAL(30,2)) AS total_volume
FROM ex_bars GROUP BY 1, 2
"""

# Statistics in doubles; their last digits depend on the summation order,
# so tests compare them with a relative tolerance.
PRICE_VOLATILITY_SQL = f"""
WITH {_NAMED}
SELECT name, stddev_samp(CAST(close AS DOUBLE)) AS volatility FROM named GROUP BY name
"""

RETURN_VOLATILITY_SQL = f"""
WITH r AS ({LAGGED_RETURNS_SQL})
SELECT name, stddev_samp(lagged_return) AS volatility FROM r GROUP BY name
"""

PAIR_CORRELATION_SQL = f"""
WITH p AS ({PAIR_ALIGNMENT_SQL})
SELECT CASE WHEN count(*) FILTER (WHERE close_a IS NOT NULL AND close_b IS NOT NULL) >= 2
             AND stddev_samp(CAST(close_a AS DOUBLE)) FILTER (WHERE close_b IS NOT NULL) > 0
             AND stddev_samp(CAST(close_b AS DOUBLE)) FILTER (WHERE close_a IS NOT NULL) > 0
       THEN corr(CAST(close_a AS DOUBLE), CAST(close_b AS DOUBLE)) END AS correlation
FROM p
"""

TICKER_RETURN_PROFILE_SQL = """
WITH r AS (
  SELECT ticker, CASE WHEN lag(close) OVER w <> 0
                      THEN CAST(close AS DOUBLE) / CAST(lag(close) OVER w AS DOUBLE) - 1 END AS r
  FROM daily_bars WINDOW w AS (PARTITION BY ticker ORDER BY stock_date)
)
SELECT ticker, count(r) AS returns, avg(r) AS mean_return, stddev_samp(r) AS return_stddev
FROM r GROUP BY ticker
"""

ROLLING_VOLATILITY_SQL = """
SELECT ticker, stock_date,
       CASE WHEN count(close) OVER w >= 2 THEN stddev_samp(CAST(close AS DOUBLE)) OVER w END AS volatility_1m
FROM daily_bars WINDOW w AS (PARTITION BY ticker ORDER BY stock_date ROWS BETWEEN 30 PRECEDING AND CURRENT ROW)
"""


def _gold(bars: str, order: str) -> str:
    """Indicator rows over the bars relation ``bars`` with frames ``order``."""

    def ma(n: int) -> str:
        return _mean("close", f"OVER ({order} ROWS BETWEEN {n} PRECEDING AND CURRENT ROW)")

    return f"""
WITH names AS (
  SELECT m.ticker, min(l.name) AS name
  FROM (SELECT DISTINCT ticker FROM ticker_metadata) m
  LEFT JOIN ticker_listing l ON l.symbol = m.ticker
  GROUP BY m.ticker
),
nb AS (SELECT b.*, n.name FROM ({bars}) b LEFT JOIN names n ON n.ticker = b.ticker),
m AS (
  SELECT ticker, name, stock_date, open, close, high, low, volume,
         CASE WHEN open <> 0 THEN CAST(close - open AS DOUBLE) / CAST(open AS DOUBLE) * 100 END AS intra_day_evolution,
         {ma(1)} AS ma_1d, {ma(5)} AS ma_5d, {ma(30)} AS ma_1m, {ma(180)} AS ma_6m, {ma(360)} AS ma_1y
  FROM nb
)
SELECT ticker, name, stock_date, open, close, high, low, volume, intra_day_evolution,
       ma_1d, {_evo('ma_1d')} AS day_evolution, ma_5d, {_evo('ma_5d')} AS week_evolution,
       ma_1m, {_evo('ma_1m')} AS month_evolution, ma_6m, {_evo('ma_6m')} AS semester_evolution,
       ma_1y, {_evo('ma_1y')} AS year_evolution
FROM m
"""


GOLD_VALUES_REFRESH_SQL = _gold("SELECT * FROM daily_bars", "PARTITION BY ticker ORDER BY stock_date")

GOLD_VALUES_GLOBAL_ORDER_SQL = _gold("SELECT * FROM daily_bars", "ORDER BY name NULLS FIRST, stock_date, ticker")

SILVER_METADATA_REFRESH_SQL = """
WITH best AS (
  SELECT symbol, name, exchange, asset_type,
         row_number() OVER (PARTITION BY symbol ORDER BY name NULLS LAST, exchange, asset_type) AS rn
  FROM ticker_listing
)
SELECT m.*, b.name, b.exchange, b.asset_type
FROM ticker_metadata m LEFT JOIN best b ON b.symbol = m.ticker AND b.rn = 1
"""

# Latest day with a close per ticker, and that close.
LATEST_CLOSE_SQL = """
SELECT ticker, max(stock_date) AS last_date, arg_max(close, stock_date) AS close
FROM daily_bars WHERE close IS NOT NULL GROUP BY ticker
"""
