"""SQL for the performance jobs over the same tables, used to check them."""

ADJUSTED_SQL = """
factors AS (
  SELECT b.ticker, b.stock_date, coalesce(product(s.from_factor / s.to_factor), 1.0) AS factor
  FROM (SELECT DISTINCT ticker, stock_date FROM {days}) b
  LEFT JOIN (SELECT DISTINCT * FROM stock_splits) s ON s.ticker = b.ticker AND s.split_date > b.stock_date
  GROUP BY ALL
)"""
BARS_SQL = ADJUSTED_SQL.format(days="daily_bars") + """,
adjusted AS (SELECT b.*, CAST(b.close AS DOUBLE) * f.factor AS adj FROM daily_bars b JOIN factors f USING (ticker, stock_date))"""

PRICE_HISTORY_GAPS_SQL = """
WITH days AS (SELECT DISTINCT stock_date AS d FROM daily_bars WHERE close IS NOT NULL),
spans AS (SELECT ticker, min(stock_date) AS a, max(stock_date) AS z FROM daily_bars WHERE close IS NOT NULL GROUP BY ticker),
grid AS (
  SELECT s.ticker, d.d, b.ticker IS NULL AS missing, row_number() OVER (PARTITION BY s.ticker ORDER BY d.d) AS n
  FROM spans s JOIN days d ON d.d BETWEEN s.a AND s.z
  LEFT JOIN (SELECT DISTINCT ticker, stock_date FROM daily_bars WHERE close IS NOT NULL) b ON b.ticker = s.ticker AND b.stock_date = d.d
),
runs AS (SELECT ticker, d, n - row_number() OVER (PARTITION BY ticker ORDER BY d) AS run FROM grid WHERE missing)
SELECT ticker, min(d) AS gap_start, max(d) AS gap_end, count(*) AS missing_days FROM runs GROUP BY ticker, run
"""

MARKET_BETA_SQL = f"""
WITH {BARS_SQL},
steps AS (SELECT ticker, stock_date, adj, lag(adj) OVER (PARTITION BY ticker ORDER BY stock_date) AS before FROM adjusted),
returns AS (SELECT ticker, stock_date, CASE WHEN before <> 0 THEN adj / before - 1 END AS r FROM steps),
market AS (SELECT stock_date, avg(r) AS m FROM returns GROUP BY stock_date),
fits AS (
  SELECT ticker, count(r) AS days, regr_slope(r, m) AS slope, avg(r) AS own, avg(m) FILTER (r IS NOT NULL) AS mean,
         max(m) FILTER (r IS NOT NULL) - min(m) FILTER (r IS NOT NULL) > 1e-12 AS moved
  FROM returns JOIN market USING (stock_date) GROUP BY ticker
)
SELECT ticker, days, CASE WHEN moved THEN slope END AS beta, CASE WHEN moved THEN own - slope * mean END AS alpha FROM fits
"""

EXCHANGE_MONTHLY_RETURNS_SQL = f"""
WITH {BARS_SQL},
months AS (
  SELECT ticker, CAST(date_trunc('month', stock_date) AS DATE) AS month,
         arg_max(adj, stock_date) FILTER (adj IS NOT NULL) AS price, coalesce(sum(volume), 0)::DOUBLE AS weight
  FROM adjusted GROUP BY ALL
),
returns AS (
  SELECT a.ticker, a.month, a.weight, a.price / b.price - 1 AS r
  FROM months a JOIN months b ON b.ticker = a.ticker AND b.month + INTERVAL 1 MONTH = a.month AND b.price <> 0 AND a.price IS NOT NULL
),
lines AS (SELECT symbol, exchange, row_number() OVER (PARTITION BY symbol ORDER BY name NULLS LAST, exchange, asset_type) AS n FROM ticker_listing),
exchanges AS (SELECT DISTINCT m.ticker, l.exchange FROM ticker_metadata m JOIN lines l ON l.symbol = m.ticker AND l.n = 1)
SELECT exchange, month, count(*) AS tickers, CASE WHEN sum(weight) <> 0 THEN sum(weight * r) / sum(weight) END AS monthly_return
FROM returns LEFT JOIN exchanges USING (ticker) GROUP BY exchange, month
"""

CROSSOVER_BACKTEST_SQL = f"""
WITH {BARS_SQL},
steps AS (
  SELECT ticker, stock_date, adj, lead(adj) OVER w / adj AS growth,
         avg(adj) OVER (w ROWS 30 PRECEDING) > avg(adj) OVER (w ROWS 180 PRECEDING) * (1 + 1e-9) AS held
  FROM adjusted WHERE close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY stock_date)
)
SELECT ticker, count(*) AS days, count(growth) FILTER (held) AS days_held,
       coalesce(product(growth) FILTER (held AND growth IS NOT NULL), 1) - 1 AS strategy_return, arg_max(adj, stock_date) / arg_min(adj, stock_date) - 1 AS holding_return
FROM steps GROUP BY ticker
"""

TOTAL_RETURNS_SQL = f"""
WITH numbers AS (
  SELECT ticker, value_type, try_cast(variable AS DATE) AS stock_date, trim(value, ' ') AS v FROM ticker_values
  WHERE regexp_full_match(variable, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND regexp_full_match(trim(value, ' '), '-?[0-9]+([.][0-9]+)?')
),
raw_days AS (
  SELECT ticker, stock_date, max(round(v::DECIMAL(30, 8), 2)::DOUBLE) FILTER (value_type = '4. close') AS close,
         greatest(coalesce(max(v::DOUBLE) FILTER (value_type = '7. dividend amount'), 0), 0) AS dividend
  FROM numbers WHERE stock_date IS NOT NULL GROUP BY ALL
),
{ADJUSTED_SQL.format(days="raw_days")},
steps AS (
  SELECT ticker, stock_date, close * factor AS price, dividend, (close + dividend) * factor AS paid, lag(close * factor) OVER (PARTITION BY ticker ORDER BY stock_date) AS before
  FROM raw_days JOIN factors USING (ticker, stock_date) WHERE close > 0
)
SELECT ticker, min(stock_date) AS first_date, max(stock_date) AS last_date, count(*) FILTER (before IS NOT NULL AND dividend > 0) AS dividends,
       arg_max(price, stock_date) / arg_min(price, stock_date) - 1 AS price_return, coalesce(product(paid / before) FILTER (before IS NOT NULL), 1) - 1 AS total_return
FROM steps GROUP BY ticker
"""

SPLIT_EVENT_STUDY_SQL = f"""
WITH {BARS_SQL},
places AS (SELECT ticker, stock_date, adj, row_number() OVER (PARTITION BY ticker ORDER BY stock_date) AS place FROM adjusted WHERE close > 0),
events AS (
  SELECT s.*, (SELECT min(place) FROM places p WHERE p.ticker = s.ticker AND p.stock_date >= s.split_date) AS zero
  FROM (SELECT DISTINCT * FROM stock_splits WHERE from_factor <> to_factor) s
)
SELECT CASE WHEN to_factor > from_factor THEN 'forward' ELSE 'reverse' END AS kind, CAST(p.place - e.zero AS INT) AS day_offset,
       count(*) AS events, avg(p.adj / b.adj - 1) AS mean_change
FROM events e JOIN places b ON b.ticker = e.ticker AND b.place = e.zero - 1
JOIN places p ON p.ticker = e.ticker AND p.place BETWEEN e.zero - 20 AND e.zero + 20
GROUP BY ALL
"""

TRAILING_YEAR_RANGES_SQL = f"""
WITH {BARS_SQL},
closes AS (SELECT ticker, stock_date, CAST(date_trunc('month', stock_date) AS DATE) AS month, adj FROM adjusted WHERE adj IS NOT NULL),
months AS (SELECT ticker, month, arg_max(adj, stock_date) AS last_close FROM closes GROUP BY ticker, month),
years AS (
  SELECT m.ticker, m.month, count(*) AS days, max(c.adj) AS high, min(c.adj) AS low, avg(c.adj) AS mean_close, any_value(m.last_close) AS last_close
  FROM months m JOIN closes c ON c.ticker = m.ticker AND c.month <= m.month AND c.month > m.month - INTERVAL 12 MONTH
  GROUP BY m.ticker, m.month
)
SELECT *, CASE WHEN high - low > 1e-9 * abs(low) THEN (last_close - low) / (high - low) END AS position FROM years
"""
