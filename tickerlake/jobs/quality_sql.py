"""DuckDB SQL stating what the data-quality, symbol-selection and
refinement jobs return, over views named as the project's tables."""

# A valid yyyy-mm-dd date, or NULL.
_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
# Trimmed plain decimal text, or NULL.
_PLAIN = "regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]+)?')"
_DECIMAL = "CASE WHEN " + _PLAIN + " THEN TRY_CAST(trim({c}) AS DECIMAL(20,2)) END"


def _date(c: str) -> str:
    return _DATE.format(c=c)


def _plain(c: str) -> str:
    return _PLAIN.format(c=c)


def _decimal(c: str) -> str:
    return _DECIMAL.format(c=c)


_REASON = f"CASE WHEN {_date('variable')} IS NULL THEN 'bad_date' WHEN value IS NOT NULL AND NOT {_plain('value')} THEN 'bad_value' END"

RAW_VALUE_QUARANTINE_SQL = f"""
SELECT * FROM (SELECT ticker, value_type, variable, value, {_REASON} AS reason FROM ticker_values)
WHERE reason IS NOT NULL
"""

RAW_QUALITY_REPORT_SQL = f"""
WITH d AS (
  SELECT ticker, value_type, variable, value, count(*) AS n, {_REASON} AS reason
  FROM ticker_values GROUP BY ticker, value_type, variable, value
),
c AS (
  SELECT ticker, count(*) AS conflicting_keys FROM (
    SELECT ticker, value_type, variable FROM d WHERE value IS NOT NULL
    GROUP BY ticker, value_type, variable HAVING count(*) >= 2)
  GROUP BY ticker
)
SELECT d.ticker,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN value IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_values,
       CAST(sum(CASE WHEN reason = 'bad_date' THEN n ELSE 0 END) AS BIGINT) AS bad_dates,
       CAST(sum(CASE WHEN reason = 'bad_value' THEN n ELSE 0 END) AS BIGINT) AS bad_values,
       CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
       CAST(coalesce(max(c.conflicting_keys), 0) AS BIGINT) AS conflicting_keys,
       CAST(sum(CASE WHEN value_type NOT IN ('1. open', '2. high', '3. low', '4. close', '5. volume') THEN n ELSE 0 END)
            AS BIGINT) AS other_labels
FROM d LEFT JOIN c ON c.ticker = d.ticker
GROUP BY d.ticker
"""

BAR_SANITY_CHECK_SQL = """
SELECT ticker, stock_date, rule FROM (
  SELECT ticker, stock_date, unnest([
    CASE WHEN coalesce(open <= 0, false) OR coalesce(close <= 0, false) OR coalesce(high <= 0, false)
              OR coalesce(low <= 0, false) THEN 'nonpositive_price' END,
    CASE WHEN coalesce(volume < 0, false) THEN 'negative_volume' END,
    CASE WHEN coalesce(volume = 0, false) THEN 'zero_volume' END,
    CASE WHEN coalesce(high < low, false) THEN 'high_below_low' END,
    CASE WHEN coalesce(open > high, false) OR coalesce(open < low, false) OR coalesce(close > high, false)
              OR coalesce(close < low, false) THEN 'outside_range' END,
    CASE WHEN open IS NULL AND close IS NULL AND high IS NULL AND low IS NULL AND volume IS NULL THEN 'empty' END
  ]) AS rule
  FROM daily_bars
) WHERE rule IS NOT NULL
"""

LISTING_CONFLICTS_SQL = """
WITH l AS (
  SELECT symbol, count(*) AS n FROM ticker_listing WHERE symbol IS NOT NULL
  GROUP BY symbol, name, exchange, asset_type, ipo_date, delisting_date, status
)
SELECT symbol, CAST(sum(n) AS BIGINT) AS lines, count(*) AS distinct_lines, count(*) > 1 AS conflicting
FROM l GROUP BY symbol HAVING sum(n) > 1
"""

DELISTED_TRADING_CHECK_SQL = f"""
WITH d AS (
  SELECT symbol, max({_date('delisting_date')}) AS delisted_on FROM ticker_listing
  WHERE symbol IS NOT NULL AND {_date('delisting_date')} IS NOT NULL GROUP BY symbol
)
SELECT b.ticker, b.stock_date, d.delisted_on FROM daily_bars b JOIN d ON d.symbol = b.ticker
WHERE b.stock_date > d.delisted_on
"""

METADATA_FRESHNESS_SQL = f"""
WITH lb AS (SELECT ticker, max(stock_date) AS last_bar_date FROM daily_bars GROUP BY ticker),
m AS (SELECT ticker, {_date('last_refreshed')} AS last_refreshed FROM ticker_metadata WHERE status = 'active')
SELECT m.ticker, m.last_refreshed, lb.last_bar_date,
       CAST(m.last_refreshed - lb.last_bar_date AS INTEGER) AS lag_days
FROM m LEFT JOIN lb ON lb.ticker = m.ticker
"""

WATCH_LIST_SYMBOLS_SQL = """
SELECT DISTINCT symbol FROM ticker_listing WHERE symbol IN ('QRVX', 'BLMT', 'ZENK', 'TAVO')
"""

UNSEEN_SYMBOLS_SQL = """
SELECT DISTINCT symbol FROM ticker_listing
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT ticker FROM ticker_metadata)
"""

NEXT_TICKER_BATCH_SQL = f"""
SELECT symbol FROM ({UNSEEN_SYMBOLS_SQL}) ORDER BY symbol COLLATE C LIMIT 20
"""

INACTIVE_RETRY_QUEUE_SQL = """
SELECT DISTINCT l.symbol, CASE WHEN m.ticker IS NULL THEN 'unseen' ELSE 'inactive' END AS reason
FROM ticker_listing l LEFT JOIN ticker_metadata m ON m.ticker = l.symbol
WHERE l.symbol IS NOT NULL AND (m.ticker IS NULL OR m.status = 'inactive')
"""

FIRST_OBSERVED_DATES_SQL = f"""
SELECT ticker, min({_date('variable')}) AS first_date FROM ticker_values
WHERE value IS NOT NULL AND {_date('variable')} IS NOT NULL GROUP BY ticker
"""

_PIVOT = f"""
SELECT ticker, {_date('variable')} AS stock_date,
       max(CASE WHEN value_type = '1. open' THEN {_decimal('value')} END) AS open,
       max(CASE WHEN value_type = '4. close' THEN {_decimal('value')} END) AS close,
       max(CASE WHEN value_type = '2. high' THEN {_decimal('value')} END) AS high,
       max(CASE WHEN value_type = '3. low' THEN {_decimal('value')} END) AS low,
       max(CASE WHEN value_type = '5. volume' THEN {_decimal('value')} END) AS volume
FROM ticker_values WHERE {_date('variable')} IS NOT NULL GROUP BY 1, 2
"""

LONG_ROWS_PIVOT_SQL = _PIVOT

LEADING_DATES_TRIM_SQL = f"""
WITH p AS ({_PIVOT}), f AS ({FIRST_OBSERVED_DATES_SQL})
SELECT p.* FROM p JOIN f ON f.ticker = p.ticker WHERE p.stock_date > f.first_date
"""

SILVER_VALUES_REFRESH_SQL = f"""
WITH n AS ({LEADING_DATES_TRIM_SQL})
SELECT * FROM n
UNION ALL
SELECT b.* FROM daily_bars b WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.ticker = b.ticker AND n.stock_date = b.stock_date)
"""

_FACTOR = _decimal("value").replace("DECIMAL(20,2)", "DECIMAL(20,4)")

BARS_NEW_FIELDS_SQL = f"""
WITH b AS ({SILVER_VALUES_REFRESH_SQL}),
f AS (
  SELECT ticker, {_date('variable')} AS stock_date,
         max(CASE WHEN value_type = '7. dividend amount' THEN {_FACTOR} END) AS dividend_amount,
         max(CASE WHEN value_type = '8. split coefficient' THEN {_FACTOR} END) AS split_coefficient
  FROM ticker_values GROUP BY 1, 2
),
n AS (SELECT ticker, stock_date FROM ({LEADING_DATES_TRIM_SQL}))
SELECT b.*, f.dividend_amount, f.split_coefficient
FROM b LEFT JOIN n USING (ticker, stock_date) LEFT JOIN f ON f.ticker = n.ticker AND f.stock_date = n.stock_date
"""

BARS_RAW_RECONCILE_SQL = f"""
WITH n AS ({LEADING_DATES_TRIM_SQL}),
common AS (SELECT DISTINCT ticker FROM daily_bars INTERSECT SELECT DISTINCT ticker FROM ticker_values),
o AS (SELECT * FROM daily_bars WHERE ticker IN (SELECT ticker FROM common)),
nn AS (SELECT * FROM n WHERE ticker IN (SELECT ticker FROM common))
SELECT coalesce(o.ticker, nn.ticker) AS ticker, coalesce(o.stock_date, nn.stock_date) AS stock_date,
       CASE WHEN nn.ticker IS NULL THEN 'only_old' WHEN o.ticker IS NULL THEN 'only_new' ELSE 'changed' END AS status
FROM o FULL JOIN nn ON o.ticker = nn.ticker AND o.stock_date = nn.stock_date
WHERE o.ticker IS NULL OR nn.ticker IS NULL
   OR o.open IS DISTINCT FROM nn.open OR o.close IS DISTINCT FROM nn.close OR o.high IS DISTINCT FROM nn.high
   OR o.low IS DISTINCT FROM nn.low OR o.volume IS DISTINCT FROM nn.volume
"""

SPLIT_CANDIDATES_SQL = """
WITH p AS (
  SELECT ticker, stock_date, close,
         last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY stock_date
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_close
  FROM daily_bars
),
r AS (
  SELECT ticker, stock_date, prev_close, close, CAST(prev_close AS DOUBLE) / CAST(close AS DOUBLE) AS ratio
  FROM p WHERE prev_close IS NOT NULL AND close IS NOT NULL AND close > 0
)
SELECT ticker, stock_date, prev_close, close, ratio,
       EXISTS (SELECT 1 FROM stock_splits s WHERE s.ticker = r.ticker AND s.split_date = r.stock_date) AS listed
FROM r WHERE ratio >= 1.8 OR ratio <= 1.0 / 1.8
"""


def _changed_gold() -> str:
    from tickerlake.jobs.analysis_sql import _gold

    return _gold(SILVER_VALUES_REFRESH_SQL, "PARTITION BY ticker ORDER BY stock_date")


# Indicators over the refreshed bars, which a changed-tickers refresh must equal.
CHANGED_TICKERS_GOLD_REFRESH_SQL = _changed_gold()
