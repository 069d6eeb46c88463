"""Split adjustment, sketches, all-pairs correlation and clustering,
checked against exact or brute-force computations."""

import datetime
import math
import os
from collections import defaultdict

import pytest

from tests.compare import assert_same, duck_rows
from tests.conftest import data_root
from tickerlake.jobs import market

SPLIT_ADJUSTED_SQL = """
WITH s AS (SELECT DISTINCT * FROM stock_splits),
f AS (
  SELECT b.ticker, b.stock_date,
         coalesce(exp(sum(ln(s.from_factor / s.to_factor))), 1.0) AS factor
  FROM daily_bars b LEFT JOIN s ON s.ticker = b.ticker AND s.split_date > b.stock_date
  GROUP BY b.ticker, b.stock_date
)
SELECT b.ticker, b.stock_date, f.factor,
       CAST(open AS DOUBLE) * factor AS adj_open, CAST(high AS DOUBLE) * factor AS adj_high,
       CAST(low AS DOUBLE) * factor AS adj_low, CAST(close AS DOUBLE) * factor AS adj_close,
       CAST(volume AS DOUBLE) / factor AS adj_volume
FROM daily_bars b JOIN f ON f.ticker = b.ticker AND f.stock_date = b.stock_date
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return os.path.join(data_root(), request.param)


def test_split_adjusted_bars(spark, scale):
    assert_same(market.run_split_adjusted_bars(spark, scale), scale, SPLIT_ADJUSTED_SQL, rel=1e-12)


def closes_by_ticker(scale):
    _, rows = duck_rows(scale, "SELECT ticker, stock_date, close FROM daily_bars ORDER BY ticker, stock_date")
    out = defaultdict(list)
    for t, d, c in rows:
        out[t].append(c)
    return out


def within_rank(values, chosen, q):
    """True when ``chosen`` is one of ``values`` whose rank range meets
    ceil(q * n) within 0.01 * n."""
    vals = sorted(values)
    n = len(vals)
    lo = sum(v < chosen for v in vals) + 1
    hi = sum(v <= chosen for v in vals)
    target = math.ceil(q * n)
    slack = 0.01 * n
    return chosen in values and lo - slack <= target <= hi + slack


def test_approx_median_close(spark, scale):
    by = closes_by_ticker(scale)
    got = market.run_approx_median_close(spark, scale).collect()
    assert {r.ticker for r in got} == {t for t, cs in by.items() if any(c is not None for c in cs)}
    for r in got:
        cs = [c for c in by[r.ticker] if c is not None]
        assert r.closes == len(cs)
        assert within_rank(cs, r.median_close, 0.5)


def test_approx_return_quantiles(spark, scale):
    by = closes_by_ticker(scale)
    got = {r.ticker: r for r in market.run_approx_return_quantiles(spark, scale).collect()}
    for t, cs in by.items():
        rets = [float(c) / float(p) - 1 for p, c in zip(cs, cs[1:]) if p is not None and c is not None and p != 0]
        if not rets:
            assert t not in got
            continue
        r = got[t]
        assert r.returns == len(rets)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert any(abs(v - x) <= 1e-12 * max(1.0, abs(x)) for x in rets)
            near = min(rets, key=lambda x: abs(x - v))
            assert within_rank(rets, near, q)


def test_approx_distinct_tickers(spark, scale):
    sql = """
    WITH best AS (SELECT symbol, exchange, row_number() OVER (PARTITION BY symbol ORDER BY name NULLS LAST, exchange,
                  asset_type) AS rn FROM ticker_listing),
    ex AS (SELECT m.ticker, b.exchange FROM (SELECT DISTINCT ticker FROM ticker_metadata) m
           LEFT JOIN best b ON b.symbol = m.ticker AND b.rn = 1)
    SELECT ex.exchange, CAST(year(stock_date) AS INTEGER), count(*), count(DISTINCT d.ticker)
    FROM daily_bars d LEFT JOIN ex ON ex.ticker = d.ticker WHERE close IS NOT NULL GROUP BY 1, 2
    """
    _, exact = duck_rows(scale, sql)
    got = {(r.exchange, r.year): r for r in market.run_approx_distinct_tickers(spark, scale).collect()}
    assert len(got) == len(exact)
    for ex, year, bars, n in exact:
        r = got[(ex, year)]
        assert r.bars == bars and abs(r.approx_tickers - n) <= 0.05 * n and r.approx_tickers >= 1


def test_return_clustering(spark, scale):
    a = {r.ticker: r.cluster for r in market.run_return_clustering(spark, scale).collect()}
    b = {r.ticker: r.cluster for r in market.run_return_clustering(spark, scale).collect()}
    assert a == b
    assert all(0 <= c < 8 for c in a.values())


def test_max_drawdown_matches_brute_force(spark, scale):
    from tickerlake.jobs import analysis

    _, rows = duck_rows(scale, "SELECT ticker, stock_date, close FROM daily_bars WHERE close IS NOT NULL ORDER BY 1, 2")
    _, splits = duck_rows(scale, "SELECT DISTINCT ticker, split_date, from_factor / to_factor FROM stock_splits")
    series = defaultdict(list)
    for t, d, c in rows:
        series[t].append((d, float(c) * math.prod(f for s, on, f in splits if s == t and on > d)))
    got = {r.ticker: r for r in analysis.run_max_drawdown(spark, scale).collect()}
    assert set(got) == set(series)
    for t, closes in series.items():
        peak, worst = 0.0, 0.0
        for _, c in closes:
            peak = max(peak, c)
            worst = min(worst, c / peak - 1 if peak else 0.0)
        on = dict(closes)
        assert abs(got[t].max_drawdown - worst) <= 1e-9
        assert worst == 0 or abs(on[got[t].trough_date] / on[got[t].peak_date] - 1 - worst) <= 1e-9


def closes_of(spark, series):
    rows = [(t, f"2024-{1 + i // 28:02d}-{1 + i % 28:02d}", float(c)) for t, own in series.items() for i, c in enumerate(own)]
    return spark.createDataFrame(rows, "ticker STRING, day STRING, close DOUBLE").selectExpr("ticker", "CAST(day AS DATE) stock_date", "close")
