"""Volatility forecasts against plain Python over made-up closes."""

import datetime
import statistics

import pytest

from tickerlake.operators.forecast import COMMON, FADING, mean_errors, volatility_forecasts


def closes(until):
    # Made-up closes: a calm ticker, a wild one and one with a single day.
    start, rows = datetime.date(2024, 1, 1), [("ONE", datetime.date(2024, 1, 5), 7.0)]
    for n in range((until - start).days):
        rows += [("CALM", start + datetime.timedelta(n), 100.0 + n % 3), ("WILD", start + datetime.timedelta(n), 100.0 + 17 * (n * n % 5))]
    return rows


def frames(spark, rows):
    bars = spark.createDataFrame([(t, d, c, c, c, c, c) for t, d, c in rows], "ticker STRING, stock_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE")
    return bars, spark.createDataFrame([], "ticker STRING, split_date DATE, from_factor DOUBLE, to_factor DOUBLE")


def volatilities(rows):
    by_month, before = {}, {}
    for ticker, day, close in sorted(rows):
        if ticker in before:
            by_month.setdefault((ticker, day.year * 12 + day.month), []).append(close / before[ticker] - 1)
        before[ticker] = close
    return {k: statistics.stdev(v) for k, v in by_month.items() if len(v) > 1}


def test_forecasts_fade_and_follow_earlier_months_only(spark):
    rows = closes(datetime.date(2025, 7, 10))
    known = volatilities(rows)
    got = {(r.ticker, r.month.year * 12 + r.month.month): r for r in volatility_forecasts(*frames(spark, rows)).collect()}
    latest = 2025 * 12 + 7
    assert set(got) == {(t, m) for t in ("CALM", "WILD") for m in range(latest - 11, latest + 2)}
    for (ticker, month), r in got.items():
        every = [v for (_, m), v in known.items() if m < month]
        own = [(FADING ** (month - m - 1), v) for (t, m), v in known.items() if t == ticker and m < month]
        plain = sum(every) / len(every)
        assert r.plain == pytest.approx(plain)
        assert r.forecast == pytest.approx((sum(w * v for w, v in own) + COMMON * plain) / (sum(w for w, _ in own) + COMMON))
        assert r.actual == (pytest.approx(known[ticker, month]) if month <= latest else None)


def test_forecasts_beat_the_mean_of_all_tickers(spark):
    errors = mean_errors(volatility_forecasts(*frames(spark, closes(datetime.date(2025, 7, 10))))).first()
    assert errors.forecast_error < errors.plain_error / 2


def test_no_bars_give_no_forecasts(spark):
    bars, splits = frames(spark, closes(datetime.date(2024, 1, 2)))
    assert volatility_forecasts(bars.limit(0), splits).count() == 0
