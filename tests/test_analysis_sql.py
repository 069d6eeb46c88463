"""The analysis jobs agree with their SQL statements at two scales and on
the table copy with nulls and repeated keys."""

import pytest

from tests.compare import assert_same
from tickerlake.jobs import analysis as A
from tickerlake.jobs import analysis_sql as Q

EXACT = [
    (A.run_price_summary, Q.PRICE_SUMMARY_SQL),
    (A.run_trading_activity, Q.TRADING_ACTIVITY_SQL),
    (A.run_monthly_price_summary, Q.MONTHLY_PRICE_SUMMARY_SQL),
    (A.run_pair_alignment, Q.PAIR_ALIGNMENT_SQL),
    (A.run_period_change, Q.PERIOD_CHANGE_SQL),
    (A.run_top_performers, Q.TOP_PERFORMERS_SQL),
    (A.run_yearly_top_performers, Q.YEARLY_TOP_PERFORMERS_SQL),
    (A.run_lagged_returns, Q.LAGGED_RETURNS_SQL),
    (A.run_daily_changes, Q.DAILY_CHANGES_SQL),
    (A.run_intraday_changes, Q.INTRADAY_CHANGES_SQL),
    (A.run_moving_averages, Q.MOVING_AVERAGES_SQL),
    (A.run_ticker_history_span, Q.TICKER_HISTORY_SPAN_SQL),
    (A.run_shared_names, Q.SHARED_NAMES_SQL),
    (A.run_exchange_daily_volume, Q.EXCHANGE_DAILY_VOLUME_SQL),
    (A.run_exchange_year_activity, Q.EXCHANGE_YEAR_ACTIVITY_SQL),
]

STATS = [
    (A.run_price_volatility, Q.PRICE_VOLATILITY_SQL),
    (A.run_return_volatility, Q.RETURN_VOLATILITY_SQL),
    (A.run_pair_correlation, Q.PAIR_CORRELATION_SQL),
    (A.run_ticker_return_profile, Q.TICKER_RETURN_PROFILE_SQL),
    (A.run_rolling_volatility, Q.ROLLING_VOLATILITY_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exact(spark, job, sql, scale):
    import os

    from tests.conftest import data_root

    d = os.path.join(data_root(), scale)
    assert_same(job(spark, d), d, sql)


@pytest.mark.parametrize("job,sql", STATS, ids=[j.__name__ for j, _ in STATS])
def test_statistics(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, rel=1e-9)
