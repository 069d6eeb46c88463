"""Performance measures against SQL over the same tables."""

import os

import pytest

from tests.compare import assert_same
from tests.conftest import data_root
from tickerlake.jobs import market, performance_sql

JOBS = ("price_history_gaps", "market_beta", "exchange_monthly_returns", "crossover_backtest", "total_returns", "split_event_study", "trailing_year_ranges")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_against_sql(spark, job, folder):
    data = os.path.join(data_root(), folder)
    assert_same(getattr(market, f"run_{job}")(spark, data), data, getattr(performance_sql, f"{job.upper()}_SQL"), rel=1e-6)
