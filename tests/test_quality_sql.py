"""Data-quality, symbol-selection and refinement jobs against their SQL."""

import os

import pytest

from tests.compare import assert_same
from tests.conftest import data_root
from tickerlake.jobs import market, quality, stages
from tickerlake.jobs import quality_sql as Q

CASES = [
    (quality.run_raw_value_quarantine, Q.RAW_VALUE_QUARANTINE_SQL),
    (quality.run_raw_quality_report, Q.RAW_QUALITY_REPORT_SQL),
    (quality.run_bar_sanity_check, Q.BAR_SANITY_CHECK_SQL),
    (quality.run_listing_conflicts, Q.LISTING_CONFLICTS_SQL),
    (quality.run_delisted_trading_check, Q.DELISTED_TRADING_CHECK_SQL),
    (quality.run_metadata_freshness, Q.METADATA_FRESHNESS_SQL),
    (quality.run_watch_list_symbols, Q.WATCH_LIST_SYMBOLS_SQL),
    (quality.run_unseen_symbols, Q.UNSEEN_SYMBOLS_SQL),
    (quality.run_next_ticker_batch, Q.NEXT_TICKER_BATCH_SQL),
    (quality.run_inactive_retry_queue, Q.INACTIVE_RETRY_QUEUE_SQL),
    (stages.run_first_observed_dates, Q.FIRST_OBSERVED_DATES_SQL),
    (stages.run_long_rows_pivot, Q.LONG_ROWS_PIVOT_SQL),
    (stages.run_leading_dates_trim, Q.LEADING_DATES_TRIM_SQL),
    (stages.run_silver_values_refresh, Q.SILVER_VALUES_REFRESH_SQL),
    (stages.run_bars_new_fields, Q.BARS_NEW_FIELDS_SQL),
    (stages.run_bars_raw_reconcile, Q.BARS_RAW_RECONCILE_SQL),
    (market.run_split_candidates, Q.SPLIT_CANDIDATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    d = os.path.join(data_root(), scale)
    assert_same(job(spark, d), d, sql)
