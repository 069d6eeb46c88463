"""Indicator tables and the ticker dimension against their SQL."""

import os

import pytest

from tests.compare import assert_same
from tests.conftest import data_root
from tickerlake.jobs import analysis, stages
from tickerlake.jobs import analysis_sql as A
from tickerlake.jobs import quality_sql as Q

CASES = [
    (stages.run_gold_values_refresh, A.GOLD_VALUES_REFRESH_SQL),
    (analysis.run_gold_values_global_order, A.GOLD_VALUES_GLOBAL_ORDER_SQL),
    (stages.run_silver_metadata_refresh, A.SILVER_METADATA_REFRESH_SQL),
    (stages.run_changed_tickers_gold_refresh, Q.CHANGED_TICKERS_GOLD_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    d = os.path.join(data_root(), scale)
    assert_same(job(spark, d), d, sql)
