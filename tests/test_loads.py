"""Loads from replies against a plain-Python reading of the same replies, and
the indicators that follow from them against SQL."""

import json
import os
from collections import Counter

import pytest

from tests.compare import duck_rows
from tests.conftest import data_root
from tickerlake.jobs import analysis_sql, quality_sql, stages
from tickerlake.schemas import BARS_SCHEMA, META_FIELDS, METADATA_SCHEMA, VALUES_SCHEMA

SERIES, META = "Time Series (Daily)", "Meta Data"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def latest(spark, folder, usable):
    """The latest reply of each ticker as a parsed object, None if it is none;
    with ``usable`` only replies with a series count."""
    found = {}
    for r in sorted(table(spark, folder, "price_payloads").collect(), key=lambda r: (r.fetched_at, r.fetch_id)):
        try:
            body = json.loads(r.body or "")
        except ValueError:
            body = None
        body = body if isinstance(body, dict) else None
        if not usable or (body and body.get(SERIES) is not None):
            found[r.ticker] = body
    return found


def metadata_row(ticker, body, at):
    active = body.get(META) is not None and body.get(SERIES) is not None
    return (ticker, *[body[META].get(k) if active else None for k in META_FIELDS], "active" if active else "inactive", at)


def histories(spark, folder):
    found = latest(spark, folder, usable=True)
    return [(t, label, day, v) for t, body in found.items() for day, fields in body[SERIES].items() for label, v in (fields or {}).items()]


def same(df, rows):
    assert Counter(map(tuple, df.collect())) == Counter(rows)


def test_metadata_upsert_and_drained_loads(spark, folder):
    at = max(r.fetched_at for r in table(spark, folder, "price_payloads").collect())
    old = [tuple(r) for r in table(spark, folder, "ticker_metadata").collect()]
    new = {t: metadata_row(t, body, at) for t, body in latest(spark, folder, usable=False).items() if body is not None}
    same(stages.run_metadata_upsert(spark, folder), [r for r in old if r[0] not in new] + list(new.values()))
    pending = {r.symbol for r in table(spark, folder, "ticker_listing").collect()} - {r[0] for r in old}
    same(stages.run_incremental_until_drained(spark, folder), old + [r for t, r in new.items() if t in pending])


def test_history_replace(spark, folder):
    new = histories(spark, folder)
    loaded = {r[0] for r in new}
    old = [tuple(r) for r in table(spark, folder, "ticker_values").collect()]
    same(stages.run_history_replace(spark, folder), [r for r in old if r[0] not in loaded] + new)


def indicators(spark, folder, to, bars, tickers):
    """Indicator rows by SQL for ``bars``, where ``tickers`` have metadata."""
    spark.createDataFrame(bars, BARS_SCHEMA).write.parquet(f"{to}/daily_bars.parquet")
    spark.createDataFrame([(t,) + (None,) * 7 for t in tickers], METADATA_SCHEMA).write.parquet(f"{to}/ticker_metadata.parquet")
    table(spark, folder, "ticker_listing").write.parquet(f"{to}/ticker_listing.parquet")
    return {(r[0], r[2]): r for r in duck_rows(str(to), analysis_sql.GOLD_VALUES_REFRESH_SQL)[1]}


def close_to(got, want):
    got = {(r.ticker, r.stock_date): tuple(r) for r in got.collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert [v if not isinstance(v, float) else pytest.approx(v, rel=1e-9, abs=1e-12) for v in row] == list(got[key])


def test_indicators_after_loads(spark, folder, tmp_path):
    new = histories(spark, folder)
    loaded = {r[0] for r in new}
    spark.createDataFrame(new, VALUES_SCHEMA).write.parquet(f"{tmp_path}/raw/ticker_values.parquet")
    bars = {(r[0], r[1]): r for r in duck_rows(f"{tmp_path}/raw", quality_sql.LEADING_DATES_TRIM_SQL)[1]}
    close_to(stages.run_rebuild_from_replies(spark, folder), indicators(spark, folder, f"{tmp_path}/all", list(bars.values()), loaded))

    given = {(r.ticker, r.stock_date): tuple(r) for r in table(spark, folder, "daily_bars").collect()}
    before = indicators(spark, folder, f"{tmp_path}/before", list(given.values()), {r.ticker for r in table(spark, folder, "ticker_metadata").collect()})
    after = indicators(spark, folder, f"{tmp_path}/after", [r for k, r in (given | bars).items() if k[0] in loaded], loaded)
    close_to(stages.run_gold_incremental_after_bronze(spark, folder), {k: r for k, r in before.items() if k[0] not in loaded} | after)
