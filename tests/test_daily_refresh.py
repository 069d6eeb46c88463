"""The scheduled refresh, the aligned dates of a batch and jobs against plain Python."""

import json
from collections import defaultdict

from pyspark.sql import functions as F

from tickerlake.jobs import analysis, stages
from tickerlake.operators.reshape import align_dates


def reply(ticker, number):
    """A made-up reply with three days."""
    days = {f"2024-01-0{d}": {"1. open": "2", "4. close": str(number + d), "5. volume": "10"} for d in (2, 3, 4)}
    return json.dumps({"Meta Data": {"2. Symbol": ticker}, "Time Series (Daily)": days})


def test_every_series_gets_every_date_of_its_batch(spark):
    rows = [("A", "4. close", "d1", "1"), ("A", "4. close", "d1", "1"), ("A", "4. close", "d1", "2"), ("B", "1. open", "d2", None), ("B", "4. close", "d3", "3")]
    got = align_dates(spark.createDataFrame(rows, "ticker STRING, value_type STRING, variable STRING, value STRING"))
    held = defaultdict(set)
    for *key, value in rows:
        held[tuple(key)].add(value)
    want = [(t, f, d, v) for t, f in {r[:2] for r in rows} for d in ("d1", "d2", "d3") for v in held.get((t, f, d), {None})]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_first_load_takes_the_watch_list(spark, sf0001):
    """Raw rows of the latest reply of each watch-list ticker, every date for each."""
    got = stages.run_bronze_bootstrap(spark, sf0001).collect()
    listing, payloads = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("ticker_listing", "price_payloads"))
    listed = {r.symbol for r in listing.collect()} & {"QRVX", "BLMT", "ZENK", "TAVO"}
    latest = {}
    for r in sorted(payloads.where(F.col("ticker").isin(list(listed))).collect(), key=lambda r: (r.fetched_at, r.fetch_id)):
        latest[r.ticker] = r.body
    values = {}
    for ticker, body in latest.items():
        try:
            series = json.loads(body or "").get("Time Series (Daily)") or {}
        except ValueError:
            continue
        values |= {(ticker, label, day): value for day, fields in series.items() for label, value in fields.items()}
    days = {day for _, _, day in values}
    want = {(t, label, day): values.get((t, label, day)) for t, label in {k[:2] for k in values} for day in days}
    assert len(got) == len(want) > 0 and {(r.ticker, r.value_type, r.variable): r.value for r in got} == want


def test_most_volatile_are_the_first_of_all(spark, sf001):
    every = [tuple(r) for r in analysis.run_return_volatility(spark, sf001).collect() if r[1] is not None]
    got = [tuple(r) for r in analysis.run_most_volatile(spark, sf001).collect()]
    assert got == sorted(every, key=lambda r: -r[1])[:5]
