"""Last known prices, holdings and tables laid out for windows, on made-up bars."""

import datetime
import uuid

from pyspark.sql import functions as F
from tickerlake.operators.indicators import moving_averages, rolling_volatility
from tickerlake.sources.series import write_series
from tickerlake.sources.store import TableStore


def day(text):
    return datetime.date.fromisoformat(text)


def test_windows_read_stored_series_without_a_shuffle(spark, sf001, capsys):
    bars, store = spark.read.parquet(f"{sf001}/daily_bars.parquet"), TableStore.fresh(spark, "series")
    table = write_series(bars, f"bars_{uuid.uuid4().hex}", f"{store.root}/bars", buckets=8)
    for job in (moving_averages, rolling_volatility):
        capsys.readouterr()
        job(table).explain("formatted")
        plan = capsys.readouterr().out
        assert "Window" in plan and "Exchange" not in plan
    stored, plain = (moving_averages(b).agg(F.count("*"), F.sum("ma_6m"), F.sum(F.hash("*").cast("long"))).first() for b in (table, bars))
    assert stored == plain
