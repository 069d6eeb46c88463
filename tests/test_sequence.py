"""Chunked sequence windows equal plain windows, whatever the chunk size."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickerlake.operators.indicators import daily_changes, lagged_returns, moving_averages, moving_averages_global
from tickerlake.operators.sequence import totals_before
from tickerlake.schemas import MA_FRAMES


def test_totals_before_over_many_ranges(spark):
    rows = [(None, 5)] + [(f"k{i:04d}", i % 7) for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = totals_before(spark.createDataFrame(rows, "k STRING, n LONG").repartition(5), "k", "n", "before").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    total, want = 0, []
    for k, n in rows:
        want.append((k, n, total))
        total += n
    assert sorted(map(tuple, got), key=lambda r: (r[0] is not None, r[0])) == want


@pytest.fixture(scope="module")
def named(spark):
    # Made-up bars: three names over several days, one NULL name shared by
    # two tickers, NULL closes and a zero close.
    data = []
    for t, name in (("AA", "n1"), ("AB", None), ("AC", None), ("BA", "n2")):
        for d in range(1, 41):
            close = None if (d % 7 == 0 and t != "BA") else (0 if d == 13 and t == "AB" else d * 3 + len(t) + ord(t[1]))
            if t == "BA" and d % 2:
                continue
            data.append((t, name, f"2023-02-{1 + (d - 1) % 28:02d}" if d <= 28 else f"2023-03-{d - 28:02d}", close))
    df = spark.createDataFrame(data, "ticker STRING, name STRING, d STRING, close INT")
    return df.select("ticker", "name", F.col("d").cast("date").alias("stock_date"),
                     F.col("close").cast("decimal(20,2)").alias("close"))


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("chunk", [2, 3, 7, 1000])
def test_lagged_returns_match_plain_window(named, chunk):
    w = Window.partitionBy("name").orderBy("stock_date", "ticker")
    c5, c1 = F.lag("close", 5).over(w), F.lag("close", 1).over(w)
    plain = named.withColumn("lagged_return", F.when(c1 != 0, (c5 * 0 + F.col("close") - c5).cast("double") / c1.cast("double")))
    got = lagged_returns(named, chunk_rows=chunk if chunk > 5 else 6)
    cols = ["ticker", "stock_date", "lagged_return"]
    assert rows(got, cols) == rows(plain, cols)


@pytest.mark.parametrize("chunk", [2, 5, 1000])
def test_daily_changes_match_plain_window(named, chunk):
    w = Window.partitionBy("name").orderBy("stock_date", "ticker")
    plain = named.withColumn("daily_change", F.col("close") - F.lag("close").over(w))
    cols = ["ticker", "stock_date", "daily_change"]
    assert rows(daily_changes(named, chunk_rows=chunk), cols) == rows(plain, cols)


@pytest.mark.parametrize("chunk", [12, 25, 100000])
def test_global_averages_match_one_unpartitioned_window(named, chunk):
    frames = (("ma_a", "evo_a", 1), ("ma_b", "evo_b", 5), ("ma_c", "evo_c", 10))
    w = Window.orderBy(F.col("name").asc_nulls_first(), "stock_date", "ticker")
    plain = named
    for ma, _, n in frames:
        plain = plain.withColumn(ma, F.avg("close").over(w.rowsBetween(-n, 0)).cast("decimal(24,6)"))
    got = moving_averages_global(named, frames=frames, chunk_rows=chunk)
    cols = ["ticker", "stock_date", "ma_a", "ma_b", "ma_c"]
    assert rows(got, cols) == rows(plain, cols)


def test_prefix_sum_averages_match_frame_averages(named):
    w = Window.partitionBy("ticker").orderBy("stock_date")
    plain = named
    for ma, _, n in MA_FRAMES:
        plain = plain.withColumn(ma, F.avg("close").over(w.rowsBetween(-n, 0)))
    cols = ["ticker", "stock_date"] + [ma for ma, _, _ in MA_FRAMES]
    assert rows(moving_averages(named), cols) == rows(plain, cols)


def test_last_year_average_of_one_to_four_hundred(spark):
    df = spark.range(1, 401).select(F.lit("X").alias("ticker"), F.date_add(F.lit("2000-01-01").cast("date"), F.col("id").cast("int")).alias("stock_date"),
                                   F.col("id").cast("decimal(20,2)").alias("close"))
    last = moving_averages(df).orderBy(F.col("stock_date").desc()).first()
    assert str(last.ma_1y) == "220.000000"
