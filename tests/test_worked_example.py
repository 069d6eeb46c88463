"""The made-up two-ticker example from raw replies to the six analyses."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tickerlake.operators import analytics

LOAD_TIME = datetime.datetime(2023, 1, 11, 9, 0, 0)


def test_pair_correlation_pools_tickers_sharing_a_name(spark):
    import numpy as np

    # Made-up rows: name X held by two tickers, name Y by one, a NULL close.
    data = []
    for d in range(1, 11):
        day = f"2023-03-{d:02d}"
        data.append(("X1", "X", day, 10 + d * 1.5 + (d % 3)))
        data.append(("X2", "X", day, None if d == 4 else 50.0 - d + (d % 2)))
        data.append(("Y1", "Y", day, 20.0 + (d * 7) % 5))
    named = spark.createDataFrame(data, "ticker STRING, name STRING, d STRING, c DOUBLE").select(
        "ticker", "name", F.col("d").cast("date").alias("stock_date"), F.col("c").cast("decimal(20,2)").alias("close"))
    xs, ys = [], []
    for t1, n1, d1, c1 in data:
        for t2, n2, d2, c2 in data:
            if n1 == "X" and n2 == "Y" and d1 == d2 and c1 is not None and c2 is not None:
                xs.append(c1)
                ys.append(c2)
    want = float(np.corrcoef(xs, ys)[0, 1])
    got = analytics.pair_correlation(named, "X", "Y").collect()[0].correlation
    assert abs(got - want) <= 1e-12
