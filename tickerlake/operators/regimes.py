"""Stretches of a ticker's history between which its volatility changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickerlake.sources.library import find_library

REGIMES_SCHEMA = "ticker STRING, start_date DATE, end_date DATE, returns LONG, volatility DOUBLE"
SHORTEST = 20
# What one more run costs, in logarithms of the number of returns.
PRICE = 10.0
# Mean squares below this count as equally calm.
CALMEST = 1e-10


def cut_runs(returns: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """The ends of the runs that explain ``returns`` at the least cost.

    A run of k returns whose squares have mean m costs k * ln(m), and a fixed
    price.  The cheapest cut up to each return extends the cheapest cut up to
    the start of its last run, so all cuts are covered in one pass."""
    n = len(returns)
    if n < 2 * shortest:
        return [n] if n else []
    squares = np.concatenate([[0], np.cumsum(returns**2)])
    least, start = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    least[0] = 0
    for end in range(shortest, n + 1):
        lengths = np.arange(end, shortest - 1, -1)
        means = np.maximum((squares[end] - squares[: end - shortest + 1]) / lengths, CALMEST)
        costs = least[: end - shortest + 1] + lengths * np.log(means)
        start[end] = costs.argmin()
        least[end] = costs[start[end]] + PRICE * np.log(n)
    ends = [n]
    while start[ends[0]]:
        ends.insert(0, int(start[ends[0]]))
    return ends


def volatility_regimes(returns: DataFrame) -> DataFrame:
    """One row per calm or nervous stretch of a ticker: ``ticker``,
    ``start_date``, ``end_date``, ``returns`` and ``volatility``, the root of
    the mean squared return.

    ``returns`` has ``ticker``, ``stock_date`` and ``daily_return``; NULL
    returns don't count.  A task holds one ticker's history at a time, at most
    one return for each trading day.
    """
    find_library(returns.sparkSession)

    def runs(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("stock_date")
        values, days, rows, start = history["daily_return"].to_numpy(), history["stock_date"].to_list(), [], 0
        for end in cut_runs(values):
            rows.append((history["ticker"].iloc[0], days[start], days[end - 1], end - start, float(np.sqrt(np.mean(values[start:end] ** 2)))))
            start = end
        return pd.DataFrame(rows, columns=["ticker", "start_date", "end_date", "returns", "volatility"])

    known = returns.where("daily_return IS NOT NULL").select("ticker", "stock_date", "daily_return")
    return known.groupBy("ticker").applyInPandas(runs, REGIMES_SCHEMA)
