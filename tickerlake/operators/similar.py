"""Tickers that move almost as one, found without comparing all pairs.

Each ticker's returns of half a year are cut by random planes: a sign says on
which side they lie.  Series that correlate strongly agree on most signs, so
they share all signs of a band in some band of some half year, while others
hardly ever do.  Among very many tickers these few others still outnumber the
rest, so such pairs must also agree on most signs of all bands.  Only then are
they compared, on all their common days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.sources.library import find_library
from tickerlake.sources.store import materialize

HALF_YEAR = 182
# Returns that a ticker needs in a half year to take part in it.
LEAST_RETURNS = 60
# At a correlation of 0.9, a pair shares a band in 86 % of the half years that
# both cover, an unrelated pair in one of 25,000.
SIGNS, BANDS = 20, 42
# The share of all signs in which a pair may differ in a half year: 14 % are
# expected at a correlation of 0.9, 30 % at 0.6 and half of them without any.
MOST_DIFFERING = 0.3
# Tickers whose signs one task computes at a time.
GROUP = 1024


def half_year_keys(returns: DataFrame, tickers: int) -> DataFrame:
    """``ticker``, ``half`` and ``keys``, which has one key for each band of
    the half year: its signs, and above them the numbers of band and half."""
    find_library(returns.sparkSession)
    planes = np.random.RandomState(17).standard_normal((HALF_YEAR, SIGNS * BANDS)).astype(np.float32)

    def keys(rows: pd.DataFrame) -> pd.DataFrame:
        names, at = np.unique(rows["ticker"].to_numpy(str), return_inverse=True)
        values = rows["daily_return"].to_numpy()
        n = np.bincount(at)
        moves = np.zeros((len(names), HALF_YEAR), np.float32)
        moves[at, rows["day"]] = values - (np.bincount(at, values) / n)[at]
        enough = (n >= LEAST_RETURNS) & (np.abs(moves).max(1) > 1e-9)
        signs = (moves[enough] @ planes > 0).reshape(-1, BANDS, SIGNS)
        half = int(rows["half"].iloc[0])
        bands = (signs @ (1 << np.arange(SIGNS))) + (np.arange(BANDS) << SIGNS) + (half << 32)
        return pd.DataFrame({"ticker": names[enough], "half": half, "keys": pd.Series(list(bands), dtype=object)})

    day = F.unix_date("stock_date")
    placed = returns.select(
        "ticker", "daily_return", F.pmod(day, F.lit(HALF_YEAR)).alias("day"), F.floor(day / HALF_YEAR).alias("half"),
        F.pmod(F.xxhash64("ticker"), F.lit(-(-tickers // GROUP))).alias("_group"),
    )
    return placed.groupBy("half", "_group").applyInPandas(keys, "ticker STRING, half LONG, keys ARRAY<LONG>")


def candidate_pairs(halves: DataFrame) -> DataFrame:
    """Pairs of tickers that share a key in a half year in which they also
    agree on most signs; ``halves`` as from :func:`half_year_keys`."""
    keys = halves.select("ticker", "half", F.explode("keys").alias("key"))
    shared = keys.join(keys.groupBy("key").count().where("count > 1").select("key"), "key", "left_semi")
    a, b = (shared.select("key", "half", F.col("ticker").alias(f"ticker_{s}")) for s in "ab")
    pairs = a.join(b.drop("half"), "key").where("ticker_a < ticker_b").select("ticker_a", "ticker_b", "half").distinct()
    for s in "ab":
        pairs = pairs.join(halves.select(F.col("ticker").alias(f"ticker_{s}"), "half", F.col("keys").alias(s)), [f"ticker_{s}", "half"])
    # Band and half are the same on both sides, so only signs differ.
    differing = F.expr("aggregate(zip_with(a, b, (x, y) -> bit_count(x ^ y)), 0, (sum, n) -> sum + n)")
    return pairs.where(differing <= MOST_DIFFERING * SIGNS * BANDS).select("ticker_a", "ticker_b").distinct()


def closely_moving_pairs(returns: DataFrame, least: float = 0.9, common: int = 250) -> DataFrame:
    """Pairs of tickers whose daily returns correlate by ``least`` or more on
    at least ``common`` days that both have: ``ticker_a`` < ``ticker_b``,
    ``common_days`` and ``correlation``, both exact.

    ``returns`` has ``ticker``, ``stock_date`` and ``daily_return``, once a
    day.  A few pairs near the limits may be missing, the more so if they
    share little more than one half year; none is given that doesn't
    qualify.  Constant returns correlate with nothing.
    """
    known = materialize(returns.where("daily_return IS NOT NULL").select("ticker", "stock_date", "daily_return"))
    halves = materialize(half_year_keys(known, max(known.select("ticker").distinct().count(), 1)))
    pairs = materialize(candidate_pairs(halves))
    one, other = (known.select(F.col("ticker").alias(f"ticker_{s}"), "stock_date", F.col("daily_return").alias(s)) for s in "ab")
    both = pairs.join(one, "ticker_a").join(other, ["ticker_b", "stock_date"])
    # Constant series have no correlation: NULL, or NaN from rounding.
    found = both.groupBy("ticker_a", "ticker_b").agg(F.count("*").alias("common_days"), F.nanvl(F.corr("a", "b"), F.lit(None)).alias("correlation"), *[(F.max(s) > F.min(s)).alias(f"_{s}") for s in "ab"])
    return found.where((F.col("common_days") >= common) & (F.col("correlation") >= least) & F.col("_a") & F.col("_b")).drop("_a", "_b")
