"""Indicators over ordered bars: moving averages and their deviations,
intraday change, lagged returns, daily changes, daily returns and rolling
volatility.

Windows count rows, not calendar days, and an all-NULL bar takes a slot.
Per-ticker windows hold at most one row per trading day, so their tasks
stay small however large the table grows.  Windows over company names can
span many tickers; those run on the chunked sequences of
:mod:`tickerlake.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.ratios import decimal_mean, percent_change, percent_deviation, safe_ratio, simple_return
from tickerlake.operators.sequence import chunk_sequence, sequence_positions
from tickerlake.schemas import MA_FRAMES


def intraday_change(open_="open", close="close") -> Column:
    """(close - open) / open * 100 from the exact decimals; NULL on a NULL
    operand or a zero open."""
    return percent_change(open_, close)


def _moving_average_columns(w: Window, frames=MA_FRAMES) -> tuple[dict, dict]:
    """Columns for trailing means of ``close`` over ``w``.

    Each mean is a difference of running sums, (S[t] - S[t-n-1]) /
    (C[t] - C[t-n-1]) with S the running decimal sum and C the running
    count of non-NULL closes, so a row costs the same for a 2-row and a
    361-row frame.  The sums are exact decimals, so this equals the
    average over the frame.
    """
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = {
        "_s": F.coalesce(F.sum("close").over(run), F.lit(0).cast("decimal(30,2)")),
        "_c": F.count("close").over(run),
    }
    second = {}
    for ma, evo, n in frames:
        s_back = F.coalesce(F.lag("_s", n + 1).over(w), F.lit(0).cast("decimal(30,2)"))
        c_back = F.coalesce(F.lag("_c", n + 1).over(w), F.lit(0))
        second[ma] = decimal_mean(F.col("_s") - s_back, F.col("_c") - c_back)
    return first, second


def _with_deviations(df: DataFrame, frames=MA_FRAMES) -> DataFrame:
    return df.withColumns({evo: percent_deviation("close", ma) for ma, evo, _ in frames})


def moving_averages(bars: DataFrame, frames=MA_FRAMES, series: str = "ticker") -> DataFrame:
    """Per series in stock_date order: trailing means of the non-NULL closes
    over the current row and the preceding 1, 5, 30, 180 and 360 rows
    (rounded half up to 6 places, NULL when the frame has no close) and the
    percentage distance of close from each."""
    w = Window.partitionBy(series).orderBy("stock_date")
    first, second = _moving_average_columns(w, frames)
    out = bars.withColumns(first).withColumns(second).drop("_s", "_c")
    return _with_deviations(out, frames)


def moving_averages_global(named_bars: DataFrame, frames=MA_FRAMES, chunk_rows: int | None = None) -> DataFrame:
    """The same means over one sequence of all rows ordered by name (NULL
    first), stock_date and ticker, so a company's first rows also average
    the closes of the company before it.

    The sequence is cut into chunks with the largest frame as look-back,
    instead of one window over the whole table in a single task.
    """
    lookback = max(n for _, _, n in frames)
    pos = sequence_positions(named_bars, [], "stock_date", ["ticker"], outer_col="name")
    kwargs = {"chunk_rows": chunk_rows} if chunk_rows else {}
    chunked = chunk_sequence(pos, lookback, **kwargs)
    w = Window.partitionBy("_chunk").orderBy("_pos")
    first, second = _moving_average_columns(w, frames)
    out = chunked.withColumns(first).withColumns(second).where(~F.col("_copy"))
    out = out.drop("_s", "_c", "_pos", "_chunk", "_copy")
    return _with_deviations(out, frames)


def _name_sequence(named: DataFrame, lookback: int, chunk_rows: int | None) -> tuple[DataFrame, Window]:
    pos = sequence_positions(named, ["name"], "stock_date", ["ticker"])
    kwargs = {"chunk_rows": chunk_rows} if chunk_rows else {}
    chunked = chunk_sequence(pos, lookback, **kwargs)
    return chunked, Window.partitionBy("name", "_chunk").orderBy("_pos")


def _finish(df: DataFrame) -> DataFrame:
    return df.where(~F.col("_copy")).drop("_pos", "_chunk", "_copy")


def lagged_returns(named: DataFrame, lag: int = 5, base_lag: int = 1, chunk_rows: int | None = None) -> DataFrame:
    """Per name in (stock_date, ticker) order:
    (close - close ``lag`` rows back) / close ``base_lag`` rows back.
    NULL when fewer rows precede, an operand is NULL or the divisor is 0."""
    chunked, w = _name_sequence(named, max(lag, base_lag), chunk_rows)
    r = safe_ratio(F.col("close") - F.lag("close", lag).over(w), F.lag("close", base_lag).over(w))
    return _finish(chunked.withColumn("lagged_return", r))


def daily_changes(named: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Per name in (stock_date, ticker) order: close - previous row's close,
    exact in decimals; NULL for the first row or a NULL close."""
    chunked, w = _name_sequence(named, 1, chunk_rows)
    return _finish(chunked.withColumn("daily_change", F.col("close") - F.lag("close", 1).over(w)))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Per ticker in stock_date order: close / previous row's close - 1."""
    w = Window.partitionBy("ticker").orderBy("stock_date")
    return bars.withColumn("daily_return", simple_return(F.lag("close", 1).over(w), F.col("close")))


def rolling_volatility(bars: DataFrame, preceding: int = 30) -> DataFrame:
    """Per ticker: sample standard deviation of the non-NULL closes among
    the current and ``preceding`` previous rows; NULL below two closes."""
    w = Window.partitionBy("ticker").orderBy("stock_date").rowsBetween(-preceding, Window.currentRow)
    closes = F.col("close").cast("double")
    return bars.withColumn(
        "volatility_1m", F.when(F.count("close").over(w) >= 2, F.stddev_samp(closes).over(w))
    )
