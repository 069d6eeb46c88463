"""Refinement of raw long rows into cleaned daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.functions.growth import fitted, grown_schema
from tickerlake.functions.parsing import iso_date
from tickerlake.operators.parts import parts_of
from tickerlake.operators.reshape import pivot_bars
from tickerlake.schemas import BAR_COLUMNS


def first_observed_dates(long: DataFrame) -> DataFrame:
    """Each ticker's earliest valid date holding any non-NULL value text
    (``NaN`` and ``-`` count too).  Tickers with only NULL values give no
    row.  A partial minimum, so a ticker with many rows is no hot spot."""
    return (
        long.where(F.col("value").isNotNull())
        .select("ticker", iso_date("variable").alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy("ticker")
        .agg(F.min("d").alias("first_date"))
    )


def trim_leading(pivoted: DataFrame, keep_first: bool = False) -> DataFrame:
    """Keep each ticker's bars strictly after its first observed day (on or
    after it with ``keep_first``), all-NULL bars included.

    ``pivoted`` is the output of :func:`pivot_bars`, whose ``_values`` count
    marks observed days, so the raw rows are scanned once.  The boundary is
    a per-ticker window over bars, at most one row per trading day.
    """
    w = Window.partitionBy("ticker")
    first = F.min(F.when(F.col("_values") > 0, F.col("stock_date"))).over(w)
    kept = pivoted.withColumn("_first", first)
    cond = (F.col("stock_date") >= F.col("_first")) if keep_first else (F.col("stock_date") > F.col("_first"))
    return kept.where(cond).select(*BAR_COLUMNS, *[c for c in pivoted.columns if c not in (*BAR_COLUMNS, "_values")])


def bars_from_long(long: DataFrame, keep_first: bool = False, more: dict[str, str] | None = None) -> DataFrame:
    """Typed, trimmed daily bars from raw long rows; ``more`` as in
    :func:`pivot_bars`."""
    return trim_leading(pivot_bars(long, more), keep_first)


def bars_with_new(bars: DataFrame, long: DataFrame, more: dict[str, str] | None = None) -> DataFrame:
    """``bars`` after an upsert, by ticker and day, of those that the raw rows
    ``long`` give (see :func:`bars_from_long`).  A column that only one side
    has is kept and NULL in the other's rows.

    Stored bars and raw rows are dealt out by ticker once.  Windows over a
    ticker then trim its new bars and find the days that they replace."""
    parts = max(parts_of(bars), parts_of(long, 1_000_000))
    pivoted = pivot_bars(long.repartition(parts, "ticker"), more)
    schema = grown_schema(bars.schema, pivoted.drop("_values").schema)
    marked = StructType([*schema.fields]).add("_new", "boolean").add("_seen", "date")
    seen = F.when(F.col("_values") > 0, F.col("stock_date"))
    new = fitted(pivoted.withColumns({"_new": F.lit(True), "_seen": seen}), marked)
    both = fitted(bars.repartition(parts, "ticker"), marked).unionByName(new)
    series = Window.partitionBy("ticker").orderBy("stock_date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fresh = F.coalesce(F.col("_new") & (F.col("stock_date") > F.min("_seen").over(series)), F.lit(False))
    # NULL keys match nothing; new bars have a day.
    replaced = F.max("_fresh").over(Window.partitionBy("ticker", "stock_date")) & F.col("ticker").isNotNull()
    placed = both.withColumn("_fresh", fresh).withColumn("_replaced", replaced)
    return placed.where(F.col("_fresh") | (F.col("_new").isNull() & ~F.col("_replaced"))).select(*schema.names)


def reconcile_bars(old_bars: DataFrame, new_bars: DataFrame, raw: DataFrame) -> DataFrame:
    """Per (ticker, stock_date) of the tickers that have both old bars and
    ``raw`` rows (which may give no new bars), where the two bar sets differ: ``only_old``, ``only_new`` or ``changed`` (any
    measure differs, NULLs equal to each other)."""
    common = old_bars.select("ticker").distinct().join(raw.select("ticker").distinct(), "ticker")
    old = old_bars.join(common, "ticker", "left_semi").select(
        "ticker", "stock_date", *[F.col(m).alias(f"_o_{m}") for m in ("open", "close", "high", "low", "volume")],
        F.lit(True).alias("_in_old"),
    )
    new = new_bars.join(common, "ticker", "left_semi").select(
        "ticker", "stock_date", *[F.col(m).alias(f"_n_{m}") for m in ("open", "close", "high", "low", "volume")],
        F.lit(True).alias("_in_new"),
    )
    both = old.join(new, ["ticker", "stock_date"], "full")
    same = None
    for m in ("open", "close", "high", "low", "volume"):
        c = F.col(f"_o_{m}").eqNullSafe(F.col(f"_n_{m}"))
        same = c if same is None else same & c
    status = (
        F.when(F.col("_in_new").isNull(), F.lit("only_old"))
        .when(F.col("_in_old").isNull(), F.lit("only_new"))
        .when(~same, F.lit("changed"))
    )
    return both.select("ticker", "stock_date", status.alias("status")).where(F.col("status").isNotNull())
