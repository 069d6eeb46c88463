"""Data-quality checks on raw long rows, typed bars, the listing and the
loaded metadata.  Each check returns the offending rows or a per-key
report, so a load can be judged before it is refined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.parsing import iso_date, is_plain_decimal
from tickerlake.operators.parts import parts_of
from tickerlake.schemas import BAR_FIELDS, LISTING_SCHEMA

_LISTING_COLUMNS = [c.split()[0] for c in LISTING_SCHEMA.split(",")]


def raw_reason() -> F.Column:
    """Why a raw long row cannot be typed: ``bad_date`` for a variable that
    is not a valid yyyy-mm-dd date, else ``bad_value`` for present value
    text that is not a plain decimal; NULL for a usable row.  NULL values
    are padding, not errors."""
    return F.when(iso_date("variable").isNull(), F.lit("bad_date")).when(
        F.col("value").isNotNull() & ~is_plain_decimal("value"), F.lit("bad_value")
    )


def quarantine_raw_values(long: DataFrame) -> DataFrame:
    """Raw rows, repeats included, that cannot be typed, with a reason."""
    return long.withColumn("reason", raw_reason()).where(F.col("reason").isNotNull())


def raw_quality_report(long: DataFrame) -> DataFrame:
    """Per ticker: rows, NULL values, bad dates, bad values, exact repeated
    rows, (label, date) keys with conflicting non-NULL texts and rows with
    labels outside the five bar fields.

    The rows are dealt out once by ticker, label and date, so that a task
    groups a bounded number of them and a ticker holding a large share of the
    rows is spread.  Only sums for each ticker leave a task.
    """
    key = ["ticker", "value_type", "variable"]
    dealt = long.repartition(parts_of(long, 500_000), *key)
    distinct_rows = dealt.groupBy(*key, "value").agg(F.count(F.lit(1)).alias("_n"))
    reason = raw_reason()
    per_key = distinct_rows.groupBy(*key).agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("null_values"),
        F.sum(F.when(reason == "bad_date", F.col("_n")).otherwise(0)).alias("bad_dates"),
        F.sum(F.when(reason == "bad_value", F.col("_n")).otherwise(0)).alias("bad_values"),
        F.sum(F.col("_n") - 1).alias("repeated_rows"),
        F.when(F.count("value") >= 2, 1).otherwise(0).alias("conflicting_keys"),
        F.sum(F.when(~F.col("value_type").isin(list(BAR_FIELDS)), F.col("_n")).otherwise(0)).alias("other_labels"),
    )
    counts = [c for c in per_key.columns if c not in key]
    return per_key.groupBy("ticker").agg(*[F.sum(c).cast("long").alias(c) for c in counts])


def bar_sanity_rules(bars: DataFrame) -> DataFrame:
    """One row per bar and failed rule (ticker, stock_date, rule).

    Rules apply only where the values involved are present:
    ``nonpositive_price``, ``negative_volume``, ``zero_volume``,
    ``high_below_low``, ``outside_range``; a bar with all five measures
    NULL fails ``empty``.
    """
    o, c, h, lo, v = (F.col(x) for x in ("open", "close", "high", "low", "volume"))

    def holds(cond):
        return F.coalesce(cond, F.lit(False))

    empty = o.isNull() & c.isNull() & h.isNull() & lo.isNull() & v.isNull()
    nonpositive = holds(o <= 0) | holds(c <= 0) | holds(h <= 0) | holds(lo <= 0)
    outside = holds(o > h) | holds(o < lo) | holds(c > h) | holds(c < lo)
    rules = F.array(
        F.when(nonpositive, F.lit("nonpositive_price")),
        F.when(holds(v < 0), F.lit("negative_volume")),
        F.when(holds(v == 0), F.lit("zero_volume")),
        F.when(holds(h < lo), F.lit("high_below_low")),
        F.when(outside, F.lit("outside_range")),
        F.when(empty, F.lit("empty")),
    )
    failed = bars.select("ticker", "stock_date", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
    return failed


def listing_conflicts(listing: DataFrame) -> DataFrame:
    """Symbols on more than one listing line: lines, distinct lines (all
    columns compared, NULLs equal) and whether they disagree."""
    lines = listing.where(F.col("symbol").isNotNull()).groupBy(*_LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_symbol = lines.groupBy("symbol").agg(
        F.sum("_n").cast("long").alias("lines"), F.count(F.lit(1)).alias("distinct_lines")
    )
    return per_symbol.where(F.col("lines") > 1).withColumn("conflicting", F.col("distinct_lines") > 1)


def delisted_trading(bars: DataFrame, listing: DataFrame) -> DataFrame:
    """Bars dated after the latest valid delisting date of their symbol."""
    delisted = (
        listing.select("symbol", iso_date("delisting_date").alias("d"))
        .where(F.col("d").isNotNull() & F.col("symbol").isNotNull())
        .groupBy(F.col("symbol").alias("ticker"))
        .agg(F.max("d").alias("delisted_on"))
    )
    joined = bars.select("ticker", "stock_date").join(delisted, "ticker")
    return joined.where(F.col("stock_date") > F.col("delisted_on"))


def metadata_freshness(metadata: DataFrame, bars: DataFrame) -> DataFrame:
    """Active tickers: last refreshed date claimed by the metadata, latest
    bar and the days between them (negative when bars are newer)."""
    last_bar = bars.groupBy("ticker").agg(F.max("stock_date").alias("last_bar_date"))
    active = metadata.where(F.col("status") == "active").select(
        "ticker", iso_date("last_refreshed").alias("last_refreshed")
    )
    out = active.join(last_bar, "ticker", "left")
    return out.withColumn("lag_days", F.datediff("last_refreshed", "last_bar_date").cast("int"))
