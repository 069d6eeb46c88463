"""Reports over landed quote-service replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.reshape import explode_series
from tickerlake.schemas import SERIES_SECTION
from tickerlake.sources.payloads import distinct_replies, latest_per_ticker, parse_replies, reply_outcome


def reply_status(payloads: DataFrame) -> DataFrame:
    """(fetch_id, ticker, status) per distinct reply: active with both
    sections, inactive for a JSON object missing either, reject when the
    body is NULL or not a JSON object."""
    p = parse_replies(payloads)
    status = (
        F.when(F.col("has_meta") & F.col("has_series"), F.lit("active"))
        .when(F.col("is_object"), F.lit("inactive"))
        .otherwise(F.lit("reject"))
    )
    return p.select("fetch_id", "ticker", status.alias("status")).dropDuplicates(["fetch_id"])


def reply_rejects(payloads: DataFrame) -> DataFrame:
    """Distinct replies that are not a JSON object with both sections, with
    the reason: transport_error, unparsable, notice, no_metadata or
    no_series."""
    p = parse_replies(payloads)
    reason = (
        F.when(F.col("body").isNull(), F.lit("transport_error"))
        .when(~F.col("is_object"), F.lit("unparsable"))
        .when(~F.col("has_meta") & ~F.col("has_series"), F.lit("notice"))
        .when(~F.col("has_meta"), F.lit("no_metadata"))
        .when(~F.col("has_series"), F.lit("no_series"))
    )
    return p.select("fetch_id", "ticker", "fetched_at", reason.alias("reason")).where(F.col("reason").isNotNull()).dropDuplicates(["fetch_id"])


def fetch_status(listing: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per distinct listed symbol: its latest reply, the reply's outcome
    (missing, transport_error, unparsable, notice, partial, complete) and
    the number of distinct date keys in its series."""
    symbols = listing.where(F.col("symbol").isNotNull()).select(F.col("symbol").alias("ticker")).distinct()
    candidates = payloads.join(symbols, "ticker", "left_semi")
    latest = parse_replies(latest_per_ticker(candidates))
    series = F.col("_reply")[SERIES_SECTION]
    days = F.when(F.col("has_series"), F.size(F.array_distinct(F.map_keys(series))))
    found = latest.select("ticker", "fetch_id", "fetched_at", reply_outcome().alias("outcome"), days.alias("days"))
    out = symbols.join(found, "ticker", "left")
    return out.select(
        F.col("ticker").alias("symbol"),
        "fetch_id",
        "fetched_at",
        F.coalesce("outcome", F.lit("missing")).alias("outcome"),
        F.col("days").cast("int"),
    )


def revision_diff(payloads: DataFrame) -> DataFrame:
    """For tickers with two or more usable replies, the observations the
    latest reply added, dropped or revised against the one before it.

    The two replies are chosen on narrow key columns; only they are parsed
    and exploded again.
    """
    flags = parse_replies(payloads).where("has_series").select("ticker", "fetched_at", "fetch_id").distinct()
    w = Window.partitionBy("ticker").orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    ranked = flags.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= 2)
    pairs = ranked.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("ticker"))).where(F.col("_n") == 2)
    chosen = pairs.select("fetch_id", "_rank")
    bodies = distinct_replies(payloads.join(chosen, "fetch_id"))
    obs = explode_series(parse_replies(bodies), keep=("ticker", "_rank"))
    new = obs.where(F.col("_rank") == 1).select("ticker", "variable", "value_type", F.col("value").alias("new_value"), F.lit(True).alias("_in_new"))
    old = obs.where(F.col("_rank") == 2).select("ticker", "variable", "value_type", F.col("value").alias("old_value"), F.lit(True).alias("_in_old"))
    both = old.join(new, ["ticker", "variable", "value_type"], "full")
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("dropped"))
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), F.lit("revised"))
    )
    out = both.withColumn("change", change).where(F.col("change").isNotNull())
    return out.select("ticker", "variable", "value_type", "old_value", "new_value", "change")
