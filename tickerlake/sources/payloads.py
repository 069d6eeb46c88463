"""Landed quote-service replies: de-duplication, choice of the latest reply
per ticker and classification of each reply's content.

Bodies can be large, so choices are made on the narrow key columns first
and only the chosen replies are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.json_sections import is_json_object, parse_reply
from tickerlake.schemas import META_SECTION, SERIES_SECTION


def distinct_replies(payloads: DataFrame) -> DataFrame:
    """One row per fetch_id; replies landed twice are identical copies.

    Bodies are large, so the repeated ids are found without them and only
    the replies that landed more than once are grouped."""
    repeated = payloads.groupBy("fetch_id").count().where("count > 1").select("fetch_id")
    once = payloads.join(repeated, "fetch_id", "left_anti")
    return once.unionByName(payloads.join(repeated, "fetch_id", "left_semi").dropDuplicates(["fetch_id"]))


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add the parsed reply ``_reply`` and the flags ``is_object``,
    ``has_meta`` and ``has_series``."""
    parsed = replies.withColumn("_reply", parse_reply("body"))
    obj = is_json_object("body")
    return parsed.withColumns(
        {
            "is_object": obj,
            "has_meta": obj & F.col("_reply")[META_SECTION].isNotNull(),
            "has_series": obj & F.col("_reply")[SERIES_SECTION].isNotNull(),
        }
    )


def latest_per_ticker(replies: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """The latest reply of each ticker: largest fetched_at, then fetch_id.

    The choice is an aggregate over (ticker, fetched_at, fetch_id) only,
    which combines map-side however often one ticker was fetched; the
    chosen ids are then matched back to the full rows.  ``among`` restricts
    the candidates (for example to usable replies) and defaults to
    ``replies``.
    """
    cands = among if among is not None else replies
    chosen = cands.groupBy("ticker").agg(
        F.max(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id")
    )
    return distinct_replies(replies).join(chosen, ["ticker", "fetch_id"], "left_semi")


def latest_usable(payloads: DataFrame) -> DataFrame:
    """The latest reply of each ticker that is a JSON object with a daily
    series, parsed."""
    usable = parse_replies(payloads).where("has_series").select("ticker", "fetched_at", "fetch_id")
    return parse_replies(latest_per_ticker(payloads, among=usable))


def reply_outcome() -> F.Column:
    """Classification of a parsed reply: transport_error, unparsable,
    notice, partial or complete."""
    return (
        F.when(F.col("body").isNull(), F.lit("transport_error"))
        .when(~F.col("is_object"), F.lit("unparsable"))
        .when(F.col("has_meta") & F.col("has_series"), F.lit("complete"))
        .when(F.col("has_meta") | F.col("has_series"), F.lit("partial"))
        .otherwise(F.lit("notice"))
    )
