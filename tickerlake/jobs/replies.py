"""Jobs over the landed quote-service replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.jobs.inputs import Tables
from tickerlake.operators.inventory import field_inventory
from tickerlake.operators import replies
from tickerlake.operators.reshape import explode_series, flatten_metadata
from tickerlake.sources.payloads import distinct_replies, parse_replies
from tickerlake.sources.store import TableStore


def run_payload_series_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reply's daily series as (fetch_id, ticker, variable,
    value_type, value) observations, texts as written."""
    parsed = parse_replies(distinct_replies(Tables(spark, data_dir).payloads())).where("has_series")
    return explode_series(parsed)


def run_payload_metadata_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reply's metadata section as five named text fields."""
    parsed = parse_replies(distinct_replies(Tables(spark, data_dir).payloads())).where("has_meta")
    return flatten_metadata(parsed)


def run_payload_status_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reply marked active, inactive or reject."""
    return replies.reply_status(Tables(spark, data_dir).payloads())


def run_payload_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies that cannot be loaded or carry no prices, written to their
    own table so their tickers can be fetched again."""
    store = TableStore.fresh(spark, "payload_rejects")
    return store.overwrite("bronze.payload_rejects", replies.reply_rejects(Tables(spark, data_dir).payloads()))


def run_payload_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every listed symbol, its latest reply and what that reply holds."""
    t = Tables(spark, data_dir)
    return replies.fetch_status(t.listing(), t.payloads())


def run_payload_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations a ticker's newest reply added, dropped or revised."""
    return replies.revision_diff(Tables(spark, data_dir).payloads())


def run_reply_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the landed replies and when it was seen."""
    return field_inventory(Tables(spark, data_dir).payloads())
