"""Reply documents that land in a folder, one file for each request."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.sources.store import TableStore
from tickerlake.streaming.runner import run_available

FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
REPLIES_TABLE = "bronze.price_replies"
# <fetch_id>_<ticker, URL-encoded>.json
FILE_NAME = r"([0-9]+)_([^/]*)\.json$"


def _replies(files: DataFrame, content: Column) -> DataFrame:
    return files.select(
        F.regexp_extract("path", FILE_NAME, 1).try_cast("bigint").alias("fetch_id"),
        F.url_decode(F.regexp_extract("path", FILE_NAME, 2)).alias("ticker"),
        content.cast("string").alias("body"),
    ).where("fetch_id IS NOT NULL")


def load_reply_documents(store: TableStore, folder: str, table: str = REPLIES_TABLE) -> DataFrame:
    """Add the documents in ``folder`` that were not loaded before to the
    reply table (``fetch_id``, ``ticker``, ``body``) and return it.

    A file is named ``<fetch_id>_<ticker>.json``, the ticker URL-encoded; its
    whole content is the body, whatever it holds.  Other files are ignored.
    Files that were loaded are remembered beside the table and not read
    again, so a file must be complete when it appears.
    """
    files = store.spark.readStream.schema(FILE_SCHEMA).format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
    run_available(_replies(files, F.col("content")), f"{store.root}/progress/{table}", lambda batch, number: store.append_once(table, batch, f"batch-{number}"))
    empty = _replies(store.empty_files(folder), F.lit(""))
    if store.exists(table):
        empty = empty.join(store.read(table), "fetch_id", "left_anti")
    if not store.exists(table) or not empty.isEmpty():
        store.append_once(table, empty, f"empty-{uuid.uuid4().hex}")
    return store.read(table)
