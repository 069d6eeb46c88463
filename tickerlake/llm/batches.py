"""Whole texts in Arrow batches, and results kept in the shared folder."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.sources.library import find_library

# Rows handled at a time inside a task, so that long texts stay bounded.
SLICE_ROWS = 500


def map_texts(docs: DataFrame, keep: list[str], text: str, fields: str, fn: Callable[[list[bytes]], list[pa.Array]]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the columns ``fields`` (a DDL
    string) that ``fn`` makes from the texts.

    ``fn`` gets whole texts as UTF-8 bytes, a NULL text as empty bytes, and
    returns one Arrow array for each field.
    """
    find_library(docs.sparkSession)
    schema = StructType([docs.schema[c] for c in keep] + StructType.fromDDL(fields).fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *fn(part.columns[-1].to_pylist())], names=names)

    data = docs.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b"")).alias("_text"))
    return data.mapInArrow(run, schema)


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder of the session, which all executors share.

    A local session without one gets a temporary folder; a cluster must name
    its folder in ``spark.checkpoint.dir``.
    """
    find_library(spark)
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def keep(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared folder, so that a lost
    executor costs nothing and later steps don't compute it again."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
