"""Headered delimited files, read as declared text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.schemas import LISTING_SCHEMA


def read_delimited(
    spark: SparkSession,
    uri: str,
    sep: str = ",",
    schema: str = LISTING_SCHEMA,
    options: dict | None = None,
) -> DataFrame:
    """Read a headered delimited file with a declared all-text schema.

    Quoted separators, line breaks and doubled quotes stay inside their field
    and empty fields become NULL.
    ``options`` passes storage or parser settings through to the reader, so
    any Hadoop-compatible URI works.  No schema is inferred.
    """
    reader = spark.read.schema(schema).option("header", True).option("sep", sep)
    reader = reader.option("mode", "PERMISSIVE").option("enforceSchema", False)
    reader = reader.option("escape", '"').option("multiLine", True)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.csv(uri)
