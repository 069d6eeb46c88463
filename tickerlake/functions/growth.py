"""Tables whose rows gain columns over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType


def grown_schema(schema: StructType, rows: StructType) -> StructType:
    """``schema`` and after it the columns that only ``rows`` has.  A column
    of another type is rejected, as old and new files could not be read
    together; only decimals may differ in their digits."""
    known = {f.name: f.dataType for f in schema}
    changed = [f.name for f in rows if f.name in known and known[f.name] != f.dataType and not isinstance(f.dataType, DecimalType)]
    if changed:
        raise ValueError(f"columns {changed} have another type than in the stored table")
    return StructType([*schema.fields, *(f for f in rows if f.name not in known)])


def fitted(rows: DataFrame, schema: StructType) -> DataFrame:
    """``rows`` with the columns and types of ``schema`` in order, NULL where
    they lack one."""
    return rows.select(*[(F.col(f"`{f.name}`") if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
