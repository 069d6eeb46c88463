"""Comparing large tables without moving their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _fingerprint(columns: list[str]) -> list[Column]:
    """Number of rows and the sums of two hashes of each row.  Spark's hash
    passes over NULL, so the places of NULLs are hashed too."""
    cells = [*columns, *[F.col(c).isNull() for c in columns]]
    hashes = [F.xxhash64(F.lit(1), *cells), F.xxhash64(F.lit(2), *reversed(cells))]
    return [F.count(F.lit(1)), *[F.sum(h.cast("decimal(20,0)")) for h in hashes]]


def differing_keys(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` whose rows, with repeats, aren't the same in
    ``a`` and ``b``, which have the same columns.

    Each task adds up the fingerprints of its rows, so only one row for each
    key leaves it."""
    sums = [df.groupBy(key).agg(F.struct(*_fingerprint(a.columns)).alias("_sums")) for df in (a, b)]
    return sums[0].unionByName(sums[1]).groupBy(key, "_sums").count().where("count = 1").select(key).distinct()


def count_differences(a: DataFrame, b: DataFrame, key: str) -> int:
    """Number of rows, with repeats, that only one of ``a`` and ``b`` has.
    Only the rows of differing keys are compared one by one."""
    keys = differing_keys(a, b, key).withColumnRenamed(key, "_key")
    if keys.isEmpty():
        return 0
    one, other = (df.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_semi") for df in (a, b))
    return one.exceptAll(other).unionAll(other.exceptAll(one)).count()
