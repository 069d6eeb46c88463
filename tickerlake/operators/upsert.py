"""Keyed upserts and history replacement as DataFrame operations.

``MERGE`` semantics on tables without ``MERGE``: matched target rows take
every source column, unmatched source rows are inserted and nothing is
deleted.  Keys compare with plain equality, so a NULL key never matches
and is inserted again, as in SQL ``MERGE``.  The new table is the anti
join of the target with the source keys plus the source; the key side is
de-duplicated first and adaptive execution broadcasts it when small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.growth import fitted, grown_schema
from tickerlake.sources.store import ticker_list


class ConflictingKeysError(ValueError):
    """The source holds two different rows for one key."""


def conflicting_keys(source: DataFrame, keys: list[str]) -> DataFrame:
    """Non-NULL keys that the distinct rows of ``source`` repeat."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return source.distinct().where(cond).groupBy(*keys).count().where(F.col("count") > 1).select(*keys)


def check_unique_keys(source: DataFrame, keys: list[str]) -> None:
    """Raise :class:`ConflictingKeysError` when the source repeats a key
    with different rows; exact repeats are allowed."""
    bad = conflicting_keys(source, keys).limit(5).collect()
    if bad:
        raise ConflictingKeysError(f"source repeats keys {keys} with different rows, e.g. {[tuple(r) for r in bad]}")


def upsert(target: DataFrame, source: DataFrame, keys: list[str], check: bool = True) -> DataFrame:
    """New table: target rows whose key is not in the source, unchanged,
    plus the distinct source rows.  A column that only one side has is kept
    and NULL in the other's rows."""
    schema = grown_schema(target.schema, source.schema)
    target, src = fitted(target, schema), fitted(source, schema).distinct()
    if check:
        # Compute the source once: the check and the write both read it.
        src = src.checkpoint(eager=True)
        check_unique_keys(src, keys)
    kept = target.join(src.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(src)


def replace_histories(target: DataFrame, source: DataFrame, key: str = "ticker") -> DataFrame:
    """Replace each key's whole history: target rows of keys without source
    rows stay (with their repeats), every source row is added."""
    kept = target.join(ticker_list(source.select(key)), key, "left_anti")
    return kept.unionByName(source.select(*target.columns))
