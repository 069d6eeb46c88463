"""Which fields landed replies have, and since when."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.sources.library import find_library
from tickerlake.sources.payloads import distinct_replies

DAY = re.compile("[0-9]{4}-[0-9]{2}-[0-9]{2}")
KINDS = {dict: "object", list: "array", str: "text", bool: "boolean", int: "number", float: "number", type(None): "null"}


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def fields(body: str | None) -> dict[str, set[str]]:
    """The paths of a JSON object with the kinds of values found there; none
    if ``body`` is anything else.  Of repeated keys the last counts, elements
    of arrays have the key ``[]`` and all days are written ``<date>``."""
    try:
        top = json.loads(body or "", parse_constant=_no_number)
    except (ValueError, RecursionError):
        return {}
    found: dict[str, set[str]] = {}
    left = [("", top)] if isinstance(top, dict) else []
    while left:
        path, value = left.pop()
        parts = value.items() if isinstance(value, dict) else (("[]", part) for part in value)
        for key, part in parts:
            own = path + ("<date>" if DAY.fullmatch(key) else key)
            found.setdefault(own, set()).add(KINDS[type(part)])
            if isinstance(part, (dict, list)):
                left.append((f"{own} > ", part))
    return found


def field_inventory(payloads: DataFrame) -> DataFrame:
    """One row for each field of the replies that are JSON objects: ``path``
    (keys from the top), ``replies`` that have it, ``kinds`` of its values,
    ``first_seen`` and ``last_seen``.

    A reply is reduced to its few paths where it is read, so bodies don't
    travel; fields that are new need no change here."""
    find_library(payloads.sparkSession)

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                found = fields(batch.column(1)[at].as_py())
                seen = pa.repeat(batch.column(0)[at], len(found))
                yield pa.RecordBatch.from_arrays([seen, pa.array(found, pa.string()), pa.array([sorted(k) for k in found.values()], pa.list_(pa.string()))], names=["fetched_at", "path", "kinds"])

    rows = distinct_replies(payloads).select("fetched_at", "body").mapInArrow(paths, "fetched_at TIMESTAMP_NTZ, path STRING, kinds ARRAY<STRING>")
    kinds = F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("kinds")))), ",")
    return rows.groupBy("path").agg(F.count("*").alias("replies"), kinds.alias("kinds"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
