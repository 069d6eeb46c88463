"""Parsing of quote-service replies with a declared schema.

Dates are JSON object keys, so inferring a schema would create one column
per date; the reply is always read as maps.  A key repeated inside one JSON
object counts at its last occurrence, independent of the session's map-key
policy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlake.schemas import META_SECTION, SERIES_SECTION

CORRUPT_FIELD = "_unreadable"

REPLY_JSON_SCHEMA = (
    f"`{META_SECTION}` MAP<STRING, STRING>, "
    f"`{SERIES_SECTION}` MAP<STRING, MAP<STRING, STRING>>, "
    f"{CORRUPT_FIELD} STRING"
)


def parse_reply(body) -> Column:
    """Struct of the two sections plus the raw text when the body is not a
    readable JSON object."""
    b = F.col(body) if isinstance(body, str) else body
    return F.from_json(b, REPLY_JSON_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT_FIELD, "mode": "PERMISSIVE"})


def is_json_object(body) -> Column:
    """True when ``body`` is one complete JSON object with nothing after it,
    whatever its sections hold.  As the only element of an array it must
    give an array of one."""
    b = F.col(body) if isinstance(body, str) else body
    alone = F.size(F.from_json(F.concat(F.lit("["), b, F.lit("]")), "array<string>")) == 1
    return F.coalesce(b.rlike(r"^\s*\{") & alone, F.lit(False))


def last_wins_entries(map_col) -> Column:
    """Entries of a small map as ``array<struct<key, value>>`` keeping, for
    a key that occurs more than once, only its last occurrence.  Quadratic
    in the map size, meant for the few fields of one day."""
    m = F.col(map_col) if isinstance(map_col, str) else map_col
    keys = F.map_keys(m)
    return F.filter(
        F.map_entries(m),
        lambda e, i: ~F.exists(F.slice(keys, i + 2, F.greatest(F.size(keys), F.lit(1))), lambda k: k == e["key"]),
    )


def has_repeated_keys(map_col) -> Column:
    """True when a parsed JSON object repeated one of its keys."""
    m = F.col(map_col) if isinstance(map_col, str) else map_col
    return F.size(F.array_distinct(F.map_keys(m))) < F.size(m)
