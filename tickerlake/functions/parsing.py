"""Typing of raw text: ISO dates and plain decimal numbers.

Both parsers return NULL for text they cannot read and never raise, whatever
the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlake.schemas import PRICE_TYPE

# A calendar date written exactly as yyyy-mm-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A plain decimal number: optional minus sign, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_date(text) -> Column:
    """True when ``text`` is a valid calendar date written as yyyy-mm-dd."""
    return iso_date(text).isNotNull()


def iso_date(text) -> Column:
    """Read yyyy-mm-dd text as a DATE; slashes, impossible days and any other
    form give NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def is_plain_decimal(text) -> Column:
    """True when ``text``, trimmed of spaces, is a plain decimal number."""
    return F.trim(_col(text)).rlike(PLAIN_DECIMAL_PATTERN)


def plain_decimal(text, type_: str = PRICE_TYPE) -> Column:
    """Read trimmed text as a decimal, rounding half up to the type's scale.

    ``NaN``, empty text, ``-``, ``n/a``, a decimal comma or any other text that
    is not a plain decimal number gives NULL, as does a value too large for
    the type.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast(type_))
