"""Column expressions: parsing of raw text, safe ratios, exact decimal means
and helpers for the nested JSON replies.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from tickerlake.functions.parsing import iso_date, is_iso_date, is_plain_decimal, plain_decimal
from tickerlake.functions.ratios import (
    decimal_mean,
    percent_change,
    percent_deviation,
    safe_ratio,
    simple_return,
)

__all__ = [
    "iso_date",
    "is_iso_date",
    "is_plain_decimal",
    "plain_decimal",
    "decimal_mean",
    "percent_change",
    "percent_deviation",
    "safe_ratio",
    "simple_return",
]
