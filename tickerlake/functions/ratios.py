"""Ratios that are NULL on a NULL operand or a zero divisor, never an error,
and decimal means rounded half up."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlake.schemas import MEAN_TYPE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double; NULL when either is NULL or the
    denominator is zero."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(den != 0, F.try_divide(num, den))


def percent_change(base, value) -> Column:
    """(value - base) / base * 100, the difference taken exactly in decimals."""
    return safe_ratio(_col(value) - _col(base), base) * F.lit(100.0)


def percent_deviation(value, reference) -> Column:
    """Percentage distance of ``value`` from ``reference``:
    (value - reference) / reference * 100."""
    return safe_ratio(_col(value) - _col(reference), reference) * F.lit(100.0)


def simple_return(previous, current) -> Column:
    """current / previous - 1 as a double; NULL on NULL or a zero previous."""
    return safe_ratio(current, previous) - F.lit(1.0)


def decimal_mean(total, count, type_: str = MEAN_TYPE) -> Column:
    """total / count rounded half up (away from zero) to the scale of
    ``type_``; NULL when ``count`` is zero or NULL.

    ``total`` has two decimals.  The division is done in whole numbers, so
    the result is exact for groups of any size.
    """
    scale = int(type_.rstrip(")").split(",")[1])
    cents = (_col(total).cast("decimal(30,2)") * 100).cast("decimal(32,0)")
    n = _col(count).cast("decimal(20,0)")
    half = F.when(cents < 0, -n).otherwise(n)
    units = F.call_function("div", cents * F.lit(Decimal(2 * 10 ** (scale - 2))) + half, n * 2)
    return F.when(n > 0, (units.cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(type_))
