"""Numeric expressions: truncating division, exact rounding and labels."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str

MONEY = DecimalType(20, 2)
WIDE = DecimalType(38, 0)

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Integer division truncated toward zero (-7 div 2 is -3); NULL on a zero divisor."""
    return F.call_function("div", _col(numerator), F.nullif(_col(denominator), F.lit(0)))


def safe_int(c: ColumnOrName) -> Column:
    """Narrow a long to int, giving NULL rather than an overflow error."""
    v = _col(c)
    return F.when(v.between(F.lit(INT_MIN), F.lit(INT_MAX)), v.cast("int"))


def decimal2(c: ColumnOrName) -> Column:
    """Present a whole number as a two-decimal number."""
    return _col(c).cast(MONEY)


def ratio_hundredths(numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 100) -> Column:
    """``numerator * scale / denominator`` rounded half away from zero to two places.

    Computed on 38-digit integers, so the rounding is exact (no binary
    floating point) and agrees with any engine that rounds the same way.
    NULL when the denominator is 0 or NULL.
    """
    n = _col(numerator).cast(WIDE) * F.lit(scale * 100)
    d = F.nullif(_col(denominator).cast(WIDE), F.lit(0))
    magnitude = F.call_function("div", F.abs(n) * F.lit(2) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when(F.signum(n) * F.signum(d) < 0, -magnitude).otherwise(magnitude)
    return (signed.cast(WIDE) * F.lit(Decimal("0.01"))).cast(MONEY)


def percent_label(c: ColumnOrName) -> Column:
    """A two-decimal number as text with a trailing ``' %'``, e.g. ``'982.00 %'``."""
    return F.concat(_col(c).cast(MONEY).cast("string"), F.lit(" %"))
