"""Date expressions: integer dates, month arithmetic and period starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_date(c: ColumnOrName) -> Column:
    """Read a ``yyyyMMdd`` integer as a date.

    NULL, 0, a value whose decimal text is not 8 characters long, and a value
    that is not a real calendar date (such as 20210229) all give NULL.  The
    date is assembled from its integer parts, without formatting or parsing
    text; every part is clamped into range before ``make_date`` sees it, so
    the expression never raises, whatever the session's ANSI setting.
    """
    raw = _col(c)
    year = F.call_function("div", raw, F.lit(10000))
    month = F.pmod(F.call_function("div", raw, F.lit(100)), F.lit(100))
    day = F.pmod(raw, F.lit(100))
    first = F.make_date(
        F.least(F.greatest(year, F.lit(1)), F.lit(9999)).cast("int"),
        F.least(F.greatest(month, F.lit(1)), F.lit(12)).cast("int"),
        F.lit(1),
    )
    valid = (
        raw.between(F.lit(10000000), F.lit(99999999))
        & month.between(F.lit(1), F.lit(12))
        & (day >= F.lit(1))
        & (day <= F.dayofmonth(F.last_day(first)))
    )
    return F.when(valid, F.date_add(first, (day - F.lit(1)).cast("int")))


def is_eight_digits(c: ColumnOrName) -> Column:
    """True when the integer's decimal text has exactly 8 characters."""
    raw = _col(c)
    return raw.between(F.lit(10000000), F.lit(99999999)) | raw.between(F.lit(-9999999), F.lit(-1000000))


def date_to_int(c: ColumnOrName) -> Column:
    """A date written back as a ``yyyyMMdd`` integer; NULL stays NULL."""
    d = _col(c)
    return (F.year(d) * F.lit(10000) + F.month(d) * F.lit(100) + F.dayofmonth(d)).cast("int")


def months_between_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar month boundaries crossed from ``start`` to ``end``.

    Jan 31 to Feb 1 is 1 and Jan 1 to Jan 31 is 0, unlike ``months_between``.
    """
    a, b = _col(start), _col(end)
    return ((F.year(b) - F.year(a)) * F.lit(12) + F.month(b) - F.month(a)).cast("int")


def month_start(c: ColumnOrName) -> Column:
    """First day of the month, kept as a date."""
    return F.trunc(_col(c), "month")


def year_start(c: ColumnOrName) -> Column:
    """January 1 of the year, kept as a date."""
    return F.trunc(_col(c), "year")
