"""Generic data-quality operators.

Each returns the offending rows (or a value profile) of any table, so a
check is an ordinary DataFrame that can be counted, shown or written.
Checks over several columns of one table read it once: the columns are
turned into (column, value) rows inside the scan's stage, and profiles are
pre-aggregated before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import is_eight_digits, parse_int_date
from starmill.operators.cleanse import repaired_amount_and_price


def _melt(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One (column_name, value) row per input row and column, values as text."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(F.inline(entries))


def bad_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or occur more than once, with their row counts.

    All NULL keys form one row.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col(key).isNull() | (F.col("row_count") > 1))


def untrimmed_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct (column, value) whose value starts or ends with a space (U+0020).

    The built-in equality would ignore trailing spaces in some engines; the
    explicit prefix and suffix tests catch both ends.
    """
    melted = _melt(df, cols)
    v = F.col("value")
    return melted.where(v.startswith(" ") | v.endswith(" ")).distinct()


def value_domain(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct (column, value) with their row counts, NULL included."""
    return _melt(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def null_or_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL or below 0 (0 passes)."""
    return df.where(F.col(col).isNull() | (F.col(col) < F.lit(0)))


def inverted_intervals(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose end comes before their start; a NULL bound passes."""
    return df.where(F.col(end) < F.col(start))


def _melt_typed(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """One (column_name, key, value) row per input row and column, values
    keeping their type; made inside the scan's stage, so the table is read
    once whatever the number of columns."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(key).alias(key), F.col(c).alias("value")) for c in cols])
    return df.select(F.inline(entries))


def is_invalid_int_date(v: Column, lo: int, hi: int) -> Column:
    """True for an integer that cannot be a valid ``yyyyMMdd`` date in [lo, hi]; NULL passes."""
    bad = (v <= F.lit(0)) | ~is_eight_digits(v) | (v > F.lit(hi)) | (v < F.lit(lo)) | parse_int_date(v).isNull()
    return v.isNotNull() & bad


def is_outside(v: Column, lo: dt.date, hi: dt.date) -> Column:
    """True for a date before ``lo`` or after ``hi``; NULL stays NULL."""
    return (v < F.lit(lo)) | (v > F.lit(hi))


def is_out_of_order(first: str, later: Sequence[str]) -> Column:
    """True where ``first`` is after any of ``later``; a NULL comparison is false."""
    return any_of([F.col(first) > F.col(c) for c in later])


def breaks_amount_rule(amount: str, qty: str, price: str) -> Column:
    """True where a part is NULL or <= 0, or the amount isn't quantity times price (no absolute value)."""
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    return a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0) | (a.cast("long") != q.cast("long") * p.cast("long"))


def any_of(conditions: Sequence[Column]) -> Column:
    """True where any condition is true; one that is NULL counts as false."""
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions])


def invalid_int_dates(df: DataFrame, cols: Sequence[str], key: str, lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """Integer ``yyyyMMdd`` values that cannot be valid dates: <= 0, not 8
    digits, outside [lo, hi] or not a real calendar date.  NULL passes; 0 is
    shown as NULL."""
    v = F.col("value")
    return _melt_typed(df, cols, key).where(is_invalid_int_date(v, lo, hi)).select(
        "column_name", key, F.nullif(v, F.lit(0)).alias("raw_value")
    )


def dates_out_of_range(df: DataFrame, cols: Sequence[str], key: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """Dates before ``lo`` or after ``hi``; NULL passes."""
    v = F.col("value")
    return _melt_typed(df, cols, key).where(is_outside(v, lo, hi)).select("column_name", key, "value")


def dates_out_of_order(df: DataFrame, first: str, later: Sequence[str]) -> DataFrame:
    """Rows where ``first`` is after any of ``later``; a NULL comparison is false."""
    return df.where(is_out_of_order(first, later))


def implausible_dates(df: DataFrame, col: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """Distinct dates before ``lo`` or after ``hi``; NULL passes."""
    return df.where(is_outside(F.col(col), lo, hi)).select(col).distinct()


def malformed_ids(df: DataFrame, col: str, required: str = "_") -> DataFrame:
    """Distinct ids that are NULL, padded with spaces or lack ``required``."""
    v = F.col(col)
    return df.where(v.isNull() | v.startswith(" ") | v.endswith(" ") | ~v.contains(required)).select(col).distinct()


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that occur in more than one row, with their counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") > 1)


def orphan_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows where any of the dimension keys is NULL (unmatched on load)."""
    cond: Column | None = None
    for k in keys:
        cond = F.col(k).isNull() if cond is None else cond | F.col(k).isNull()
    return df.where(cond)


def inconsistent_amounts(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, quantity, price) triples that break the amount rule
    (any part NULL or <= 0, or amount unequal to quantity times price, no
    absolute value), beside the values the repair gives them."""
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    triples = df.where(breaks_amount_rule(amount, qty, price)).select(amount, qty, price).distinct()
    fixed = repaired_amount_and_price(a, q, p, "new_" + amount, "new_" + price)
    return triples.select(amount, qty, price, *[c.alias(n) for n, c in fixed.items()])


def mapping_preview(df: DataFrame, col: str, rule) -> DataFrame:
    """Each distinct raw value of ``col`` beside ``rule(value)``, its
    standardised form (``rule`` maps a Column to a Column)."""
    return df.select(F.col(col).alias("raw_value")).distinct().select("raw_value", rule(F.col("raw_value")).alias("clean_value"))


def key_preview(df: DataFrame, col: str, rule) -> DataFrame:
    """Every row's raw key beside ``rule(key)``, repeats kept."""
    return df.select(F.col(col).alias("raw_key"), rule(F.col(col)).alias("clean_key"))


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """All rows of ``parts`` (same columns), matched by name."""
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
