"""Cleansing operators: each takes a DataFrame and returns a DataFrame.

They are the building blocks of the silver jobs and are usable on any
table; column names, vocabularies and dates are parameters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions import int_div, map_aliases, map_codes, normalize_key, parse_int_date, safe_int, strip_marker
from starmill.operators.ordered import distributed_lead


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (give the newest first).

    Rows with a NULL key are dropped.  Spark plans the row-number filter as a
    group limit that also runs before the shuffle, so a key holding a large
    share of the rows is cut down to one row per input partition before it
    is exchanged.
    """
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.where(not_null)
        .withColumn("_rank_in_key", F.row_number().over(w))
        .where(F.col("_rank_in_key") == F.lit(1))
        .drop("_rank_in_key")
    )


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip spaces at both ends of each column in ``cols``."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def standardize_codes(df: DataFrame, col: str, mapping: Mapping[str, Sequence[str]], default: str = "n/a") -> DataFrame:
    """Closed vocabulary on the trimmed, upper-cased value; others become ``default``."""
    return df.withColumn(col, map_codes(col, mapping, default))


def standardize_aliases(df: DataFrame, col: str, mapping: Mapping[str, Sequence[str]], blank: str = "n/a") -> DataFrame:
    """Open vocabulary: aliases map to labels, blanks to ``blank``, the rest is trimmed."""
    return df.withColumn(col, map_aliases(col, mapping, blank))


def split_key(df: DataFrame, col: str, category_col: str = "cat_id", prefix_len: int = 5) -> DataFrame:
    """Split a compound product key: the first ``prefix_len`` characters, with
    ``-`` changed to ``_``, become ``category_col``; from ``prefix_len + 2`` on
    it stays in ``col`` as the product number."""
    raw = F.col(col)
    return df.withColumns(
        {
            category_col: F.replace(F.substring(raw, 1, prefix_len), F.lit("-"), F.lit("_")),
            col: F.substring(raw, prefix_len + 2, 1 << 30),
        }
    )


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a default per column; other values, negatives too, stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def close_validity(
    df: DataFrame, keys: Sequence[str], start: str, end: str, tiebreak: Sequence[str] = (), *, partitions: int | None = None
) -> DataFrame:
    """Rebuild validity ends: the day before the next version's start, NULL for
    the last version of each key (NULL keys form one group).  The source end
    date is discarded.  Versions are ordered by their full start time, NULL
    first.  A key with very many versions doesn't fill one task; see
    :func:`distributed_lead`, also for ``partitions``.
    """
    order = [F.col(start).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tiebreak]]
    led = distributed_lead(df, keys, order, start, "_next_start", partitions=partitions)
    return led.withColumn(end, F.date_sub(F.col("_next_start").cast("date"), 1)).drop("_next_start")


def parse_int_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Read ``yyyyMMdd`` integer columns as dates; invalid values become NULL."""
    return df.withColumns({c: parse_int_date(c) for c in cols})


def reconcile_amounts(df: DataFrame, amount: str = "sls_sales", qty: str = "sls_quantity", price: str = "sls_price") -> DataFrame:
    """Repair line amount and unit price from each other, reading only the
    original values (both new columns are computed in one projection).

    Amount that is NULL, <= 0 or unequal to ``qty * abs(price)`` becomes that
    product (an unknown comparison keeps the amount).  Price that is NULL or
    <= 0 becomes the original amount divided by quantity, truncated toward
    zero; NULL when quantity is 0 or NULL.
    """
    return df.withColumns(repaired_amount_and_price(F.col(amount), F.col(qty), F.col(price), amount, price))


def repaired_amount_and_price(amount: Column, qty: Column, price: Column, amount_name: str, price_name: str) -> dict[str, Column]:
    """The two repaired columns of :func:`reconcile_amounts` as expressions."""
    expected = qty.cast("long") * F.abs(price.cast("long"))
    new_amount = F.when(
        amount.isNull() | (amount <= F.lit(0)) | (amount.cast("long") != expected), safe_int(expected)
    ).otherwise(amount)
    new_price = F.when(price.isNull() | (price <= F.lit(0)), safe_int(int_div(amount.cast("long"), qty.cast("long")))).otherwise(price)
    return {amount_name: new_amount, price_name: new_price}


def strip_key_prefix(df: DataFrame, col: str, marker: str = "NAS", *, anchored: bool = False) -> DataFrame:
    """Drop the marker's length from the front of keys that contain it."""
    return df.withColumn(col, strip_marker(col, marker, anchored=anchored))


def normalize_keys(df: DataFrame, col: str, remove: str = "-") -> DataFrame:
    """Upper-case a key and remove every ``remove`` character."""
    return df.withColumn(col, normalize_key(col, remove))


def null_future_dates(df: DataFrame, cols: Sequence[str], as_of: dt.date) -> DataFrame:
    """Dates after ``as_of`` become NULL; earlier dates, however old, stay."""
    limit = F.lit(as_of)
    return df.withColumns({c: F.when(F.col(c) <= limit, F.col(c)) for c in cols})


def stamp_load_time(df: DataFrame, loaded_at: dt.datetime, col: str = "dwh_create_date") -> DataFrame:
    """Add the run's load timestamp (one value for every row)."""
    return df.withColumn(col, load_time_literal(loaded_at))


def load_time_literal(loaded_at: dt.datetime) -> Column:
    """A wall-clock timestamp as a ``timestamp_ntz`` literal, independent of
    the session time zone."""
    return F.lit(loaded_at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
