"""Join operators for tables whose join keys may be heavily repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Right-side rows of one key that a task joins with a left row, at most on average; keys with more are split.
KEY_ROWS = 10_000
# Parts into which the left-side rows of such a key are dealt.
LEFT_BLOCKS = 32
# A right side with more rows is too large to be sent whole to every task; its parts are held in hash tables instead.
SENT_ROWS = 3_000_000


def looked_up(right: DataFrame, rows: int | None = None) -> DataFrame:
    """``right`` as the smaller side of a join with far more rows, which needn't be sorted for it.

    Sorting them takes memory for each row, and disk where that runs out.  With a
    hash table of the right side's part, a task reads its left rows one by
    one.  A small right side is left to Spark, which sends it to every task.
    ``rows`` is its row count, if known.
    """
    return right.hint("shuffle_hash") if (right.count() if rows is None else rows) > SENT_ROWS else right


def skew_safe_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left`` LEFT OUTER JOIN ``right`` on ``left_key = right_key``, without
    funnelling a heavily repeated right-side key into one task.

    Adaptive execution can split a hot key of a left join's preserved side,
    but never of the other side.  Written as an inner join (hot keys split on
    either side) plus the left rows whose key has no partner (an anti join
    against the right side's distinct keys, which are pre-aggregated before
    the shuffle), the result is the same rows as the left outer join.
    ``left_key`` and ``right_key`` are column names of their own sides; the
    right side's other columns come back NULL for unmatched left rows.
    """
    matched = left.join(right, F.col(left_key) == F.col(right_key), "inner")
    partners = right.select(F.col(right_key).alias("_partner_key")).where(F.col("_partner_key").isNotNull()).distinct()
    unmatched = left.join(partners, F.col(left_key) == F.col("_partner_key"), "left_anti")
    missing: list[Column] = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields]
    return matched.unionByName(unmatched.select(*left.columns, *missing))


def split_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, key_rows: int = KEY_ROWS) -> DataFrame:
    """``left`` LEFT OUTER JOIN ``right`` on ``left_key = right_key``, where a key may be repeated very often on both sides.

    The rows that such a key gives are the product of both sides' rows, and one
    task would make them all.  Keys with more than ``key_rows`` rows on the
    right are found by a count, which runs at once.  Without any this is the
    plain join (see :func:`looked_up`).  With some, their rows are dealt into a grid, left rows
    into blocks and right rows into slices, and each cell is joined on its own.
    Both sides need different column names, and are read twice then.
    """
    counts = right.where(F.col(right_key).isNotNull()).groupBy(F.col(right_key).alias("_hot_key")).count()
    rows, most = counts.agg(F.sum("count"), F.max("count")).first()
    if (most or 0) <= key_rows:
        return left.join(looked_up(right, rows or 0), F.col(left_key) == F.col(right_key), "left")
    hot = counts.where(F.col("count") > key_rows).select("_hot_key", F.ceil(F.col("count") / key_rows).cast("int").alias("_slices"))
    is_hot = lambda key: F.col(key) == F.col("_hot_key")
    others = left.join(hot, is_hot(left_key), "left_anti").join(right, F.col(left_key) == F.col(right_key), "left")
    lines = left.join(hot, is_hot(left_key)).select(
        *left.columns,
        F.pmod(F.xxhash64(*left.columns), F.lit(LEFT_BLOCKS)).cast("int").alias("_block"),
        F.explode(F.expr("sequence(0, _slices - 1)")).alias("_slice"),
    )
    matches = right.join(hot, is_hot(right_key)).select(
        *right.columns,
        F.pmod(F.xxhash64(*right.columns), F.col("_slices")).cast("int").alias("_right_slice"),
        F.explode(F.sequence(F.lit(0), F.lit(LEFT_BLOCKS - 1))).alias("_right_block"),
    )
    cell = (F.col(left_key) == F.col(right_key)) & (F.col("_block") == F.col("_right_block")) & (F.col("_slice") == F.col("_right_slice"))
    return others.unionByName(lines.join(matches, cell).select(*left.columns, *right.columns))
