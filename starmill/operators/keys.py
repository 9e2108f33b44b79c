"""Dimensional-modelling operators: dense surrogate keys and source preference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.sources.scratch import new_scratch_dir

_RECORD_BITS = 33


def assign_surrogate_key(
    df: DataFrame, order: Sequence[Column], name: str, *, stage_dir: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Prepend a dense key 1..N following the global order ``order``.

    A global ``row_number()`` window would pull the whole table into one
    task.  Instead the rows are range-partitioned on ``order`` and sorted
    inside each partition; each row records its partition and its position
    there.  That staging is written once to the shared folder, because range
    boundaries are sampled and could differ if the plan ran again.  So are the
    rows themselves before, or sampling would compute ``df`` a second time.  The
    per-partition row counts (one row per partition, so their size is
    bounded by the partition count) are prefix-summed and broadcast, and each
    key is its partition's offset plus its position.  Give ``order`` a total
    order (tie-breakers last) to make the keys reproducible across runs.
    ``partitions`` sets the number of ranges (default: the session's shuffle
    partitions, which adaptive execution may coalesce).
    """
    spark = df.sparkSession
    stage_dir = stage_dir or new_scratch_dir(spark, "keys")
    cols = df.columns
    df.write.parquet(f"{stage_dir}_rows")
    rows = spark.read.schema(df.schema).parquet(f"{stage_dir}_rows")
    ranged = (rows.repartitionByRange(partitions, *order) if partitions else rows.repartitionByRange(*order)).sortWithinPartitions(*order)
    ranged.select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
        *[F.col(f"`{c}`") for c in cols],
    ).write.parquet(stage_dir)
    staged = spark.read.parquet(stage_dir)
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), _RECORD_BITS)
    return staged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + position + F.lit(1)).cast("long").alias(name), *[F.col(f"`{c}`") for c in cols]
    )


def prefer_source(primary: Column, fallback: Column, unknown: str = "n/a") -> Column:
    """The primary value unless it is ``unknown``; then the fallback, even if NULL."""
    return F.when(primary == F.lit(unknown), fallback).otherwise(primary)


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Rows whose validity end is NULL, i.e. the open version."""
    return df.where(F.col(end).isNull())
