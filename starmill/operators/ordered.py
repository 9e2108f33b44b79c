"""Ordered operators that must not put a whole key into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.sources.scratch import new_scratch_dir

_RECORD_BITS = 33


def distributed_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: str,
    name: str,
    *,
    stage_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = ``value`` of the next row of the same key in ``order``
    (NULL for a key's last row), like ``lead(value)`` over a window
    partitioned by ``keys``, but without sending a whole key to one task.

    Rows are range-partitioned on the keys and ``order`` (give a total
    order), so a heavily repeated key spreads over several partitions.  The
    staging is written once, as range boundaries are sampled.  The lead is
    taken inside each partition; for the last row of a key in a partition,
    the next row is the first row of the next non-empty partition if that row
    has the same key.  Those first rows form a table of one row per
    partition, which is broadcast.  ``partitions`` sets the number of
    ranges (default: the session's shuffle partitions).
    """
    spark = df.sparkSession
    stage_dir = stage_dir or new_scratch_dir(spark, "lead")
    key_order = [F.col(k).asc_nulls_first() for k in keys]
    cols = df.columns
    sort = [*key_order, *order]
    ranged = (df.repartitionByRange(partitions, *sort) if partitions else df.repartitionByRange(*sort)).sortWithinPartitions(*sort)
    part = F.spark_partition_id()
    ranged.select(
        part.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), _RECORD_BITS)).alias("_row"),
        *[F.col(f"`{c}`") for c in cols],
    ).write.parquet(stage_dir)
    staged = spark.read.parquet(stage_dir)

    # A struct tells a next row without a value from no next row.
    local = staged.withColumn("_led", F.lead(F.struct(F.col(value).alias("v"))).over(Window.partitionBy("_part", *keys).orderBy("_row")))
    firsts = staged.groupBy("_part").agg(F.min_by(F.struct(*[F.col(k) for k in keys], F.col(value).alias("_v")), F.col("_row")).alias("_first"))
    following = firsts.select(
        "_part", F.lead("_first").over(Window.orderBy("_part")).alias("_next")
    ).where(F.col("_next").isNotNull())
    same_key = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.col(f"_next.{k}"))
        same_key = cond if same_key is None else same_key & cond
    patched = local.join(F.broadcast(following), "_part", "left").select(
        *[F.col(f"`{c}`") for c in cols],
        F.when(F.col("_led").isNotNull(), F.col("_led.v")).when(same_key, F.col("_next._v")).alias(name),
    )
    return patched
