"""Intermediate tables that a job writes once and reads again."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.sources.scratch import new_scratch_dir


# Bits of the bitmap that marks ids (8 MB), and of each row that holds a part of it.
MARKS = 1 << 26
PART_BITS = 1 << 15


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    What follows neither repeats the work nor depends on the executors that
    did it, and Spark knows the table's size when it picks its joins.
    """
    path = new_scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, as texts take more memory in Python than in Arrow."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def possibly_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` is among ``ids``, and few others.

    A filter for wide rows on their way to a join with ``ids``, which then
    removes the others.  Each id sets one of MARKS bits by its hash, so what is
    broadcast has the same bound for any number of ids; the more there are, the
    more other rows pass.  Null ids don't pass.
    """

    def place(df: DataFrame) -> DataFrame:
        mark = F.pmod(F.xxhash64("id"), F.lit(MARKS))
        return df.where("id IS NOT NULL").withColumns({"_part": F.floor(mark / PART_BITS), "_bit": F.pmod(mark, F.lit(PART_BITS))})

    marks = place(ids.select("id")).groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    byte = F.substr("_marks", (F.floor(F.col("_bit") / 8) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.pmod("_bit", F.lit(8)).cast("int")) == 1
    return place(rows).join(F.broadcast(marks), "_part").where(is_set).select(*rows.columns)
