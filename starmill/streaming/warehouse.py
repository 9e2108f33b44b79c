"""Feed a warehouse's bronze and silver tables from extract files as they arrive.

The stream carries the names of new files only.  Each micro-batch loads them as
:func:`starmill.plans.incremental.refresh` does, and the warehouse remembers
them, so a file counts once even if the stream is stopped between a write and its
checkpoint, or if another load took the file first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmill.plans.incremental import clean_new_rows, load_new_files
from starmill.sources.extracts import BRONZE_TABLES, table_of_path
from starmill.sources.store import TableStore
from starmill.streaming.sources import OLDEST_FILE

LISTING = "path string, modificationTime timestamp, length long, content binary"


def start_warehouse_feed(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    checkpoint: str,
    fmt: str = "parquet",
    *,
    tables: Sequence[str] = BRONZE_TABLES,
    as_of: dt.date | None = None,
    prefix: str | None = "",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Add arriving files of ``tables`` below ``landing`` to the warehouse's bronze and silver tables.

    The star follows when :func:`starmill.plans.incremental.refresh` runs next.
    With ``available_now`` the query takes in every file present and stops.
    """
    reader = spark.readStream.format("binaryFile").schema(LISTING).option("recursiveFileLookup", "true").option("maxFileAge", OLDEST_FILE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    arrived = reader.load(landing).select(
        table_of_path(F.col("path"), fmt).alias("table_name"), "path", F.col("modificationTime").alias("modified_at"), "length"
    )

    def take_in(batch: DataFrame, epoch_id: int) -> None:
        store = TableStore(batch.sparkSession, warehouse, prefix)
        load_new_files(store, batch.where(F.col("table_name").isin(list(tables))), fmt)
        clean_new_rows(store, as_of)

    writer = arrived.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
