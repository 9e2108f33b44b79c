"""Streaming sales: cleaned lines appended to silver, and a monthly rollup.

Ingestion is stateless: each arriving file is cleaned exactly as the batch
silver job cleans it and appended through the file sink, whose commit log
makes every file count once however often the stream is restarted.  The
monthly rollup keeps one aggregate per month in the state store without a
watermark, so a late line with an old order date still updates its month;
the state stays small because it holds one row per month, not per line.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from starmill.functions import month_start, parse_int_date
from starmill.operators.cleanse import repaired_amount_and_price
from starmill.plans.gold import with_star
from starmill.plans.silver import clean_sales_columns
from starmill.streaming.sources import extract_stream

MONTHLY_SALES_SCHEMA = StructType(
    [
        StructField("month_start", DateType(), True),
        StructField("total_sales", LongType(), True),
        StructField("total_quantity", LongType(), True),
        StructField("line_count", LongType(), True),
    ]
)


def start_sales_ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Clean arriving sales files into the silver sales table at ``target``.

    Each micro-batch is stamped with its own load time.  With
    ``available_now`` the query processes every file present and stops.
    """
    lines = extract_stream(spark, "crm_sales_details", landing, fmt, max_files_per_trigger)
    cleaned = lines.select(*clean_sales_columns(F.localtimestamp()))
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_monthly_sales(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain monthly sales, units and line counts of dated lines.

    Each micro-batch writes the complete (small) month table to its own
    ``epoch=N`` folder under ``target``; :func:`monthly_sales` reads the
    newest.  A replayed micro-batch rewrites the same folder.
    """
    lines = extract_stream(spark, "crm_sales_details", landing, fmt, max_files_per_trigger)
    repaired = repaired_amount_and_price(F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price"), "sls_sales", "sls_price")
    dated = lines.select(
        parse_int_date("sls_order_dt").alias("order_date"), repaired["sls_sales"].alias("sales"), F.col("sls_quantity").alias("quantity")
    ).where(F.col("order_date").isNotNull())
    months = dated.groupBy(month_start("order_date").alias("month_start")).agg(
        F.sum("sales").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.count(F.lit(1)).alias("line_count"),
    )

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(target, f"epoch={epoch_id}"))

    writer = months.writeStream.outputMode("complete").foreachBatch(write_epoch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_sales(spark: SparkSession, target: str) -> DataFrame:
    """The newest month table written by :func:`start_monthly_sales`."""
    try:
        epochs = spark.read.parquet(target)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], MONTHLY_SALES_SCHEMA)
        raise
    newest = epochs.agg(F.max("epoch").alias("epoch"))
    return epochs.join(newest, "epoch").select("month_start", "total_sales", "total_quantity", "line_count")


# Reference SQL (DuckDB, over the raw tables): the rollup over all lines.
STREAM_MONTHLY_SALES_SQL = with_star(
    """SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month_start, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
      CAST(sum(sls_quantity) AS BIGINT) AS total_quantity, CAST(count(*) AS BIGINT) AS line_count
    FROM s_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1"""
)
