"""Streaming customer upsert: keep silver customers current as records arrive.

The state store holds, per customer id, the newest record seen so far
(latest ``cst_create_date``, a NULL date older than any date), so records
may arrive in any order and an older record never replaces a newer one.
Each micro-batch appends the changed customers, cleaned, to a change table
``{target}/changes/epoch=N``; :func:`current_customers` merges them on read
by keeping each id's row from its newest epoch.  A replayed micro-batch
rewrites its own epoch folder, so restarts give the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmill.functions import map_codes
from starmill.plans.silver import CRM_GENDER_CODES, CUSTOMER_TIEBREAK, MARITAL_STATUS_CODES, UNKNOWN
from starmill.sources.schemas import SILVER_SCHEMAS
from starmill.streaming.sources import extract_stream

# The newest record wins; same-day records go to the greatest remaining
# values, as in the batch silver job.
_RECORD_FIELDS = ("cst_create_date", *CUSTOMER_TIEBREAK)


def start_customer_upsert(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge arriving customer records into the silver customers at ``target``."""
    records = extract_stream(spark, "crm_cust_info", landing, fmt, max_files_per_trigger)
    newest = records.where(F.col("cst_id").isNotNull()).groupBy("cst_id").agg(
        F.max(F.struct(*[F.col(c) for c in _RECORD_FIELDS])).alias("r")
    )

    def write_changes(batch: DataFrame, epoch_id: int) -> None:
        cleaned = batch.select(
            F.col("cst_id").cast("long").alias("cst_id"),
            F.col("r.cst_key").alias("cst_key"),
            F.trim("r.cst_firstname").alias("cst_firstname"),
            F.trim("r.cst_lastname").alias("cst_lastname"),
            map_codes(F.col("r.cst_marital_status"), MARITAL_STATUS_CODES, UNKNOWN).alias("cst_marital_status"),
            map_codes(F.col("r.cst_gndr"), CRM_GENDER_CODES, UNKNOWN).alias("cst_gndr"),
            F.col("r.cst_create_date").alias("cst_create_date"),
            F.localtimestamp().alias("dwh_create_date"),
        )
        cleaned.write.mode("overwrite").parquet(os.path.join(target, "changes", f"epoch={epoch_id}"))

    writer = newest.writeStream.outputMode("update").foreachBatch(write_changes).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _latest(spark: SparkSession, target: str) -> tuple[DataFrame | None, int]:
    """The newest compacted snapshot and the last epoch it covers (-1: none)."""
    bases = _read_or_none(spark, os.path.join(target, "base"))
    if bases is None:
        return None, -1
    upto = bases.agg(F.max("upto")).first()[0]
    return bases.where(F.col("upto") == F.lit(upto)).drop("upto"), int(upto)


def _merged(spark: SparkSession, target: str, through_epoch: int | None = None) -> DataFrame:
    schema = SILVER_SCHEMAS["crm_cust_info"]
    cols = [f.name for f in schema.fields if f.name != "cst_id"]
    base, upto = _latest(spark, target)
    changes = _read_or_none(spark, os.path.join(target, "changes"))
    parts = []
    if base is not None:
        parts.append(base.select("cst_id", *cols, F.lit(upto).cast("long").alias("epoch")))
    if changes is not None:
        newer = changes.where(F.col("epoch") > F.lit(upto))
        if through_epoch is not None:
            newer = newer.where(F.col("epoch") <= F.lit(through_epoch))
        parts.append(newer.select("cst_id", *cols, F.col("epoch").cast("long")))
    if not parts:
        return spark.createDataFrame([], schema)
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = merged.groupBy("cst_id").agg(F.max_by(F.struct(*cols), F.col("epoch")).alias("row"))
    return latest.select("cst_id", *[F.col(f"row.{c}").alias(c) for c in cols])


def current_customers(spark: SparkSession, target: str) -> DataFrame:
    """Silver customers as of the newest processed micro-batch: each id's row
    from the newest epoch that changed it, over the newest compacted
    snapshot (see :func:`compact_customers`)."""
    return _merged(spark, target)


def compact_customers(spark: SparkSession, target: str) -> int:
    """Fold the change log into a new snapshot ``base/upto=N`` and return N,
    the last epoch it covers.  Readers then skip every change folder up to
    N.  Nothing is deleted; a batch committed while compacting stays in the
    log for readers to apply."""
    changes = _read_or_none(spark, os.path.join(target, "changes"))
    _, upto = _latest(spark, target)
    if changes is None:
        return upto
    newest = changes.agg(F.max("epoch")).first()[0]
    if newest is None or int(newest) <= upto:
        return upto
    _merged(spark, target, int(newest)).write.mode("errorifexists").parquet(os.path.join(target, "base", f"upto={int(newest)}"))
    return int(newest)
