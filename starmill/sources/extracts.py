"""Typed scans of the six raw extracts.

Fields bind by position, never by header name: the extracts' headers need
not match the declared column names.  CSV extracts keep padding (no
white-space trimming) and read an empty field as NULL.  Parquet extracts
are projected by position onto the declared names and cast to the declared
types, so a renamed or differently typed column still lands in its slot.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.sources.schemas import BRONZE_SCHEMAS

BRONZE_TABLES: tuple[str, ...] = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)


def read_extract(spark: SparkSession, path: str | Sequence[str], schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Scan one extract, a path or several files with the same columns, with its declared schema.

    ``fmt`` is ``"csv"`` (one header row, skipped) or ``"parquet"``.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", "true")
            .option("enforceSchema", "true")
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", "")
            .csv(paths)
        )
    if fmt == "parquet":
        raw = spark.read.parquet(*paths)
        if len(raw.columns) != len(schema.fields):
            raise ValueError(
                f"{path}: {len(raw.columns)} columns, declared schema has {len(schema.fields)}"
            )
        return raw.select(
            *[
                F.col(f"`{src}`").cast(field.dataType).alias(field.name)
                for src, field in zip(raw.columns, schema.fields)
            ]
        )
    raise ValueError(f"unknown extract format {fmt!r}")


def extract_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    """Location of one extract inside a folder of extracts."""
    return os.path.join(source_dir, f"{table}.{fmt}")


def extract_files(spark: SparkSession, folder: str | Sequence[str], fmt: str = "parquet") -> DataFrame:
    """(table_name, path, modified_at, length) of every extract file at any depth below ``folder``.

    A file belongs to the extract whose name starts its own name or that of a
    folder above it, as in ``2024-05-01/crm_cust_info.parquet``.  No file is
    opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([folder] if isinstance(folder, str) else list(folder))
    return files.select(table_of_path(F.col("path"), fmt).alias("table_name"), "path", F.col("modificationTime").alias("modified_at"), "length").where("table_name != ''")


def table_of_path(path: Column, fmt: str = "parquet") -> Column:
    """The extract that a file belongs to, or an empty text."""
    return F.regexp_extract(path, rf"/({'|'.join(BRONZE_TABLES)})[^/]*\.{fmt}(/|$)", 1)


def spread(df: DataFrame, slots: int | None = None) -> DataFrame:
    """Spread a coarse scan over the cluster's task slots before it is written.

    An extract delivered as a few large, unsplittable files (one Parquet row
    group, one compressed CSV) scans in a few tasks; a table written from it
    row by row would inherit those few files, and so would every later scan.  When the scan yields fewer partitions
    than there are slots, rows are dealt to ``slots`` partitions by their place
    in it, which takes no sorting; a scan that is already split finely enough is
    returned unchanged.
    """
    try:
        slots = slots or df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        return df
    if partitions >= slots:
        return df
    return df.repartition(slots, F.monotonically_increasing_id())


def read_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All six raw extracts of a folder, typed as the bronze layer declares."""
    return {t: read_source(spark, source_dir, t, fmt) for t in BRONZE_TABLES}


def read_source(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """One raw extract of a folder, typed as the bronze layer declares."""
    return read_extract(spark, extract_path(source_dir, table, fmt), BRONZE_SCHEMAS[table], fmt)
