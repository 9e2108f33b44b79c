"""Streaming scans of arriving extract files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.sources.schemas import BRONZE_SCHEMAS

# A file is new if the stream hasn't read it, however old its date; Spark's default skips those a week older than the newest.
OLDEST_FILE = "36500d"


def _present_schema(spark: SparkSession, landing: str) -> StructType | None:
    try:
        return spark.read.parquet(landing).schema
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def extract_stream(spark: SparkSession, table: str, landing: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one extract's rows, read with its declared bronze schema.

    ``landing`` is a folder (or glob) the extract files arrive in.  CSV files
    have one header row and keep padding, as the batch loader reads them.
    Columns of Parquet files bind by position: the files present when the
    stream starts say how they are called.
    """
    declared = BRONZE_SCHEMAS[table]
    reader = spark.readStream.schema(declared).option("maxFileAge", OLDEST_FILE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        return (
            reader.option("header", "true")
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(landing)
        )
    if fmt == "parquet":
        present = _present_schema(spark, landing)
        if present is None:
            return reader.parquet(landing)
        if len(present.fields) != len(declared.fields):
            raise ValueError(f"{landing}: {len(present.fields)} columns, declared schema has {len(declared.fields)}")
        rows = reader.schema(present).parquet(landing)
        return rows.select(*[F.col(f"`{own.name}`").cast(field.dataType).alias(field.name) for own, field in zip(present.fields, declared.fields)])
    raise ValueError(f"unknown extract format {fmt!r}")
