import os
import threading

from pyspark.sql import functions as F

from compare import diff, spark_rows
from starmill.sources.extracts import read_extract, spread
from starmill.sources.schemas import BRONZE_SCHEMAS


def test_spread_only_splits_coarse_scans(spark):
    coarse = spark.range(0, 1000).coalesce(1)
    spread_out = spread(coarse, slots=6)
    assert spread_out.rdd.getNumPartitions() == 6
    assert sorted(r[0] for r in spread_out.collect()) == list(range(1000))
    fine = spark.range(0, 1000, numPartitions=8)
    assert spread(fine, slots=6) is fine


def test_spread_takes_no_sorting(spark):
    same = spark.range(0, 1200).coalesce(1).select(F.lit("x").alias("text"))
    spread_out = spread(same, slots=6)
    # Rows dealt round-robin are sorted first, to be dealt alike if a task runs again.
    assert "RoundRobin" not in spread_out._jdf.queryExecution().executedPlan().toString()
    shares = [r["count"] for r in spread_out.groupBy(F.spark_partition_id()).count().collect()]
    assert spread_out.columns == ["text"] and sum(shares) == 1200
    assert len(shares) == 6 and max(shares) < 300


def test_parquet_extracts_bind_by_position(spark, scratch):
    # Made-up extract whose header names differ from the declared ones.
    path = os.path.join(scratch, "loc.parquet")
    spark.createDataFrame([("CU-1", " DE"), (None, None)], "CUSTOMER string, COUNTRY string").write.parquet(path)
    df = read_extract(spark, path, BRONZE_SCHEMAS["erp_loc_a101"])
    assert df.columns == ["cid", "cntry"]
    assert spark_rows(df) == [("CU-1", " DE"), (None, None)]
