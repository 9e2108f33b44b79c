import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from starmill import jobs, streaming
from starmill.plans import silver
from starmill.sources.extracts import read_sources


def split_into_files(df, pieces):
    """``df`` split into ``pieces`` parts by a hash of every column."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(pieces))
    return [df.where(bucket == i) for i in range(pieces)]


def arrive(part, landing, name):
    part.coalesce(1).write.parquet(os.path.join(landing, name))


def test_sales_ingest_restarts_without_loss_or_repeats(spark, odd_dir, scratch):
    sales = read_sources(spark, odd_dir)["crm_sales_details"]
    parts = split_into_files(sales, 3)
    landing, target, checkpoint = (os.path.join(scratch, d) for d in ("landing", "silver", "checkpoint"))
    os.makedirs(landing)
    arrive(parts[0], landing, "a")
    streaming.start_sales_ingest(spark, f"{landing}/*", target, checkpoint).awaitTermination()
    first = spark.read.parquet(target).count()
    for i, part in enumerate(parts[1:]):
        arrive(part, landing, f"b{i}")
    streaming.start_sales_ingest(spark, f"{landing}/*", target, checkpoint).awaitTermination()
    streaming.start_sales_ingest(spark, f"{landing}/*", target, checkpoint).awaitTermination()
    result = spark.read.parquet(target)
    expected = jobs.clean_sales(spark, odd_dir)
    assert first < result.count()
    assert not diff(spark_rows(result.drop("dwh_create_date")), spark_rows(expected.drop("dwh_create_date")))


def test_monthly_sales_counts_late_lines(spark, small_dir, scratch):
    sales = read_sources(spark, small_dir)["crm_sales_details"]
    recent = sales.where(F.col("sls_order_dt") >= 20230101)
    late = sales.where(~(F.col("sls_order_dt") >= 20230101) | F.col("sls_order_dt").isNull())
    landing, target, checkpoint = (os.path.join(scratch, d) for d in ("landing", "months", "checkpoint"))
    os.makedirs(landing)
    arrive(recent, landing, "recent")
    streaming.start_monthly_sales(spark, f"{landing}/*", target, checkpoint).awaitTermination()
    arrive(late, landing, "late")
    streaming.start_monthly_sales(spark, f"{landing}/*", target, checkpoint).awaitTermination()
    got = streaming.monthly_sales(spark, target)
    cleaned = silver.clean_sales(sales, dt.datetime(2024, 1, 1)).where(F.col("sls_order_dt").isNotNull())
    expected = cleaned.groupBy(F.trunc("sls_order_dt", "month").alias("month_start")).agg(
        F.sum("sls_sales").cast("long"), F.sum("sls_quantity").cast("long"), F.count(F.lit(1))
    )
    assert not diff(spark_rows(got), spark_rows(expected))


def test_customer_upsert_keeps_newest_record_in_any_arrival_order(spark, odd_dir, scratch):
    customers = read_sources(spark, odd_dir)["crm_cust_info"]
    newer = customers.where(F.col("cst_create_date") >= "2020-01-01")
    older = customers.where(~(F.col("cst_create_date") >= "2020-01-01") | F.col("cst_create_date").isNull())
    landing, target, checkpoint = (os.path.join(scratch, d) for d in ("landing", "customers", "checkpoint"))
    os.makedirs(landing)
    arrive(newer, landing, "newer")
    streaming.start_customer_upsert(spark, f"{landing}/*", target, checkpoint).awaitTermination()
    arrive(older, landing, "older")
    streaming.start_customer_upsert(spark, f"{landing}/*", target, checkpoint).awaitTermination()
    got = streaming.current_customers(spark, target)
    expected = jobs.clean_customers(spark, odd_dir)
    assert not diff(spark_rows(got.drop("dwh_create_date")), spark_rows(expected.drop("dwh_create_date")))


def test_compaction_keeps_the_current_customers(spark, odd_dir, scratch):
    customers = read_sources(spark, odd_dir)["crm_cust_info"]
    parts = split_into_files(customers, 3)
    landing, target, checkpoint = (os.path.join(scratch, d) for d in ("landing", "customers", "checkpoint"))
    os.makedirs(landing)
    arrive(parts[0], landing, "p0")
    streaming.start_customer_upsert(spark, f"{landing}/*", target, checkpoint).awaitTermination()
    first = streaming.compact_customers(spark, target)
    assert first >= 0 and streaming.compact_customers(spark, target) == first
    for i, part in enumerate(parts[1:]):
        arrive(part, landing, f"p{i + 1}")
        streaming.start_customer_upsert(spark, f"{landing}/*", target, checkpoint).awaitTermination()
    before = spark_rows(streaming.current_customers(spark, target).drop("dwh_create_date"))
    assert streaming.compact_customers(spark, target) > first
    after = spark_rows(streaming.current_customers(spark, target).drop("dwh_create_date"))
    expected = spark_rows(jobs.clean_customers(spark, odd_dir).drop("dwh_create_date"))
    assert not diff(before, expected) and not diff(after, expected)


def test_a_file_dated_long_ago_is_read_when_it_arrives_late(spark, odd_dir, scratch):
    sales = read_sources(spark, odd_dir)["crm_sales_details"]
    landing, target, checkpoint = (os.path.join(scratch, d) for d in ("landing", "silver", "checkpoint"))
    os.makedirs(landing)
    arrive(sales.limit(5), landing, "new")
    streaming.start_sales_ingest(spark, f"{landing}/*", target, checkpoint).awaitTermination()
    arrive(sales.limit(7), landing, "old")
    for folder, _, files in os.walk(os.path.join(landing, "old")):
        for name in files:
            os.utime(os.path.join(folder, name), (1e9, 1e9))
    streaming.start_sales_ingest(spark, f"{landing}/*", target, checkpoint).awaitTermination()
    assert spark.read.parquet(target).count() == 12


def test_streamed_columns_bind_by_position(spark, small_dir, scratch):
    sales = read_sources(spark, small_dir)["crm_sales_details"]
    landing, target, checkpoint = (os.path.join(scratch, d) for d in ("landing", "silver", "checkpoint"))
    arrive(sales.toDF(*[f"c{k}" for k in range(len(sales.columns))]), landing, "a")
    streaming.start_sales_ingest(spark, f"{landing}/*", target, checkpoint).awaitTermination()
    got = spark.read.parquet(target).drop("dwh_create_date")
    assert not diff(spark_rows(got), spark_rows(jobs.clean_sales(spark, small_dir).drop("dwh_create_date")))
