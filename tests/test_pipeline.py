import os

import pytest

from compare import diff, spark_rows
from starmill.sources.extracts import BRONZE_TABLES, read_sources


def write_csv_extracts(spark, source_dir, target):
    """The parquet extracts rewritten as CSV, with a different header, keeping padding."""
    for table, df in read_sources(spark, source_dir).items():
        renamed = df.toDF(*[f"COL{i}" for i in range(len(df.columns))])
        (renamed.coalesce(1).write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false").csv(os.path.join(target, f"{table}.csv")))


def table_contents(spark, store, layer, drop=()):
    return {t: sorted(spark_rows(df.drop(*drop)), key=repr) for t, df in store.read_layer(layer).items()}


def joined_by_name(spark):
    """Fact lines with a customer key, and those of them that find their customer, by catalog names."""
    fact = spark.table("gold.fact_sales").where("customer_key IS NOT NULL")
    return fact.count(), fact.join(spark.table("gold.dim_customers"), "customer_key").count()


def test_analyses_are_kept_as_tables(spark, small_dir, scratch):
    from starmill import jobs

    warehouse = os.path.join(scratch, "wh")
    rows = {r["analysis"]: r["row_count"] for r in jobs.publish_analytics(spark, small_dir, warehouse).collect()}
    assert len(rows) == 37
    other = spark.newSession()
    for name in ("monthly_trend", "product_report", "customer_age_range"):
        stored = other.table(f"analytics.{name}")
        assert stored.count() == rows[name]
        assert not diff(spark_rows(stored), spark_rows(getattr(jobs, name)(spark, small_dir))), name
