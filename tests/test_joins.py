from pyspark.sql import functions as F

from compare import diff, spark_rows
from starmill.operators import joins
from starmill.operators.joins import LEFT_BLOCKS, split_left_join
from starmill.plans.gold import customer_rows
from starmill.sources.schemas import SILVER_SCHEMAS


def test_keys_repeated_on_both_sides_are_split(spark):
    left = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 3 * F.lit(10)).alias("k"), (F.col("id") % 900).alias("line"))
    right = spark.range(400).select(F.when(F.col("id") < 300, 10).when(F.col("id") < 303, 20).when(F.col("id") < 310, 30).alias("key"), F.col("id").alias("number"))
    expected = left.join(right, F.col("k") == F.col("key"), "left")
    assert not diff(spark_rows(split_left_join(left, right, "k", "key", key_rows=20)), spark_rows(expected))
    assert "_block" not in split_left_join(left, right, "k", "key")._jdf.queryExecution().toString()


def test_a_split_key_fills_several_tasks(spark):
    left = spark.range(2000).select(F.lit(1).alias("k"), F.col("id").alias("line"))
    right = spark.range(1000).select(F.lit(1).alias("key"), F.col("id").alias("number"))
    old = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        joined = split_left_join(left, right, "k", "key", key_rows=100)
        made = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert sum(made) == 2000 * 1000 and LEFT_BLOCKS > 1
    assert len(made) >= 6 and max(made) < sum(made) / 3


def test_rows_are_not_sorted_to_meet_a_large_dimension(spark, monkeypatch):
    left = spark.range(500).select(F.when(F.col("id") % 7 > 0, F.col("id") % 60).alias("k"), F.col("id").alias("line"))
    right = spark.range(50).select((F.col("id") % 45).alias("key"), F.col("id").alias("number"))
    expected = spark_rows(left.join(right, F.col("k") == F.col("key"), "left"))
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan(split_left_join(left, right, "k", "key"))
    monkeypatch.setattr(joins, "SENT_ROWS", 40)
    joined = split_left_join(left, right, "k", "key")
    assert "ShuffledHashJoin" in plan(joined) and "SortMergeJoin" not in plan(joined)
    assert not diff(spark_rows(joined), expected)


def test_customers_are_repeated_for_each_erp_row(spark):
    # Made-up customers; the second has two rows in one ERP table, the third none in either.
    table = lambda name, *rows: spark.createDataFrame(rows, SILVER_SCHEMAS[name])
    customers = table("crm_cust_info", *[(n, f"CU{n}", "A", "B", "Single", "n/a", None, None) for n in (1, 2, 3)], (4, None, "A", "B", "Single", "Male", None, None))
    demographics = table("erp_cust_az12", ("cu1 ", None, "Male", None), ("CU2", None, "Female", None), ("CU2", None, "Male", None), (None, None, "Male", None))
    rows = customer_rows(customers, demographics, table("erp_loc_a101", ("CU2", "Spain", None), ("CU1", "Italy", None)))
    assert sorted(map(tuple, rows.select("customer_id", "country", "gender").collect()), key=str) == [
        (1, "Italy", "Male"), (2, "Spain", "Female"), (2, "Spain", "Male"), (3, None, None), (4, None, "Male")
    ]
