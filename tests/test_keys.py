import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmill.operators.keys import assign_surrogate_key


@settings(max_examples=8, deadline=None)
@given(
    values=st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=40)), min_size=0, max_size=60),
    partitions=st.integers(min_value=1, max_value=7),
)
def test_keys_are_dense_and_follow_the_order(spark, values, partitions):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int").repartition(partitions)
    scratch = os.path.join(spark.conf.get("spark.checkpoint.dir", None) or "/tmp", "keys-test")
    keyed = assign_surrogate_key(df, [F.col("v").asc_nulls_first(), F.col("i").asc_nulls_first()], "k", stage_dir=f"{scratch}-{os.urandom(6).hex()}")
    rows = keyed.orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(1, len(values) + 1))
    expected = sorted(((v is not None, v if v is not None else 0, i) for i, v in enumerate(values)))
    assert [(r["v"] is not None, r["v"] if r["v"] is not None else 0, r["i"]) for r in rows] == expected


def test_keys_do_not_use_a_single_partition_window(spark, scratch):
    df = spark.range(0, 1000).withColumn("v", F.col("id") % 17)
    keyed = assign_surrogate_key(df, [F.col("v"), F.col("id")], "k", stage_dir=os.path.join(scratch, "stage"))
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # The only window prefix-sums the per-partition row counts (one row per partition).
    assert windows and all("_rows" in line and "_part" in line for line in windows)
    assert "row_number" not in plan
    assert keyed.agg(F.countDistinct("k"), F.min("k"), F.max("k")).first() == (1000, 1, 1000)


def test_keys_with_an_explicit_range_count(spark, scratch):
    df = spark.range(0, 500).withColumn("v", F.col("id") % 3)
    keyed = assign_surrogate_key(df, [F.col("v"), F.col("id")], "k", stage_dir=os.path.join(scratch, "s"), partitions=13)
    rows = keyed.orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(1, 501))
    assert [(r["v"], r["id"]) for r in rows] == sorted((i % 3, i) for i in range(500))


def test_keyed_rows_are_computed_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    df = spark.range(0, 1000, numPartitions=4).mapInArrow(count, "id long")
    keyed = assign_surrogate_key(df, [F.col("id")], "k", stage_dir=os.path.join(scratch, "once"), partitions=3)
    assert keyed.where("k = id + 1").count() == 1000
    assert computed.value == 1000
