import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff, spark_rows
from starmill.operators.cleanse import close_validity
from starmill.operators.ordered import distributed_lead


@settings(max_examples=6, deadline=None)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["a", "b", None, "hot"]), st.one_of(st.none(), st.integers(min_value=0, max_value=30))),
        min_size=0,
        max_size=80,
    ),
    partitions=st.integers(min_value=1, max_value=9),
)
def test_distributed_lead_equals_the_window_lead(spark, rows, partitions):
    data = [(k, v, i) for i, (k, v) in enumerate(rows)] + [("hot", j % 5, 1000 + j) for j in range(60)]
    df = spark.createDataFrame(data, "k string, v int, i int").repartition(partitions)
    order = [F.col("v").asc_nulls_first(), F.col("i").asc_nulls_first()]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = distributed_lead(df, ["k"], order, "v", "next_v", partitions=partitions)
        expected = df.withColumn("next_v", F.lead("v").over(Window.partitionBy("k").orderBy(*order)))
        assert not diff(spark_rows(got), spark_rows(expected))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_close_validity_in_any_number_of_ranges(spark):
    d = dt.date
    rows = [("K1", d(2020, 1, 1), 1), ("K1", d(2020, 3, 1), 2), ("K1", None, 3), ("K2", d(2021, 1, 1), 4),
            (None, d(2020, 1, 1), 5), (None, d(2020, 2, 1), 6), ("K1", d(2020, 3, 1), 7)]
    df = spark.createDataFrame(rows, "key string, start date, id int")
    for partitions in (1, 3, 7):
        closed = close_validity(df, ["key"], "start", "end", ["id"], partitions=partitions)
        ends = {r["id"]: r["end"] for r in closed.collect()}
        assert ends == {3: d(2019, 12, 31), 1: d(2020, 2, 29), 2: d(2020, 2, 29), 7: None, 4: None, 5: d(2020, 1, 31), 6: None}


def test_close_validity_with_unknown_starts_and_two_versions_on_one_day(spark):
    rows = [("K", None, 1), ("K", None, 2), ("K", None, 3), ("K", dt.datetime(2020, 5, 2, 9), 4), ("K", dt.datetime(2020, 5, 2, 8), 5)]
    df = spark.createDataFrame(rows, "key string, start timestamp_ntz, id int")
    for partitions in (1, 4, 6):
        closed = close_validity(df, ["key"], "start", "end", ["id"], partitions=partitions)
        ends = {r["id"]: r["end"] for r in closed.collect()}
        assert ends == {1: None, 2: None, 3: dt.date(2020, 5, 1), 5: dt.date(2020, 5, 1), 4: None}
