import datetime as dt
import os

from pyspark.sql import functions as F

from starmill import jobs


def test_as_of_drives_recency_and_age(spark, small_dir):
    early, late = dt.date(2025, 6, 30), dt.date(2026, 6, 30)
    a = {r["customer_key"]: r for r in jobs.customer_report(spark, small_dir, as_of=early).collect()}
    b = {r["customer_key"]: r for r in jobs.customer_report(spark, small_dir, as_of=late).collect()}
    common = [k for k in a if k in b and a[k]["recency_months"] is not None and a[k]["customer_number"] == b[k]["customer_number"]]
    assert common
    for k in common[:50]:
        assert b[k]["recency_months"] - a[k]["recency_months"] == 12
        if a[k]["age"] is not None and b[k]["age"] is not None:
            assert b[k]["age"] - a[k]["age"] == 1


def test_future_birthdates_follow_as_of(spark, small_dir):
    as_of = dt.date(1990, 1, 1)
    kept = jobs.clean_demographics(spark, small_dir, as_of=as_of).where(F.col("bdate").isNotNull())
    assert kept.where(F.col("bdate") > F.lit(as_of)).count() == 0
    found = jobs.dq_implausible_birthdates(spark, small_dir, as_of=as_of)
    assert found.where((F.col("layer") == "bronze") & (F.col("bdate") > F.lit(as_of))).count() > 0
