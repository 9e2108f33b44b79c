import datetime as dt
import os
import shutil

import pytest

from starmill import jobs
from starmill.plans import build


@pytest.fixture()
def extracts(small_dir, scratch):
    folder = os.path.join(scratch, "extracts")
    os.mkdir(folder)
    for table in build.BRONZE_TABLES:
        shutil.copyfile(os.path.join(small_dir, f"{table}.parquet"), os.path.join(folder, f"{table}.parquet"))
    return folder


def built(folder):
    return {key[3:6]: df for key, df in build._BUILT.items() if key[1] == folder}


def test_customer_queries_need_customer_extracts_only(spark, small_dir, scratch):
    for table in build.CUSTOMER_TABLES:
        shutil.copyfile(os.path.join(small_dir, f"{table}.parquet"), os.path.join(scratch, f"{table}.parquet"))
    expected = jobs.countries(spark, small_dir).collect()
    assert jobs.countries(spark, scratch).collect() == expected


def test_another_date_keeps_the_fact(spark, extracts):
    jobs.total_sales(spark, extracts, as_of=dt.date(2025, 1, 1))
    first = set(built(extracts))
    jobs.customer_report(spark, extracts, as_of=dt.date(1980, 1, 1)).count()
    assert {key[1] for key in set(built(extracts)) - first} == {"erp_cust_az12", "dim_customers"}


def test_changed_extracts_are_noticed(spark, extracts):
    before = jobs.order_count(spark, extracts).first()[0]
    path = os.path.join(extracts, "crm_sales_details.parquet")
    fewer = os.path.join(os.path.dirname(extracts), "fewer")
    spark.read.parquet(path).where("sls_quantity > 1").coalesce(1).write.parquet(fewer)
    part = next(name for name in os.listdir(fewer) if name.endswith(".parquet"))
    shutil.copyfile(os.path.join(fewer, part), path)
    assert 0 < jobs.order_count(spark, extracts).first()[0] < before
