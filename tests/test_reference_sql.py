"""Each job against its reference SQL, on the small tables and on the odd ones
(NULLs, repeated rows and repeated keys)."""

import pytest

from compare import diff, duckdb_connection, duckdb_rows, spark_rows
from starmill import jobs
from starmill.plans.gold import with_star
from starmill.plans.oracle import REFERENCE_SQL

NAMES = sorted(REFERENCE_SQL)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    return path, duckdb_connection(path)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    df = getattr(jobs, name)(spark, path)
    cols, reference = duckdb_rows(con, REFERENCE_SQL[name])
    assert cols == df.columns
    problem = diff(spark_rows(df), reference)
    assert not problem, problem


SILVER = {
    "clean_customers": "s_cust",
    "clean_products": "s_prd",
    "clean_sales": "s_sales",
    "clean_demographics": "s_demo",
    "clean_locations": "s_loc",
    "clean_categories": "s_cat",
}


@pytest.mark.parametrize("name", sorted(SILVER))
def test_silver_job_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    df = getattr(jobs, name)(spark, path)
    assert df.columns[-1] == "dwh_create_date"
    assert df.select("dwh_create_date").distinct().count() <= 1
    cols, reference = duckdb_rows(con, with_star(f"SELECT * FROM {SILVER[name]}"))
    assert cols == df.columns[:-1]
    problem = diff(spark_rows(df.drop("dwh_create_date")), reference)
    assert not problem, problem


def test_sorted_outputs_keep_their_order(spark, dataset):
    path, con = dataset
    for name in ("product_hierarchy", "monthly_trend", "product_yearly_performance"):
        got = spark_rows(getattr(jobs, name)(spark, path))
        assert got == duckdb_rows(con, REFERENCE_SQL[name])[1], name
