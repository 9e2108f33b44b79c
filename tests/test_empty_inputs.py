import os

from starmill import jobs
from starmill.sources.schemas import BRONZE_SCHEMAS

# Every job that takes only a session and a folder of extracts.
JOB_NAMES = [
    "profile_columns", "countries", "customer_count", "total_sales", "average_price", "kpi_summary",
    "customers_by_country", "revenue_by_category", "top_customers_by_revenue", "top_customers_by_orders",
    "bottom_products", "approx_monthly_customers", "monthly_trend", "month_over_month", "product_yearly_performance",
    "category_share", "cost_bands", "customer_segments", "customer_report", "product_report", "quality_report",
    "layer_row_counts", "dq_inconsistent_amounts", "dq_duplicate_dimension_keys", "clean_products", "fact_sales",
]


def test_jobs_accept_empty_extracts(spark, scratch):
    for table, schema in BRONZE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    for name in JOB_NAMES:
        rows = getattr(jobs, name)(spark, scratch).collect()
        assert isinstance(rows, list), name
    assert jobs.customer_count(spark, scratch).first()[0] == 0
    assert jobs.total_sales(spark, scratch).first()[0] is None
    assert {r["row_count"] for r in jobs.layer_row_counts(spark, scratch).collect()} == {0}
