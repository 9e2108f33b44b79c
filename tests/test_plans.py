"""Physical-plan properties every job should keep at any scale."""

import datetime as dt

from starmill import jobs
from starmill.plans import silver
from starmill.plans.gold import customer_rows
from starmill.sources.extracts import read_sources

JOBS = [
    "total_sales", "kpi_summary", "monthly_trend", "customer_report", "product_report", "revenue_by_category",
    "top_customers_by_revenue", "top_customers_by_orders", "quantity_by_country", "category_share",
    "product_yearly_performance", "customer_segments", "dq_inconsistent_amounts", "dq_value_domains",
]


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_and_no_cartesian_product(spark, small_dir):
    for name in JOBS:
        plan = executed(getattr(jobs, name)(spark, small_dir))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_fact_scans_read_only_needed_columns(spark, small_dir):
    plan = jobs.total_sales(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sales_amount:int>" in plan


def test_date_filters_reach_the_scan(spark, small_dir):
    plan = jobs.monthly_trend(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(order_date)" in plan.split("PushedFilters")[1]


def test_reports_aggregate_before_joining(spark, small_dir):
    plan = jobs.customer_report(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join")
    assert "Aggregate" in plan[join_at:]


def test_newest_record_filter_limits_before_the_shuffle(spark, small_dir):
    df = jobs.clean_customers(spark, small_dir)
    plan = executed(df)
    exchange_at = plan.index("Exchange hashpartitioning(cst_id")
    assert "WindowGroupLimit" in plan[exchange_at:] and "Partial" in plan[exchange_at:]
    assert "PushedFilters: [IsNotNull(cst_id)]" in plan


def test_customer_enrichment_is_inner_plus_anti_join(spark, small_dir):
    cleaned = silver.clean_all(read_sources(spark, small_dir), dt.date(2025, 1, 1), dt.datetime(2025, 1, 1))
    plan = customer_rows(cleaned["crm_cust_info"], cleaned["erp_cust_az12"], cleaned["erp_loc_a101"])._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "Inner" in plan and "LeftOuter" not in plan


def test_top_n_names_come_from_a_semi_join_on_broadcast_keys(spark, small_dir):
    plan = executed(jobs.top_customers_by_revenue(spark, small_dir))
    assert "LeftSemi" in plan and "TakeOrderedAndProject" in plan
    semi = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert all("BuildRight" in line for line in semi)


def test_product_report_holds_no_line_twice(spark, small_dir):
    assert "Expand" not in jobs.product_report(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()


def test_customer_report_holds_no_line_twice(spark, small_dir):
    assert "Expand" not in jobs.customer_report(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
