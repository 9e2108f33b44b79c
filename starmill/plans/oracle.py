"""Reference SQL for each query whose result SQL can state exactly.

Each statement is DuckDB SQL over the six raw tables registered as views
under their extract names; the tests run it beside the Spark job and
compare the results.  Queries whose output carries a wall-clock load time
or an estimate have no entry.
"""

from __future__ import annotations

from starmill.plans import checks, explore, gold, patterns, trends
from starmill.streaming import sales as streaming_sales

REFERENCE_SQL: dict[str, str] = {
    "profile_columns": explore.PROFILE_COLUMNS_SQL,
    "countries": explore.COUNTRIES_SQL,
    "customer_count": explore.CUSTOMER_COUNT_SQL,
    "customers_by_gender": explore.CUSTOMERS_BY_GENDER_SQL,
    "customers_by_marital_status": explore.CUSTOMERS_BY_MARITAL_STATUS_SQL,
    "customers_by_gender_and_status": explore.CUSTOMERS_BY_GENDER_AND_STATUS_SQL,
    "product_hierarchy": explore.PRODUCT_HIERARCHY_SQL,
    "order_date_range": explore.ORDER_DATE_RANGE_SQL,
    "customer_age_range": explore.CUSTOMER_AGE_RANGE_SQL,
    "total_sales": explore.TOTAL_SALES_SQL,
    "total_quantity": explore.TOTAL_QUANTITY_SQL,
    "average_price": explore.AVERAGE_PRICE_SQL,
    "order_count": explore.ORDER_COUNT_SQL,
    "products_sold": explore.PRODUCTS_SOLD_SQL,
    "ordering_customers": explore.ORDERING_CUSTOMERS_SQL,
    "kpi_summary": explore.KPI_SUMMARY_SQL,
    "customers_by_country": explore.CUSTOMERS_BY_COUNTRY_SQL,
    "products_by_category": explore.PRODUCTS_BY_CATEGORY_SQL,
    "average_cost_by_category": explore.AVERAGE_COST_BY_CATEGORY_SQL,
    "revenue_by_category": explore.REVENUE_BY_CATEGORY_SQL,
    "top_customers_by_revenue": explore.TOP_CUSTOMERS_BY_REVENUE_SQL,
    "quantity_by_country": explore.QUANTITY_BY_COUNTRY_SQL,
    "revenue_by_country": explore.REVENUE_BY_COUNTRY_SQL,
    "top_customers_by_orders": explore.TOP_CUSTOMERS_BY_ORDERS_SQL,
    "top_products": explore.TOP_PRODUCTS_SQL,
    "bottom_products": explore.BOTTOM_PRODUCTS_SQL,
    "top_subcategories": explore.TOP_SUBCATEGORIES_SQL,
    "bottom_subcategories": explore.BOTTOM_SUBCATEGORIES_SQL,
    "dim_customers": gold.DIM_CUSTOMERS_SQL,
    "dim_products": gold.DIM_PRODUCTS_SQL,
    "fact_sales": gold.FACT_SALES_SQL,
    "monthly_trend": trends.MONTHLY_TREND_SQL,
    "monthly_running_total": trends.MONTHLY_RUNNING_TOTAL_SQL,
    "yearly_running_total": trends.YEARLY_RUNNING_TOTAL_SQL,
    "month_over_month": trends.MONTH_OVER_MONTH_SQL,
    "product_yearly_performance": trends.PRODUCT_YEARLY_PERFORMANCE_SQL,
    "category_share": trends.CATEGORY_SHARE_SQL,
    "cost_bands": trends.COST_BANDS_SQL,
    "customer_segments": trends.CUSTOMER_SEGMENTS_SQL,
    "cohort_retention": patterns.COHORT_RETENTION_SQL,
    "product_margin": patterns.PRODUCT_MARGIN_SQL,
    "products_bought_together": patterns.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "dq_bad_keys": checks.DQ_BAD_KEYS_SQL,
    "dq_untrimmed_values": checks.DQ_UNTRIMMED_VALUES_SQL,
    "dq_value_domains": checks.DQ_VALUE_DOMAINS_SQL,
    "dq_bad_costs": checks.DQ_BAD_COSTS_SQL,
    "dq_inverted_intervals": checks.DQ_INVERTED_INTERVALS_SQL,
    "dq_invalid_int_dates": checks.DQ_INVALID_INT_DATES_SQL,
    "dq_dates_out_of_range": checks.DQ_DATES_OUT_OF_RANGE_SQL,
    "dq_dates_out_of_order": checks.DQ_DATES_OUT_OF_ORDER_SQL,
    "dq_inconsistent_amounts": checks.DQ_INCONSISTENT_AMOUNTS_SQL,
    "dq_implausible_birthdates": checks.DQ_IMPLAUSIBLE_BIRTHDATES_SQL,
    "dq_mapping_preview": checks.DQ_MAPPING_PREVIEW_SQL,
    "dq_key_preview": checks.DQ_KEY_PREVIEW_SQL,
    "dq_malformed_category_ids": checks.DQ_MALFORMED_CATEGORY_IDS_SQL,
    "dq_duplicate_dimension_keys": checks.DQ_DUPLICATE_DIMENSION_KEYS_SQL,
    "dq_orphan_facts": checks.DQ_ORPHAN_FACTS_SQL,
    "layer_row_counts": checks.LAYER_ROW_COUNTS_SQL,
    "quality_report": checks.QUALITY_REPORT_SQL,
    "stream_monthly_sales": streaming_sales.STREAM_MONTHLY_SALES_SQL,
}
