"""Structured Streaming jobs that keep silver and a monthly rollup current
as extract files arrive.  Every job checkpoints its progress, so stopping
and restarting at any point neither loses nor repeats input files."""

from starmill.streaming.customers import compact_customers, current_customers, start_customer_upsert
from starmill.streaming.sales import monthly_sales, start_monthly_sales, start_sales_ingest
from starmill.streaming.warehouse import start_warehouse_feed

__all__ = [
    "compact_customers",
    "current_customers",
    "monthly_sales",
    "start_customer_upsert",
    "start_monthly_sales",
    "start_sales_ingest",
    "start_warehouse_feed",
]
