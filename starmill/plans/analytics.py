"""All business analyses of one published star, kept as named tables.

Reports and dashboards read ``analytics.<name>`` from any session, and need
neither the extracts nor the time to compute them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmill.plans import explore, reports, totals, trends
from starmill.plans.build import default_as_of
from starmill.plans.gold import Star
from starmill.plans.pipeline import current_star
from starmill.sources.concurrent import run_concurrently
from starmill.sources.store import TableStore

LAYER = "analytics"
CUBES = "cubes"


def analyses(star: Star, as_of: dt.date) -> dict[str, Callable[[], DataFrame]]:
    """Every analysis by name, over the star's tables."""
    sales, customers, products = star.sales, star.customers, star.products
    of_customers = [
        explore.countries, explore.customer_count, explore.customers_by_gender, explore.customers_by_marital_status,
        explore.customers_by_gender_and_status, explore.customers_by_country,
    ]
    of_products = [explore.product_hierarchy, explore.products_by_category, explore.average_cost_by_category, trends.cost_bands]
    of_sales = [
        explore.order_date_range, explore.total_sales, explore.total_quantity, explore.average_price, explore.order_count,
        explore.products_sold, explore.ordering_customers, explore.kpi_summary, trends.monthly_trend, trends.monthly_running_total,
        trends.yearly_running_total, trends.month_over_month, trends.customer_segments,
    ]
    by_customer = [explore.quantity_by_country, explore.revenue_by_country]
    by_product = [explore.revenue_by_category, trends.product_yearly_performance, trends.category_share]
    runs = {
        "customer_age_range": lambda: explore.customer_age_range(customers, as_of),
        "top_customers_by_revenue": lambda: explore.top_customers_by_revenue(sales, customers, 10),
        "top_customers_by_orders": lambda: explore.top_customers_by_orders(sales, customers, 3),
        "top_products": lambda: explore.top_products(sales, products, 5),
        "bottom_products": lambda: explore.bottom_products(sales, products, 5),
        "top_subcategories": lambda: explore.top_subcategories(sales, products, 5),
        "bottom_subcategories": lambda: explore.bottom_subcategories(sales, products, 5),
        "customer_report": lambda: reports.customer_report(sales, customers, as_of),
        "product_report": lambda: reports.product_report(sales, products, as_of),
    }
    for tables, group in (
        ((customers,), of_customers), ((products,), of_products), ((sales,), of_sales),
        ((sales, customers), by_customer), ((sales, products), by_product),
    ):
        runs |= {analysis.__name__: lambda analysis=analysis, tables=tables: analysis(*tables) for analysis in group}
    return runs


def publish_analytics(spark: SparkSession, warehouse: str, as_of: dt.date | None = None) -> DataFrame:
    """Run every analysis over the warehouse's current star; one row (analysis, row_count) each.

    The results replace earlier ones together.  If any analysis fails, the
    error is raised and the earlier results stay.
    """
    store = TableStore(spark, warehouse)
    run_id = store.new_run_id()
    runs = analyses(current_star(spark, warehouse), as_of or default_as_of())
    written = run_concurrently([lambda name=name, run=run: store.write(run(), LAYER, name, run_id) for name, run in runs.items()])
    store.commit(LAYER, run_id, {name: path for name, (path, _) in zip(runs, written)})
    store.register_tables(LAYER)
    return spark.createDataFrame([(name, rows) for name, (_, rows) in zip(runs, written)], "analysis string, row_count long")


def publish_cube(spark: SparkSession, warehouse: str, prefix: str | None = "") -> DataFrame:
    """Compute the sales cube of the warehouse's current star and keep it as ``cubes.sales_cube``.

    It replaces the earlier cube as a whole; after a failure that one stays.
    """
    store = TableStore(spark, warehouse, prefix)
    star = current_star(spark, warehouse)
    store.refresh_table(totals.sales_cube(star.sales, star.customers, star.products), CUBES, "sales_cube")
    store.register_tables(CUBES)
    return store.read(CUBES, "sales_cube")
