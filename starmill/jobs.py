"""Runnable jobs: each reads the raw extracts in ``source_dir`` and returns a DataFrame.

``source_dir`` holds the six extracts (``crm_cust_info``, ``crm_prd_info``,
``crm_sales_details``, ``erp_cust_az12``, ``erp_loc_a101``,
``erp_px_cat_g1v2``) as Parquet, typed as the bronze layer declares.
Silver jobs clean them lazily; gold, analytic and report jobs share the
tables that :func:`starmill.plans.build.layers` writes on first use, so all
of a session's answers use the same surrogate keys.  ``as_of`` defaults to
the run date.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starmill import streaming
from starmill.plans import analytics, checks, explore, incremental, patterns, pipeline, reports, silver, totals, trends
from starmill.plans.build import default_as_of, layers, star
from starmill.plans.gold import Star
from starmill.sources.concurrent import run_concurrently
from starmill.sources.extracts import read_source, read_sources
from starmill.sources.scratch import new_scratch_dir, shared_dir
from starmill.sources.store import TableStore


def _now() -> dt.datetime:
    return dt.datetime.now()


def _star(spark: SparkSession, source_dir: str, as_of: dt.date | None) -> Star:
    return star(spark, source_dir, as_of or default_as_of())


def _layers(spark: SparkSession, source_dir: str, as_of: dt.date | None):
    built = layers(spark, source_dir, as_of or default_as_of())
    return built.bronze, built.silver


# Silver -------------------------------------------------------------------


def clean_customers(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Newest record per customer id, names trimmed, codes spelled out."""
    return silver.clean_customers(read_source(spark, source_dir, "crm_cust_info"), loaded_at or _now())


def clean_products(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Product versions with split keys, filled cost, spelled-out line and rebuilt validity."""
    return silver.clean_products(read_source(spark, source_dir, "crm_prd_info"), loaded_at or _now())


def clean_sales(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Sales lines with parsed dates and repaired amount and price."""
    return silver.clean_sales(read_source(spark, source_dir, "crm_sales_details"), loaded_at or _now())


def clean_demographics(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """ERP demographics with stripped customer numbers, future birthdates nulled."""
    return silver.clean_demographics(read_source(spark, source_dir, "erp_cust_az12"), as_of or default_as_of(), loaded_at or _now())


def clean_locations(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """ERP locations with normalised customer numbers and standard countries."""
    return silver.clean_locations(read_source(spark, source_dir, "erp_loc_a101"), loaded_at or _now())


def clean_categories(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The category lookup, stamped with the load time."""
    return silver.clean_categories(read_source(spark, source_dir, "erp_px_cat_g1v2"), loaded_at or _now())


# Gold ---------------------------------------------------------------------


def dim_customers(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Customer dimension with a dense surrogate key."""
    return _star(spark, source_dir, as_of).customers


def dim_products(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Product dimension (current versions) with a dense surrogate key."""
    return _star(spark, source_dir, as_of).products


def fact_sales(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Sales fact carrying the dimensions' surrogate keys."""
    return _star(spark, source_dir, as_of).sales


# Exploration ----------------------------------------------------------------


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, position, row count and NULL count of every raw column."""
    return explore.profile_columns(read_sources(spark, source_dir))


def countries(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Distinct customer countries, NULL included."""
    return explore.countries(_star(spark, source_dir, as_of).customers)


def customer_count(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Distinct customer ids in the customer dimension."""
    return explore.customer_count(_star(spark, source_dir, as_of).customers)


def customers_by_gender(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Customers per gender (repeated dimension rows counted)."""
    return explore.customers_by_gender(_star(spark, source_dir, as_of).customers)


def customers_by_marital_status(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Customers per marital status (repeated dimension rows counted)."""
    return explore.customers_by_marital_status(_star(spark, source_dir, as_of).customers)


def customers_by_gender_and_status(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Customers per gender and marital status pair."""
    return explore.customers_by_gender_and_status(_star(spark, source_dir, as_of).customers)


def product_hierarchy(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Distinct category, subcategory and product name of current products, sorted."""
    return explore.product_hierarchy(_star(spark, source_dir, as_of).products)


def order_date_range(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """First and last order date and the month boundaries between them."""
    return explore.order_date_range(_star(spark, source_dir, as_of).sales)


def customer_age_range(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Earliest and latest birthdate with each age at as_of."""
    as_of = as_of or default_as_of()
    return explore.customer_age_range(_star(spark, source_dir, as_of).customers, as_of)


def total_sales(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Sum of every line amount, dated or not."""
    return explore.total_sales(_star(spark, source_dir, as_of).sales)


def total_quantity(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Sum of all units sold."""
    return explore.total_quantity(_star(spark, source_dir, as_of).sales)


def average_price(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Whole-unit mean line price."""
    return explore.average_price(_star(spark, source_dir, as_of).sales)


def order_count(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Distinct order numbers in the fact."""
    return explore.order_count(_star(spark, source_dir, as_of).sales)


def products_sold(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Distinct products sold and total units."""
    return explore.products_sold(_star(spark, source_dir, as_of).sales)


def ordering_customers(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Distinct customers with at least one fact line."""
    return explore.ordering_customers(_star(spark, source_dir, as_of).sales)


def kpi_summary(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Six headline measures as (name, value) rows."""
    return explore.kpi_summary(_star(spark, source_dir, as_of).sales)


def customers_by_country(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Customers per country, numbered from the largest."""
    return explore.customers_by_country(_star(spark, source_dir, as_of).customers)


def products_by_category(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Current products per category, numbered from the largest."""
    return explore.products_by_category(_star(spark, source_dir, as_of).products)


def average_cost_by_category(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Whole-unit mean cost per known category, numbered from the highest."""
    return explore.average_cost_by_category(_star(spark, source_dir, as_of).products)


def revenue_by_category(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Revenue per category with a competition rank."""
    s = _star(spark, source_dir, as_of)
    return explore.revenue_by_category(s.sales, s.products)


def top_customers_by_revenue(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, n: int = 10) -> DataFrame:
    """The n customers with the highest revenue (default 10)."""
    s = _star(spark, source_dir, as_of)
    return explore.top_customers_by_revenue(s.sales, s.customers, n)


def quantity_by_country(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Units sold per customer country, numbered from the largest."""
    s = _star(spark, source_dir, as_of)
    return explore.quantity_by_country(s.sales, s.customers)


def revenue_by_country(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Revenue per country of lines with a known customer, numbered."""
    s = _star(spark, source_dir, as_of)
    return explore.revenue_by_country(s.sales, s.customers)


def top_customers_by_orders(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, n: int = 3) -> DataFrame:
    """The n customers with the most distinct orders, revenue breaking ties (default 3)."""
    s = _star(spark, source_dir, as_of)
    return explore.top_customers_by_orders(s.sales, s.customers, n)


def top_products(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, n: int = 5) -> DataFrame:
    """The n products with the highest revenue (default 5)."""
    s = _star(spark, source_dir, as_of)
    return explore.top_products(s.sales, s.products, n)


def bottom_products(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, n: int = 5) -> DataFrame:
    """The n sold products with the lowest revenue (default 5)."""
    s = _star(spark, source_dir, as_of)
    return explore.bottom_products(s.sales, s.products, n)


def top_subcategories(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, n: int = 5) -> DataFrame:
    """The n subcategories with the highest revenue (default 5)."""
    s = _star(spark, source_dir, as_of)
    return explore.top_subcategories(s.sales, s.products, n)


def bottom_subcategories(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, n: int = 5) -> DataFrame:
    """The n subcategories with the lowest revenue (default 5)."""
    s = _star(spark, source_dir, as_of)
    return explore.bottom_subcategories(s.sales, s.products, n)


def approx_ordering_customers(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Estimated distinct customers with a fact line (within a few percent)."""
    return explore.approx_ordering_customers(_star(spark, source_dir, as_of).sales)


def approx_monthly_customers(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Exact sales and estimated distinct customers per order month."""
    return explore.approx_monthly_customers(_star(spark, source_dir, as_of).sales)


# Trends and segments ---------------------------------------------------------


def monthly_trend(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Sales, distinct customers and units per order month."""
    return trends.monthly_trend(_star(spark, source_dir, as_of).sales)


def monthly_running_total(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Monthly sales with a cumulative total that never resets."""
    return trends.monthly_running_total(_star(spark, source_dir, as_of).sales)


def yearly_running_total(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, reset: bool = True) -> DataFrame:
    """Yearly sales with a cumulative column (restarting each year unless reset=False)."""
    return trends.yearly_running_total(_star(spark, source_dir, as_of).sales, reset)


def month_over_month(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Monthly sales against the previous month with sales, as a percent label and a status."""
    return trends.month_over_month(_star(spark, source_dir, as_of).sales)


def product_yearly_performance(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, limit: int | None = None) -> DataFrame:
    """Yearly sales per product name against its average year and its previous year."""
    s = _star(spark, source_dir, as_of)
    return trends.product_yearly_performance(s.sales, s.products, limit)


def category_share(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each category's share of dated sales."""
    s = _star(spark, source_dir, as_of)
    return trends.category_share(s.sales, s.products)


def cost_bands(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Current products per cost band."""
    return trends.cost_bands(_star(spark, source_dir, as_of).products)


def customer_segments(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Customers per value segment (VIP, Regular, New)."""
    return trends.customer_segments(_star(spark, source_dir, as_of).sales)


def cohort_retention(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Customers by first order month: how many order again in each later month, and what they spend."""
    return patterns.cohort_retention(_star(spark, source_dir, as_of).sales)


def product_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly gross margin per product, at the cost valid on each order date."""
    cleaned = _layers(spark, source_dir, None)[1]
    return patterns.product_margin(cleaned["crm_sales_details"], cleaned["crm_prd_info"])


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance."""
    cleaned = _layers(spark, source_dir, None)[1]
    return patterns.products_bought_together(cleaned["crm_sales_details"], cleaned["crm_prd_info"])


def delivery_performance(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Days from order to shipping, and lines shipped late, by order month and country."""
    s = _star(spark, source_dir, as_of)
    return totals.delivery_performance(s.sales, s.customers)


def sales_reconciliation(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """How each month's raw sales total becomes the reported one."""
    return totals.sales_reconciliation(read_source(spark, source_dir, "crm_sales_details"), _star(spark, source_dir, as_of).sales)


# Reports ------------------------------------------------------------------


def customer_report(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """One row per customer with dated sales."""
    as_of = as_of or default_as_of()
    s = _star(spark, source_dir, as_of)
    return reports.customer_report(s.sales, s.customers, as_of)


def product_report(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """One row per product with dated sales."""
    as_of = as_of or default_as_of()
    s = _star(spark, source_dir, as_of)
    return reports.product_report(s.sales, s.products, as_of)


# Data quality ---------------------------------------------------------------


def dq_bad_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and product ids that are NULL or repeated, in bronze and silver."""
    return checks.dq_bad_keys(*_layers(spark, source_dir, None))


def dq_untrimmed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names and category texts with a leading or trailing space, in bronze and silver."""
    return checks.dq_untrimmed_values(*_layers(spark, source_dir, None))


def dq_value_domains(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Distinct values of each coded column with row counts, in bronze and silver."""
    return checks.dq_value_domains(*_layers(spark, source_dir, as_of))


def dq_bad_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with a NULL or negative cost, in bronze and silver."""
    return checks.dq_bad_costs(*_layers(spark, source_dir, None))


def dq_inverted_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions ending before they start, in bronze and silver."""
    return checks.dq_inverted_intervals(*_layers(spark, source_dir, None))


def dq_invalid_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw integer sales dates that cannot be valid dates."""
    return checks.dq_invalid_int_dates(read_sources(spark, source_dir))


def dq_dates_out_of_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed sales dates before 1900-01-01 or after 2050-01-01."""
    return checks.dq_dates_out_of_range(_layers(spark, source_dir, None)[1])


def dq_dates_out_of_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines ordered after they shipped or fell due, in bronze and silver."""
    return checks.dq_dates_out_of_order(*_layers(spark, source_dir, None))


def dq_inconsistent_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount, quantity and price triples breaking the amount rule, with repaired values."""
    return checks.dq_inconsistent_amounts(*_layers(spark, source_dir, None))


def dq_implausible_birthdates(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Distinct birthdates before 1926-01-01 or after as_of, in bronze and silver."""
    as_of = as_of or default_as_of()
    bronze, cleaned = _layers(spark, source_dir, as_of)
    return checks.dq_implausible_birthdates(bronze, cleaned, as_of)


def dq_mapping_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw gender and country beside its standardised value."""
    return checks.dq_mapping_preview(read_sources(spark, source_dir))


def dq_key_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw location customer number beside its normalised form."""
    return checks.dq_key_preview(read_sources(spark, source_dir))


def dq_malformed_category_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct category ids that are padded or lack a literal underscore."""
    return checks.dq_malformed_category_ids(read_sources(spark, source_dir))


def dq_duplicate_dimension_keys(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Surrogate and natural keys repeated in the gold dimensions."""
    return checks.dq_duplicate_dimension_keys(_star(spark, source_dir, as_of))


def dq_orphan_facts(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Fact lines that matched no product or no customer."""
    return checks.dq_orphan_facts(_star(spark, source_dir, as_of))


def quality_report(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, findings_dir: str | None = None) -> DataFrame:
    """Run every check, write each one's findings as a table under
    ``findings_dir`` (default: a fresh folder under the shared folder) and
    report the row counts."""
    as_of = as_of or default_as_of()
    raw, clean = _layers(spark, source_dir, as_of)

    def suspects(tables: Mapping[str, DataFrame], layer: str) -> dict[str, DataFrame]:
        path = new_scratch_dir(spark, f"suspect-sales-{layer}")
        checks.suspect_sales(tables["crm_sales_details"], layer).write.parquet(path)
        return {**tables, "crm_sales_details": spark.read.parquet(path)}

    bronze, cleaned = run_concurrently([lambda: suspects(raw, "bronze"), lambda: suspects(clean, "silver")])
    found = checks.all_checks(bronze, cleaned, _star(spark, source_dir, as_of), as_of)
    return checks.quality_report(spark, found, findings_dir or new_scratch_dir(spark, "quality"))




# Pipeline -----------------------------------------------------------------


def default_warehouse(spark: SparkSession, source_dir: str) -> str:
    """The warehouse folder used when none is given: one per extract folder,
    under the session's shared folder."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "starmill", f"warehouse-{digest}")


def load_bronze(spark: SparkSession, source_dir: str, warehouse: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Replace the bronze tables with the extracts; one audit row per table."""
    return pipeline.load_bronze(spark, source_dir, warehouse or default_warehouse(spark, source_dir), fmt)


def load_silver(spark: SparkSession, source_dir: str, warehouse: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Rebuild silver from the warehouse's current bronze tables (loading
    bronze from ``source_dir`` first only if the warehouse has none)."""
    warehouse = warehouse or default_warehouse(spark, source_dir)
    if not TableStore(spark, warehouse).current("bronze"):
        pipeline.load_bronze(spark, source_dir, warehouse)
    return pipeline.load_silver(spark, warehouse, as_of)


def publish_gold(spark: SparkSession, source_dir: str, warehouse: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Write and publish the star from the current silver tables (building
    silver first only if the warehouse has none) and register the reports."""
    warehouse = warehouse or default_warehouse(spark, source_dir)
    if not TableStore(spark, warehouse).current("silver"):
        load_silver(spark, source_dir, warehouse, as_of)
    return pipeline.publish_gold(spark, warehouse, as_of)


def full_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None, as_of: dt.date | None = None, fmt: str = "parquet") -> DataFrame:
    """Bronze, silver and gold from the extracts; the 15 audit rows."""
    return pipeline.full_refresh(spark, source_dir, warehouse or default_warehouse(spark, source_dir), as_of, fmt)


def incremental_refresh(
    spark: SparkSession, landing: str, warehouse: str | None = None, as_of: dt.date | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Take in the extract files below ``landing`` that the warehouse doesn't hold yet, in all layers; audit rows."""
    return incremental.refresh(spark, landing, warehouse or default_warehouse(spark, landing), as_of, fmt)


def publish_analytics(spark: SparkSession, source_dir: str, warehouse: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Store every analysis of the warehouse's published star as a named table
    (loading the warehouse first only if it has no star)."""
    warehouse = warehouse or default_warehouse(spark, source_dir)
    if not TableStore(spark, warehouse).current("gold"):
        pipeline.full_refresh(spark, source_dir, warehouse, as_of)
    return analytics.publish_analytics(spark, warehouse, as_of)


def sales_cube(spark: SparkSession, source_dir: str, warehouse: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Store the cube of the warehouse's published star as ``cubes.sales_cube``, and return it
    (loading the warehouse first only if it has no star)."""
    warehouse = warehouse or default_warehouse(spark, source_dir)
    if not TableStore(spark, warehouse).current("gold"):
        pipeline.full_refresh(spark, source_dir, warehouse, as_of)
    return analytics.publish_cube(spark, warehouse)


def load_audit(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load history of a warehouse: each table's rows, time and errors, and each load's duration.

    Without ``warehouse``, a new one is loaded in full and its silver layer once more.
    """
    if warehouse is None:
        warehouse = new_scratch_dir(spark, "warehouse")
        pipeline.full_refresh(spark, source_dir, warehouse, prefix=None)
        pipeline.load_silver(spark, warehouse, prefix=None)
    return pipeline.load_audit(spark, warehouse)


# Streaming ----------------------------------------------------------------


def _stream_dirs(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    base = os.path.join(shared_dir(spark), "starmill", f"streams-{digest}", name)
    return os.path.join(base, "data"), os.path.join(base, "checkpoint")


def _landing(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}*.parquet")


def _fed_table(spark: SparkSession, source_dir: str, table: str, landing: str | None, warehouse: str | None, checkpoint: str | None) -> DataFrame:
    warehouse = warehouse or default_warehouse(spark, source_dir)
    checkpoint = checkpoint or _stream_dirs(spark, source_dir, f"feed-{table}")[1]
    streaming.start_warehouse_feed(spark, landing or _landing(source_dir, table), warehouse, checkpoint, tables=[table]).awaitTermination()
    return TableStore(spark, warehouse).read("silver", table)


def sales_stream_ingest(
    spark: SparkSession, source_dir: str, landing: str | None = None, warehouse: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Add every sales extract file that the warehouse doesn't hold yet to its
    silver sales, as a stream, then return them.

    ``landing`` is where extract files arrive (default: the sales extracts
    of ``source_dir``); ``checkpoint`` defaults to a folder under the shared
    folder, one per source folder, so a rerun resumes.
    """
    return _fed_table(spark, source_dir, "crm_sales_details", landing, warehouse, checkpoint)


def stream_monthly_sales(
    spark: SparkSession, source_dir: str, landing: str | None = None, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Fold sales extract files not yet seen into the monthly rollup, then return it."""
    default_target, default_checkpoint = _stream_dirs(spark, source_dir, "monthly_sales")
    target, checkpoint = target or default_target, checkpoint or default_checkpoint
    streaming.start_monthly_sales(spark, landing or _landing(source_dir, "crm_sales_details"), target, checkpoint).awaitTermination()
    return streaming.monthly_sales(spark, target)


def customer_stream_upsert(
    spark: SparkSession, source_dir: str, landing: str | None = None, warehouse: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Merge every customer extract file that the warehouse doesn't hold yet into
    its silver customers, as a stream, then return them."""
    return _fed_table(spark, source_dir, "crm_cust_info", landing, warehouse, checkpoint)


def layer_row_counts(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Rows per table in bronze, silver and gold, side by side."""
    built = layers(spark, source_dir, as_of or default_as_of())
    return checks.layer_row_counts(built.bronze, built.silver, built.star)
