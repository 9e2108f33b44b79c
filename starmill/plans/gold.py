"""Gold star: customer and product dimensions around the sales fact.

Surrogate keys are dense (1..N) and follow a global order, so the
dimensions are written to storage once they are keyed: the fact and every
report must see the same keys.  Joins use Spark's size statistics of those
written tables: a dimension small enough is broadcast, a large one is
joined by a shuffle, and adaptive execution splits hot keys (one product or
customer may carry a large share of the sales lines).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions import join_key
from starmill.operators.joins import skew_safe_left_join, split_left_join
from starmill.operators.keys import assign_surrogate_key, current_versions, prefer_source
from starmill.sources.concurrent import run_concurrently
from starmill.sources.extracts import spread

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")

# Total orders behind the surrogate keys: the business order first, then
# every other column, so reruns over the same input give the same keys.
CUSTOMER_KEY_ORDER = (
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
)
PRODUCT_KEY_ORDER = (
    "start_date",
    "product_number",
    "product_id",
    "category_id",
    "product_name",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
)


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers enriched from both ERP tables, before keys are assigned.

    Keys match ignoring case and trailing spaces.  A repeated ERP row
    repeats the customer, as the source joins do; the joins stay parallel
    even when one ERP customer number is repeated very many times.
    """
    k = customers.withColumn("_k_key", join_key("cst_key"))
    a = demographics.select(join_key("cid").alias("_a_key"), F.col("bdate").alias("_bdate"), F.col("gen").alias("_gen"))
    loc = locations.select(join_key("cid").alias("_l_key"), F.col("cntry").alias("_cntry"))
    joined = skew_safe_left_join(skew_safe_left_join(k, a, "_k_key", "_a_key"), loc, "_k_key", "_l_key")
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("_cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source(F.col("cst_gndr"), F.col("_gen")).alias("gender"),
        F.col("_bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category, before keys are assigned."""
    current = current_versions(products, "prd_end_dt").withColumn("_p_cat", join_key("cat_id"))
    cats = categories.select(
        join_key("id").alias("_c_key"),
        F.col("cat").alias("_cat"),
        F.col("subcat").alias("_subcat"),
        F.col("maintenance").alias("_maintenance"),
    )
    joined = current.join(cats, F.col("_p_cat") == F.col("_c_key"), "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("_cat").alias("category"),
        F.col("_subcat").alias("subcategory"),
        F.col("_maintenance").alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame, *, stage_dir: str | None = None) -> DataFrame:
    """Customer dimension keyed 1..N by customer id."""
    rows = customer_rows(customers, demographics, locations)
    order = [F.col(c).asc_nulls_first() for c in CUSTOMER_KEY_ORDER]
    return assign_surrogate_key(rows, order, "customer_key", stage_dir=stage_dir)


def dim_products(products: DataFrame, categories: DataFrame, *, stage_dir: str | None = None) -> DataFrame:
    """Product dimension keyed 1..N by start date, then product number."""
    rows = product_rows(products, categories)
    order = [F.col(c).asc_nulls_first() for c in PRODUCT_KEY_ORDER]
    return assign_surrogate_key(rows, order, "product_key", stage_dir=stage_dir)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines with natural keys swapped for surrogate keys.

    Unmatched lines keep a NULL key; a line matching several dimension rows
    appears once per match.  The product is always its current version.
    Product numbers and customers with very many dimension rows are split.
    """
    p = products.select(join_key("product_number").alias("_p_num"), "product_key")
    c = customers.select(F.col("customer_id").alias("_c_id"), "customer_key")
    with_product = split_left_join(sales.withColumn("_s_num", join_key("sls_prd_key")), p, "_s_num", "_p_num")
    joined = split_left_join(with_product, c, "sls_cust_id", "_c_id")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


@dataclass(frozen=True)
class Star:
    """The gold tables by name, which share their surrogate keys."""

    tables: Mapping[str, DataFrame]

    @property
    def customers(self) -> DataFrame:
        return self.tables["dim_customers"]

    @property
    def products(self) -> DataFrame:
        return self.tables["dim_products"]

    @property
    def sales(self) -> DataFrame:
        return self.tables["fact_sales"]


def write_star(silver: Mapping[str, DataFrame], target_dir: str, write: Callable[[Callable[[], DataFrame], str], str]) -> dict[str, str]:
    """Build the star from silver tables, with intermediate tables under ``target_dir``.

    Returns the folder of each gold table.  The two dimensions are written
    first (as concurrent jobs); the fact is joined to the written
    dimensions, so its keys are theirs.
    ``write(build, name)`` calls ``build`` for a table's rows, stores them and
    returns their folder.  Keys are assigned in ``build``, so that the time
    it takes and its failures are the table's.
    """
    spark = silver["crm_sales_details"].sparkSession
    customers_path, products_path = run_concurrently(
        [
            lambda: write(
                lambda: dim_customers(
                    silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"],
                    stage_dir=os.path.join(target_dir, "_stage_customers"),
                ),
                "dim_customers",
            ),
            lambda: write(
                lambda: dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"], stage_dir=os.path.join(target_dir, "_stage_products")),
                "dim_products",
            ),
        ]
    )
    customers = spark.read.parquet(customers_path)
    products = spark.read.parquet(products_path)
    fact_path = write(lambda: fact_sales(spread(silver["crm_sales_details"]), products, customers), "fact_sales")
    return {"dim_customers": customers_path, "dim_products": products_path, "fact_sales": fact_path}


def read_star(spark: SparkSession, paths: dict[str, str]) -> Star:
    return Star({name: spark.read.parquet(paths[name]) for name in GOLD_TABLES})


# Reference SQL --------------------------------------------------------------
# The same silver cleaning and gold star written as DuckDB SQL over the raw
# tables (registered under their extract names), with the same total orders
# behind the surrogate keys and the run date as ``as_of``.  Queries over the
# star are this list of common table expressions followed by their SELECT.

def _parse_int_date_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} <> 0 AND length(CAST({c} AS VARCHAR)) = 8 "
        f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


def _safe_int_sql(expr: str) -> str:
    return f"CASE WHEN ({expr}) BETWEEN -2147483648 AND 2147483647 THEN CAST(({expr}) AS INTEGER) END"


STAR_CTES_SQL = f"""
s_cust AS (
  SELECT CAST(cst_id AS BIGINT) AS cst_id, cst_key,
    trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
    cst_create_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
      cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL) latest
  WHERE rn = 1
),
s_prd_raw AS (
  SELECT prd_id AS raw_id, prd_key AS raw_key, prd_nm AS raw_nm, prd_cost AS raw_cost, prd_line AS raw_line,
    CAST(prd_start_dt AS DATE) AS start_d
  FROM crm_prd_info
),
s_prd AS (
  SELECT CAST(raw_id AS BIGINT) AS prd_id,
    replace(substring(raw_key, 1, 5), '-', '_') AS cat_id,
    substring(raw_key, 7) AS prd_key,
    raw_nm AS prd_nm,
    coalesce(raw_cost, 0) AS prd_cost,
    CASE upper(trim(raw_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
      WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
    start_d AS prd_start_dt,
    CAST(lead(start_d) OVER (PARTITION BY raw_key ORDER BY start_d ASC NULLS FIRST, raw_id ASC NULLS FIRST,
      raw_nm ASC NULLS FIRST, raw_cost ASC NULLS FIRST, raw_line ASC NULLS FIRST) - INTERVAL 1 DAY AS DATE) AS prd_end_dt
  FROM s_prd_raw
),
s_sales AS (
  SELECT sls_ord_num, sls_prd_key, CAST(sls_cust_id AS BIGINT) AS sls_cust_id,
    {_parse_int_date_sql('sls_order_dt')} AS sls_order_dt,
    {_parse_int_date_sql('sls_ship_dt')} AS sls_ship_dt,
    {_parse_int_date_sql('sls_due_dt')} AS sls_due_dt,
    CASE WHEN sls_sales IS NULL OR sls_sales <= 0
      OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
      THEN {_safe_int_sql('CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))')} ELSE sls_sales END AS sls_sales,
    sls_quantity,
    CASE WHEN sls_price IS NULL OR sls_price <= 0
      THEN {_safe_int_sql('CAST(sls_sales AS BIGINT) // nullif(CAST(sls_quantity AS BIGINT), 0)')} ELSE sls_price END AS sls_price
  FROM crm_sales_details
),
s_demo AS (
  SELECT CASE WHEN contains(upper(cid), 'NAS') THEN substring(cid, 4) ELSE cid END AS cid,
    CASE WHEN bdate <= current_date THEN bdate END AS bdate,
    CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
      WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen
  FROM erp_cust_az12
),
s_loc AS (
  SELECT replace(upper(cid), '-', '') AS cid,
    CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
      WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
      WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
      ELSE trim(cntry, ' ') END AS cntry
  FROM erp_loc_a101
),
s_cat AS (SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2),
g_cust_rows AS (
  SELECT k.cst_id AS customer_id, k.cst_key AS customer_number, k.cst_firstname AS first_name, k.cst_lastname AS last_name,
    l.cntry AS country, k.cst_marital_status AS marital_status,
    CASE WHEN k.cst_gndr = 'n/a' THEN a.gen ELSE k.cst_gndr END AS gender,
    a.bdate AS birthdate, k.cst_create_date AS create_date
  FROM s_cust k
  LEFT JOIN s_demo a ON upper(rtrim(k.cst_key, ' ')) = upper(rtrim(a.cid, ' '))
  LEFT JOIN s_loc l ON upper(rtrim(k.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
      last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST, gender NULLS FIRST, birthdate NULLS FIRST,
      create_date NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM g_cust_rows
),
g_prd_rows AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
    c.cat AS category, c.subcat AS subcategory, c.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
    p.prd_start_dt AS start_date
  FROM s_prd p LEFT JOIN s_cat c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))
  WHERE p.prd_end_dt IS NULL
),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
      category_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST,
      maintenance NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST) AS BIGINT) AS product_key, *
  FROM g_prd_rows
),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
    s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity,
    s.sls_price AS price
  FROM s_sales s
  LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
)"""


def with_star(select_sql: str) -> str:
    """A complete statement: the star's expressions, then ``select_sql``
    (which may open with its own ``WITH`` list)."""
    body = select_sql.strip()
    if body[:4].upper() == "WITH":
        return f"WITH {STAR_CTES_SQL},\n{body[4:].lstrip()}"
    return f"WITH {STAR_CTES_SQL}\n{body}"


DIM_CUSTOMERS_SQL = with_star("SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = with_star("SELECT * FROM dim_products")
FACT_SALES_SQL = with_star("SELECT * FROM fact_sales")
