"""Exploratory analytics over the gold star.

``sales``, ``customers`` and ``products`` are the fact and the two
dimensions of one run.  Measures over the fact are aggregated by surrogate
key before any dimension is joined (the keys are unique in their
dimension, so this is exact): the join then sees one row per key instead of
one per sales line.  Top-n queries keep only the best groups per partition
and join names to those few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions import decimal2, full_name, int_div, month_start, months_between_boundaries
from starmill.operators.ranking import competition_rank, number_groups, top_groups
from starmill.plans.gold import with_star
from starmill.sources.extracts import BRONZE_TABLES
from starmill.sources.schemas import BRONZE_SCHEMAS

# Relative standard deviation of the distinct-count sketches: three
# standard deviations stay well inside a 5% error bound.
SKETCH_RSD = 0.01


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, 1-based position, row count and NULL count of every column.

    One aggregate per table computes all of its NULL counts in a single scan.
    """
    profiles = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_nulls_{i}") for i, f in enumerate(fields)],
        )
        entries = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.lit(i + 1).alias("ordinal_position"),
                    F.col(f"_nulls_{i}").alias("null_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
        profiles.append(
            counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"), F.inline(entries)).select(
                "table_name", "column_name", "data_type", "ordinal_position", "row_count", "null_count"
            )
        )
    result = profiles[0]
    for p in profiles[1:]:
        result = result.unionByName(p)
    return result


def countries(customers: DataFrame) -> DataFrame:
    """Distinct customer countries, NULL included."""
    return customers.select("country").distinct()


def customer_count(customers: DataFrame) -> DataFrame:
    """Distinct customer ids in the dimension."""
    return customers.agg(F.count_distinct("customer_id").alias("total_customers"))


def customers_by(customers: DataFrame, *cols: str) -> DataFrame:
    """Dimension rows with a customer id per group of ``cols`` (repeats counted)."""
    return customers.groupBy(*cols).agg(F.count("customer_id").alias("total_customers"))


def customers_by_gender(customers: DataFrame) -> DataFrame:
    return customers_by(customers, "gender")


def customers_by_marital_status(customers: DataFrame) -> DataFrame:
    return customers_by(customers, "marital_status")


def customers_by_gender_and_status(customers: DataFrame) -> DataFrame:
    return customers_by(customers, "gender", "marital_status")


def product_hierarchy(products: DataFrame) -> DataFrame:
    """Distinct category, subcategory and name, sorted with NULL first."""
    cols = ["category", "subcategory", "product_name"]
    return products.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def order_date_range(sales: DataFrame) -> DataFrame:
    """First and last order date and the month boundaries between them."""
    span = sales.agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    return span.select("*", months_between_boundaries("first_order_date", "last_order_date").alias("range_months"))


def customer_age_range(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Earliest and latest birthdate with each age in calendar years at ``as_of``."""
    span = customers.agg(F.min("birthdate").alias("oldest_birthdate"), F.max("birthdate").alias("youngest_birthdate"))
    year = F.lit(as_of.year)
    return span.select(
        "oldest_birthdate",
        (year - F.year("oldest_birthdate")).cast("int").alias("oldest_age"),
        "youngest_birthdate",
        (year - F.year("youngest_birthdate")).cast("int").alias("youngest_age"),
    )


def total_sales(sales: DataFrame) -> DataFrame:
    """Sum of every line amount, dated or not."""
    return sales.agg(decimal2(F.sum("sales_amount")).alias("total_sales"))


def total_quantity(sales: DataFrame) -> DataFrame:
    return sales.agg(F.sum("quantity").cast("long").alias("total_quantity"))


def average_price(sales: DataFrame) -> DataFrame:
    """Whole-unit mean line price; every line weighs one."""
    return sales.agg(int_div(F.sum("price"), F.count("price")).alias("average_price"))


def order_count(sales: DataFrame) -> DataFrame:
    return sales.agg(F.count_distinct("order_number").alias("total_orders"))


def products_sold(sales: DataFrame) -> DataFrame:
    return sales.agg(
        F.count_distinct("product_key").alias("total_products"), F.sum("quantity").cast("long").alias("total_quantity")
    )


def ordering_customers(sales: DataFrame) -> DataFrame:
    return sales.agg(F.count_distinct("customer_key").alias("total_customers"))


# Headline measure names, in report order.
KPI_NAMES = ("Total Sales", "Total Quantity", "Average Price", "Total Orders", "Total Products", "Total Customers")


def kpi_summary(sales: DataFrame) -> DataFrame:
    """Six headline measures as (name, value) rows from one aggregate."""
    measures = sales.agg(
        F.sum("sales_amount").alias("m0"),
        F.sum("quantity").alias("m1"),
        int_div(F.sum("price"), F.count("price")).alias("m2"),
        F.count_distinct("order_number").alias("m3"),
        F.count_distinct("product_key").alias("m4"),
        F.count_distinct("customer_key").alias("m5"),
    )
    entries = F.array(
        *[F.struct(F.lit(n).alias("measure_name"), decimal2(F.col(f"m{i}")).alias("measure_value")) for i, n in enumerate(KPI_NAMES)]
    )
    return measures.select(F.inline(entries))


def _lookup(best: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """The dimension rows of the few keys in ``best``.

    ``best`` holds at most n rows, so its keys are broadcast and the
    dimension is filtered where it lies, with no shuffle of the dimension
    however large it is.
    """
    return dimension.join(F.broadcast(best.select(key).where(F.col(key).isNotNull())), key, "left_semi")


def _by_desc(measure: str, key: str) -> list:
    return [F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_first()]


def customers_by_country(customers: DataFrame) -> DataFrame:
    """Customers per country, numbered from the largest."""
    counts = customers.groupBy("country").agg(F.count("customer_id").alias("total_customers"))
    return number_groups(counts, _by_desc("total_customers", "country"))


def products_by_category(products: DataFrame) -> DataFrame:
    """Current products per category (NULL: no matching category), numbered from the largest."""
    counts = products.groupBy("category").agg(F.count("product_key").alias("total_products"))
    return number_groups(counts, _by_desc("total_products", "category"))


def average_cost_by_category(products: DataFrame) -> DataFrame:
    """Whole-unit mean cost per known category, numbered from the highest."""
    means = (
        products.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(decimal2(int_div(F.sum("cost"), F.count("cost"))).alias("average_cost"))
    )
    return number_groups(means, _by_desc("average_cost", "category"))


def _sales_by_product(sales: DataFrame, measure: str = "sales_amount", alias: str = "revenue") -> DataFrame:
    return sales.groupBy("product_key").agg(F.sum(measure).alias(alias))


def _sales_by_customer(sales: DataFrame, measure: str = "sales_amount", alias: str = "revenue") -> DataFrame:
    return sales.groupBy("customer_key").agg(F.sum(measure).alias(alias))


def revenue_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category (all dates) with a competition rank."""
    per_product = _sales_by_product(sales).join(products.select("product_key", "category"), "product_key", "left")
    totals = per_product.groupBy("category").agg(decimal2(F.sum("revenue")).alias("total_revenue"))
    return competition_rank(
        totals.select("category", "total_revenue"),
        F.col("total_revenue").desc_nulls_last(),
        [F.col("category").asc_nulls_first()],
        "revenue_rank",
    )


def top_customers_by_revenue(sales: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers (unmatched lines form one group) with the highest revenue."""
    best = top_groups(_sales_by_customer(sales), _by_desc("revenue", "customer_key"), n)
    names = _lookup(best, customers, "customer_key").select("customer_key", full_name("first_name", "last_name").alias("_name"))
    return (
        best.join(names, "customer_key", "left")
        .select(
            "position",
            "customer_key",
            F.coalesce(F.col("_name"), F.lit(" ")).alias("customer_name"),
            decimal2("revenue").alias("total_revenue"),
        )
        .orderBy("position")
    )


def _by_country(sales: DataFrame, customers: DataFrame, measure: str, how: str) -> DataFrame:
    per_customer = _sales_by_customer(sales, measure, "m")
    joined = per_customer.join(customers.select("customer_key", "country"), "customer_key", how)
    return joined.groupBy("country").agg(decimal2(F.sum("m")).alias("total"))


def quantity_by_country(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Units per customer country (no customer or no location: NULL), numbered."""
    totals = _by_country(sales, customers, "quantity", "left").withColumnRenamed("total", "total_quantity")
    return number_groups(totals, _by_desc("total_quantity", "country"))


def revenue_by_country(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per country of lines with a known customer, numbered."""
    totals = _by_country(sales, customers, "sales_amount", "inner").withColumnRenamed("total", "total_revenue")
    return number_groups(totals, _by_desc("total_revenue", "country"))


def top_customers_by_orders(sales: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` customers with the most distinct orders, revenue breaking ties."""
    per_customer = sales.groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("total_orders"), F.sum("sales_amount").alias("revenue")
    )
    order = [F.col("total_orders").desc_nulls_last(), F.col("revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_first()]
    best = top_groups(per_customer, order, n)
    names = _lookup(best, customers, "customer_key").select("customer_key", full_name("first_name", "last_name").alias("_name"))
    return (
        best.join(names, "customer_key", "left")
        .select(
            "position",
            "customer_key",
            F.coalesce(F.col("_name"), F.lit(" ")).alias("customer_name"),
            "total_orders",
            decimal2("revenue").alias("total_revenue"),
        )
        .orderBy("position")
    )


def _ranked_products(sales: DataFrame, products: DataFrame, n: int, highest: bool) -> DataFrame:
    revenue = F.col("revenue").desc_nulls_last() if highest else F.col("revenue").asc_nulls_first()
    best = top_groups(_sales_by_product(sales), [revenue, F.col("product_key").asc_nulls_first()], n)
    return (
        best.join(_lookup(best, products, "product_key").select("product_key", "product_name"), "product_key", "left")
        .select("position", "product_key", "product_name", decimal2("revenue").alias("total_revenue"))
        .orderBy("position")
    )


def top_products(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the highest revenue (unmatched lines: one NULL group)."""
    return _ranked_products(sales, products, n, highest=True)


def bottom_products(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sold products with the lowest revenue; NULL revenue counts lowest."""
    return _ranked_products(sales, products, n, highest=False)


def _subcategory_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    per_product = _sales_by_product(sales).join(products.select("product_key", "subcategory"), "product_key", "left")
    return per_product.groupBy("subcategory").agg(F.sum("revenue").alias("revenue"))


def top_subcategories(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    order = [F.col("revenue").desc_nulls_last(), F.col("subcategory").asc_nulls_first()]
    best = top_groups(_subcategory_revenue(sales, products), order, n, name=None)
    return best.select("subcategory", decimal2("revenue").alias("total_revenue"))


def bottom_subcategories(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    order = [F.col("revenue").asc_nulls_first(), F.col("subcategory").asc_nulls_first()]
    best = top_groups(_subcategory_revenue(sales, products), order, n, name=None)
    return best.select("subcategory", decimal2("revenue").alias("total_revenue"))


def approx_ordering_customers(sales: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct customers with a line, from a mergeable sketch: each
    task keeps a fixed-size sketch instead of the set of keys."""
    return sales.agg(F.approx_count_distinct("customer_key", rsd).alias("total_customers"))


def approx_monthly_customers(sales: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Exact sales and estimated distinct customers per order month."""
    return (
        sales.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(
            F.sum("sales_amount").cast("long").alias("total_sales"),
            F.approx_count_distinct("customer_key", rsd).alias("active_customers"),
        )
    )


# Reference SQL (DuckDB, over the raw tables) ---------------------------------

def _profile_sql() -> str:
    parts = []
    for table in BRONZE_TABLES:
        for i, f in enumerate(BRONZE_SCHEMAS[table].fields):
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
                f"CAST({i + 1} AS INTEGER) AS ordinal_position, CAST(count(*) AS BIGINT) AS row_count, "
                f"CAST(count(*) - count({f.name}) AS BIGINT) AS null_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql()

_NAME_SQL = "coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '')"

COUNTRIES_SQL = with_star("SELECT DISTINCT country FROM dim_customers")
CUSTOMER_COUNT_SQL = with_star("SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers FROM dim_customers")
CUSTOMERS_BY_GENDER_SQL = with_star(
    "SELECT gender, CAST(count(customer_id) AS BIGINT) AS total_customers FROM dim_customers GROUP BY gender"
)
CUSTOMERS_BY_MARITAL_STATUS_SQL = with_star(
    "SELECT marital_status, CAST(count(customer_id) AS BIGINT) AS total_customers FROM dim_customers GROUP BY marital_status"
)
CUSTOMERS_BY_GENDER_AND_STATUS_SQL = with_star(
    "SELECT gender, marital_status, CAST(count(customer_id) AS BIGINT) AS total_customers "
    "FROM dim_customers GROUP BY gender, marital_status"
)
PRODUCT_HIERARCHY_SQL = with_star(
    "SELECT DISTINCT category, subcategory, product_name FROM dim_products "
    "ORDER BY category NULLS FIRST, subcategory NULLS FIRST, product_name NULLS FIRST"
)
ORDER_DATE_RANGE_SQL = with_star(
    """SELECT first_order_date, last_order_date,
      CAST((year(last_order_date) - year(first_order_date)) * 12 + month(last_order_date) - month(first_order_date) AS INTEGER) AS range_months
    FROM (SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date FROM fact_sales) span"""
)
CUSTOMER_AGE_RANGE_SQL = with_star(
    """SELECT oldest_birthdate, CAST(year(current_date) - year(oldest_birthdate) AS INTEGER) AS oldest_age,
      youngest_birthdate, CAST(year(current_date) - year(youngest_birthdate) AS INTEGER) AS youngest_age
    FROM (SELECT min(birthdate) AS oldest_birthdate, max(birthdate) AS youngest_birthdate FROM dim_customers) span"""
)
TOTAL_SALES_SQL = with_star("SELECT CAST(sum(sales_amount) AS DECIMAL(20,2)) AS total_sales FROM fact_sales")
TOTAL_QUANTITY_SQL = with_star("SELECT CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact_sales")
AVERAGE_PRICE_SQL = with_star(
    "SELECT CAST(sum(price) // nullif(count(price), 0) AS BIGINT) AS average_price FROM fact_sales"
)
ORDER_COUNT_SQL = with_star("SELECT CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders FROM fact_sales")
PRODUCTS_SOLD_SQL = with_star(
    "SELECT CAST(count(DISTINCT product_key) AS BIGINT) AS total_products, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact_sales"
)
ORDERING_CUSTOMERS_SQL = with_star(
    "SELECT CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers FROM fact_sales"
)
KPI_SUMMARY_SQL = with_star(
    """SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS DECIMAL(20,2)) AS measure_value FROM fact_sales
    UNION ALL SELECT 'Total Quantity', CAST(sum(quantity) AS DECIMAL(20,2)) FROM fact_sales
    UNION ALL SELECT 'Average Price', CAST(sum(price) // nullif(count(price), 0) AS DECIMAL(20,2)) FROM fact_sales
    UNION ALL SELECT 'Total Orders', CAST(count(DISTINCT order_number) AS DECIMAL(20,2)) FROM fact_sales
    UNION ALL SELECT 'Total Products', CAST(count(DISTINCT product_key) AS DECIMAL(20,2)) FROM fact_sales
    UNION ALL SELECT 'Total Customers', CAST(count(DISTINCT customer_key) AS DECIMAL(20,2)) FROM fact_sales"""
)
CUSTOMERS_BY_COUNTRY_SQL = with_star(
    """SELECT CAST(row_number() OVER (ORDER BY total_customers DESC NULLS LAST, country ASC NULLS FIRST) AS BIGINT) AS position,
      country, total_customers
    FROM (SELECT country, CAST(count(customer_id) AS BIGINT) AS total_customers FROM dim_customers GROUP BY country) g"""
)
PRODUCTS_BY_CATEGORY_SQL = with_star(
    """SELECT CAST(row_number() OVER (ORDER BY total_products DESC NULLS LAST, category ASC NULLS FIRST) AS BIGINT) AS position,
      category, total_products
    FROM (SELECT category, CAST(count(product_key) AS BIGINT) AS total_products FROM dim_products GROUP BY category) g"""
)
AVERAGE_COST_BY_CATEGORY_SQL = with_star(
    """SELECT CAST(row_number() OVER (ORDER BY average_cost DESC NULLS LAST, category ASC NULLS FIRST) AS BIGINT) AS position,
      category, average_cost
    FROM (SELECT category, CAST(sum(cost) // nullif(count(cost), 0) AS DECIMAL(20,2)) AS average_cost
          FROM dim_products WHERE category IS NOT NULL GROUP BY category) g"""
)
REVENUE_BY_CATEGORY_SQL = with_star(
    """SELECT CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS BIGINT) AS revenue_rank, category, total_revenue
    FROM (SELECT p.category, CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS total_revenue
          FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY p.category) g"""
)
TOP_CUSTOMERS_BY_REVENUE_SQL = with_star(
    f"""SELECT position, customer_key, customer_name, total_revenue FROM (
      SELECT CAST(row_number() OVER (ORDER BY r.revenue DESC NULLS LAST, r.customer_key ASC NULLS FIRST) AS BIGINT) AS position,
        r.customer_key, {_NAME_SQL} AS customer_name, CAST(r.revenue AS DECIMAL(20,2)) AS total_revenue
      FROM (SELECT customer_key, sum(sales_amount) AS revenue FROM fact_sales GROUP BY customer_key) r
      LEFT JOIN dim_customers c ON r.customer_key = c.customer_key) t
    WHERE position <= 10"""
)
QUANTITY_BY_COUNTRY_SQL = with_star(
    """SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, country ASC NULLS FIRST) AS BIGINT) AS position,
      country, total_quantity
    FROM (SELECT c.country, CAST(sum(f.quantity) AS DECIMAL(20,2)) AS total_quantity
          FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY c.country) g"""
)
REVENUE_BY_COUNTRY_SQL = with_star(
    """SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, country ASC NULLS FIRST) AS BIGINT) AS position,
      country, total_revenue
    FROM (SELECT c.country, CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS total_revenue
          FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY c.country) g"""
)
TOP_CUSTOMERS_BY_ORDERS_SQL = with_star(
    f"""SELECT position, customer_key, customer_name, total_orders, total_revenue FROM (
      SELECT CAST(row_number() OVER (ORDER BY r.total_orders DESC NULLS LAST, r.revenue DESC NULLS LAST,
          r.customer_key ASC NULLS FIRST) AS BIGINT) AS position,
        r.customer_key, {_NAME_SQL} AS customer_name, r.total_orders, CAST(r.revenue AS DECIMAL(20,2)) AS total_revenue
      FROM (SELECT customer_key, CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders, sum(sales_amount) AS revenue
            FROM fact_sales GROUP BY customer_key) r
      LEFT JOIN dim_customers c ON r.customer_key = c.customer_key) t
    WHERE position <= 3"""
)


def _ranked_products_sql(direction: str) -> str:
    return with_star(
        f"""SELECT position, product_key, product_name, total_revenue FROM (
          SELECT CAST(row_number() OVER (ORDER BY r.revenue {direction}, r.product_key ASC NULLS FIRST) AS BIGINT) AS position,
            r.product_key, p.product_name, CAST(r.revenue AS DECIMAL(20,2)) AS total_revenue
          FROM (SELECT product_key, sum(sales_amount) AS revenue FROM fact_sales GROUP BY product_key) r
          LEFT JOIN dim_products p ON r.product_key = p.product_key) t
        WHERE position <= 5"""
    )


TOP_PRODUCTS_SQL = _ranked_products_sql("DESC NULLS LAST")
BOTTOM_PRODUCTS_SQL = _ranked_products_sql("ASC NULLS FIRST")


def _ranked_subcategories_sql(direction: str) -> str:
    return with_star(
        f"""SELECT subcategory, CAST(revenue AS DECIMAL(20,2)) AS total_revenue
        FROM (SELECT p.subcategory, sum(f.sales_amount) AS revenue
              FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY p.subcategory) g
        ORDER BY revenue {direction}, subcategory ASC NULLS FIRST
        LIMIT 5"""
    )


TOP_SUBCATEGORIES_SQL = _ranked_subcategories_sql("DESC NULLS LAST")
BOTTOM_SUBCATEGORIES_SQL = _ranked_subcategories_sql("ASC NULLS FIRST")
