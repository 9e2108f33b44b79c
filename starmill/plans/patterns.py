"""Buying patterns: which customers come back, what products earn, what sells together.

Sales lines are first reduced to one row per customer and month, per product
and day, or per order and product; everything after works on those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions import join_key, month_start, months_between_boundaries
from starmill.operators.keys import current_versions
from starmill.plans.gold import with_star


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and how many order again in each later month.

    ``month_number`` counts months from the first, which is 0.  Lines without
    a customer or a date don't count, and months without lines have no row.
    """
    known = sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    monthly = known.groupBy("customer_key", month_start("order_date").alias("month")).agg(F.sum("sales_amount").alias("sales"))
    first = F.min("month").over(Window.partitionBy("customer_key"))
    active = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", months_between_boundaries(F.col("cohort_month"), F.col("month")).cast("int").alias("month_number"))
        .agg(F.count("*").alias("active_customers"), F.sum("sales").cast("long").alias("total_sales"))
    )
    # All customers of a cohort are active in its first month.
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month",
        "month_number",
        "cohort_size",
        "active_customers",
        "total_sales",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def product_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly gross margin per product, from silver sales and product versions.

    A line costs what the version valid on its order date does; of several,
    the one that started last, then the dearest.  Lines without such a version,
    amount or quantity count in ``total_sales`` alone.
    """
    complete = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    daily = (
        sales.where(F.col("sls_order_dt").isNotNull())
        .groupBy(join_key("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day"))
        .agg(
            F.sum("sls_sales").alias("sales"),
            F.sum(F.when(complete, F.col("sls_sales"))).alias("complete_sales"),
            F.sum(F.when(complete, F.col("sls_quantity"))).alias("units"),
        )
    )
    versions = products.groupBy(
        join_key("prd_key").alias("number"), F.col("prd_start_dt").alias("starts"), F.col("prd_end_dt").alias("ends")
    ).agg(F.max("prd_cost").cast("long").alias("cost"))
    valid = (
        (F.col("product_number") == F.col("number"))
        & F.coalesce(F.col("day") >= F.col("starts"), F.lit(True))
        & F.coalesce(F.col("day") <= F.col("ends"), F.lit(True))
    )
    costed = (
        daily.join(versions, valid, "left")
        .groupBy("product_number", "day", "sales", "complete_sales", "units")
        .agg(F.max(F.when(F.col("number").isNotNull(), F.struct("starts", "cost"))).alias("version"))
    )
    has_version = F.col("version").isNotNull()
    yearly = costed.groupBy(F.year("day").alias("order_year"), "product_number").agg(
        F.sum("sales").cast("long").alias("total_sales"),
        F.sum(F.when(has_version, F.col("complete_sales"))).cast("long").alias("costed_sales"),
        F.sum(F.when(has_version, F.col("units") * F.col("version.cost"))).cast("long").alias("total_cost"),
    )
    return yearly.withColumn("gross_margin", F.col("costed_sales") - F.col("total_cost"))


def products_bought_together(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of current products that share an order, from silver sales and product versions.

    ``lift`` says how many times more often than by chance they do.  Each
    pair comes once, ``product_a`` first in code point order.
    """
    current = current_versions(products, "prd_end_dt").select(join_key("prd_key").alias("number"), F.col("prd_key").alias("product")).distinct()
    lines = sales.where(F.col("sls_ord_num").isNotNull()).select(F.col("sls_ord_num").alias("order"), join_key("sls_prd_key").alias("number"))
    baskets = lines.distinct().join(current, "number").select("order", "product").distinct()
    orders = baskets.groupBy("product").agg(F.count("*").alias("orders"))
    pairs = (
        baskets.withColumnRenamed("product", "product_a")
        .join(baskets.withColumnRenamed("product", "product_b"), "order")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    all_orders = baskets.select(F.count_distinct("order")).scalar()
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.join(orders.toDF("product_a", "orders_a"), "product_a")
        .join(orders.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together").cast("double") * all_orders / by_chance).alias("lift"),
        )
    )


# Reference SQL (DuckDB, over the raw tables) ---------------------------------

COHORT_RETENTION_SQL = with_star(
    """WITH lines AS (
      SELECT customer_key, sales_amount, date_trunc('month', order_date) AS m,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_key)) AS c
      FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
    ),
    sizes AS (SELECT c, count(DISTINCT customer_key) AS cohort_size FROM lines GROUP BY c)
    SELECT CAST(c AS DATE) AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS month_number, any_value(cohort_size) AS cohort_size,
      count(DISTINCT customer_key) AS active_customers, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
      count(DISTINCT customer_key) / any_value(cohort_size) AS retention
    FROM lines JOIN sizes USING (c) GROUP BY c, m"""
)
PRODUCT_MARGIN_SQL = with_star(
    """WITH lines AS (SELECT row_number() OVER () AS line, * FROM s_sales WHERE sls_order_dt IS NOT NULL),
    ranked AS (
      SELECT l.*, p.prd_cost, p.prd_key IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AS costed,
        row_number() OVER (PARTITION BY line ORDER BY prd_start_dt DESC NULLS LAST, prd_cost DESC) AS choice
      FROM lines l LEFT JOIN s_prd p ON upper(rtrim(l.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' '))
        AND (prd_start_dt IS NULL OR sls_order_dt >= prd_start_dt) AND (prd_end_dt IS NULL OR sls_order_dt <= prd_end_dt)
    )
    SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, upper(rtrim(sls_prd_key, ' ')) AS product_number,
      CAST(sum(sls_sales) AS BIGINT) AS total_sales,
      CAST(sum(sls_sales) FILTER (costed) AS BIGINT) AS costed_sales,
      CAST(sum(CAST(sls_quantity AS BIGINT) * prd_cost) FILTER (costed) AS BIGINT) AS total_cost,
      CAST(sum(sls_sales - CAST(sls_quantity AS BIGINT) * prd_cost) FILTER (costed) AS BIGINT) AS gross_margin
    FROM ranked WHERE choice = 1 GROUP BY 1, 2"""
)
PRODUCTS_BOUGHT_TOGETHER_SQL = with_star(
    """WITH baskets AS (
      SELECT DISTINCT sls_ord_num AS o, prd_key AS p
      FROM s_sales JOIN s_prd ON upper(rtrim(sls_prd_key, ' ')) = upper(rtrim(prd_key, ' '))
      WHERE sls_ord_num IS NOT NULL AND prd_end_dt IS NULL
    ),
    per_product AS (SELECT p, count(*) AS orders FROM baskets GROUP BY p)
    SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together, any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
      CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT o) FROM baskets) / (CAST(any_value(x.orders) AS DOUBLE) * any_value(y.orders)) AS lift
    FROM baskets a JOIN baskets b ON a.o = b.o AND a.p < b.p
      JOIN per_product x ON x.p = a.p JOIN per_product y ON y.p = b.p
    GROUP BY 1, 2"""
)
