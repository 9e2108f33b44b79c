"""Trend, performance and segmentation analytics over the gold star.

Measures are first aggregated to one row per period (or per product and
year); windows then run over those aggregates, whose size is bounded by
the number of periods and products rather than by the sales volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions import int_div, month_start, months_between_boundaries, percent_label, ratio_hundredths, year_start
from starmill.plans.gold import with_star

# Customer value segments: relationship length in months and spend thresholds.
VIP_MIN_LIFESPAN_MONTHS = 12
VIP_MIN_SPEND_EXCLUSIVE = 5000


def _dated(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("order_date").isNotNull())


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Sales, distinct customers and units per ``yyyy-MM`` order month."""
    per_month = _dated(sales).groupBy(month_start("order_date").alias("_month")).agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum("quantity").cast("long").alias("total_quantity"),
    )
    return per_month.orderBy("_month").select(
        F.date_format("_month", "yyyy-MM").alias("order_month"), "total_sales", "total_customers", "total_quantity"
    )


def _sales_per(sales: DataFrame, period, name: str) -> DataFrame:
    return _dated(sales).groupBy(period.alias(name)).agg(F.sum("sales_amount").cast("long").alias("total_sales"))


def monthly_running_total(sales: DataFrame) -> DataFrame:
    """Monthly sales and a cumulative total that never resets."""
    per_month = _sales_per(sales, month_start("order_date"), "month_start")
    upto = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select("month_start", "total_sales", F.sum("total_sales").over(upto).cast("long").alias("running_total"))


def yearly_running_total(sales: DataFrame, reset: bool = True) -> DataFrame:
    """Yearly sales with a cumulative column.

    With ``reset`` the cumulative sum restarts every year, so it equals the
    year's sales (the historical report's behaviour); without it the sum
    accumulates over the years.
    """
    per_year = _sales_per(sales, year_start("order_date"), "year_start")
    upto = Window.orderBy("year_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if reset:
        upto = Window.partitionBy("year_start").orderBy("year_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_year.select("year_start", "total_sales", F.sum("total_sales").over(upto).cast("long").alias("running_total"))


# Month-over-month status labels.
NO_PRIOR, GROWTH, DECLINE, STABLE = "No prior data", "Growth", "Decline", "Stable"


def month_over_month(sales: DataFrame) -> DataFrame:
    """Monthly sales against the nearest earlier month with sales."""
    per_month = _sales_per(sales, month_start("order_date"), "month_start")
    ordered = Window.orderBy("month_start")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_prev = per_month.select(
        "month_start",
        "total_sales",
        F.lag("total_sales").over(ordered).alias("_prev"),
        F.sum("total_sales").over(upto).cast("long").alias("running_total"),
    )
    cur, prev = F.col("total_sales"), F.col("_prev")
    change = ratio_hundredths(cur - prev, prev)
    status = (
        F.when(prev.isNull(), F.lit(NO_PRIOR))
        .when(cur > prev, F.lit(GROWTH))
        .when(cur < prev, F.lit(DECLINE))
        .otherwise(F.lit(STABLE))
    )
    return with_prev.select(
        "month_start",
        "total_sales",
        F.when(prev.isNotNull(), percent_label(change)).alias("change_label"),
        status.alias("status"),
        "running_total",
    )


# Product performance labels.
ABOVE_AVG, BELOW_AVG, NO_CHANGE, INCREASED, DECREASED = "Above average", "Below average", "No change", "Increased", "Decreased"


def product_yearly_performance(sales: DataFrame, products: DataFrame, limit: int | None = None) -> DataFrame:
    """Yearly sales per product name against the name's average year and its
    previous year with sales; sorted by name, then year.  ``limit`` keeps
    only the first rows of that order."""
    per_key = _dated(sales).groupBy(F.year("order_date").alias("order_year"), "product_key").agg(
        F.sum("sales_amount").alias("_sales")
    )
    named = per_key.join(products.select("product_key", "product_name"), "product_key", "left")
    yearly = named.groupBy("order_year", "product_name").agg(F.sum("_sales").cast("long").alias("current_sales"))
    by_name = Window.partitionBy("product_name")
    in_order = by_name.orderBy("order_year")
    cur = F.col("current_sales")
    avg = int_div(F.sum(cur).over(by_name), F.count(cur).over(by_name))
    prev = F.lag(cur).over(in_order)
    stats = yearly.select("order_year", "product_name", "current_sales", avg.alias("avg_sales"), prev.alias("previous_sales"))
    diff_avg = (F.col("current_sales") - F.col("avg_sales")).alias("diff_avg")
    diff_prev = (F.col("current_sales") - F.col("previous_sales")).alias("diff_previous")
    result = stats.select(
        F.col("order_year").cast("int").alias("order_year"),
        "product_name",
        "current_sales",
        "avg_sales",
        diff_avg,
        "previous_sales",
        diff_prev,
    ).select(
        "order_year",
        "product_name",
        "current_sales",
        "avg_sales",
        "diff_avg",
        F.when(F.col("diff_avg") > 0, F.lit(ABOVE_AVG)).when(F.col("diff_avg") < 0, F.lit(BELOW_AVG)).otherwise(F.lit(NO_CHANGE)).alias("avg_status"),
        "previous_sales",
        "diff_previous",
        F.when(F.col("diff_previous") > 0, F.lit(INCREASED)).when(F.col("diff_previous") < 0, F.lit(DECREASED)).otherwise(F.lit(NO_CHANGE)).alias("previous_status"),
    ).orderBy(F.col("product_name").asc_nulls_first(), "order_year")
    return result.limit(limit) if limit is not None else result


def category_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of dated sales, largest first."""
    per_key = _dated(sales).groupBy("product_key").agg(F.sum("sales_amount").alias("_sales"))
    named = per_key.join(products.select("product_key", "category"), "product_key", "left")
    totals = named.groupBy("category").agg(F.sum("_sales").cast("long").alias("total_sales"))
    overall = F.sum("total_sales").over(Window.partitionBy()).cast("long")
    shares = totals.select("category", "total_sales", overall.alias("overall_sales"))
    share = ratio_hundredths(F.col("total_sales"), F.col("overall_sales"))
    return shares.select(
        "category", "total_sales", "overall_sales", share.alias("share"), percent_label(share).alias("share_label")
    ).orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first())


# Cost bands: label and inclusive upper bound; above the last bound (or
# unknown cost) is the last label.
COST_BANDS = (("Below 100", 99), ("100-499", 499), ("500-1000", 1000))
COST_BAND_ABOVE = "Above 1000"


def cost_band(cost) -> F.Column:
    expr = None
    for label, upper in COST_BANDS:
        cond = cost <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(COST_BAND_ABOVE))


def cost_bands(products: DataFrame) -> DataFrame:
    """Current products per cost band, largest band first."""
    counts = products.groupBy(cost_band(F.col("cost")).alias("cost_band")).agg(F.count(F.lit(1)).alias("total_products"))
    return counts.orderBy(F.col("total_products").desc(), "cost_band")


VIP, REGULAR, NEW = "VIP", "Regular", "New"


def customer_segment(lifespan, spend) -> F.Column:
    """VIP: long relationship and high spend; Regular: long relationship;
    New: anything else, unknown spend or lifespan included."""
    long_enough = lifespan >= F.lit(VIP_MIN_LIFESPAN_MONTHS)
    return (
        F.when(long_enough & (spend > F.lit(VIP_MIN_SPEND_EXCLUSIVE)), F.lit(VIP))
        .when(long_enough & (spend <= F.lit(VIP_MIN_SPEND_EXCLUSIVE)), F.lit(REGULAR))
        .otherwise(F.lit(NEW))
    )


def customer_segments(sales: DataFrame) -> DataFrame:
    """Customers per value segment; every line counts, dated or not, and the
    group of lines without a customer is not counted."""
    per_customer = sales.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("spend"),
        months_between_boundaries(F.min("order_date"), F.max("order_date")).alias("lifespan"),
    )
    return per_customer.groupBy(customer_segment(F.col("lifespan"), F.col("spend")).alias("segment")).agg(
        F.count("customer_key").alias("total_customers")
    )


# Reference SQL (DuckDB, over the raw tables) ---------------------------------

def _ratio_hundredths_sql(numerator: str, denominator: str, scale: int = 100) -> str:
    """Same exact half-away-from-zero rounding as :func:`ratio_hundredths`."""
    n = f"(CAST({numerator} AS HUGEINT) * {scale * 100})"
    d = f"nullif(CAST({denominator} AS HUGEINT), 0)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN sign({n}) * sign({d}) < 0 THEN -{q} ELSE {q} END)"
    return f"CAST(CAST({signed} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))"


_MONTHLY_SQL = """SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, CAST(sum(sales_amount) AS BIGINT) AS total_sales
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1"""

MONTHLY_TREND_SQL = with_star(
    """SELECT strftime(date_trunc('month', order_date), '%Y-%m') AS order_month, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
      CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers, CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1"""
)
MONTHLY_RUNNING_TOTAL_SQL = with_star(
    f"""SELECT month_start, total_sales,
      CAST(sum(total_sales) OVER (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
    FROM ({_MONTHLY_SQL}) m"""
)
YEARLY_RUNNING_TOTAL_SQL = with_star(
    """SELECT year_start, total_sales,
      CAST(sum(total_sales) OVER (PARTITION BY year_start ORDER BY year_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
    FROM (SELECT CAST(date_trunc('year', order_date) AS DATE) AS year_start, CAST(sum(sales_amount) AS BIGINT) AS total_sales
          FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1) y"""
)
MONTH_OVER_MONTH_SQL = with_star(
    f"""SELECT month_start, total_sales,
      CASE WHEN prev IS NOT NULL THEN CAST({_ratio_hundredths_sql('total_sales - prev', 'prev')} AS VARCHAR) || ' %' END AS change_label,
      CASE WHEN prev IS NULL THEN 'No prior data' WHEN total_sales > prev THEN 'Growth'
        WHEN total_sales < prev THEN 'Decline' ELSE 'Stable' END AS status,
      running_total
    FROM (SELECT month_start, total_sales, lag(total_sales) OVER (ORDER BY month_start) AS prev,
            CAST(sum(total_sales) OVER (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
          FROM ({_MONTHLY_SQL}) m) w"""
)
PRODUCT_YEARLY_PERFORMANCE_SQL = with_star(
    """WITH y AS (
      SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
      WHERE f.order_date IS NOT NULL GROUP BY 1, 2
    ),
    s AS (
      SELECT order_year, product_name, current_sales,
        CAST(sum(current_sales) OVER (PARTITION BY product_name) // nullif(count(current_sales) OVER (PARTITION BY product_name), 0) AS BIGINT) AS avg_sales,
        lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS previous_sales
      FROM y
    )
    SELECT order_year, product_name, current_sales, avg_sales, current_sales - avg_sales AS diff_avg,
      CASE WHEN current_sales - avg_sales > 0 THEN 'Above average' WHEN current_sales - avg_sales < 0 THEN 'Below average'
        ELSE 'No change' END AS avg_status,
      previous_sales, current_sales - previous_sales AS diff_previous,
      CASE WHEN current_sales - previous_sales > 0 THEN 'Increased' WHEN current_sales - previous_sales < 0 THEN 'Decreased'
        ELSE 'No change' END AS previous_status
    FROM s ORDER BY product_name NULLS FIRST, order_year"""
)
CATEGORY_SHARE_SQL = with_star(
    f"""SELECT category, total_sales, overall_sales,
      {_ratio_hundredths_sql('total_sales', 'overall_sales')} AS share,
      CAST({_ratio_hundredths_sql('total_sales', 'overall_sales')} AS VARCHAR) || ' %' AS share_label
    FROM (SELECT category, total_sales, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales
          FROM (SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
                FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
                WHERE f.order_date IS NOT NULL GROUP BY p.category) g) t
    ORDER BY total_sales DESC NULLS LAST, category NULLS FIRST"""
)
COST_BANDS_SQL = with_star(
    """SELECT cost_band, CAST(count(*) AS BIGINT) AS total_products
    FROM (SELECT CASE WHEN cost <= 99 THEN 'Below 100' WHEN cost <= 499 THEN '100-499' WHEN cost <= 1000 THEN '500-1000'
            ELSE 'Above 1000' END AS cost_band FROM dim_products) b
    GROUP BY cost_band ORDER BY total_products DESC, cost_band"""
)
CUSTOMER_SEGMENTS_SQL = with_star(
    """SELECT segment, CAST(count(customer_key) AS BIGINT) AS total_customers
    FROM (SELECT customer_key,
            CASE WHEN lifespan >= 12 AND spend > 5000 THEN 'VIP' WHEN lifespan >= 12 AND spend <= 5000 THEN 'Regular'
              ELSE 'New' END AS segment
          FROM (SELECT customer_key, sum(sales_amount) AS spend,
                  (year(max(order_date)) - year(min(order_date))) * 12 + month(max(order_date)) - month(min(order_date)) AS lifespan
                FROM fact_sales GROUP BY customer_key) c) s
    GROUP BY segment"""
)
