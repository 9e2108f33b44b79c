from pyspark.sql import functions as F

from starmill import jobs


def test_approximate_customer_counts_stay_within_five_percent(spark, odd_dir, small_dir):
    for path in (odd_dir, small_dir):
        exact = jobs.ordering_customers(spark, path).first()[0]
        estimate = jobs.approx_ordering_customers(spark, path).first()[0]
        assert abs(estimate - exact) <= 0.05 * exact
        monthly = jobs.approx_monthly_customers(spark, path)
        exact_monthly = (
            jobs.fact_sales(spark, path).where(F.col("order_date").isNotNull())
            .groupBy(F.trunc("order_date", "month").alias("month_start"))
            .agg(F.sum("sales_amount").cast("long").alias("exact_sales"), F.count_distinct("customer_key").alias("exact_customers"))
        )
        rows = monthly.join(exact_monthly, "month_start", "full").collect()
        assert rows
        for r in rows:
            assert r["total_sales"] == r["exact_sales"]
            assert abs(r["active_customers"] - r["exact_customers"]) <= 0.05 * r["exact_customers"]


def test_yearly_running_total_accumulates_without_reset(spark, small_dir):
    resetting = jobs.yearly_running_total(spark, small_dir).orderBy("year_start").collect()
    assert all(r["running_total"] == r["total_sales"] for r in resetting)
    running = jobs.yearly_running_total(spark, small_dir, reset=False).orderBy("year_start").collect()
    total = 0
    for r in running:
        total += r["total_sales"]
        assert r["running_total"] == total
    dated = jobs.fact_sales(spark, small_dir).where(F.col("order_date").isNotNull()).agg(F.sum("sales_amount")).first()[0]
    assert total == dated


def test_limits_and_top_n_parameters(spark, small_dir):
    full = jobs.product_yearly_performance(spark, small_dir).collect()
    assert jobs.product_yearly_performance(spark, small_dir, limit=3).collect() == full[:3]
    top = jobs.top_customers_by_revenue(spark, small_dir, n=25).collect()
    assert [r["position"] for r in top] == list(range(1, 26))
    revenues = [r["total_revenue"] for r in top]
    assert revenues == sorted(revenues, reverse=True)
    assert jobs.top_products(spark, small_dir, n=1).count() == 1


def test_monthly_running_total_ends_at_the_dated_total(spark, small_dir):
    rows = jobs.monthly_running_total(spark, small_dir).orderBy("month_start").collect()
    dated = jobs.fact_sales(spark, small_dir).where(F.col("order_date").isNotNull()).agg(F.sum("sales_amount")).first()[0]
    assert rows[-1]["running_total"] == dated


def test_fact_keeps_every_sales_line_when_dimension_keys_are_unique(spark, small_dir):
    lines = jobs.clean_sales(spark, small_dir).count()
    customers = jobs.dim_customers(spark, small_dir)
    repeated = customers.groupBy("customer_id").count().where(F.col("count") > 1).count()
    products = jobs.dim_products(spark, small_dir)
    repeated += products.groupBy(F.upper(F.rtrim("product_number"))).count().where(F.col("count") > 1).count()
    if repeated == 0:
        assert jobs.fact_sales(spark, small_dir).count() == lines
    else:
        assert jobs.fact_sales(spark, small_dir).count() >= lines
