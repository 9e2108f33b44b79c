import datetime as dt
from decimal import Decimal

from starmill.plans import explore, trends

AS_OF = dt.date(2024, 6, 15)
FACT = ("order_number string, product_key bigint, customer_key bigint, order_date date, shipping_date date, "
        "due_date date, sales_amount int, quantity int, price int")


def fact(spark, rows):
    full = [(o, p, c, d, None, None, s, q, pr) for (o, p, c, d, s, q, pr) in rows]
    return spark.createDataFrame(full, FACT)


def products(spark, rows):
    return spark.createDataFrame(rows, "product_key bigint, product_name string, category string, subcategory string, cost int")


def test_competition_rank_keeps_gaps(spark):
    sales = fact(spark, [("o1", 1, 1, None, 9, 1, 9), ("o2", 2, 1, None, 9, 1, 9), ("o3", 3, 1, None, 5, 1, 5)])
    prods = products(spark, [(1, "a", "A", "x", 1), (2, "b", "B", "x", 1), (3, "c", "C", "x", 1)])
    got = sorted((r["category"], r["revenue_rank"]) for r in explore.revenue_by_category(sales, prods).collect())
    assert got == [("A", 1), ("B", 1), ("C", 3)]


def test_month_over_month_skips_empty_months_and_formats_change(spark):
    d = dt.date
    sales = fact(spark, [("o1", 1, 1, d(2013, 1, 5), 43419, 1, 1), ("o2", 1, 1, d(2013, 3, 5), 469795, 1, 1),
                         ("o3", 1, 1, d(2013, 4, 5), 466307, 1, 1), ("o4", 1, 1, None, 99, 1, 1)])
    got = [(r["month_start"], r["change_label"], r["status"], r["running_total"]) for r in trends.month_over_month(sales).orderBy("month_start").collect()]
    assert got == [
        (d(2013, 1, 1), None, "No prior data", 43419),
        (d(2013, 3, 1), "982.00 %", "Growth", 513214),
        (d(2013, 4, 1), "-0.74 %", "Decline", 979521),
    ]


def test_product_yearly_performance(spark):
    d = dt.date
    sales = fact(spark, [("o1", 1, 1, d(2011, 5, 1), 159, 1, 1), ("o2", 1, 1, d(2012, 5, 1), 37683, 1, 1), ("o3", 1, 1, d(2013, 5, 1), 1749, 1, 1)])
    prods = products(spark, [(1, "Bike", "A", "x", 1)])
    rows = trends.product_yearly_performance(sales, prods).collect()
    assert [r["avg_sales"] for r in rows] == [13197] * 3
    assert [r["diff_avg"] for r in rows] == [-13038, 24486, -11448]
    assert [r["diff_previous"] for r in rows] == [None, 37524, -35934]
    assert [r["previous_status"] for r in rows] == ["No change", "Increased", "Decreased"]
    assert [r["avg_status"] for r in rows] == ["Below average", "Above average", "Below average"]


def test_category_share(spark):
    d = dt.date(2013, 1, 1)
    sales = fact(spark, [("o1", 1, 1, d, 28311657, 1, 1), ("o2", 2, 1, d, 699909, 1, 1), ("o3", 3, 1, d, 339692, 1, 1), ("o4", 3, 1, None, 5, 1, 1)])
    prods = products(spark, [(1, "a", "Bikes", "x", 1), (2, "b", "Accessories", "x", 1), (3, "c", "Clothing", "x", 1)])
    rows = trends.category_share(sales, prods).collect()
    assert [(r["category"], r["overall_sales"], r["share_label"]) for r in rows] == [
        ("Bikes", 29351258, "96.46 %"), ("Accessories", 29351258, "2.38 %"), ("Clothing", 29351258, "1.16 %")]


def test_cost_bands(spark):
    prods = spark.createDataFrame([(i, c) for i, c in enumerate([99, 100, 499, 500, 1000, 1001, None])], "product_key bigint, cost int")
    got = {r["cost_band"]: r["total_products"] for r in trends.cost_bands(prods).collect()}
    assert got == {"Below 100": 1, "100-499": 2, "500-1000": 2, "Above 1000": 2}


def test_customer_segments(spark):
    d = dt.date
    sales = fact(spark, [
        ("a", 1, 1, d(2020, 1, 1), 5000, 1, 1), ("a", 1, 1, d(2021, 1, 1), 1, 1, 1),   # 12 months, 5001: VIP
        ("b", 1, 2, d(2020, 1, 1), 4000, 1, 1), ("b", 1, 2, d(2021, 1, 31), 1000, 1, 1),  # 12 months, 5000: Regular
        ("c", 1, 3, d(2020, 1, 1), 9000, 1, 1), ("c", 1, 3, d(2020, 12, 31), 999, 1, 1),  # 11 months: New
        ("d", 1, 4, None, 99999, 1, 1),                                                   # no dated order: New
        ("e", 1, None, d(2010, 1, 1), 99999, 1, 1), ("e", 1, None, d(2020, 1, 1), 1, 1, 1),  # no customer: not counted
    ])
    got = {r["segment"]: r["total_customers"] for r in trends.customer_segments(sales).collect()}
    assert got == {"VIP": 1, "Regular": 1, "New": 2}


def test_top_groups_include_the_unmatched_group(spark):
    sales = fact(spark, [("o1", None, None, None, 500, 1, 1), ("o2", 1, 1, None, 100, 1, 1)])
    customers = spark.createDataFrame([(1, "Ana", "Lee")], "customer_key bigint, first_name string, last_name string")
    rows = explore.top_customers_by_revenue(sales, customers, 10).collect()
    assert [(r["position"], r["customer_key"], r["customer_name"]) for r in rows] == [(1, None, " "), (2, 1, "Ana Lee")]
