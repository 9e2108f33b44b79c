import datetime as dt

from pyspark.sql import functions as F

from starmill.operators.cleanse import keep_latest, reconcile_amounts
from starmill.operators.keys import prefer_source
from starmill.plans import silver

LOADED_AT = dt.datetime(2024, 5, 1, 12, 0, 0)

# (amount, qty, price) -> (amount out, price out), worked out by hand from the repair rule.
AMOUNT_CASES = [
    ((50, 2, 25), (50, 25)),
    ((None, 2, 25), (50, 25)),
    ((-50, 2, 25), (50, 25)),
    ((70, 2, 25), (50, 25)),
    ((51, 2, None), (51, 25)),
    ((50, 2, -25), (50, 25)),
    ((70, 2, -25), (50, 35)),
    ((50, 2, 0), (0, 25)),
    ((None, 2, -25), (50, None)),
    ((-51, 2, None), (None, -25)),
    ((50, 0, None), (50, None)),
    ((50, 0, 25), (0, 25)),
    ((50, None, 25), (50, 25)),
]


def test_amount_repair_table(spark):
    df = spark.createDataFrame([(i, *inp) for i, (inp, _) in enumerate(AMOUNT_CASES)], "i int, sls_sales int, sls_quantity int, sls_price int")
    got = {r["i"]: (r["sls_sales"], r["sls_price"]) for r in reconcile_amounts(df).collect()}
    for i, (_, expected) in enumerate(AMOUNT_CASES):
        assert got[i] == expected, AMOUNT_CASES[i]


def test_keep_latest_prefers_dates_over_null_and_drops_null_ids(spark):
    rows = [(1, dt.date(2020, 1, 1)), (1, dt.date(2020, 2, 1)), (1, None), (None, dt.date(2021, 1, 1))]
    df = spark.createDataFrame(rows, "id int, d date")
    got = keep_latest(df, ["id"], [F.col("d").desc_nulls_last()]).collect()
    assert [(r["id"], r["d"]) for r in got] == [(1, dt.date(2020, 2, 1))]


def test_clean_customers(spark):
    # Made-up customer records for the test.
    rows = [
        (7, "CU7", " Ana ", "Lee ", " s", "f ", dt.date(2020, 1, 1)),
        (7, "CU7", None, None, "M", "M", dt.date(2019, 1, 1)),
        (8, "CU8", "Bo", "Ng", "x", None, None),
        (None, "CU9", "Cy", "Oh", "S", "F", dt.date(2020, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date")
    got = {r["cst_id"]: r for r in silver.clean_customers(df, LOADED_AT).collect()}
    assert set(got) == {7, 8}
    assert (got[7]["cst_firstname"], got[7]["cst_lastname"], got[7]["cst_marital_status"], got[7]["cst_gndr"]) == ("Ana", "Lee", "Single", "Female")
    assert (got[8]["cst_marital_status"], got[8]["cst_gndr"]) == ("n/a", "n/a")
    assert got[7]["dwh_create_date"] == LOADED_AT


def test_clean_products_rebuilds_validity_per_raw_key(spark):
    ts = lambda y, m, d: dt.datetime(y, m, d)
    rows = [
        (1, "AB-CD-XY-0001", "Chair ", None, "m ", ts(2020, 1, 1), ts(1990, 1, 1)),
        (2, "AB-CD-XY-0001", "Chair ", 5, "R", ts(2020, 3, 1), None),
        (3, "EF-GH-XY-0001", "Chair", -3, None, ts(2020, 1, 1), ts(1990, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    got = {r["prd_id"]: r for r in silver.clean_products(df, LOADED_AT).collect()}
    assert (got[1]["cat_id"], got[1]["prd_key"], got[1]["prd_cost"], got[1]["prd_line"]) == ("AB_CD", "XY-0001", 0, "Mountain")
    assert got[1]["prd_end_dt"] == dt.date(2020, 2, 29)
    assert got[2]["prd_end_dt"] is None
    assert got[3]["prd_end_dt"] is None and got[3]["prd_cost"] == -3 and got[3]["prd_line"] == "n/a"
    assert got[1]["prd_nm"] == "Chair "


def test_clean_demographics(spark):
    rows = [("NASCU01", dt.date(2002, 1, 1), "FEMALE "), ("CU02", dt.date(2002, 1, 2), " m"), ("CUNAS1", dt.date(1910, 1, 1), "U")]
    df = spark.createDataFrame(rows, "cid string, bdate date, gen string")
    got = silver.clean_demographics(df, dt.date(2002, 1, 1), LOADED_AT).collect()
    assert [(r["cid"], r["bdate"], r["gen"]) for r in got] == [
        ("CU01", dt.date(2002, 1, 1), "Female"),
        ("CU02", None, "Male"),
        ("AS1", dt.date(1910, 1, 1), "n/a"),
    ]


def test_clean_locations(spark):
    df = spark.createDataFrame([("cu-0-1", " usa"), ("CU-2", ""), ("CU-3", " Perú ")], "cid string, cntry string")
    got = silver.clean_locations(df, LOADED_AT).collect()
    assert [(r["cid"], r["cntry"]) for r in got] == [("CU01", "United States"), ("CU2", "n/a"), ("CU3", "Perú")]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "p string, f string")
    assert [r[0] for r in df.select(prefer_source(F.col("p"), F.col("f"))).collect()] == ["Male", "Female", None]
