import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmill.functions import (
    full_name,
    int_div,
    join_key,
    map_aliases,
    map_codes,
    months_between_boundaries,
    normalize_key,
    parse_int_date,
    percent_label,
    ratio_hundredths,
    strip_marker,
)


def test_parse_int_date(spark):
    rows = [(20200229,), (0,), (5489,), (202002291,), (None,), (20210229,), (-2019010,), (20010231,)]
    df = spark.createDataFrame(rows, "d int")
    got = [r[0] for r in df.select(parse_int_date("d")).collect()]
    assert got == [dt.date(2020, 2, 29), None, None, None, None, None, None, None]


def test_parse_int_date_ignores_ansi_setting(spark):
    df = spark.createDataFrame([(20210229,), (20200101,)], "d int")
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            assert [r[0] for r in df.select(parse_int_date("d")).collect()] == [None, dt.date(2020, 1, 1)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_month_boundaries(spark):
    rows = [(dt.date(2020, 1, 31), dt.date(2020, 2, 1)), (dt.date(2020, 1, 1), dt.date(2020, 1, 31)),
            (dt.date(2010, 12, 29), dt.date(2014, 1, 28))]
    df = spark.createDataFrame(rows, "a date, b date")
    assert [r[0] for r in df.select(months_between_boundaries("a", "b")).collect()] == [1, 0, 37]


def test_int_div_truncates_toward_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (7, -2), (5, 0), (None, 2)], "a int, b int")
    assert [r[0] for r in df.select(int_div("a", "b")).collect()] == [3, -3, -3, None, None]


def test_ratio_hundredths_rounds_half_away_from_zero(spark):
    rows = [(28311657, 29351258), (699909, 29351258), (339692, 29351258), (469795 - 43419, 43419),
            (466307 - 469795, 469795), (1, 200), (-1, 200), (5, 0), (None, 3)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(ratio_hundredths("n", "d")).collect()]
    assert got == [Decimal("96.46"), Decimal("2.38"), Decimal("1.16"), Decimal("982.00"), Decimal("-0.74"),
                   Decimal("0.50"), Decimal("-0.50"), None, None]


def test_percent_label(spark):
    df = spark.createDataFrame([(Decimal("982.00"),), (Decimal("-0.74"),), (Decimal("0.00"),), (None,)], "x decimal(20,2)")
    assert [r[0] for r in df.select(percent_label("x")).collect()] == ["982.00 %", "-0.74 %", "0.00 %", None]


def test_code_vocabularies(spark):
    df = spark.createDataFrame([(" f ",), ("Female",), (None,), ("m",), ("",)], "g string")
    crm = [r[0] for r in df.select(map_codes("g", {"Female": ["F"], "Male": ["M"]})).collect()]
    erp = [r[0] for r in df.select(map_codes("g", {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]})).collect()]
    assert crm == ["Female", "n/a", "n/a", "Male", "n/a"]
    assert erp == ["Female", "Female", "n/a", "Male", "n/a"]


def test_country_aliases_keep_unknown_values_trimmed(spark):
    df = spark.createDataFrame([(" usa",), ("",), (None,), (" peru ",), ("DE",), ("  ",)], "c string")
    got = [r[0] for r in df.select(map_aliases("c", {"Germany": ["DE"], "United States": ["US", "USA"]})).collect()]
    assert got == ["United States", "n/a", "n/a", "peru", "Germany", "n/a"]


def test_strip_marker_anywhere_drops_leading_characters(spark):
    df = spark.createDataFrame([("NASCU01",), ("CU01",), ("CUNAS1",), ("nascu02",), (None,)], "k string")
    assert [r[0] for r in df.select(strip_marker("k", "NAS")).collect()] == ["CU01", "CU01", "AS1", "cu02", None]
    anchored = [r[0] for r in df.select(strip_marker("k", "NAS", anchored=True)).collect()]
    assert anchored == ["CU01", "CU01", "CUNAS1", "cu02", None]


def test_key_forms(spark):
    df = spark.createDataFrame([("cu-0-1",), ("ab  ",)], "k string")
    assert [r[0] for r in df.select(normalize_key("k")).collect()] == ["CU01", "AB  "]
    assert [r[0] for r in df.select(join_key("k")).collect()] == ["CU-0-1", "AB"]


def test_full_name_reads_null_as_empty(spark):
    df = spark.createDataFrame([("Ana", "Lee"), (None, "Lee"), (None, None)], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Ana Lee", " Lee", " "]


def test_trim_keeps_other_white_space(spark):
    df = spark.createDataFrame([("  a\r ",)], "s string")
    assert df.select(F.trim("s")).first()[0] == "a\r"
