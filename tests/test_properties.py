"""Column rules against plain-Python models of the same rules."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.functions import months_between_boundaries, parse_int_date, ratio_hundredths
from starmill.operators.cleanse import reconcile_amounts

INTS = st.one_of(st.none(), st.integers(min_value=-3000, max_value=3000))


def trunc_div(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def repair(amount, qty, price):
    expected = None if qty is None or price is None else qty * abs(price)
    broken = amount is None or amount <= 0 or (expected is not None and amount != expected)
    new_amount = expected if broken else amount
    if price is None or price <= 0:
        new_price = None if amount is None or not qty else trunc_div(amount, qty)
    else:
        new_price = price
    return new_amount, new_price


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(INTS, INTS, INTS), min_size=1, max_size=200))
def test_amount_repair_matches_the_rule(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, sls_sales int, sls_quantity int, sls_price int")
    got = {r["i"]: (r["sls_sales"], r["sls_price"]) for r in reconcile_amounts(df).collect()}
    assert got == {i: repair(*r) for i, r in enumerate(rows)}


def parse_model(v):
    if v is None or v == 0 or len(str(v)) != 8:
        return None
    try:
        return dt.datetime.strptime(str(v), "%Y%m%d").date()
    except ValueError:
        return None


DATE_INTS = st.one_of(
    st.none(),
    st.integers(min_value=-99999999, max_value=999999999),
    st.builds(lambda y, m, d: y * 10000 + m * 100 + d, st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32)),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(DATE_INTS, min_size=1, max_size=300))
def test_integer_dates_match_a_calendar(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    got = {r["i"]: r["d"] for r in df.select("i", parse_int_date("v").alias("d")).collect()}
    assert got == {i: parse_model(v) for i, v in enumerate(values)}


def _round(x: Fraction) -> Decimal:
    sign = -1 if x < 0 else 1
    hundredths = abs(x) * 100
    whole = int(hundredths)
    if hundredths - whole >= Fraction(1, 2):
        whole += 1
    return (Decimal(sign * whole) / Decimal(100)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**9, 10**9)), min_size=1, max_size=200))
def test_percent_rounding_is_exact(spark, pairs):
    df = spark.createDataFrame([(i, n, d) for i, (n, d) in enumerate(pairs)], "i int, n long, d long")
    got = {r["i"]: r["p"] for r in df.select("i", ratio_hundredths("n", "d").alias("p")).collect()}
    assert got == {i: (None if d == 0 else _round(Fraction(n * 100, d))) for i, (n, d) in enumerate(pairs)}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(1900, 1, 1), dt.date(2100, 1, 1)), st.dates(dt.date(1900, 1, 1), dt.date(2100, 1, 1))), min_size=1, max_size=100))
def test_month_boundaries_count_calendar_months(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a date, b date")
    got = {r["i"]: r["m"] for r in df.select("i", months_between_boundaries("a", "b").alias("m")).collect()}
    assert got == {i: (b.year - a.year) * 12 + b.month - a.month for i, (a, b) in enumerate(pairs)}
