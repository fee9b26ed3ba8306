"""Exact rounding, sort keys, text formats and calendar helpers."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridepulse.functions import day_type, month_name, month_start, ratio_half_up, ratio_key, with_unit


def exact_half_up(n: Fraction, scale: int) -> Decimal:
    step = Fraction(1, 10 ** scale)
    q = abs(n) / step
    whole = int(q)
    if q - whole >= Fraction(1, 2):
        whole += 1
    value = Decimal(whole).scaleb(-scale)
    return -value if n < 0 else value


money = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2,
                    allow_nan=False, allow_infinity=False)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(money, st.integers(min_value=-10 ** 9, max_value=10 ** 9)), min_size=1, max_size=30),
       st.sampled_from([2, 3]))
def test_ratio_half_up_is_exact(spark, pairs, scale):
    df = spark.createDataFrame(pairs, "n decimal(12,2), d bigint")
    got = df.select("n", "d", ratio_half_up(F.col("n"), F.col("d"), scale=scale).alias("r")).collect()
    for row in got:
        if row["d"] == 0:
            assert row["r"] is None
        else:
            assert row["r"] == exact_half_up(Fraction(row["n"]) / row["d"], scale)


def test_ratio_half_up_known_traps(spark):
    df = spark.createDataFrame([(23, 160), (201, 200), (1, 3), (2, 3), (-1, 8), (5, 0), (None, 4)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n") * F.lit(100), F.col("d"))).collect()]
    assert got == [Decimal("14.38"), Decimal("100.50"), Decimal("33.33"), Decimal("66.67"), Decimal("-12.50"),
                   None, None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10 ** 12), st.integers(1, 10 ** 12)), min_size=2, max_size=25))
def test_ratio_key_orders_exactly(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long").withColumn("k", ratio_key(F.col("n"), F.col("d")))
    got = [(r["n"], r["d"]) for r in df.orderBy("k", "n", "d").collect()]
    want = sorted(pairs, key=lambda p: (Fraction(p[0], p[1]), p[0], p[1]))
    assert got == want
    keys = {}
    for r in df.collect():
        keys.setdefault(Fraction(r["n"], r["d"]), set()).add(r["k"])
    assert all(len(v) == 1 for v in keys.values())
    assert len({next(iter(v)) for v in keys.values()}) == len(keys)


def test_ratio_key_nulls(spark):
    df = spark.createDataFrame([(None, 4), (3, 0), (3, None)], "n long, d long")
    assert [r[0] for r in df.select(ratio_key(F.col("n"), F.col("d"))).collect()] == [None, None, None]


def test_text_and_calendar(spark):
    df = spark.createDataFrame(
        [(Decimal("12.50"), date(2024, 1, 6)), (Decimal("-3.10"), date(2024, 2, 5)), (None, None)],
        "x decimal(20,2), d date")
    got = df.select(with_unit(F.col("x"), " %"), with_unit(F.col("x"), prefix="₹ "), month_name("d"),
                    month_start("d"), day_type("d")).collect()
    assert [tuple(r) for r in got] == [
        ("12.50 %", "₹ 12.50", "January", date(2024, 1, 1), "Weekend"),
        ("-3.10 %", "₹ -3.10", "February", date(2024, 2, 1), "Weekday"),
        (None, None, None, None, "Weekday"),
    ]


def test_half_up_reference_helper():
    assert exact_half_up(Fraction(14375, 1000), 2) == Decimal("14.38")
    assert Decimal("14.375").quantize(Decimal("0.01"), ROUND_HALF_UP) == Decimal("14.38")
