"""Exact division and half-up rounding on Spark columns.

Spark divides integers as doubles, and decimal division keeps a limited scale,
so neither rounds every quotient correctly: 100 * 23 / 160 is 14.375, which a
double turns into 14.37. These helpers lift both operands to integers and
round with exact integer division, so the result is the exact quotient
rounded half away from zero. Division by zero or NULL gives NULL.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places moved into the integer part before dividing. Every operand in
# these reports has at most 3 decimals (money and distance 2, a rounded mean 3).
LIFT = 4

# Decimal digits of each fractional part of a ratio sort key.
KEY_DIGITS = 18


def _col(c: Column | int) -> Column:
    return c if isinstance(c, Column) else F.lit(c)


def _lifted(c: Column | int, lift: int = LIFT) -> Column:
    """``c * 10**lift`` as an exact ``decimal(38,0)``."""
    return (_col(c).cast(f"decimal(38,{lift})") * F.lit(10 ** lift)).cast("decimal(38,0)")


def int_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for integral decimals with ``b > 0``, as ``decimal(38,0)``.

    The remainder is exact on decimals, and ``a - pmod(a, b)`` is a multiple of
    ``b``, so the final division has an exact integer result.
    """
    r = F.pmod(a, b)
    return ((a - r) / b).cast("decimal(38,0)")


def ratio_half_up(num: Column | int, den: Column | int, scale: int = 2,
                  precision: int = 20) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals.

    Returns ``decimal(precision, scale)``, or NULL when ``den`` is 0 or either
    side is NULL. Multiply ``num`` by a percentage factor before calling.
    """
    n = _lifted(num) * F.lit(10 ** scale)
    d = _lifted(den)
    abs_d = F.abs(d)
    q = int_div((F.abs(n) * F.lit(2) + abs_d).cast("decimal(38,0)"),
                (abs_d * F.lit(2)).cast("decimal(38,0)"))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-scale))
    value = (signed * unit).cast(f"decimal({precision},{scale})")
    return F.when(d != 0, value)


def fraction_difference(num1: Column, den1: Column, num2: Column, den2: Column) -> Column:
    """``num1 / den1 - num2 / den2`` rounded half away from zero to an integer, as ``decimal(38,0)``.

    All four are integral. Each quotient is split into its floor and a remainder, so only remainders meet on the
    common denominator: exact as long as ``den1 * den2`` and the numerators stay below 10**37. NULL when a
    denominator is 0 or any side is NULL.
    """
    whole = lambda c: c.cast("decimal(38,0)")

    def split(num: Column, den: Column) -> tuple[Column, Column, Column]:
        n, d = whole(F.when(den < 0, -num).otherwise(num)), whole(F.abs(den))
        return int_div(n, d), whole(F.pmod(n, d)), d

    floor1, rest1, d1 = split(num1, den1)
    floor2, rest2, d2 = split(num2, den2)
    common = whole(d1 * d2)
    rest = whole(rest1 * d2) - whole(rest2 * d1)  # strictly between -common and common
    below = whole(floor1 - floor2 - F.when(rest < 0, 1).otherwise(0))
    twice = whole((rest + F.when(rest < 0, common).otherwise(whole(F.lit(0)))) * F.lit(2))
    up = F.when(below < 0, twice > common).otherwise(twice >= common)
    return F.when((den1 != 0) & (den2 != 0), whole(below + F.when(up, 1).otherwise(0)))


def ratio_key(num: Column | int, den: Column | int) -> Column:
    """An exact sort and equality key for the ratio ``num / den``.

    A struct of the floor of the quotient and two 18-digit fractional parts, so
    two ratios whose denominators are below 10**16 compare exactly as rationals; larger ones overflow.
    NULL when ``den`` is 0 or either side is NULL.
    """
    n = _lifted(num)
    d = _lifted(den)
    n = F.when(d < 0, -n).otherwise(n)
    d = F.abs(d).cast("decimal(38,0)")
    step = F.lit(10 ** KEY_DIGITS).cast("decimal(38,0)")
    whole = int_div(n.cast("decimal(38,0)"), d)
    r0 = F.pmod(n, d).cast("decimal(38,0)")
    f1 = int_div((r0 * step).cast("decimal(38,0)"), d)
    r1 = F.pmod((r0 * step).cast("decimal(38,0)"), d).cast("decimal(38,0)")
    f2 = int_div((r1 * step).cast("decimal(38,0)"), d)
    key = F.struct(whole.alias("whole"), f1.cast("long").alias("f1"), f2.cast("long").alias("f2"))
    return F.when(n.isNotNull() & (d != 0), key)


def round_half_up(c: Column, scale: int = 2, precision: int = 10) -> Column:
    """Round an exact decimal half away from zero, as ``decimal(precision, scale)``."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")
