"""Business measures: gaps to target, growth and money in crore."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridepulse.functions.arith import ratio_half_up

CRORE = 10_000_000


def target_shortfall(actual: Column, target: Column) -> Column:
    """``100 * (1 - actual / target)``, rounded to 2 decimals; NULL on a zero target."""
    return ratio_half_up((target - actual) * F.lit(100), target)


def target_surplus(actual: Column, target: Column) -> Column:
    """``100 * (1 - target / actual)``, rounded to 2 decimals; NULL on zero actuals."""
    return ratio_half_up((actual - target) * F.lit(100), actual)


def growth_pct(current: Column, previous: Column) -> Column:
    """``100 * (current - previous) / previous``, rounded to 2 decimals; NULL on a zero base."""
    return ratio_half_up((current - previous) * F.lit(100), previous)


def scale_to_crore(amount: Column) -> Column:
    """Money in units of 10**7 rupees, rounded to 2 decimals."""
    return ratio_half_up(amount, F.lit(CRORE))
