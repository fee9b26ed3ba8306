"""Column helpers: exact ratios, half-up rounding, display text and calendar parts."""

from ridepulse.functions.arith import fraction_difference, ratio_half_up, ratio_key, round_half_up
from ridepulse.functions.calendar import day_type, is_weekend, month_name, month_number, month_start
from ridepulse.functions.measures import growth_pct, scale_to_crore, target_shortfall, target_surplus
from ridepulse.functions.text import with_unit

__all__ = [
    "fraction_difference", "ratio_half_up", "ratio_key", "round_half_up",
    "day_type", "is_weekend", "month_name", "month_number", "month_start",
    "growth_pct", "scale_to_crore", "target_shortfall", "target_surplus",
    "with_unit",
]
