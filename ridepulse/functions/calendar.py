"""Calendar parts of a trip date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of ``d``, as a date."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def month_name(d: Column | str) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(F.col(d) if isinstance(d, str) else d, "MMMM")


def month_number(d: Column | str) -> Column:
    """Month of the year, 1 to 12."""
    return F.month(F.col(d) if isinstance(d, str) else d)


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday (``weekday`` counts Monday as 0); NULL for NULL."""
    return F.weekday(F.col(d) if isinstance(d, str) else d).isin(5, 6)


def day_type(d: Column | str) -> Column:
    """``Weekend`` on Saturday and Sunday, otherwise ``Weekday`` (a NULL date included)."""
    return F.when(is_weekend(d), F.lit("Weekend")).otherwise(F.lit("Weekday"))
