"""Display text for numbers with units, as the reports print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_unit(value: Column, suffix: str = "", prefix: str = "") -> Column:
    """``prefix + value + suffix``; a scale-2 decimal prints as ``12.50``.

    NULL stays NULL. Examples: ``with_unit(x, ' %')`` gives ``12.50 %``,
    ``with_unit(x, prefix='₹ ')`` gives ``₹ 171.25``.
    """
    return F.concat(F.lit(prefix), value.cast("string"), F.lit(suffix))
