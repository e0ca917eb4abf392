"""Formatting of report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_label(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` rounded half up to two decimals, as ``'33.33%'``.

    The rounding is done in integer hundredths, so it is exact for any count,
    and the label has the shortest form with at least one decimal
    (``'150.0%'``, ``'12.5%'``, ``'1.67%'``). NULL when ``whole`` is 0 or NULL.
    """
    part = part.cast("long")
    whole = whole.cast("long")
    # Whole-number division: a decimal quotient would be rounded before the floor.
    h = F.call_function("div", part * F.lit(20_000) + whole, whole * F.lit(2))
    units = F.floor(h / F.lit(100)).cast("long").cast("string")
    cents = h % F.lit(100)
    decimals = F.when(cents % F.lit(10) == 0, (cents / F.lit(10)).cast("long").cast("string")).otherwise(
        F.lpad(cents.cast("string"), 2, "0")
    )
    label = F.concat(units, F.lit("."), decimals, F.lit("%"))
    return F.when(whole.isNotNull() & (whole != 0) & part.isNotNull(), label)
