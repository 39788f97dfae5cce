"""Safe arithmetic: ratios that are null instead of failing on a zero divisor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null when either is null or the divisor is 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def to_decimal(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Parse number text into a decimal; malformed or empty text gives null."""
    return text.try_cast(f"decimal({precision},{scale})")


def money(col: Column) -> Column:
    """A money sum at the width the marts use, DECIMAL(28,2)."""
    return col.cast("decimal(28,2)")
