"""Numeric parsing of text fields and the published percentage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canteenwatch.config import QUANTITY_DECIMAL


def pct(n: Column, d: Column) -> Column:
    """``round(n / d * 100, 2)`` in double arithmetic, in that order; null when d is 0 or null.

    The order matters for rounding: 23/160*100 gives 14.37, 100*23/160 gives 14.38.
    """
    return F.round(F.try_divide(n.cast("double"), d.cast("double")) * F.lit(100.0), 2)


def whole_number(text: Column, type_name: str = "bigint") -> Column:
    """Text of a whole number (optionally signed) as an integer type; null otherwise."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast(type_name))


def quantity(text: Column) -> Column:
    """Decimal value of a quantity held as text; null when it does not parse."""
    precision, scale = QUANTITY_DECIMAL
    return text.try_cast(T.DecimalType(precision, scale))
