"""Display strings for reports: money as ``R$ 1,234.56``, counts as ``1,234``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(value: Column) -> Column:
    """``R$`` then comma thousands separators and two decimals, rounded half-even."""
    return F.concat(F.lit("R$ "), F.format_number(value, 2))


def count_text(value: Column) -> Column:
    """Whole number with comma thousands separators."""
    return F.format_number(value, 0)


def cart_amount_text(value: Column) -> Column:
    """Cart amount for the abandoned-cart list: ``R$ 0,00`` when NULL or zero."""
    return F.when(value.isNull() | (value == 0), F.lit("R$ 0,00")).otherwise(money_text(value))


def or_na(value: Column, width: int | None = None) -> Column:
    """``N/A`` for NULL or empty text, else the first ``width`` characters."""
    text = value if width is None else F.substring(value, 1, width)
    return F.when(value.isNull() | (value == F.lit("")), F.lit("N/A")).otherwise(text)
