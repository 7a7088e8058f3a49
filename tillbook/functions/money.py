"""Exact decimal money expressions.

All money stays in DecimalType; no value passes through floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.sources.schemas import BONUS, PRICE, TOTAL


def line_value(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity * unit_price; NULL when either side is NULL."""
    return F.col(quantity) * F.col(unit_price)


def as_total(c: Column) -> Column:
    """A summed amount in the stored total type DECIMAL(18,2)."""
    return c.cast(TOTAL)


def as_price(c: Column) -> Column:
    return c.cast(PRICE)


def as_bonus(c: Column) -> Column:
    return c.cast(BONUS)


def money(text: str) -> Column:
    """A decimal literal with exactly the digits written, e.g. money('5.99')."""
    scale = len(text.split(".")[1]) if "." in text else 0
    digits = len(text.replace("-", "").replace(".", ""))
    return F.lit(text).cast(f"decimal({max(digits, scale + 1)},{scale})")


def mean_to_cents(total: str, count: str) -> Column:
    """total / count rounded to cents half away from zero, computed in integer cents.

    ``total`` and ``count`` name columns (a decimal sum and a row count). Dividing decimals
    first and casting afterwards rounds twice, which can move a value sitting just below half
    a cent; integer cents keep one exact rounding. NULL when count is 0 or total is NULL.
    """
    cents = f"CAST({total} * 100 AS BIGINT)"
    half_up = f"((abs({cents}) * 2 + {count}) div ({count} * 2))"
    signed = f"CASE WHEN {cents} < 0 THEN -{half_up} ELSE {half_up} END"
    return F.expr(
        f"CASE WHEN {count} > 0 THEN CAST(CAST({signed} AS DECIMAL(20,0)) / 100 AS DECIMAL(18,2)) END"
    )
