"""Exact money arithmetic and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_revenue(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """Gross revenue of one order line, quantity x unit price, as an exact decimal."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return q.cast("decimal(10,0)") * p


def ratio_half_up(num: Column, den: Column, scale: int, target: str | None = None) -> Column:
    """``num / den`` rounded half-up (ties away from zero) to ``scale`` places, exactly.

    Decimal division in Spark rounds its quotient to a fixed scale first, so
    rounding that quotient again can be off by one unit on rare ties. This works on
    exact integers instead: with ``a = |num| * 10^scale`` and ``b = |den|`` the
    rounded magnitude is ``floor((2a + b) / 2b)``, found with the remainder so no
    inexact division happens. NULL when either side is NULL or ``den`` is 0.
    """
    big = "decimal(38,6)"
    a = F.abs(num.cast(big)) * F.lit(10**scale)
    b = F.abs(den.cast(big))
    top = a * F.lit(2) + b
    bottom = b * F.lit(2)
    whole = (top - top % bottom) / bottom
    negative = (num < 0) != (den < 0)
    magnitude = whole / F.lit(10**scale)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    out_type = target or f"decimal(38,{scale})"
    return F.when(den != 0, signed.cast(out_type)).otherwise(F.lit(None).cast(out_type))
