"""Discount bands and stock classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwright.config import DISCOUNT_BANDS, EXTREME_OVERSTOCK_RATIO, OVERSTOCK_RATIO

Band = tuple[str, float, float | None]


def discount_band(col: Column | str, bands: Sequence[Band] = DISCOUNT_BANDS) -> Column:
    """Label of the right-closed band (lower, upper] holding the value; NULL outside all bands."""
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for label, lower, upper in bands:
        cond = c > F.lit(lower) if upper is None else (c > F.lit(lower)) & (c <= F.lit(upper))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def discount_band_rank(label: Column | str, bands: Sequence[Band] = DISCOUNT_BANDS) -> Column:
    """Position of a band label in band order (1-based), for presenting bands in order."""
    c = F.col(label) if isinstance(label, str) else label
    out = None
    for i, (name, _, _) in enumerate(bands, start=1):
        out = F.when(c == F.lit(name), F.lit(i)) if out is None else out.when(c == F.lit(name), F.lit(i))
    return out


def inventory_status(
    stock: Column | str,
    sales: Column | str,
    over: int = OVERSTOCK_RATIO,
    extreme: int = EXTREME_OVERSTOCK_RATIO,
) -> Column:
    """Stock class against recent unit sales, first match wins.

    No sales and stock above 0 is 'Dead Stock'; otherwise the ratio stock / sales
    (only when sales > 0) above ``extreme`` is 'Extreme Overstock', above ``over``
    'Overstock'; everything else, NULL, zero or negative stock included, is
    'Healthy'. The ratio test is exact: stock > k * sales.
    """
    s = F.col(stock) if isinstance(stock, str) else stock
    n = F.col(sales) if isinstance(sales, str) else sales
    s_big = s.cast("decimal(38,0)")
    n_big = n.cast("decimal(38,0)")
    return (
        F.when((n == 0) & (s > 0), F.lit("Dead Stock"))
        .when((n > 0) & (s_big > n_big * F.lit(extreme)), F.lit("Extreme Overstock"))
        .when((n > 0) & (s_big > n_big * F.lit(over)), F.lit("Overstock"))
        .otherwise(F.lit("Healthy"))
    )
