"""Cleaning operators for orders, products and inventory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.config import MAX_QUANTITY, MIN_QUANTITY
from cartwright.functions import (
    line_revenue,
    parse_date,
    parse_percent,
    standardize_country,
    standardize_status,
    standardize_warehouse_country,
)
from cartwright.operators.dedup import first_per_key


def standardize_sales(df: DataFrame) -> DataFrame:
    """Append order_dt, country_clean, status_clean and discount_pct_clean; raw columns stay."""
    return df.withColumns(
        {
            "order_dt": parse_date("order_date"),
            "country_clean": standardize_country("country"),
            "status_clean": standardize_status("status"),
            "discount_pct_clean": parse_percent("discount_pct"),
        }
    )


def clean_sales(raw: DataFrame, order_by: Sequence[Column] | None = None) -> DataFrame:
    """Standardized orders: one row per order_id, then the four cleaned columns.

    The survivor of each order_id is the row whose other columns sort first in
    table order (NULLs last) unless ``order_by`` says otherwise. Validity is not
    applied here; see :func:`filter_valid_sales`.
    """
    return standardize_sales(first_per_key(raw, ["order_id"], order_by))


def is_valid_sale(min_qty: int = MIN_QUANTITY, max_qty: int = MAX_QUANTITY) -> Column:
    """Quantity between the bounds inclusive and a positive unit price; NULL fails."""
    q, p = F.col("quantity"), F.col("unit_price")
    return F.coalesce(q.between(min_qty, max_qty) & (p > 0), F.lit(False))


def filter_valid_sales(df: DataFrame, min_qty: int = MIN_QUANTITY, max_qty: int = MAX_QUANTITY) -> DataFrame:
    """Keep orders fit for analysis. Runs after deduplication, so an invalid survivor loses its order."""
    return df.where(is_valid_sale(min_qty, max_qty))


def clean_products(raw: DataFrame) -> DataFrame:
    """Products with launch_dt parsed; every raw row kept, duplicates included."""
    return raw.withColumn("launch_dt", parse_date("launch_date"))


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Inventory with warehouse country mapped and last_stock_dt parsed; every raw row kept."""
    return raw.withColumns(
        {
            "country_clean": standardize_warehouse_country("warehouse_country"),
            "last_stock_dt": parse_date("last_stock_update"),
        }
    )


def sales_with_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Valid sales beside every catalogue row with the same product_id (inner join).

    Uncatalogued products drop out and a product listed twice doubles its orders,
    as the catalogue is not deduplicated. The join strategy is left to Spark:
    broadcast when the catalogue is small, otherwise a shuffle join whose skewed
    partitions adaptive execution splits.
    """
    s = sales.select("order_id", "order_dt", "country_clean", "quantity", "unit_price", "discount_pct_clean", "product_id")
    p = products.select("product_id", "category", "sub_category", "base_price")
    joined = s.join(p, "product_id", "inner")
    return joined.select(
        "order_id",
        "order_dt",
        "country_clean",
        "quantity",
        "unit_price",
        "discount_pct_clean",
        "category",
        "sub_category",
        "base_price",
        line_revenue().alias("revenue"),
    )
