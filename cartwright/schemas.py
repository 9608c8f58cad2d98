"""Explicit schemas of the raw tables. Dates and discounts stay text on read."""

from __future__ import annotations

from pyspark.sql import types as T

SALES_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(12, 2)),
        T.StructField("discount_pct", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("base_price", T.DecimalType(12, 2)),
        T.StructField("launch_date", T.StringType()),
    ]
)

INVENTORY = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("warehouse_country", T.StringType()),
        T.StructField("stock_quantity", T.IntegerType()),
        T.StructField("last_stock_update", T.StringType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "sales_orders": SALES_ORDERS,
    "products": PRODUCTS,
    "inventory": INVENTORY,
}

# Cleaned columns appended to the standardized orders.
CLEAN_SALES_EXTRA = T.StructType(
    [
        T.StructField("order_dt", T.DateType()),
        T.StructField("country_clean", T.StringType()),
        T.StructField("status_clean", T.StringType()),
        T.StructField("discount_pct_clean", T.DecimalType(5, 2)),
    ]
)

CLEAN_SALES_ORDERS = T.StructType(SALES_ORDERS.fields + CLEAN_SALES_EXTRA.fields)
