"""Cleaning jobs: standardized orders, valid sales, cleaned catalogue and stock, enriched sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.operators import catalogue, cleaning
from cartwright.plans import inputs
from cartwright.sources.store import materialize
from cartwright.sources.tables import read_table


def clean_sales_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One standardized row per order: deduplicated, dates parsed, labels mapped, discount converted.

    The result is written as a table and published as the view ``clean_sales_orders``.
    """
    return materialize(inputs.clean_sales(spark, tables_dir), spark, "clean_sales_orders", view="clean_sales_orders")


def valid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized orders with quantity 1 to 100 and a positive price; published as ``valid_sales``."""
    return materialize(inputs.valid_sales(spark, tables_dir), spark, "valid_sales", view="valid_sales")


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows with launch_dt; written as a table and published as ``clean_products``."""
    return materialize(inputs.clean_products(spark, tables_dir), spark, "clean_products", view="clean_products")


def clean_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows with mapped warehouse country and last_stock_dt; published as ``clean_inventory``."""
    return materialize(inputs.clean_inventory(spark, tables_dir), spark, "clean_inventory", view="clean_inventory")


def enriched_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sales joined to every catalogue row of their product, with line revenue."""
    return cleaning.sales_with_products(inputs.valid_sales(spark, tables_dir), inputs.clean_products(spark, tables_dir))


def product_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalogue record per product with unified labels; written as a table and published as ``product_master``."""
    return materialize(catalogue.product_master(read_table(spark, tables_dir, "products")), spark, "product_master", view="product_master")
