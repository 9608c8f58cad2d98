"""Cleaned tables for later sessions: cleaned once, opened by name, replaced whole."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators.cleaning import filter_valid_sales
from cartwright.plans import inputs
from cartwright.sources.published import publish
from cartwright.sources.store import materialize

DATED_BY = {"clean_sales_orders": "order_dt", "valid_sales": "order_dt", "clean_products": "launch_dt", "clean_inventory": "last_stock_dt"}


def clean_tables_root(spark: SparkSession) -> str:
    """Where the cleaned tables last: a folder of the warehouse, which all sessions share."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/cartwright_clean_tables"


def publish_clean_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> dict[str, DataFrame]:
    """Clean the raw tables once and publish the four results; a rerun replaces them.

    A later session calls :func:`cartwright.sources.published.open_tables` with the same ``root`` and has
    them by name.
    """
    orders = materialize(inputs.clean_sales(spark, tables_dir), spark, "orders_to_publish")
    tables = {
        "clean_sales_orders": orders,
        "valid_sales": filter_valid_sales(orders),
        "clean_products": inputs.clean_products(spark, tables_dir),
        "clean_inventory": inputs.clean_inventory(spark, tables_dir),
    }
    return publish(spark, tables, root or clean_tables_root(spark))


def persistent_clean_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the cleaned tables and describe them as read back: name, rows and rows with a date."""
    stored = publish_clean_tables(spark, tables_dir)
    counts = [stored[name].agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"), F.count(day).alias("dated_rows")) for name, day in DATED_BY.items()]
    return reduce(DataFrame.unionByName, counts)
