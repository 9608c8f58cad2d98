"""The cleaned inputs every job starts from, built lazily from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.operators import cleaning
from cartwright.sources.tables import read_table


def raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_orders")


def raw_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products")


def raw_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "inventory")


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_sales(raw_sales(spark, tables_dir))


def valid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_valid_sales(clean_sales(spark, tables_dir))


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_products(raw_products(spark, tables_dir))


def clean_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_inventory(raw_inventory(spark, tables_dir))
