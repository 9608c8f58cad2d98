"""Profiling jobs over the raw tables, before and after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.config import UNSIGNED_DECIMAL
from cartwright.operators import profiling
from cartwright.operators.dedup import duplicate_keys
from cartwright.plans import inputs
from cartwright.sources.tables import load_raw


def column_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_tables(load_raw(spark, tables_dir), profiling.completeness)


def null_and_empty_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_tables(load_raw(spark, tables_dir), profiling.null_and_empty_counts)


def missing_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_tables(load_raw(spark, tables_dir), profiling.missing_rate)


def duplicate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_keys(inputs.raw_sales(spark, tables_dir), ["order_id"]).orderBy(F.desc("n"), "order_id")


def duplicate_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_keys(inputs.raw_products(spark, tables_dir), ["product_id"]).orderBy(F.desc("n"), "product_id")


def duplicate_inventory_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = ["product_id", "warehouse_country"]
    return duplicate_keys(inputs.raw_inventory(spark, tables_dir), keys).orderBy(F.desc("n"), *keys)


def date_format_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.distinct_sample(inputs.raw_sales(spark, tables_dir), "order_date", 20)


def distinct_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label column's domain before and after mapping, one (column_name, value) per row."""
    parts = [
        profiling.distinct_values(inputs.raw_sales(spark, tables_dir), {"country": "country", "status": "status"}),
        profiling.distinct_values(
            inputs.clean_sales(spark, tables_dir), {"country_clean": "country_clean", "status_clean": "status_clean"}
        ),
        profiling.distinct_values(
            inputs.raw_products(spark, tables_dir), {"category": "category", "sub_category": "sub_category"}
        ),
        profiling.distinct_values(inputs.raw_inventory(spark, tables_dir), {"warehouse_country": "warehouse_country"}),
        profiling.distinct_values(inputs.clean_inventory(spark, tables_dir), {"inventory_country_clean": "country_clean"}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("column_name", "value")


def discount_pattern_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.pattern_violations(inputs.clean_sales(spark, tables_dir), "discount_pct", UNSIGNED_DECIMAL, ["order_id"])


def discount_conversion_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.conversion_audit(inputs.clean_sales(spark, tables_dir), "discount_pct_clean")


def sales_value_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.numeric_range(inputs.clean_sales(spark, tables_dir), ["quantity", "unit_price"])


def product_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.numeric_range(inputs.raw_products(spark, tables_dir), ["base_price"])


def quantity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.histogram(inputs.clean_sales(spark, tables_dir), "quantity", 20)


def unit_price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.histogram(inputs.clean_sales(spark, tables_dir), "unit_price", 20)
