"""Discount jobs over valid sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.operators import discounts
from cartwright.plans import inputs


def discount_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discounts.discount_summary(inputs.valid_sales(spark, tables_dir))


def discount_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discounts.discount_by_country(inputs.valid_sales(spark, tables_dir))


def discount_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discounts.discount_by_month(inputs.valid_sales(spark, tables_dir))


def discount_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discounts.discount_by_category(inputs.valid_sales(spark, tables_dir), inputs.clean_products(spark, tables_dir))


def discount_band_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discounts.discount_band_impact(inputs.valid_sales(spark, tables_dir))


def discount_band_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discounts.discount_band_by_category(inputs.valid_sales(spark, tables_dir), inputs.clean_products(spark, tables_dir))


def revenue_net_of_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discounts.revenue_net_of_discount(inputs.valid_sales(spark, tables_dir), inputs.clean_products(spark, tables_dir))
