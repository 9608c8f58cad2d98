"""Inventory jobs: stock beside recent sales, stock classes, freshness, cover and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.operators import catalogue, stock
from cartwright.plans import inputs
from cartwright.sources.store import materialize
from cartwright.sources.tables import load_raw


def recent_units_by_product_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.recent_sales(inputs.valid_sales(spark, tables_dir))


def inventory_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock row beside its recent units sold; stored and published as the view ``inventory_sales``."""
    df = stock.inventory_sales(inputs.clean_inventory(spark, tables_dir), inputs.valid_sales(spark, tables_dir))
    return materialize(df, spark, "inventory_sales", view="inventory_sales")


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    with_sales = stock.stock_with_sales(inputs.clean_inventory(spark, tables_dir), inputs.valid_sales(spark, tables_dir))
    return stock.classify_stock(with_sales)


def inventory_status_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _classified(spark, tables_dir).select("product_id", "country_clean", "stock_quantity", "sales", "inventory_status")


def inventory_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.inventory_health(_classified(spark, tables_dir))


def inventory_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.inventory_freshness(inputs.clean_inventory(spark, tables_dir))


def dead_stock_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.dead_stock_listing(_classified(spark, tables_dir), inputs.raw_products(spark, tables_dir))


def stale_counts_still_selling(spark: SparkSession, tables_dir: str) -> DataFrame:
    with_sales = stock.stock_with_sales(inputs.clean_inventory(spark, tables_dir), inputs.valid_sales(spark, tables_dir))
    return stock.stale_counts_still_selling(with_sales)


def stock_cover_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.stock_cover_days(inputs.clean_inventory(spark, tables_dir), inputs.valid_sales(spark, tables_dir))


def unmapped_warehouse_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.unmapped_warehouse_spellings(inputs.clean_inventory(spark, tables_dir))


def stock_value_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.stock_value_by_country(inputs.clean_inventory(spark, tables_dir), inputs.clean_products(spark, tables_dir))


def stock_value_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock on hand valued at list price per catalogue category, to see where capital sits."""
    raw = load_raw(spark, tables_dir)
    return catalogue.stock_value_by_category(raw["inventory"], raw["products"])


def stock_rebalancing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each product to move between warehouse countries so that stock follows recent sales."""
    return stock.stock_rebalancing_plan(stock.stock_by_buyer_country(inputs.raw_inventory(spark, tables_dir)), inputs.valid_sales(spark, tables_dir))


def stock_on_hand_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock per product and country estimated from its last count and the sales since."""
    return stock.stock_on_hand_estimate(stock.stock_by_buyer_country(inputs.raw_inventory(spark, tables_dir)), inputs.valid_sales(spark, tables_dir))
