"""Revenue jobs over valid sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions import ratio_half_up
from cartwright.operators import history, revenue, seasons
from cartwright.operators.catalogue import product_master
from cartwright.operators.ranking import global_rank_and_running_sum
from cartwright.plans import inputs
from cartwright.sources.store import materialize


def revenue_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_by_year(inputs.valid_sales(spark, tables_dir))


def revenue_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_by_country_year(inputs.valid_sales(spark, tables_dir))


def quantity_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.quantity_by_country(inputs.valid_sales(spark, tables_dir))


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_by_month(inputs.valid_sales(spark, tables_dir))


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_by_category(inputs.valid_sales(spark, tables_dir), inputs.clean_products(spark, tables_dir))


def revenue_by_category_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_by_category_year(inputs.valid_sales(spark, tables_dir), inputs.clean_products(spark, tables_dir))


def category_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.category_seasonality(inputs.valid_sales(spark, tables_dir), inputs.clean_products(spark, tables_dir))


def subcategory_price_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.subcategory_price_volume(inputs.valid_sales(spark, tables_dir), inputs.clean_products(spark, tables_dir))


def daily_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.daily_revenue_by_country(inputs.valid_sales(spark, tables_dir))


def order_status_mix_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.order_status_mix_by_country(inputs.valid_sales(spark, tables_dir))


def country_year_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    by_year = revenue.revenue_by_country_year(inputs.valid_sales(spark, tables_dir))
    return revenue.country_year_growth(by_year)


def cancellation_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.cancellation_rate_by_category(inputs.valid_sales(spark, tables_dir), inputs.clean_products(spark, tables_dir))



def revenue_excluding_cancelled_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_excluding_cancelled_by_category(
        inputs.valid_sales(spark, tables_dir), inputs.clean_products(spark, tables_dir)
    )

def price_vs_list_by_subcategory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.price_vs_list_by_subcategory(inputs.valid_sales(spark, tables_dir), inputs.clean_products(spark, tables_dir))


def product_launch_cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.product_launch_cohort_revenue(inputs.valid_sales(spark, tables_dir), inputs.clean_products(spark, tables_dir))


def category_rolling_revenue_3m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.category_rolling_revenue_3m(inputs.valid_sales(spark, tables_dir), inputs.clean_products(spark, tables_dir))


def orphan_order_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.orphan_order_products(inputs.valid_sales(spark, tables_dir), inputs.raw_products(spark, tables_dir))


def top_products_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.top_products_by_country(inputs.valid_sales(spark, tables_dir))


def product_revenue_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products ranked by revenue with the cumulative share of total revenue up to each rank."""
    per_product = revenue.product_revenue(inputs.valid_sales(spark, tables_dir))
    ranked = global_rank_and_running_sum(per_product, [F.desc("revenue"), F.asc("product_id")], "revenue")
    total = per_product.select(F.sum("revenue")).scalar()
    share = ratio_half_up(F.col("running") * F.lit(100), total, 2, "decimal(5,2)")
    return ranked.select("product_id", "rank", "revenue", share.alias("cum_share_pct"))


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's change in gross revenue, split into volume, price, new and lost products."""
    return revenue.revenue_change_drivers(inputs.valid_sales(spark, tables_dir))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each order month's revenue looked at every month end at which it had changed."""
    return history.revenue_restatements(inputs.raw_sales(spark, tables_dir))


def order_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of every order with its time span; stored and published as the view ``order_version_history``."""
    return materialize(history.order_version_history(inputs.raw_sales(spark, tables_dir)), spark, "order_version_history", view="order_version_history")


def sales_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and value that each step between the raw feed and the category reports removes or adds."""
    return revenue.sales_reconciliation(inputs.raw_sales(spark, tables_dir), inputs.clean_sales(spark, tables_dir), inputs.raw_products(spark, tables_dir))


def seasonally_adjusted_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per category, its trend, seasonal index and the revenue without the season."""
    master = product_master(inputs.raw_products(spark, tables_dir))
    return seasons.seasonally_adjusted(seasons.monthly_category_revenue(inputs.valid_sales(spark, tables_dir), master))
