"""Estimates and statistics over orders: distinct counts, heavy products, quantiles, fits, trimming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.operators import sketches, stats
from cartwright.operators.cleaning import sales_with_products
from cartwright.plans import inputs


def approx_distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact raw row count and estimated distinct order ids, to size deduplication."""
    raw = inputs.raw_sales(spark, tables_dir)
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("order_id"), 16)).cast("double")
    return raw.agg(F.count(F.lit(1)).alias("raw_rows"), est.alias("distinct_orders"))


def approx_distinct_products_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = inputs.valid_sales(spark, tables_dir)
    return sketches.approx_distinct(valid, "product_id", ["country_clean"], 14, "distinct_products")


def approx_heavy_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = inputs.valid_sales(spark, tables_dir)
    return sketches.heavy_hitters(valid, "product_id", 0.01)


def approx_unit_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    enriched = sales_with_products(inputs.valid_sales(spark, tables_dir), inputs.clean_products(spark, tables_dir))
    return sketches.approx_quantiles(enriched, "unit_price", ["category"], [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def discount_quantity_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = inputs.valid_sales(spark, tables_dir)
    return stats.least_squares_line(valid, "discount_pct_clean", "quantity")


TRIM_SCHEMA = T.StructType(
    [
        T.StructField("rounds", T.IntegerType()),
        T.StructField("kept_rows", T.LongType()),
        T.StructField("removed_rows", T.LongType()),
        T.StructField("lower_bound", T.DoubleType()),
        T.StructField("upper_bound", T.DoubleType()),
    ]
)


def iterative_quantity_outlier_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-sigma trimming of order quantities, repeated until nothing more is removed."""
    r = stats.three_sigma_trim(inputs.clean_sales(spark, tables_dir), "quantity", 3)
    return spark.createDataFrame([(r.rounds, r.kept_rows, r.removed_rows, r.lower_bound, r.upper_bound)], TRIM_SCHEMA)
