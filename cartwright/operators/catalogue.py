"""One record per product, and stock valued by catalogue category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions import parse_date
from cartwright.operators.dedup import first_per_key


def unify_labels(df: DataFrame, column: str) -> DataFrame:
    """Write labels of ``column`` that differ only in case or outer spaces in one way, the most frequent one.

    Ties go to the first spelling by code point. Labels with nothing but spaces become NULL.
    """
    label, folded = F.nullif(F.trim(column), F.lit("")), "__folded"
    spellings = df.select(label.alias("__label")).where("__label is not null").groupBy("__label").count()
    best = first_per_key(spellings.withColumn(folded, F.lower("__label")), [folded], [F.desc("count"), F.asc("__label")])
    joined = df.withColumn(folded, F.lower(label)).join(best.drop("count"), folded, "left")
    return joined.withColumn(column, F.col("__label")).select(*df.columns)


def product_master(products: DataFrame) -> DataFrame:
    """One row per product_id: unified labels and the smallest known value of each column."""
    for column in ("category", "sub_category"):
        products = unify_labels(products, column)
    return products.groupBy("product_id").agg(
        F.min("category").alias("category"),
        F.min("sub_category").alias("sub_category"),
        F.min("base_price").alias("list_price"),
        F.min(parse_date("launch_date")).alias("launch_dt"),
        F.count(F.lit(1)).alias("source_rows"),
    )


def stock_value_by_category(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Positive stock per raw category, valued at the product's smallest list price.

    Stock is summed per product before it meets the catalogue, where each product counts
    once. ``stock_value`` is NULL where no unit has a price; uncatalogued stock has neither
    price nor category.
    """
    held = inventory.where("stock_quantity > 0").groupBy("product_id").agg(F.sum("stock_quantity").alias("units"))
    entry = first_per_key(products.select("product_id", "category", "base_price"), ["product_id"], [F.asc_nulls_last("base_price"), F.asc_nulls_last("category")])
    unpriced = F.sum(F.when(F.col("base_price").isNull(), F.col("units")))
    return held.join(entry, "product_id", "left").groupBy("category").agg(
        F.sum("units").alias("stock_units"),
        F.coalesce(unpriced, F.lit(0)).alias("unpriced_units"),
        F.sum(F.col("units").cast("decimal(20,0)") * F.col("base_price")).cast("decimal(38,2)").alias("stock_value"),
    )
