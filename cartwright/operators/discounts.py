"""Discount reports over valid sales.

The discount level (average, minimum, maximum) is taken over positive discounts
only; rows are then counted as discounted (> 0), undiscounted (= 0) or unknown
(NULL), and the three counts add up to the group's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.functions import discount_band, discount_band_rank, line_revenue, ratio_half_up


def _d() -> Column:
    return F.col("discount_pct_clean")


def _partials() -> list[Column]:
    D = _d()
    positive = D > 0
    return [
        F.sum(F.when(positive, D)).alias("_pos_sum"),
        F.count_if(positive).alias("orders_with_discount"),
        F.min(F.when(positive, D)).alias("min_discount"),
        F.max(F.when(positive, D)).alias("max_discount"),
        F.count_if(D == 0).alias("orders_without_discount"),
        F.count_if(D.isNull()).alias("missing_discount_data"),
    ]


def _finish(df: DataFrame, *keys: str) -> DataFrame:
    avg = ratio_half_up(F.col("_pos_sum"), F.col("orders_with_discount"), 2, "decimal(9,2)")
    return df.select(
        *keys,
        avg.alias("avg_discount"),
        F.col("min_discount").cast("decimal(5,2)"),
        F.col("max_discount").cast("decimal(5,2)"),
        F.col("orders_with_discount").cast("bigint"),
        F.col("orders_without_discount").cast("bigint"),
        F.col("missing_discount_data").cast("bigint"),
    )


def discount_summary(valid: DataFrame) -> DataFrame:
    """One row of discount level and counts over all valid sales."""
    return _finish(valid.agg(*_partials()))


def discount_by_country(valid: DataFrame) -> DataFrame:
    """Discount level and counts per standardized country, highest average first."""
    out = _finish(valid.groupBy("country_clean").agg(*_partials()), "country_clean")
    return out.orderBy(F.desc("avg_discount"), "country_clean")



def discount_by_month(valid: DataFrame) -> DataFrame:
    """Discount level and counts per 'yyyy-MM' order month, oldest first.

    Shows how discounting moves over time; undated orders form the NULL month,
    which sorts first, and months without orders are absent.
    """
    month = F.date_format("order_dt", "yyyy-MM").alias("month")
    return _finish(valid.groupBy(month).agg(*_partials()), "month").orderBy(F.asc_nulls_first("month"))

def discount_by_category(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Discount level and counts per raw category over the catalogue join.

    Sales are summarised per product first; sums and counts then multiply with
    repeated catalogue rows exactly as a row-level join would, and minimum and
    maximum are unaffected by repeats.
    """
    per_product = valid.groupBy("product_id").agg(*_partials())
    joined = per_product.join(products.select("product_id", "category"), "product_id", "inner")
    out = joined.groupBy("category").agg(
        F.sum("_pos_sum").alias("_pos_sum"),
        F.sum("orders_with_discount").alias("orders_with_discount"),
        F.min("min_discount").alias("min_discount"),
        F.max("max_discount").alias("max_discount"),
        F.sum("orders_without_discount").alias("orders_without_discount"),
        F.sum("missing_discount_data").alias("missing_discount_data"),
    )
    return _finish(out, "category").orderBy(F.desc("avg_discount"), "category")


def _band_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum(line_revenue()).alias("_revenue"),
    ]


def discount_band_impact(valid: DataFrame) -> DataFrame:
    """Average and total units and average order revenue per discount band, in band order.

    Only discounted rows (> 0) count; values above 100 fall in the top band; bands
    without orders are absent.
    """
    D = _d()
    banded = valid.where(D > 0).withColumn("discount_group", discount_band(D))
    out = banded.groupBy("discount_group").agg(*_band_measures())
    return out.select(
        "discount_group",
        ratio_half_up(F.col("total_quantity"), F.col("orders"), 2, "decimal(38,2)").alias("avg_quantity"),
        "total_quantity",
        ratio_half_up(F.col("_revenue"), F.col("orders"), 0, "decimal(38,0)").alias("avg_revenue"),
    ).orderBy(discount_band_rank("discount_group"))


def discount_band_by_category(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Discounted orders, units and average order revenue per raw category and discount band."""
    D = _d()
    banded = valid.where(D > 0).withColumn("discount_group", discount_band(D))
    per_product = banded.groupBy("product_id", "discount_group").agg(*_band_measures())
    joined = per_product.join(products.select("product_id", "category"), "product_id", "inner")
    out = joined.groupBy("category", "discount_group").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("_revenue").alias("_revenue"),
    )
    return out.select(
        "category",
        "discount_group",
        "orders",
        "total_quantity",
        ratio_half_up(F.col("_revenue"), F.col("orders"), 0, "decimal(38,0)").alias("avg_revenue"),
    )


def revenue_net_of_discount(valid: DataFrame, products: DataFrame, cap: int = 100) -> DataFrame:
    """Gross revenue, what parsed discounts take off it, and the net, per raw category.

    A line's discount is its gross revenue times the parsed percentage, with
    percentages above ``cap`` counted as ``cap`` (a discount cannot exceed the
    price); ``orders_above_cap`` says how many these are. A NULL discount takes nothing off and is counted in
    ``orders_missing_discount``. Sums are exact; ``discount_amount`` rounds
    half-up to cents and ``net_revenue`` is gross minus that. Sales are summed
    per product before the catalogue join, so repeated catalogue rows multiply
    their product's figures as a row-level join would.
    """
    D = _d()
    pct = F.least(D, F.lit(cap).cast("decimal(5,2)"))
    off = F.when(D > 0, line_revenue() * pct * F.lit(0.01).cast("decimal(3,2)"))
    per_product = valid.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(D.isNull()).alias("orders_missing_discount"),
        F.count_if(D > cap).alias("orders_above_cap"),
        F.sum(line_revenue()).alias("gross_revenue"),
        F.sum(off).alias("_off"),
    )
    joined = per_product.join(products.select("product_id", "category"), "product_id", "inner")
    out = joined.groupBy("category").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("orders_missing_discount").cast("bigint").alias("orders_missing_discount"),
        F.sum("orders_above_cap").cast("bigint").alias("orders_above_cap"),
        F.sum("gross_revenue").cast("decimal(38,2)").alias("gross_revenue"),
        F.round(F.coalesce(F.sum("_off"), F.lit(0)), 2).cast("decimal(38,2)").alias("discount_amount"),
    )
    return out.select(
        "category",
        "orders",
        "orders_missing_discount",
        "gross_revenue",
        "discount_amount",
        (F.col("gross_revenue") - F.col("discount_amount")).cast("decimal(38,2)").alias("net_revenue"),
        ratio_half_up(F.col("discount_amount") * F.lit(100), F.col("gross_revenue"), 2, "decimal(9,2)").alias("discount_share_pct"),
        "orders_above_cap",
    ).orderBy(F.desc("net_revenue"), F.asc_nulls_first("category"))
