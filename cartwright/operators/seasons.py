"""Monthly revenue with the yearly seasonal pattern taken out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions import line_revenue

MONEY = "decimal(38,2)"


def monthly_category_revenue(valid: DataFrame, master: DataFrame) -> DataFrame:
    """Revenue per category and month, with 0 for months without sales between a category's first and last.

    ``master`` has one row per product, so sales are summed per product before they meet it.
    Undated orders and products that it lacks are left out; the NULL category is a group.
    """
    per_product = valid.where("order_dt is not null").groupBy("product_id", F.trunc("order_dt", "month").alias("month_start"))
    sold = per_product.agg(F.sum(line_revenue()).cast(MONEY).alias("revenue")).join(master.select("product_id", "category"), "product_id")
    sold = sold.groupBy("category", "month_start").agg(F.sum("revenue").alias("revenue"))
    following = F.lead("month_start").over(Window.partitionBy("category").orderBy("month_start"))
    last = F.coalesce(F.add_months(following, -1), F.col("month_start"))
    months = F.sequence("month_start", "last", F.expr("interval 1 month"))
    filled = sold.withColumn("last", last).select("category", "month_start", "revenue", F.explode(months).alias("month"))
    return filled.select("category", "month", F.when(F.col("month") == F.col("month_start"), F.col("revenue")).otherwise(0).cast(MONEY).alias("revenue"))


def seasonally_adjusted(monthly: DataFrame) -> DataFrame:
    """Trend, seasonal index and adjusted revenue for gap-free months of each category.

    The trend is a centred average over twelve months. A calendar month's index is its mean
    ratio of revenue to trend, scaled so that the twelve indices average 1. Windows hold one
    category's months, as many as the calendar has.
    """
    by_month = Window.partitionBy("category").orderBy("month")
    ends = F.lag("revenue", 6).over(by_month) + F.lead("revenue", 6).over(by_month)
    middle = F.sum("revenue").over(by_month.rowsBetween(-5, 5))
    rows = monthly.withColumn("trend", ((middle * 2 + ends).cast("double") / 24))
    rows = rows.withColumn("ratio", F.when(F.col("trend") > 0, F.col("revenue").cast("double") / F.col("trend")))
    category = Window.partitionBy("category")
    means = [F.avg(F.when(F.month("month") == k, F.col("ratio"))).over(category) for k in range(1, 13)]
    rows = rows.withColumn("means", F.array(*means))
    mean = F.aggregate("means", F.lit(0.0), lambda total, x: total + x) / 12  # NULL if a calendar month has no value
    rows = rows.withColumn("seasonal_index", F.try_divide(F.element_at("means", F.month("month")), mean))
    return rows.select(
        "category",
        F.date_format("month", "yyyy-MM").alias("month"),
        "revenue",
        "trend",
        "seasonal_index",
        F.try_divide(F.col("revenue").cast("double"), F.col("seasonal_index")).alias("adjusted_revenue"),
    )
