"""Orders over time: every state an order has had, and how published revenue changed afterwards.

Both operators look at an order's versions in the order of their arrival. They shuffle by ``order_id`` once;
all further steps keep that partitioning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions import line_revenue, utc_date
from cartwright.operators.cleaning import is_valid_sale, standardize_sales
from cartwright.operators.dedup import table_order

MONEY = "decimal(38,2)"
STATE = ["order_dt", "product_id", "country_clean", "status_clean", "quantity", "unit_price", "discount_pct_clean"]


def _first_of(rows: DataFrame, by: str, *order: Column) -> DataFrame:
    """Per order_id and value of ``by``, the row that comes first by ``order`` and then in table order."""
    versions = Window.partitionBy("order_id").orderBy(by, *order, *table_order(rows, ["order_id", "ingested_at", by]))
    return rows.withColumn("_last", F.lag(by).over(versions)).where(F.col("_last").isNull() | (F.col("_last") != F.col(by))).drop("_last")


def order_version_history(raw: DataFrame) -> DataFrame:
    """One row per state of an order, with the span of time in which it held.

    A delivery that changes none of the cleaned columns opens no new state. ``valid_to`` is the start of the
    next state, NULL for the current one. Of rows received at the same moment, the first in table order counts.
    """
    rows = standardize_sales(_first_of(raw, "ingested_at")).select("order_id", F.col("ingested_at").alias("valid_from"), *STATE)
    moments = Window.partitionBy("order_id").orderBy("valid_from")
    state = F.struct(*STATE)
    rows = rows.withColumn("_before", F.lag(state).over(moments)).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state))
    return rows.select("order_id", "valid_from", F.lead("valid_from").over(moments).alias("valid_to"), *STATE)


def orders_as_of(history: DataFrame, moment: _dt.datetime) -> DataFrame:
    """The state of every order received by ``moment``, as it stood then: one row per order."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")


def revenue_restatements(raw: DataFrame) -> DataFrame:
    """Orders and gross revenue of each order month at the end of every month in which they changed.

    At the end of a month, an order counts with the latest version received by then, if that is valid and
    dated. So a version adds to its order month when it arrives and is taken off again in the month that brings
    the next one; these dated changes are summed up, and no order meets a calendar of months.
    """
    month = F.date_format(utc_date("ingested_at"), "yyyy-MM")
    versions = _first_of(raw.withColumn("as_of_month", month), "as_of_month", F.desc("ingested_at"))
    versions = versions.withColumn("next_month", F.lead("as_of_month").over(Window.partitionBy("order_id").orderBy("as_of_month")))
    counted = standardize_sales(versions).where(is_valid_sale() & F.col("order_dt").isNotNull())
    change = lambda at, sign: F.struct(F.col(at).alias("as_of_month"), F.lit(sign).alias("orders"), (line_revenue() * F.lit(sign)).cast(MONEY).alias("revenue"))
    changes = counted.select(F.date_format("order_dt", "yyyy-MM").alias("order_month"), F.explode(F.array(change("as_of_month", 1), change("next_month", -1))).alias("c"))
    summed = changes.where("c.as_of_month is not null").groupBy("order_month", "c.as_of_month").agg(F.sum("c.orders").alias("more"), F.sum("c.revenue").cast(MONEY).alias("revenue_change"))
    so_far = Window.partitionBy("order_month").orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return summed.where("more <> 0 or revenue_change <> 0").select(
        "order_month",
        "as_of_month",
        F.sum("more").over(so_far).cast("bigint").alias("orders"),
        F.sum("revenue_change").over(so_far).cast(MONEY).alias("revenue"),
        "revenue_change",
    )
