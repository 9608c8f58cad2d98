"""Inventory reports: recent sales beside stock, stock classes and freshness."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.config import (
    COVER_AS_OF,
    COVER_WINDOW_DAYS,
    EXTREME_OVERSTOCK_RATIO,
    LOW_STOCK_MAX,
    OUTDATED_ON_OR_BEFORE,
    OVERSTOCK_RATIO,
    RECENT_SALES_SINCE,
)
from cartwright.functions import inventory_status, parse_date, ratio_half_up, standardize_country

WAREHOUSE_COUNTRIES = ("Czech Republic", "Germany", "Poland")


def recent_sales(valid: DataFrame, since: str = RECENT_SALES_SINCE) -> DataFrame:
    """Units sold per product and standardized country on or after ``since`` (no end date).

    When ``valid`` is the month-partitioned store (it carries ``order_month``), the
    same cutoff is also applied to the month column, so Spark skips the folders of
    earlier months instead of reading them.
    """
    recent = valid.where(F.col("order_dt") >= F.lit(since).cast("date"))
    if "order_month" in valid.columns:
        recent = recent.where(F.col("order_month") >= F.lit(_dt.date.fromisoformat(since).strftime("%Y-%m")))
    return recent.groupBy("product_id", "country_clean").agg(F.sum("quantity").cast("bigint").alias("total_sales"))


def stock_with_sales(inventory: DataFrame, valid: DataFrame, since: str = RECENT_SALES_SINCE) -> DataFrame:
    """Every clean inventory row with ``sales``: recent units of its product in its country, 0 if none.

    The sales side is aggregated before the left join, so it holds one row per
    product and country; NULL keys never match.
    """
    recent = recent_sales(valid, since)
    joined = inventory.join(recent, ["product_id", "country_clean"], "left")
    return joined.withColumn("sales", F.coalesce(F.col("total_sales"), F.lit(0)).cast("bigint")).drop("total_sales")


def inventory_sales(inventory: DataFrame, valid: DataFrame, since: str = RECENT_SALES_SINCE) -> DataFrame:
    """product_id, country_clean, stock_quantity and recent ``sales`` per inventory row."""
    return stock_with_sales(inventory, valid, since).select("product_id", "country_clean", "stock_quantity", "sales")


def classify_stock(with_sales: DataFrame, over: int = OVERSTOCK_RATIO, extreme: int = EXTREME_OVERSTOCK_RATIO) -> DataFrame:
    """Add ``inventory_status`` (Dead Stock, Extreme Overstock, Overstock, Healthy)."""
    return with_sales.withColumn("inventory_status", inventory_status("stock_quantity", "sales", over, extreme))


def inventory_health(classified: DataFrame) -> DataFrame:
    """Rows per stock class and standardized warehouse country."""
    s = F.col("inventory_status")
    return classified.groupBy("country_clean").agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(s == "Dead Stock").alias("dead_stock"),
        F.count_if(s == "Extreme Overstock").alias("extreme_overstock"),
        F.count_if(s == "Overstock").alias("overstock"),
        F.count_if(s == "Healthy").alias("health"),
    )


def inventory_freshness(
    inventory: DataFrame, low: int = LOW_STOCK_MAX, cutoff: str = OUTDATED_ON_OR_BEFORE
) -> DataFrame:
    """Per warehouse country: rows with low stock only, an outdated count only, or both.

    A NULL stock or date counts in ``total_products`` and in none of the three.
    """
    q, d = F.col("stock_quantity"), F.col("last_stock_dt")
    day = F.lit(cutoff).cast("date")
    return inventory.groupBy("country_clean").agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if((q <= low) & (d > day)).alias("low_stock_only"),
        F.count_if((q > low) & (d <= day)).alias("outdated_only"),
        F.count_if((q <= low) & (d <= day)).alias("both_issues"),
    )


def list_prices(products: DataFrame) -> DataFrame:
    """Smallest non-NULL list price per product_id (NULL when the product has none)."""
    return products.groupBy("product_id").agg(F.min("base_price").alias("list_price"))


def dead_stock_listing(classified: DataFrame, products: DataFrame) -> DataFrame:
    """Dead-stock rows valued at list price."""
    dead = classified.where(F.col("inventory_status") == "Dead Stock")
    priced = dead.join(list_prices(products), "product_id", "left")
    return priced.select(
        "product_id",
        "country_clean",
        "stock_quantity",
        F.col("list_price").cast("decimal(12,2)"),
        (F.col("stock_quantity").cast("decimal(10,0)") * F.col("list_price")).cast("decimal(23,2)").alias("stock_value"),
    )


def stale_counts_still_selling(
    with_sales: DataFrame, cutoff: str = OUTDATED_ON_OR_BEFORE
) -> DataFrame:
    """Stock rows counted on or before ``cutoff`` whose product still sells in that country."""
    kept = with_sales.where((F.col("last_stock_dt") <= F.lit(cutoff).cast("date")) & (F.col("sales") > 0))
    return kept.select("product_id", "warehouse_country", "country_clean", "stock_quantity", "last_stock_dt", "sales")


def stock_cover_days(
    inventory: DataFrame, valid: DataFrame, as_of: str = COVER_AS_OF, window_days: int = COVER_WINDOW_DAYS
) -> DataFrame:
    """Days of stock left per stock row at the selling rate of the trailing window.

    The window holds the ``window_days`` days ending on ``as_of`` inclusive.
    cover_days = stock / (units / window_days), rounded half-up to one place;
    NULL without sales in the window or without a stock figure.
    """
    end = _dt.date.fromisoformat(as_of)
    start = end - _dt.timedelta(days=window_days - 1)
    window = valid.where(F.col("order_dt").between(F.lit(start), F.lit(end)))
    units = window.groupBy("product_id", "country_clean").agg(F.sum("quantity").cast("bigint").alias("units_90d"))
    joined = inventory.join(units, ["product_id", "country_clean"], "left")
    u = F.coalesce(F.col("units_90d"), F.lit(0)).cast("bigint")
    cover = ratio_half_up(F.col("stock_quantity").cast("decimal(38,0)") * F.lit(window_days), u, 1, "decimal(38,1)")
    return joined.select(
        "product_id",
        "country_clean",
        "stock_quantity",
        u.alias("units_90d"),
        F.when(u > 0, cover).alias("cover_days"),
    )


def latest_stock_snapshot(inventory: DataFrame, weight: str | None = None) -> DataFrame:
    """One current stock row per product and standardized warehouse country.

    The chosen row has the latest count date (NULL dates lowest), then the
    greatest stock (NULL lowest), then the smallest raw warehouse spelling. One
    aggregation does it: the minimum of a struct whose fields encode that order,
    which Spark combines partially before the shuffle; ``source_rows`` counts
    the merged rows (or sums ``weight`` when rows stand for several, as
    snapshot rows do in a merge). The chosen raw spelling is kept for later merges.
    """
    d, q, w = F.col("last_stock_dt"), F.col("stock_quantity"), F.col("warehouse_country")
    key = F.struct(
        d.isNull().alias("a"),
        (-F.unix_date(d)).alias("b"),
        q.isNull().alias("c"),
        (-q.cast("bigint")).alias("e"),
        w.isNull().alias("f"),
        w.alias("g"),
        d.alias("dt"),
        q.alias("q"),
    )
    rows = inventory.where(F.col("country_clean").isNotNull())
    count = F.count(F.lit(1)) if weight is None else F.sum(weight)
    out = rows.groupBy("product_id", "country_clean").agg(
        F.min(key).alias("_pick"), count.cast("bigint").alias("source_rows")
    )
    return out.select(
        "product_id",
        "country_clean",
        F.col("_pick.q").alias("stock_quantity"),
        F.col("_pick.dt").alias("last_stock_dt"),
        "source_rows",
        F.col("_pick.g").alias("warehouse_country"),
    )


def unmapped_warehouse_spellings(inventory: DataFrame, mapped: tuple[str, ...] = WAREHOUSE_COUNTRIES) -> DataFrame:
    """Raw warehouse spellings the mapping leaves unchanged, with rows and stock units."""
    c = F.col("country_clean")
    kept = inventory.where(c.isNull() | ~c.isin(list(mapped)))
    return kept.groupBy("warehouse_country").agg(
        F.count(F.lit(1)).alias("stock_rows"), F.sum("stock_quantity").cast("bigint").alias("stock_units")
    )


def stock_value_by_country(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Units on hand and their value at list price per standardized warehouse country.

    Every stock row counts (repeated rows included, as in the health report).
    Only positive stock is on hand; zero, negative and NULL figures add rows but
    no units. ``list_price`` is the smallest non-NULL catalogue price of the
    product; units of products without one are reported as ``unpriced_units``
    and add no value. Highest value first.
    """
    on_hand = F.when(F.col("stock_quantity") > 0, F.col("stock_quantity"))
    priced = inventory.join(list_prices(products), "product_id", "left")
    value = on_hand.cast("decimal(10,0)") * F.col("list_price")
    out = priced.groupBy("country_clean").agg(
        F.count(F.lit(1)).alias("stock_rows"),
        F.coalesce(F.sum(on_hand), F.lit(0)).cast("bigint").alias("units_on_hand"),
        F.coalesce(F.sum(F.when(F.col("list_price").isNull(), on_hand)), F.lit(0)).cast("bigint").alias("unpriced_units"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias("stock_value"),
    )
    return out.orderBy(F.desc("stock_value"), F.asc_nulls_first("country_clean"))


def stock_by_buyer_country(inventory: DataFrame) -> DataFrame:
    """Raw stock rows with their country named as orders name it, so that all ten countries meet their sales."""
    return inventory.withColumns({"country_clean": standardize_country("warehouse_country"), "last_stock_dt": parse_date("last_stock_update")})


def stock_rebalancing_plan(inventory: DataFrame, valid: DataFrame, since: str = RECENT_SALES_SINCE) -> DataFrame:
    """Units of each product to move between countries so that its stock follows its recent sales.

    ``inventory`` comes from :func:`stock_by_buyer_country`. A product's stock is shared out in proportion to
    its recent units in each country, in whole units: shares are rounded down, and the units left over go to
    the largest fractions cut off. A product without recent sales stays where it is. Moves add up to 0.
    """
    rows = latest_stock_snapshot(inventory).join(recent_sales(valid, since), ["product_id", "country_clean"], "left")
    rows = rows.select(
        "product_id",
        "country_clean",
        F.greatest(F.coalesce("stock_quantity", F.lit(0)), F.lit(0)).cast("bigint").alias("stock"),
        F.coalesce("total_sales", F.lit(0)).cast("bigint").alias("recent_units"),
    )
    product = Window.partitionBy("product_id")
    rows = rows.withColumns({"_stock": F.sum("stock").over(product), "_units": F.sum("recent_units").over(product)})
    share = F.col("_stock").cast("decimal(19,0)") * F.col("recent_units").cast("decimal(19,0)")
    rows = rows.withColumn("_cut", F.when(F.col("_units") > 0, share % F.col("_units")))
    rows = rows.withColumn("_share", F.when(F.col("_units") > 0, (share - F.col("_cut")) / F.col("_units")).cast("bigint"))
    left = F.col("_stock") - F.sum("_share").over(product)
    place = F.row_number().over(product.orderBy(F.desc("_cut"), "country_clean"))
    rows = rows.withColumns({"_left": left, "_place": place})
    target = F.coalesce(F.col("_share") + (F.col("_place") <= F.col("_left")).cast("bigint"), "stock")
    return rows.select("product_id", "country_clean", "stock", "recent_units", target.alias("target_stock"), (target - F.col("stock")).alias("move_units"))


def stock_on_hand_estimate(inventory: DataFrame, valid: DataFrame) -> DataFrame:
    """Today's stock per product and country: the latest count less the units sold after its day.

    ``inventory`` comes from :func:`stock_by_buyer_country`; rows without country, figure or date are no counts.
    ``sold_out_dt`` is the day on which sales since the count reached it. Sales are summed per day first, so
    a best-selling product brings one row per day to the join.
    """
    counts = inventory.where("country_clean is not null and stock_quantity is not null and last_stock_dt is not null")
    latest = counts.groupBy("product_id", "country_clean").agg(F.max(F.struct("last_stock_dt", "stock_quantity")).alias("count"))
    latest = latest.select("product_id", "country_clean", "count.last_stock_dt", F.col("count.stock_quantity").alias("counted_stock"))
    days = valid.where("order_dt is not null").groupBy("product_id", "country_clean", "order_dt").agg(F.sum("quantity").cast("bigint").alias("units"))
    later = latest.join(days, ["product_id", "country_clean"]).where(F.col("order_dt") > F.col("last_stock_dt"))
    so_far = Window.partitionBy("product_id", "country_clean").orderBy("order_dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = later.withColumn("_sold", F.sum("units").over(so_far))
    sold = later.groupBy("product_id", "country_clean").agg(
        F.sum("units").alias("_units"), F.min(F.when(F.col("_sold") >= F.col("counted_stock"), F.col("order_dt"))).alias("sold_out_dt")
    )
    units = F.coalesce("_units", F.lit(0)).cast("bigint")
    return latest.join(sold, ["product_id", "country_clean"], "left").select(
        "product_id", "country_clean", "last_stock_dt", "counted_stock", units.alias("sold_since"), (F.col("counted_stock") - units).alias("expected_stock"), "sold_out_dt"
    )
