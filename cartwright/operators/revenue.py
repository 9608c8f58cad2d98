"""Revenue reports over valid sales.

Revenue is gross: quantity x unit price, discounts not subtracted, every status
counted. Sums stay exact decimals. Reports by catalogue attribute aggregate the
sales per product first and join the catalogue afterwards, so the join sees one
row per product instead of one per order and a best-selling product cannot skew
it; a product listed twice still counts twice, as a row-level join would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions import line_revenue, ratio_half_up
from cartwright.operators.cleaning import is_valid_sale

MONEY = "decimal(38,2)"


def _revenue() -> Column:
    return F.sum(line_revenue()).cast(MONEY)


def _units() -> Column:
    return F.sum("quantity").cast("bigint")


def _avg_price(revenue: str = "revenue", units: str = "total_quantity") -> Column:
    return ratio_half_up(F.col(revenue), F.col(units), 0, "decimal(38,0)")


def revenue_by_year(valid: DataFrame) -> DataFrame:
    """Revenue, units and average unit price per order year; undated orders form the NULL year."""
    out = valid.groupBy(F.year("order_dt").alias("year")).agg(_revenue().alias("revenue"), _units().alias("total_quantity"))
    return out.withColumn("avg_price", _avg_price()).orderBy("year")


def revenue_by_country_year(valid: DataFrame) -> DataFrame:
    """Revenue, units and average price per standardized country and year; dated orders only."""
    out = (
        valid.where(F.col("order_dt").isNotNull())
        .groupBy("country_clean", F.year("order_dt").alias("year"))
        .agg(_revenue().alias("revenue"), _units().alias("total_quantity"))
    )
    return out.withColumn("avg_price", _avg_price()).orderBy("country_clean", "year")


def quantity_by_country(valid: DataFrame) -> DataFrame:
    """Units per standardized country, dated orders only, largest first."""
    out = valid.where(F.col("order_dt").isNotNull()).groupBy("country_clean").agg(_units().alias("total_quantity"))
    return out.orderBy(F.desc("total_quantity"), "country_clean")


def revenue_by_month(valid: DataFrame) -> DataFrame:
    """Revenue per 'yyyy-MM' month; undated orders form the NULL month; empty months are absent."""
    return valid.groupBy(F.date_format("order_dt", "yyyy-MM").alias("month")).agg(_revenue().alias("revenue")).orderBy("month")


def daily_revenue_by_country(valid: DataFrame) -> DataFrame:
    """Orders, units and revenue per order day and standardized country, dated orders only."""
    return (
        valid.where(F.col("order_dt").isNotNull())
        .groupBy("order_dt", "country_clean")
        .agg(F.count(F.lit(1)).alias("orders"), _units().alias("total_quantity"), _revenue().alias("revenue"))
    )


def order_status_mix_by_country(valid: DataFrame) -> DataFrame:
    """Orders and revenue per standardized country and standardized status."""
    return valid.groupBy("country_clean", "status_clean").agg(F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue"))


def country_year_growth(by_country_year: DataFrame) -> DataFrame:
    """Year-over-year revenue change per country, from :func:`revenue_by_country_year`.

    The previous year's revenue comes from a range frame of exactly one year back,
    so a missing year gives NULL rather than an older year.
    """
    w = Window.partitionBy("country_clean").orderBy("year").rangeBetween(-1, -1)
    prev = F.sum("revenue").over(w).cast(MONEY)
    out = by_country_year.select("country_clean", "year", "revenue").withColumn("prev_revenue", prev)
    growth = ratio_half_up(
        (F.col("revenue") - F.col("prev_revenue")) * F.lit(100), F.col("prev_revenue"), 2, "decimal(38,2)"
    )
    return out.withColumn("growth_pct", growth)


def per_product(valid: DataFrame, *keys: Column | str) -> DataFrame:
    """Valid sales summed per product_id (and extra keys): rows, units, revenue and status and discount counts."""
    d = F.col("discount_pct_clean")
    return valid.groupBy("product_id", *keys).agg(
        F.count(F.lit(1)).alias("orders"),
        _units().alias("total_quantity"),
        _revenue().alias("revenue"),
        F.count_if(F.col("status_clean") == "CANCELLED").alias("cancelled"),
    )


def _with_catalogue(summary: DataFrame, products: DataFrame, *cols: str) -> DataFrame:
    return summary.join(products.select("product_id", *cols), "product_id", "inner")


def revenue_by_category(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and average price per raw category, largest revenue first."""
    joined = _with_catalogue(per_product(valid), products, "category")
    out = joined.groupBy("category").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("total_quantity").cast("bigint").alias("total_quantity")
    )
    return out.withColumn("avg_price", _avg_price()).orderBy(F.desc("revenue"), "category")


def revenue_by_category_year(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per raw category and order year (NULL year kept), by year then revenue descending."""
    joined = _with_catalogue(per_product(valid, F.year("order_dt").alias("year")), products, "category")
    out = joined.groupBy("category", "year").agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    return out.orderBy("year", F.desc("revenue"), "category")


def category_seasonality(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category and calendar month, years pooled; undated orders give NULL months."""
    summary = per_product(
        valid, F.month("order_dt").alias("month_num"), F.date_format("order_dt", "MMMM").alias("month_name")
    )
    joined = _with_catalogue(summary, products, "category")
    out = joined.groupBy("category", "month_num", "month_name").agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    return out.orderBy("category", "month_num")


def subcategory_price_volume(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Average list price over joined order rows beside units and revenue, per raw sub-category.

    Popular products weigh more in the average and unsold ones not at all; NULL
    list prices are ignored.
    """
    joined = _with_catalogue(per_product(valid), products, "sub_category", "base_price")
    priced = F.col("base_price").isNotNull()
    out = joined.groupBy("sub_category").agg(
        F.sum(F.when(priced, F.col("base_price") * F.col("orders").cast("decimal(20,0)"))).alias("_price_sum"),
        F.sum(F.when(priced, F.col("orders"))).alias("_price_rows"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )
    avg = ratio_half_up(F.col("_price_sum"), F.col("_price_rows"), 0, "decimal(38,0)")
    return (
        out.select("sub_category", avg.alias("avg_base_price"), "total_quantity", "revenue")
        .orderBy(F.desc("avg_base_price"), "sub_category")
    )


def cancellation_rate_by_category(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Share of rows with status CANCELLED per raw category, over the catalogue join."""
    joined = _with_catalogue(per_product(valid), products, "category")
    out = joined.groupBy("category").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum("cancelled").cast("bigint").alias("cancelled")
    )
    pct = ratio_half_up(F.col("cancelled") * F.lit(100), F.col("orders"), 2, "decimal(5,2)")
    return out.withColumn("cancel_pct", pct)



def revenue_excluding_cancelled_by_category(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Gross revenue, the part of it from cancelled orders, and what remains, per raw category.

    Gross revenue counts every status; this report separates the revenue of rows
    whose standardized status is CANCELLED. Sales are summed per product before
    the catalogue join, so repeated catalogue rows multiply as in every category
    report. ``cancelled_revenue_pct`` is 100 x cancelled / gross, half-up to two
    places. Largest remaining revenue first.
    """
    cancelled = F.col("status_clean") == "CANCELLED"
    summary = valid.groupBy("product_id").agg(
        _revenue().alias("revenue"), F.sum(F.when(cancelled, line_revenue())).alias("cancelled_revenue")
    )
    out = _with_catalogue(summary, products, "category").groupBy("category").agg(
        F.sum("revenue").cast(MONEY).alias("gross_revenue"),
        F.coalesce(F.sum("cancelled_revenue"), F.lit(0)).cast(MONEY).alias("cancelled_revenue"),
    )
    gross, lost = F.col("gross_revenue"), F.col("cancelled_revenue")
    return out.select(
        "category",
        "gross_revenue",
        "cancelled_revenue",
        (gross - lost).cast(MONEY).alias("kept_revenue"),
        ratio_half_up(lost * F.lit(100), gross, 2, "decimal(5,2)").alias("cancelled_revenue_pct"),
    ).orderBy(F.desc("kept_revenue"), F.asc_nulls_first("category"))

def price_vs_list_by_subcategory(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Realized revenue against revenue at list price, per raw sub-category, for list prices above 0."""
    joined = _with_catalogue(per_product(valid), products, "sub_category", "base_price").where(F.col("base_price") > 0)
    out = joined.groupBy("sub_category").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum(F.col("base_price") * F.col("total_quantity").cast("decimal(20,0)")).cast(MONEY).alias("list_revenue"),
    )
    return out.withColumn("price_ratio", ratio_half_up(F.col("revenue"), F.col("list_revenue"), 4, "decimal(38,4)"))


def product_launch_cohort_revenue(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and distinct products per product launch year and order year."""
    summary = per_product(valid, F.year("order_dt").alias("order_year"))
    cat = products.select("product_id", F.year("launch_dt").alias("launch_year"))
    joined = summary.join(cat, "product_id", "inner")
    return joined.groupBy("launch_year", "order_year").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("product_id").alias("products"),
    )


def category_rolling_revenue_3m(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per raw category and its trailing three-calendar-month total.

    The frame is a range over a month index, so months without sales count as 0
    and are never skipped over.
    """
    dated = valid.where(F.col("order_dt").isNotNull())
    summary = per_product(dated, F.date_format("order_dt", "yyyy-MM").alias("month"))
    joined = _with_catalogue(summary, products, "category")
    monthly = joined.groupBy("category", "month").agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    idx = F.substring("month", 1, 4).cast("int") * F.lit(12) + F.substring("month", 6, 2).cast("int")
    w = Window.partitionBy("category").orderBy("_idx").rangeBetween(-2, 0)
    return (
        monthly.withColumn("_idx", idx)
        .withColumn("revenue_3m", F.sum("revenue").over(w).cast(MONEY))
        .select("category", "month", "revenue", "revenue_3m")
    )


def orphan_order_products(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Valid sales whose product_id is NULL or missing from the catalogue, per product_id."""
    summary = per_product(valid)
    known = products.select("product_id")
    orphans = summary.join(known, "product_id", "left_anti")
    return orphans.select("product_id", F.col("orders").cast("bigint").alias("orders"), "total_quantity", "revenue")


def product_revenue(valid: DataFrame, *keys: str) -> DataFrame:
    """Revenue per product_id (and keys) over valid sales with a product_id."""
    return valid.where(F.col("product_id").isNotNull()).groupBy(*keys, "product_id").agg(_revenue().alias("revenue"))


def top_products_by_country(valid: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue products per standardized country (ties by product_id).

    ``row_number() <= k`` lets Spark keep a partial top-k per task before the shuffle.
    """
    rev = product_revenue(valid, "country_clean")
    w = Window.partitionBy("country_clean").orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = rev.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("country_clean", F.col("rank").cast("int"), "product_id", "revenue")


def revenue_change_drivers(valid: DataFrame) -> DataFrame:
    """Each year's change in gross revenue, split into volume, price, new and lost products.

    For a product sold in both years the volume effect is last year's revenue times its growth in units, rounded
    half-up to cents, and the price effect is the rest of its change. So the four parts add up exactly. Each
    product and year is also entered as the year before the next one, which makes the comparison one
    aggregation instead of a join. Years whose previous year has no sales are absent; NULL is one product.
    """
    yearly = valid.where("order_dt is not null").groupBy("product_id", F.year("order_dt").alias("year")).agg(_revenue().alias("r"), _units().alias("q"))
    entry = lambda shift, now: F.struct((F.col("year") + shift).alias("year"), F.lit(now).alias("now"))
    both = yearly.select("product_id", "r", "q", F.explode(F.array(entry(0, True), entry(1, False))).alias("e")).select("product_id", "r", "q", "e.*")
    part = lambda column, now: F.sum(F.when(F.col("now") == now, F.col(column)))
    pairs = both.groupBy("product_id", "year").agg(
        part("r", True).cast(MONEY).alias("r1"), part("q", True).alias("q1"), part("r", False).cast(MONEY).alias("r0"), part("q", False).alias("q0")
    )
    grown = F.col("r0") * (F.col("q1") - F.col("q0")).cast("decimal(19,0)")
    pairs = pairs.withColumn("volume", ratio_half_up(grown, F.col("q0"), 2, MONEY))
    stayed = F.col("r0").isNotNull() & F.col("r1").isNotNull()
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)
    out = pairs.groupBy("year").agg(
        F.count("r1").alias("_now"),
        F.count("r0").alias("_before"),
        (total("r1") - total("r0")).cast(MONEY).alias("revenue_change"),
        total(F.when(stayed, F.col("volume"))).alias("volume_effect"),
        total(F.when(stayed, F.col("r1") - F.col("r0") - F.col("volume"))).alias("price_effect"),
        total(F.when(F.col("r0").isNull(), F.col("r1"))).alias("new_products"),
        (-total(F.when(F.col("r1").isNull(), F.col("r0")))).cast(MONEY).alias("lost_products"),
    )
    return out.where("_now > 0 and _before > 0").drop("_now", "_before").orderBy("year")


def sales_reconciliation(raw: DataFrame, clean: DataFrame, products: DataFrame) -> DataFrame:
    """Rows and value that each step between the raw feed and the category reports removes or adds.

    Five rows in this order: received, repeated, invalid, uncatalogued, listed_again. Orders are summed per
    product before they meet the catalogue's number of records for it.
    """
    value = F.coalesce(line_revenue(), F.lit(0))
    valid = is_valid_sale()
    sums = lambda **kinds: [x for k, (rows, amount) in kinds.items() for x in (F.coalesce(F.sum(rows), F.lit(0)).cast("bigint").alias(f"{k}_n"), F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY).alias(f"{k}_v"))]
    received = raw.agg(*sums(received=(F.lit(1), value)))
    kept = clean.groupBy("product_id").agg(*sums(clean=(F.lit(1), value), valid=(valid.cast("int"), F.when(valid, value))))
    listed = F.coalesce("listed", F.lit(0))
    kept = kept.join(products.groupBy("product_id").agg(F.count("*").alias("listed")), "product_id", "left").agg(
        *sums(
            clean=("clean_n", "clean_v"),
            valid=("valid_n", "valid_v"),
            known=(F.when(listed > 0, F.col("valid_n")), F.when(listed > 0, F.col("valid_v"))),
            joined=(listed * F.col("valid_n"), listed.cast("decimal(10,0)") * F.col("valid_v")),
        )
    )
    stages = ["received", "clean", "valid", "known", "joined"]
    names = ["received", "repeated", "invalid", "uncatalogued", "listed_again"]
    steps = []
    for k, (name, stage) in enumerate(zip(names, stages, strict=True)):
        before = lambda kind, k=k: F.col(f"{stages[k - 1]}_{kind}") if k else F.lit(0)
        rows, amount = F.col(f"{stage}_n"), F.col(f"{stage}_v")
        steps.append(F.struct(F.lit(name).alias("step"), (rows - before("n")).cast("bigint").alias("row_change"), (amount - before("v")).cast(MONEY).alias("revenue_change"), rows.alias("rows_after"), amount.alias("revenue_after")))
    return received.crossJoin(kept).select(F.inline(F.array(*steps)))  # one row beside one row
