"""Entry points that run a whole family of jobs in one go and write their results.

Both clean (or profile) once, store the shared inputs, and then derive every
report from the stored tables, so the deduplication shuffle happens once per run
instead of once per report.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.config import UNSIGNED_DECIMAL
from cartwright.operators import cleaning, discounts, profiling, revenue, stock
from cartwright.operators.dedup import duplicate_keys
from cartwright.session import run_dir
from cartwright.sources.store import materialize, write_table
from cartwright.sources.tables import load_raw


def write_reports(spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], out_dir: str) -> DataFrame:
    """Write each report to ``out_dir/<name>`` and return one row per report: name, rows, path."""
    summaries = []
    for name, build in reports.items():
        path = f"{out_dir}/{name}"
        write_table(build(), path)
        summaries.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("report"), "rows", F.lit(path).alias("path")
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def sales_report_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the three raw tables, store them, and write the fourteen sales, discount and inventory reports."""
    out_dir = out_dir or run_dir(spark, "sales_report_run")
    raw = load_raw(spark, tables_dir)
    clean = materialize(cleaning.clean_sales(raw["sales_orders"]), spark, "clean_sales_orders", f"{out_dir}/tables/clean_sales_orders", "clean_sales_orders")
    valid = materialize(cleaning.filter_valid_sales(clean), spark, "valid_sales", f"{out_dir}/tables/valid_sales", "valid_sales")
    products = materialize(cleaning.clean_products(raw["products"]), spark, "clean_products", f"{out_dir}/tables/clean_products", "clean_products")
    inventory = materialize(cleaning.clean_inventory(raw["inventory"]), spark, "clean_inventory", f"{out_dir}/tables/clean_inventory", "clean_inventory")
    reports = {
        "revenue_by_year": lambda: revenue.revenue_by_year(valid),
        "revenue_by_country_year": lambda: revenue.revenue_by_country_year(valid),
        "quantity_by_country": lambda: revenue.quantity_by_country(valid),
        "revenue_by_month": lambda: revenue.revenue_by_month(valid),
        "revenue_by_category": lambda: revenue.revenue_by_category(valid, products),
        "revenue_by_category_year": lambda: revenue.revenue_by_category_year(valid, products),
        "category_seasonality": lambda: revenue.category_seasonality(valid, products),
        "subcategory_price_volume": lambda: revenue.subcategory_price_volume(valid, products),
        "discount_summary": lambda: discounts.discount_summary(valid),
        "discount_by_country": lambda: discounts.discount_by_country(valid),
        "discount_by_category": lambda: discounts.discount_by_category(valid, products),
        "discount_band_impact": lambda: discounts.discount_band_impact(valid),
        "inventory_freshness": lambda: stock.inventory_freshness(inventory),
        "inventory_health": lambda: stock.inventory_health(stock.classify_stock(stock.stock_with_sales(inventory, valid))),
    }
    return write_reports(spark, reports, f"{out_dir}/reports")


def data_quality_audit_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile every raw table (completeness, empties, duplicates, domains, ranges, histograms) and write the results."""
    out_dir = out_dir or run_dir(spark, "data_quality_audit_run")
    raw = load_raw(spark, tables_dir)
    clean = materialize(cleaning.clean_sales(raw["sales_orders"]), spark, "clean_sales_orders", f"{out_dir}/tables/clean_sales_orders")
    inventory = cleaning.clean_inventory(raw["inventory"])
    labels = {
        "sales_orders": (raw["sales_orders"], {"country": "country", "status": "status"}),
        "clean_sales_orders": (clean, {"country_clean": "country_clean", "status_clean": "status_clean"}),
        "products": (raw["products"], {"category": "category", "sub_category": "sub_category"}),
        "inventory": (raw["inventory"], {"warehouse_country": "warehouse_country"}),
        "clean_inventory": (inventory, {"inventory_country_clean": "country_clean"}),
    }

    def all_labels() -> DataFrame:
        parts = [profiling.distinct_values(df, cols) for df, cols in labels.values()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    reports = {
        "column_completeness": lambda: profiling.profile_tables(raw, profiling.completeness),
        "null_and_empty_counts": lambda: profiling.profile_tables(raw, profiling.null_and_empty_counts),
        "missing_rate": lambda: profiling.profile_tables(raw, profiling.missing_rate),
        "duplicate_order_ids": lambda: duplicate_keys(raw["sales_orders"], ["order_id"]),
        "duplicate_product_ids": lambda: duplicate_keys(raw["products"], ["product_id"]),
        "duplicate_inventory_keys": lambda: duplicate_keys(raw["inventory"], ["product_id", "warehouse_country"]),
        "date_format_sample": lambda: profiling.distinct_sample(raw["sales_orders"], "order_date", 20),
        "distinct_labels": all_labels,
        "discount_pattern_violations": lambda: profiling.pattern_violations(clean, "discount_pct", UNSIGNED_DECIMAL, ["order_id"]),
        "discount_conversion_audit": lambda: profiling.conversion_audit(clean, "discount_pct_clean"),
        "sales_value_ranges": lambda: profiling.numeric_range(clean, ["quantity", "unit_price"]),
        "product_price_range": lambda: profiling.numeric_range(raw["products"], ["base_price"]),
        "quantity_histogram": lambda: profiling.histogram(clean, "quantity", 20),
        "unit_price_histogram": lambda: profiling.histogram(clean, "unit_price", 20),
    }
    return write_reports(spark, reports, f"{out_dir}/audit")
