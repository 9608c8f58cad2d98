"""Physical plans: no Python in the data path, one scan per table for profiles, partial work before shuffles."""

import pytest

from cartwright.plans import audit, catalog
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

CORE = [
    "clean_sales_orders", "valid_sales", "enriched_sales", "revenue_by_year", "revenue_by_country_year",
    "quantity_by_country", "revenue_by_month", "revenue_by_category", "revenue_by_category_year",
    "category_seasonality", "subcategory_price_volume", "discount_summary", "discount_by_country",
    "discount_by_category", "discount_band_impact", "inventory_freshness", "inventory_health",
    "column_completeness", "null_and_empty_counts", "missing_rate", "quarantine_invalid_orders",
    "conflicting_order_versions", "top_products_by_country", "approx_distinct_products_by_country",
    "revenue_net_of_discount", "revenue_excluding_cancelled_by_category", "discount_by_month", "stock_value_by_country",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_in_plan(spark, name):
    text = plan(catalog.find_job(name)(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), name


def test_profile_scans_each_table_once(spark):
    text = plan(audit.column_completeness(spark, data_dir("sf0.001")))
    assert text.count("FileScan parquet") == 3


def test_dedup_limits_before_shuffle(spark):
    from cartwright.plans import inputs

    df = inputs.valid_sales(spark, data_dir("sf0.001"))
    df.explain()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize(
    "name", ["revenue_by_category", "revenue_net_of_discount", "revenue_excluding_cancelled_by_category", "discount_by_category"]
)
def test_category_report_aggregates_before_join(spark, name):
    text = catalog.find_job(name)(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.find("Join Inner")
    assert join_at >= 0 and "Aggregate [product_id" in text[join_at:], name


def test_inventory_reads_only_needed_columns(spark):
    text = plan(audit.product_price_range(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<base_price:decimal(12,2)>" in text
