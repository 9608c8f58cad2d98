"""A small hand-built dataset with hand-derived answers for the fourteen core reports, row order included."""

import datetime as dt
from decimal import Decimal as D

import pytest

from cartwright.operators import cleaning, discounts, revenue, stock
from cartwright.schemas import INVENTORY, PRODUCTS, SALES_ORDERS

T0 = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)

SALES = [
    (1, "2024-07-01", 1, "PL", "done", 2, D("10.00"), "10%", T0),
    (1, "2024-07-01", 1, "PL", "done", 2, D("10.00"), "10%", T0),
    (2, "30/06/2024", 1, "polska", "SHIP", 4, D("12.50"), "0", T0),
    (3, "2024.08.15", 2, "GER", "cancelled", 1, D("100.00"), "20.5", T0),
    (4, "", 2, "de", "pending", 3, D("90.00"), "", T0),
    (5, "03-04-2023", 9, "Portugal", "Complete", 100, D("1.00"), "35", T0),
    (6, "2023/04/05", 1, "cz", "shipped", 600, D("10.00"), "5", T0),
    (7, "2023-04-06", 1, "cz", "shipped", 1, D("0.00"), "n/a", T0),
]
PRODUCT_ROWS = [
    (1, "Home", "Kitchen", D("11.00"), "2020-01-01"),
    (2, "Tech", "Audio", D("95.00"), ""),
    (3, "Tech", "Audio", D("5.00"), "01/02/2021"),
]
INVENTORY_ROWS = [
    (1, "pol", 40, "2023-07-01"),
    (1, "Poland", 41, "2023-06-30"),
    (2, "Deutschland", 51, "2024/01/01"),
    (3, "de", 15, "2023.06.30"),
    (3, "cz", 0, "01-07-2023"),
    (2, "Czechia", 5, ""),
]


@pytest.fixture(scope="module")
def frames(spark):
    raw = spark.createDataFrame(SALES, SALES_ORDERS)
    valid = cleaning.filter_valid_sales(cleaning.clean_sales(raw))
    products = cleaning.clean_products(spark.createDataFrame(PRODUCT_ROWS, PRODUCTS))
    inventory = cleaning.clean_inventory(spark.createDataFrame(INVENTORY_ROWS, INVENTORY))
    return valid, products, inventory


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_valid_sales_are_orders_one_to_five(frames):
    valid, _, _ = frames
    assert sorted(r[0] for r in valid.select("order_id").collect()) == [1, 2, 3, 4, 5]


def test_revenue_by_year(frames):
    assert rows(revenue.revenue_by_year(frames[0])) == [
        (None, D("270.00"), 3, D("90")), (2023, D("100.00"), 100, D("1")), (2024, D("170.00"), 7, D("24"))]


def test_revenue_by_country_year(frames):
    assert rows(revenue.revenue_by_country_year(frames[0])) == [
        ("Germany", 2024, D("100.00"), 1, D("100")), ("Poland", 2024, D("70.00"), 6, D("12")),
        ("Portugal", 2023, D("100.00"), 100, D("1"))]


def test_quantity_by_country(frames):
    assert rows(revenue.quantity_by_country(frames[0])) == [("Portugal", 100), ("Poland", 6), ("Germany", 1)]


def test_revenue_by_month(frames):
    assert rows(revenue.revenue_by_month(frames[0])) == [
        (None, D("270.00")), ("2023-04", D("100.00")), ("2024-06", D("50.00")), ("2024-07", D("20.00")), ("2024-08", D("100.00"))]


def test_revenue_by_category(frames):
    valid, products, _ = frames
    assert rows(revenue.revenue_by_category(valid, products)) == [
        ("Tech", D("370.00"), 4, D("93")), ("Home", D("70.00"), 6, D("12"))]


def test_revenue_by_category_year(frames):
    valid, products, _ = frames
    assert rows(revenue.revenue_by_category_year(valid, products)) == [
        ("Tech", None, D("270.00")), ("Tech", 2024, D("100.00")), ("Home", 2024, D("70.00"))]


def test_category_seasonality(frames):
    valid, products, _ = frames
    assert rows(revenue.category_seasonality(valid, products)) == [
        ("Home", 6, "June", D("50.00")), ("Home", 7, "July", D("20.00")),
        ("Tech", None, None, D("270.00")), ("Tech", 8, "August", D("100.00"))]


def test_subcategory_price_volume(frames):
    valid, products, _ = frames
    assert rows(revenue.subcategory_price_volume(valid, products)) == [
        ("Audio", D("95"), 4, D("370.00")), ("Kitchen", D("11"), 6, D("70.00"))]


def test_discount_summary(frames):
    assert rows(discounts.discount_summary(frames[0])) == [(D("21.83"), D("10.00"), D("35.00"), 3, 1, 1)]


def test_discount_by_country(frames):
    assert rows(discounts.discount_by_country(frames[0])) == [
        ("Portugal", D("35.00"), D("35.00"), D("35.00"), 1, 0, 0),
        ("Germany", D("20.50"), D("20.50"), D("20.50"), 1, 0, 1),
        ("Poland", D("10.00"), D("10.00"), D("10.00"), 1, 1, 0)]


def test_discount_by_category(frames):
    valid, products, _ = frames
    assert rows(discounts.discount_by_category(valid, products)) == [
        ("Tech", D("20.50"), D("20.50"), D("20.50"), 1, 0, 1), ("Home", D("10.00"), D("10.00"), D("10.00"), 1, 1, 0)]


def test_discount_band_impact(frames):
    assert rows(discounts.discount_band_impact(frames[0])) == [
        ("0-10%", D("2.00"), 2, D("20")), ("20-30%", D("1.00"), 1, D("100")), ("30%+", D("100.00"), 100, D("100"))]


def test_inventory_freshness(frames):
    out = sorted(rows(stock.inventory_freshness(frames[2])))
    assert out == [("Czech Republic", 2, 1, 0, 0), ("Germany", 2, 0, 0, 1), ("Poland", 2, 0, 1, 0)]


def test_inventory_health(frames):
    valid, _, inventory = frames
    out = sorted(rows(stock.inventory_health(stock.classify_stock(stock.stock_with_sales(inventory, valid)))))
    assert out == [("Czech Republic", 2, 1, 0, 0, 1), ("Germany", 2, 1, 1, 0, 0), ("Poland", 2, 0, 0, 1, 1)]


def test_inventory_sales_keeps_every_stock_row(frames):
    valid, _, inventory = frames
    assert stock.inventory_sales(inventory, valid).count() == len(INVENTORY_ROWS)


def test_invariants(frames):
    valid, _, _ = frames
    by_year = sum(r["revenue"] for r in revenue.revenue_by_year(valid).collect())
    by_month = sum(r["revenue"] for r in revenue.revenue_by_month(valid).collect())
    assert by_year == by_month
    s = discounts.discount_summary(valid).first()
    assert s["orders_with_discount"] + s["orders_without_discount"] + s["missing_discount_data"] == valid.count()


def test_empty_input_gives_zero_counts(spark):
    empty = cleaning.filter_valid_sales(cleaning.clean_sales(spark.createDataFrame([], SALES_ORDERS)))
    assert rows(discounts.discount_summary(empty)) == [(None, None, None, 0, 0, 0)]
    assert rows(revenue.revenue_by_year(empty)) == []


def test_dedup_is_independent_of_partitioning(spark):
    raw = spark.createDataFrame(SALES + [(2, "30/06/2024", 1, "polska", "SHIP", 4, D("12.50"), None, T0)], SALES_ORDERS)
    a = sorted(rows(cleaning.clean_sales(raw.repartition(1))))
    b = sorted(rows(cleaning.clean_sales(raw.repartition(7))), key=str)
    assert sorted(a, key=str) == b
    # NULL sorts after any value, so the version with '0' survives for order 2.
    survivor = [r for r in a if r[0] == 2][0]
    assert survivor[7] == "0"
