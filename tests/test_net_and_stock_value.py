"""Hand-derived answers for net and cancelled revenue, discount by month and stock value per warehouse country."""

import datetime as dt
from decimal import Decimal as D

import pytest

from cartwright.operators import cleaning, discounts, stock
from cartwright.schemas import INVENTORY, PRODUCTS, SALES_ORDERS

T0 = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)

SALES = [
    (1, "2024-01-01", 1, "PL", "done", 2, D("10.00"), "150%", T0),
    (2, "2024-01-02", 1, "PL", "done", 3, D("3.33"), "12.5", T0),
    (3, "2024-01-03", 2, "DE", "done", 1, D("7.77"), "", T0),
    (4, "2024-01-04", 2, "DE", "done", 1, D("5.00"), "0", T0),
    (5, "2024-01-05", 9, "DE", "done", 1, D("1.00"), "10", T0),
    (6, "2024-01-06", 2, "DE", "done", 0, D("5.00"), "50", T0),
]
# Product 1 is listed twice with two prices; product 3 is stocked but not catalogued.
PRODUCT_ROWS = [
    (1, "Home", "Kitchen", D("4.00"), "2020-01-01"),
    (1, "Home", "Kitchen", D("6.00"), "2020-01-01"),
    (2, "Tech", "Audio", D("2.50"), "2021-01-01"),
]
INVENTORY_ROWS = [
    (1, "pol", 10, "2024-01-01"),
    (1, "Poland", -5, "2024-01-01"),
    (2, "pl", 4, "2024-01-01"),
    (3, "de", 7, "2024-01-01"),
    (2, "Germany", None, "2024-01-01"),
    (1, "AT", 3, "2024-01-01"),
]


@pytest.fixture(scope="module")
def frames(spark):
    valid = cleaning.filter_valid_sales(cleaning.clean_sales(spark.createDataFrame(SALES, SALES_ORDERS)))
    products = cleaning.clean_products(spark.createDataFrame(PRODUCT_ROWS, PRODUCTS))
    inventory = cleaning.clean_inventory(spark.createDataFrame(INVENTORY_ROWS, INVENTORY))
    return valid, products, inventory


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_revenue_net_of_discount(frames):
    valid, products, _ = frames
    # Home: product 1 counted twice; 150% is capped at 100% (20.00 off) and 12.5% of 9.99 is 1.24875.
    # (20.00 + 1.24875) x 2 = 42.4975 -> 42.50 off 59.98 gross; 42.50 / 59.98 = 70.857%.
    assert rows(discounts.revenue_net_of_discount(valid, products)) == [
        ("Home", 4, 0, D("59.98"), D("42.50"), D("17.48"), D("70.86"), 2),
        ("Tech", 2, 1, D("12.77"), D("0.00"), D("12.77"), D("0.00"), 0),
    ]


def test_discount_bands_by_category(frames):
    # Product 1 is listed twice, so its orders of 20.00 and 9.99 count twice; product 9 is in no category.
    found = discounts.discount_band_by_category(frames[0], frames[1])
    assert sorted(rows(found)) == [("Home", "10-20%", 2, 6, D("10")), ("Home", "30%+", 2, 4, D("20"))]


def test_stock_value_by_country(frames):
    _, products, inventory = frames
    # Poland: 10 x 4.00 + 4 x 2.50; the -5 row adds a row but no units. AT stays AT.
    # Germany: product 3 has no list price, the NULL count adds a row only.
    assert rows(stock.stock_value_by_country(inventory, products)) == [
        ("Poland", 3, 14, 0, D("50.00")),
        ("AT", 1, 3, 0, D("12.00")),
        ("Germany", 2, 7, 7, D("0.00")),
    ]


def test_discount_by_month(frames):
    valid, _, _ = frames
    # Orders 1-5 are valid and all fall in January 2024; 150, 12.5 and 10 are the positive discounts.
    assert rows(discounts.discount_by_month(valid)) == [
        ("2024-01", D("57.50"), D("10.00"), D("150.00"), 3, 1, 1),
    ]


def test_revenue_excluding_cancelled_by_category(spark, frames):
    from cartwright.operators import revenue

    _, products, _ = frames
    raw = spark.createDataFrame(
        [
            (1, "2024-01-01", 1, "PL", "cancelled", 2, D("10.00"), "", T0),
            (2, "2024-01-01", 1, "PL", "Canceled", 1, D("5.00"), "", T0),
            (3, "2024-01-01", 2, "DE", "CANCELLED", 1, D("7.77"), "", T0),
        ],
        SALES_ORDERS,
    )
    valid = cleaning.filter_valid_sales(cleaning.clean_sales(raw))
    # Product 1 is listed twice, so Home doubles; 'Canceled' maps to OTHER and is kept.
    assert rows(revenue.revenue_excluding_cancelled_by_category(valid, products)) == [
        ("Home", D("50.00"), D("40.00"), D("10.00"), D("80.00")),
        ("Tech", D("7.77"), D("7.77"), D("0.00"), D("100.00")),
    ]
