"""Catalogue reports against values worked out by hand."""

from datetime import date
from decimal import Decimal

from cartwright.operators.catalogue import product_master, stock_value_by_category

PRODUCTS = [
    (1, "Home", "Lamps", Decimal("5.00"), "2020-01-02"),
    (1, " home", None, Decimal("4.00"), "bad"),
    (2, "Home", "lamps", None, "03/01/2019"),
    (3, "  ", "lamps", Decimal("0.00"), None),
    (4, None, "Élan", None, ""),
]
SCHEMA = "product_id long, category string, sub_category string, base_price decimal(12,2), launch_date string"


def test_product_master(spark):
    rows = product_master(spark.createDataFrame(PRODUCTS, SCHEMA)).orderBy("product_id").collect()
    assert [tuple(r) for r in rows] == [
        (1, "Home", "lamps", Decimal("4.00"), date(2020, 1, 2), 2),
        (2, "Home", "lamps", None, date(2019, 1, 3), 1),
        (3, None, "lamps", Decimal("0.00"), None, 1),
        (4, None, "Élan", None, None, 1),
    ]


def test_stock_value_by_category(spark):
    stock = [(1, 10), (1, 10), (1, -5), (2, 3), (3, 7), (4, None), (9, 2)]
    found = stock_value_by_category(spark.createDataFrame(stock, "product_id long, stock_quantity int"), spark.createDataFrame(PRODUCTS, SCHEMA))
    assert {tuple(r) for r in found.collect()} == {
        (" home", 20, 0, Decimal("80.00")),
        ("Home", 3, 3, None),
        ("  ", 7, 0, Decimal("0.00")),
        (None, 2, 2, None),
    }
