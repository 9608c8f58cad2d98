"""Moving stock between countries, and estimating it from counts and sales."""

from collections import defaultdict
from datetime import date
from fractions import Fraction

import pytest

from cartwright.operators import stock
from cartwright.plans import inputs, inventory
from tests.conftest import data_dir

SALES = "product_id long, country_clean string, order_dt date, quantity int"
STOCK = "product_id long, warehouse_country string, stock_quantity int, last_stock_update string"


def test_rebalancing_shares_whole_units_with_ties_by_country(spark):
    day = date(2024, 8, 1)
    rows = [(1, "AT", 5, "2024-01-01"), (1, "de", 2, "2024-01-01"), (1, "PL", None, "2024-01-01"), (1, None, 90, "2024-01-01"), (2, "PL", -4, ""), (2, "SK", 7, ""), (3, "DE", 4, ""), (3, "GER", 9, "")]
    sold = [(1, "Austria", day, 1), (1, "Germany", day, 1), (1, "Poland", day, 1), (1, "Spain", day, 50), (2, "Poland", date(2024, 6, 30), 9), (3, "Germany", day, 3)]
    plan = stock.stock_rebalancing_plan(stock.stock_by_buyer_country(spark.createDataFrame(rows, STOCK)), spark.createDataFrame(sold, SALES))
    assert {tuple(r) for r in plan.collect()} == {
        (1, "Austria", 5, 1, 3, -2), (1, "Germany", 2, 1, 2, 0), (1, "Poland", 0, 1, 2, 2),
        (2, "Poland", 0, 0, 0, 0), (2, "Slovakia", 7, 0, 7, 0), (3, "Germany", 9, 3, 9, 0),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rebalancing_matches_largest_remainders(spark, folder):
    products = defaultdict(list)
    for r in inventory.stock_rebalancing_plan(spark, data_dir(folder)).collect():
        products[r.product_id].append(r)
    assert products
    for rows in products.values():
        total, units = sum(r.stock for r in rows), sum(r.recent_units for r in rows)
        target = {r.country_clean: r.stock for r in rows}
        if units:
            share = {r.country_clean: Fraction(total * r.recent_units, units) for r in rows}
            target = {c: int(s) for c, s in share.items()}
            for c in sorted(share, key=lambda c: (target[c] - share[c], c))[: total - sum(target.values())]:
                target[c] += 1
        assert {r.country_clean: r.target_stock for r in rows} == target
        assert sum(r.move_units for r in rows) == 0


def test_stock_on_hand_counts_sales_after_the_last_count(spark):
    rows = [(1, "AT", 10, "2024-01-05"), (1, "at", 4, "2024-01-05"), (1, "AT", 99, "2023-12-31"), (1, "AT", None, "2024-06-01"), (1, "PL", 3, "2024-01-01"), (2, "PL", 0, "2024-01-01"), (2, None, 8, "2024-01-01"), (3, "PL", 8, "bad")]
    days = [(1, "Austria", 5, 50), (1, "Austria", 6, 4), (1, "Austria", 7, 3), (1, "Austria", 7, 3), (1, "Austria", 9, 5), (2, "Poland", 2, 1)]
    sold = [(p, c, date(2024, 1, d), q) for p, c, d, q in days] + [(1, "Poland", None, 9)]
    found = stock.stock_on_hand_estimate(stock.stock_by_buyer_country(spark.createDataFrame(rows, STOCK)), spark.createDataFrame(sold, SALES))
    assert {tuple(r) for r in found.collect()} == {
        (1, "Austria", date(2024, 1, 5), 10, 15, -5, date(2024, 1, 7)),
        (1, "Poland", date(2024, 1, 1), 3, 0, 3, None),
        (2, "Poland", date(2024, 1, 1), 0, 1, -1, date(2024, 1, 2)),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stock_on_hand_matches_a_loop_over_sales(spark, folder):
    sales = defaultdict(list)
    for r in inputs.valid_sales(spark, data_dir(folder)).where("order_dt is not null").collect():
        sales[r.product_id, r.country_clean].append((r.order_dt, r.quantity))
    rows = inventory.stock_on_hand_estimate(spark, data_dir(folder)).collect()
    assert rows
    for r in rows:
        later = sorted(x for x in sales[r.product_id, r.country_clean] if x[0] > r.last_stock_dt)
        assert (r.sold_since, r.expected_stock) == (sum(q for _, q in later), r.counted_stock - sum(q for _, q in later))
        reached = [d for d, _ in later if sum(q for e, q in later if e <= d) >= r.counted_stock]
        assert r.sold_out_dt == min(reached, default=None)
