"""Feed drift and seasonal adjustment against plain computations over small rows."""

import random
import re
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from cartwright.operators.drift import drift_by_month, shape_counts
from cartwright.operators.seasons import monthly_category_revenue, seasonally_adjusted

FEED = "ingested_at timestamp, order_date string, country string"
SALES = "order_dt date, product_id long, quantity int, unit_price decimal(12,2)"


def test_drift_matches_a_plain_count(spark):
    rng = random.Random(1)
    months = [(2024, 11), (2024, 12), (2025, 3)]  # nothing arrives in between
    dates = [None, "", "2024-01-02", "2023-11-30", "02/01/2024", "٢"]
    rows = [(datetime(*rng.choice(months), rng.randint(1, 28), tzinfo=timezone.utc), rng.choice(dates[: rng.randint(1, 6)]), rng.choice(["DE", "de", "DE "])) for _ in range(200)]
    found = {(r.arrival_month, r.column_name): r for r in drift_by_month(shape_counts(spark.createDataFrame(rows, FEED), ["order_date", "country"])).collect()}
    assert len(found) == 6
    for place, name in ((1, "order_date"), (2, "country")):
        seen, before = set(), None
        for year, month in months:
            mix = Counter(None if r[place] is None else re.sub("[0-9]", "9", r[place]) for r in rows if (r[0].year, r[0].month) == (year, month))
            shares = {s: n / mix.total() for s, n in mix.items()}
            row = found[f"{year}-{month:02}", name]
            assert (row.arrivals, row.new_shapes) == (mix.total(), len(mix.keys() - seen))
            if before is None:
                assert row.drift is None
            else:
                assert row.drift == pytest.approx(sum(abs(shares.get(s, 0) - before.get(s, 0)) for s in {*shares, *before}) / 2)
            seen, before = seen | mix.keys(), shares


def test_drift_of_an_empty_feed(spark):
    assert drift_by_month(shape_counts(spark.createDataFrame([], FEED), ["order_date", "country"])).isEmpty()


def test_seasonal_adjustment_matches_a_plain_computation(spark):
    rng = random.Random(2)
    starts = [date(2021 + k // 12, k % 12 + 1, 1) for k in range(40)]
    sales = [(d.replace(day=rng.randint(1, 28)), p, rng.randint(1, 9), Decimal(rng.randint(100, 900)) / 100) for d in starts for p in (1, 2) if d != starts[20]]
    sales += [(starts[3], 3, 1, Decimal("5.00")), (starts[5], 3, 2, Decimal("5.00")), (None, 1, 1, Decimal("9.00")), (starts[0], 9, 1, Decimal("9.00"))]
    master = spark.createDataFrame([(1, "Home"), (2, "Home"), (3, None)], "product_id long, category string")
    rows = seasonally_adjusted(monthly_category_revenue(spark.createDataFrame(sales, SALES), master)).collect()
    short = sorted((r.month, r.revenue, r.trend, r.seasonal_index, r.adjusted_revenue) for r in rows if r.category is None)
    assert short == [("2021-04", Decimal(5), None, None, None), ("2021-05", Decimal(0), None, None, None), ("2021-06", Decimal(10), None, None, None)]

    home = sorted((r for r in rows if r.category == "Home"), key=lambda r: r.month)
    revenue = [float(sum(q * price for d, p, q, price in sales if d and p in (1, 2) and (d.year, d.month) == (m.year, m.month))) for m in starts]
    assert [r.month for r in home] == [f"{m:%Y-%m}" for m in starts]
    assert [float(r.revenue) for r in home] == pytest.approx(revenue)
    trend = [None if k < 6 or k >= 34 else (sum(revenue[k - 5 : k + 6]) + (revenue[k - 6] + revenue[k + 6]) / 2) / 12 for k in range(40)]
    ratios = [[revenue[k] / trend[k] for k in range(40) if k % 12 == m and trend[k]] for m in range(12)]
    means = [sum(x) / len(x) for x in ratios]
    for k, r in enumerate(home):
        index = means[k % 12] / (sum(means) / 12)
        assert (r.trend is None) == (trend[k] is None) and (trend[k] is None or r.trend == pytest.approx(trend[k]))
        assert (r.seasonal_index, r.adjusted_revenue) == (pytest.approx(index), pytest.approx(revenue[k] / index))
    assert sum(r.seasonal_index for r in home[:12]) == pytest.approx(12)
