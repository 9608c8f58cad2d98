"""Scalar rules: dates, labels, percentages, bands, stock classes, exact rounding, calendar helpers."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwright.functions import (
    discount_band,
    inventory_status,
    parse_date,
    parse_percent,
    ratio_half_up,
    standardize_country,
    standardize_status,
    standardize_warehouse_country,
    utc_date,
    week_start,
)


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"x {ddl}")


def apply(spark, fn, values, ddl="string"):
    return [r[0] for r in one_col(spark, values, ddl).select(fn(F.col("x"))).collect()]


def test_dates_accept_five_layouts(spark):
    got = apply(spark, parse_date, ["2021-04-03", "2021/04/03", "2021.04.03", "03-04-2021", "03/04/2021"])
    assert got == [dt.date(2021, 4, 3)] * 5


def test_dates_reject_everything_else(spark):
    bad = ["", None, "2021-4-3", "03.04.2021", " 2021-04-03", "2021-04-03 ", "2021x04x03", "2021-02-30",
           "12/31/2021", "2021-04-03\n", "unknown", "2021-04/03", "1-04-2021"]
    assert apply(spark, parse_date, bad) == [None] * len(bad)


def test_leap_days(spark):
    assert apply(spark, parse_date, ["2024-02-29", "2023-02-29", "29/02/2024"]) == [dt.date(2024, 2, 29), None, dt.date(2024, 2, 29)]


def test_country_mapping(spark):
    values = ["POLSKA", "Holland", "Portugal", " de", "", None, "GER", "cz", "CZECH REPUBLIC", "slovak", "Österreich"]
    expected = ["Poland", "Netherlands", "Portugal", " de", "", None, "Germany", "Czech Republic", "Czech Republic", "Slovakia", "Österreich"]
    assert apply(spark, standardize_country, values) == expected


def test_country_mapping_is_idempotent(spark):
    df = one_col(spark, ["pl", "DE", "Holland", "xx", None], "string")
    once = df.select(standardize_country("x").alias("x"))
    twice = once.select(standardize_country("x").alias("x"))
    assert once.collect() == twice.collect()


def test_warehouse_mapping(spark):
    assert apply(spark, standardize_warehouse_country, ["GER", "AT", "pol", "Deutschland", "sk", None]) == [
        "Germany", "AT", "Poland", "Germany", "sk", None]


def test_status_mapping(spark):
    values = ["Done", "ship", "cancelled", "canceled", "", None, "Complete", "SHIPPED", "Cancelled ", "pending"]
    expected = ["COMPLETED", "SHIPPED", "CANCELLED", "OTHER", "OTHER", "OTHER", "COMPLETED", "SHIPPED", "OTHER", "OTHER"]
    assert apply(spark, standardize_status, values) == expected


def test_percent_parsing(spark):
    values = ["10%", " 10 %", "1%0", "12.345", "0.004", "150", "999.994", "0", "12.50", "%%5%%"]
    expected = ["10.00", "10.00", "10.00", "12.35", "0.00", "150.00", "999.99", "0.00", "12.50", "5.00"]
    assert apply(spark, parse_percent, values) == [Decimal(e) for e in expected]


def test_percent_rejects(spark):
    bad = ["", None, "%", "n/a", "-5", ".5", "5.", "1,5", "1e1", "1000", "999.995", "\t5", "free", "+5", "٥"]
    assert apply(spark, parse_percent, bad) == [None] * len(bad)


def test_discount_bands(spark):
    values = [0, None, 10, 10.01, 20, 30, 30.01, 150]
    got = apply(spark, discount_band, [Decimal(str(v)) if v is not None else None for v in values], "decimal(5,2)")
    assert got == [None, None, "0-10%", "10-20%", "10-20%", "20-30%", "30%+", "30%+"]


@pytest.mark.parametrize(
    "stock,sales,expected",
    [(1, 0, "Dead Stock"), (0, 0, "Healthy"), (None, 0, "Healthy"), (20, 1, "Healthy"), (21, 1, "Overstock"),
     (50, 1, "Overstock"), (51, 1, "Extreme Overstock"), (-3, 0, "Healthy"), (101, 2, "Extreme Overstock"),
     (100, 2, "Overstock"), (None, 5, "Healthy")],
)
def test_inventory_status(spark, stock, sales, expected):
    df = spark.createDataFrame([(stock, sales)], "stock int, sales bigint")
    assert df.select(inventory_status("stock", "sales")).first()[0] == expected


def test_ratio_half_up_is_exact(spark):
    rows = [(Decimal("0.50"), 1), (Decimal("1.50"), 1), (Decimal("2.50"), 1), (Decimal("-2.50"), 1),
            (Decimal("7.00"), 2), (Decimal("1.00"), 3), (Decimal("2.00"), 3), (Decimal("0.00"), 5),
            (Decimal("5.00"), 0), (None, 1), (Decimal("4999999.99"), 10000000)]
    df = spark.createDataFrame(rows, "n decimal(38,2), d bigint")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 0)).collect()]
    assert got == [Decimal(x) if x is not None else None for x in ["1", "2", "3", "-3", "4", "0", "1", "0", None, None, "0"]]
    two = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2)).collect()]
    assert two[5] == Decimal("0.33") and two[6] == Decimal("0.67") and two[4] == Decimal("3.50")


def test_ratio_half_up_brute_force(spark):
    from fractions import Fraction
    import random

    rng = random.Random(7)
    rows = [(rng.randint(-10**6, 10**6), rng.randint(1, 10**4)) for _ in range(500)]
    rows += [(2 * k + 1, 2) for k in range(-5, 5)]
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 1)).collect()]
    for (n, d), g in zip(rows, got):
        exact = abs(Fraction(n, d)) * 10
        whole = int(exact)
        if exact - whole >= Fraction(1, 2):
            whole += 1
        expected = Decimal(whole if n * d >= 0 else -whole) / 10
        assert g == expected, (n, d, g, expected)


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 2, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    assert df.select(utc_date("ts")).first()[0] == dt.date(2024, 1, 1)
    late = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    assert late.select(utc_date("ts")).first()[0] == dt.date(2024, 1, 1)


def test_week_start_is_monday(spark):
    days = [dt.date(2024, 7, 1) + dt.timedelta(days=i) for i in range(14)]
    got = apply(spark, week_start, days, "date")
    assert all(g.weekday() == 0 and 0 <= (d - g).days < 7 for d, g in zip(days, got))
