"""Sketch-based and statistical jobs checked against exact brute-force computations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwright.operators import profiling, stats
from cartwright.operators.ranking import global_rank_and_running_sum
from cartwright.plans import analytics, audit, inputs
from tests.conftest import data_dir

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("tables", SETS)
def test_approx_distinct_orders_within_two_percent(spark, tables):
    row = analytics.approx_distinct_orders(spark, data_dir(tables)).first()
    raw = inputs.raw_sales(spark, data_dir(tables))
    exact = raw.select("order_id").distinct().count()
    assert row["raw_rows"] == raw.count()
    assert row["distinct_orders"] == round(row["distinct_orders"])
    assert abs(row["distinct_orders"] - exact) <= 0.02 * exact


@pytest.mark.parametrize("tables", SETS)
def test_approx_distinct_products_by_country(spark, tables):
    got = {r[0]: r[1] for r in analytics.approx_distinct_products_by_country(spark, data_dir(tables)).collect()}
    valid = inputs.valid_sales(spark, data_dir(tables))
    exact = {r[0]: r[1] for r in valid.groupBy("country_clean").agg(F.count_distinct("product_id")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n, (k, got[k], n)
        else:
            assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", SETS)
def test_approx_heavy_products(spark, tables):
    got = {r[0]: r[1] for r in analytics.approx_heavy_products(spark, data_dir(tables)).collect()}
    valid = inputs.valid_sales(spark, data_dir(tables)).where(F.col("product_id").isNotNull())
    n = valid.count()
    shares = {r[0]: 100.0 * r[1] / n for r in valid.groupBy("product_id").count().collect()}
    for pid, share in shares.items():
        if share >= 1.0:
            assert pid in got
        if share < 0.9:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - shares[pid]) <= 0.1


@pytest.mark.parametrize("tables", SETS)
def test_approx_unit_price_quantiles(spark, tables):
    out = analytics.approx_unit_price_quantiles(spark, data_dir(tables)).collect()
    from cartwright.operators.cleaning import sales_with_products

    enriched = sales_with_products(inputs.valid_sales(spark, data_dir(tables)), inputs.clean_products(spark, data_dir(tables)))
    prices = {}
    for r in enriched.select("category", "unit_price").collect():
        prices.setdefault(r[0], []).append(r[1])
    assert {r["category"] for r in out} == set(prices)
    for r in out:
        values = sorted(prices[r["category"]])
        n = len(values)
        assert r["n_rows"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = r[col]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            tol = max(1, 0.01 * n)
            target = q * n
            assert lo - tol <= target <= hi + tol, (r["category"], col, v, lo, hi, target)


def _trim_brute(values, k=3):
    kept = list(values)
    rounds = 0
    while True:
        m = sum(kept) / len(kept)
        s = math.sqrt(sum((v - m) ** 2 for v in kept) / len(kept))
        new = [v for v in kept if abs(v - m) <= k * s]
        if len(new) == len(kept):
            return rounds, len(kept), len(values) - len(kept), m - k * s, m + k * s
        kept = new
        rounds += 1


@pytest.mark.parametrize("tables", SETS)
def test_three_sigma_trim_matches_brute_force(spark, tables):
    clean = inputs.clean_sales(spark, data_dir(tables))
    values = [r[0] for r in clean.select("quantity").where("quantity IS NOT NULL").collect()]
    r = stats.three_sigma_trim(clean, "quantity")
    b = _trim_brute(values)
    assert (r.rounds, r.kept_rows, r.removed_rows) == b[:3]
    assert r.lower_bound == pytest.approx(b[3], rel=1e-9) and r.upper_bound == pytest.approx(b[4], rel=1e-9)


def test_three_sigma_trim_small_cases(spark):
    df = spark.createDataFrame([(v,) for v in [5, 5, 5]], "quantity int")
    r = stats.three_sigma_trim(df, "quantity")
    assert (r.rounds, r.kept_rows, r.removed_rows, r.lower_bound, r.upper_bound) == (0, 3, 0, 5.0, 5.0)
    values = [1] * 50 + [2] * 50 + [600]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "quantity int")
    r = stats.three_sigma_trim(df, "quantity")
    assert (r.rounds, r.kept_rows, r.removed_rows) == _trim_brute(values)[:3]


@pytest.mark.parametrize("tables", SETS)
def test_regression_matches_numpy(spark, tables):
    row = analytics.discount_quantity_regression(spark, data_dir(tables)).first()
    valid = inputs.valid_sales(spark, data_dir(tables)).where("discount_pct_clean IS NOT NULL")
    pts = np.array([(float(r[0]), float(r[1])) for r in valid.select("discount_pct_clean", "quantity").collect()])
    slope, intercept = np.polyfit(pts[:, 0], pts[:, 1], 1)
    r2 = np.corrcoef(pts[:, 0], pts[:, 1])[0, 1] ** 2
    assert row["n"] == len(pts)
    assert row["slope"] == pytest.approx(slope, rel=1e-6, abs=1e-9)
    assert row["intercept"] == pytest.approx(intercept, rel=1e-6)
    assert row["r2"] == pytest.approx(r2, rel=1e-6, abs=1e-12)


def test_regression_degenerate(spark):
    from cartwright.operators.stats import least_squares_line

    df = spark.createDataFrame([(5.0, 1), (5.0, 3)], "x double, y int")
    assert tuple(least_squares_line(df, "x", "y").first()) == (2, None, None, None)


def _hist_brute(values, bins=20):
    if not values:
        return []
    m, M = float(min(values)), float(max(values))
    if m == M:
        return [(1, m, m, len(values))]
    w = (M - m) / bins
    out = []
    for i in range(1, bins + 1):
        lo, hi = m + (i - 1) * w, m + i * w
        n = sum(1 for v in values if lo <= float(v) < hi or (i == bins and float(v) == M))
        out.append((i, lo, hi, n))
    return out


@pytest.mark.parametrize("values", [[], [7], [3, 3, 3], [0, 600, 1, 2, 5, 100, 101, -1], list(range(0, 41)), [0.1, 0.2, 0.3]])
def test_histogram_brute_force(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    got = [tuple(r) for r in profiling.histogram(df, "v").collect()]
    expected = _hist_brute(values)
    assert [(g[0], g[3]) for g in got] == [(e[0], e[3]) for e in expected]
    for g, e in zip(got, expected):
        assert g[1] == pytest.approx(e[1]) and g[2] == pytest.approx(e[2])


@pytest.mark.parametrize("tables", SETS)
def test_histograms_sum_to_non_null_count(spark, tables):
    clean = inputs.clean_sales(spark, data_dir(tables))
    for job, col in ((audit.quantity_histogram, "quantity"), (audit.unit_price_histogram, "unit_price")):
        out = job(spark, data_dir(tables)).collect()
        assert len(out) == 20
        assert sum(r["n"] for r in out) == clean.where(F.col(col).isNotNull()).count()
        values = [r[0] for r in clean.select(col).where(F.col(col).isNotNull()).collect()]
        assert [r["n"] for r in out] == [e[3] for e in _hist_brute(values)]


def test_global_rank_matches_single_window(spark):
    from pyspark.sql import Window

    rows = [(i, float((i * 7919) % 97)) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id bigint, value double")
    order = [F.desc("value"), F.asc("id")]
    got = global_rank_and_running_sum(df, order, "value", partitions=5).orderBy("rank").collect()
    w = Window.orderBy(*order)
    exp = df.select("id", F.row_number().over(w).alias("rank"),
                    F.sum("value").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running")).orderBy("rank").collect()
    assert [(r["id"], r["rank"], r["running"]) for r in got] == [(r["id"], r["rank"], r["running"]) for r in exp]


@pytest.mark.parametrize("tables", SETS)
def test_date_format_sample(spark, tables):
    raw = inputs.raw_sales(spark, data_dir(tables))
    a = [r[0] for r in audit.date_format_sample(spark, data_dir(tables)).collect()]
    b = [r[0] for r in audit.date_format_sample(spark, data_dir(tables)).collect()]
    distinct = {r[0] for r in raw.select("order_date").distinct().collect()}
    assert len(a) == min(20, len(distinct)) == len(set(a))
    assert set(a) <= distinct and set(a) == set(b)
