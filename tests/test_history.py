"""Order history, restatements, revenue drivers and reconciliation against a plain replay of the feed."""

from collections import defaultdict
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cartwright.operators import history, latest
from cartwright.operators.cleaning import standardize_sales
from cartwright.plans import inputs, sales
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]
STATE = history.STATE
CENT = Decimal("0.01")


def order(row, columns):
    return tuple((row[c] is None, row[c]) for c in columns if c not in ("order_id", "ingested_at"))


@pytest.fixture(scope="module", params=FOLDERS)
def feed(spark, request):
    raw = inputs.raw_sales(spark, data_dir(request.param))
    rows = [r.asDict() for r in standardize_sales(raw).collect()]
    versions = defaultdict(list)
    for r in rows:
        versions[r["order_id"]].append(r)
    return request.param, raw, versions


def pick(rows, columns):
    last = max(r["ingested_at"] for r in rows)
    return min((r for r in rows if r["ingested_at"] == last), key=lambda r: order(r, columns))


def valid(r):
    return r["quantity"] is not None and 1 <= r["quantity"] <= 100 and r["unit_price"] is not None and r["unit_price"] > 0


def test_history_matches_a_replay_of_each_order(spark, feed):
    _, raw, versions = feed
    wanted = set()
    for order_id, rows in versions.items():
        states = []
        for moment in sorted({r["ingested_at"] for r in rows}):
            row = min((r for r in rows if r["ingested_at"] == moment), key=lambda r: order(r, raw.columns))
            state = tuple(row[c] for c in STATE)
            if not states or states[-1][1] != state:
                states.append((moment, state))
        ends = [s[0] for s in states[1:]] + [None]
        wanted |= {(order_id, a, b, *state) for (a, state), b in zip(states, ends, strict=True)}
    found = history.order_version_history(raw)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(wanted) and set(got) == wanted
    current = found.where("valid_to is null").select("order_id", *STATE)
    newest = standardize_sales(latest.latest_versions(raw.withColumn("record_count", raw.order_id * 0 + 1))).select("order_id", *STATE)
    assert current.exceptAll(newest).isEmpty() and newest.exceptAll(current).isEmpty()
    middle = sorted(r["ingested_at"] for rows in versions.values() for r in rows)[len(got) // 2]
    assert history.orders_as_of(found, middle).count() == sum(min(r["ingested_at"] for r in rows) <= middle for rows in versions.values())


def test_restatements_match_a_replay_of_each_month_end(spark, feed):
    _, raw, versions = feed
    month = lambda t: t.astimezone(timezone.utc).strftime("%Y-%m")
    arrivals = sorted({month(r["ingested_at"]) for rows in versions.values() for r in rows})
    before, wanted = {}, {}
    for as_of in arrivals:
        now = defaultdict(lambda: [0, Decimal(0)])
        for rows in versions.values():
            known = [r for r in rows if month(r["ingested_at"]) <= as_of]
            if known and valid(r := pick(known, raw.columns)) and r["order_dt"]:
                total = now[r["order_dt"].strftime("%Y-%m")]
                total[0] += 1
                total[1] += r["quantity"] * r["unit_price"]
        for m in {*now, *before}:
            new, old = tuple(now.get(m, (0, 0))), before.get(m, (0, 0))
            if new != old:
                wanted[m, as_of] = (*new, new[1] - old[1])
        before = {m: tuple(x) for m, x in now.items()}
    got = {(r.order_month, r.as_of_month): (r.orders, r.revenue, r.revenue_change) for r in history.revenue_restatements(raw).collect()}
    assert got == wanted


def test_restatements_of_a_moved_and_a_withdrawn_order(spark):
    row = lambda i, day, quantity, at: (i, day, 1, "PL", "Done", quantity, Decimal("2.00"), "", datetime(*at, tzinfo=timezone.utc))
    rows = [row(1, "2024-01-05", 3, (2024, 1, 6)), row(1, "2024-02-05", 3, (2024, 3, 6)), row(2, "2024-01-07", 1, (2024, 1, 31, 23)), row(2, "2024-01-07", 0, (2024, 2, 1))]
    raw = spark.createDataFrame(rows, inputs.raw_sales(spark, data_dir("sf0.001")).schema)
    found = [tuple(r) for r in history.revenue_restatements(raw).orderBy("order_month", "as_of_month").collect()]
    money = lambda *x: [Decimal(v).quantize(CENT) for v in x]
    assert found == [("2024-01", "2024-01", 2, *money(8, 8)), ("2024-01", "2024-02", 1, *money(6, -2)), ("2024-01", "2024-03", 0, *money(0, -6)), ("2024-02", "2024-03", 1, *money(6, 6))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_revenue_drivers_match_plain_sums(spark, folder):
    total = defaultdict(lambda: [Decimal(0), 0])
    for r in inputs.valid_sales(spark, data_dir(folder)).where("order_dt is not null").collect():
        total[r.order_dt.year, r.product_id][0] += r.quantity * r.unit_price
        total[r.order_dt.year, r.product_id][1] += r.quantity
    years = {y for y, _ in total}
    wanted = {}
    for year in (y for y in years if y - 1 in years):
        now, old = ({p: v for (y, p), v in total.items() if y == k} for k in (year, year - 1))
        both = now.keys() & old.keys()
        volume = sum(((old[p][0] * (now[p][1] - old[p][1]) / old[p][1]).quantize(CENT, ROUND_HALF_UP) for p in both), Decimal(0))
        new, lost = sum(now[p][0] for p in now.keys() - both), -sum(old[p][0] for p in old.keys() - both)
        change = sum(v[0] for v in now.values()) - sum(v[0] for v in old.values())
        wanted[year] = (change, volume, change - volume - new - lost, new, lost)
    got = {r.year: tuple(r)[1:] for r in sales.revenue_change_drivers(spark, data_dir(folder)).collect()}
    assert got == wanted and wanted


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconciliation_ends_at_the_category_reports(spark, folder):
    from cartwright.plans import cleaning

    rows = [tuple(r) for r in sales.sales_reconciliation(spark, data_dir(folder)).collect()]
    assert [r[0] for r in rows] == ["received", "repeated", "invalid", "uncatalogued", "listed_again"]
    raw, clean, kept = (f(spark, data_dir(folder)) for f in (inputs.raw_sales, inputs.clean_sales, inputs.valid_sales))
    value = lambda df: df.selectExpr("coalesce(sum(quantity * unit_price), 0)").first()[0]
    known = kept.join(inputs.raw_products(spark, data_dir(folder)), "product_id", "left_semi")
    joined = cleaning.enriched_sales(spark, data_dir(folder))
    after = [(df.count(), value(df)) for df in (raw, clean, kept, known)] + [(joined.count(), joined.selectExpr("coalesce(sum(revenue), 0)").first()[0])]
    assert [r[3:] for r in rows] == after
    changes = [(n - m, v - w) for (n, v), (m, w) in zip(after, [(0, 0), *after], strict=False)]
    assert [r[1:3] for r in rows] == changes
