"""Incremental loads equal full rebuilds, and reruns or stops change nothing."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.operators.cleaning import clean_sales
from cartwright.operators.dedup import first_per_key
from cartwright.operators.latest import RAW_COLUMNS
from cartwright.plans import incremental
from cartwright.plans.inputs import raw_sales
from cartwright.sources.keyed_store import KeyedStore
from tests.compare import normalized, spark_rows
from tests.conftest import data_dir


def _same(a, b):
    assert normalized(spark_rows(a.select(*sorted(a.columns)))) == normalized(spark_rows(b.select(*sorted(b.columns))))


def test_incremental_load_equals_full_rebuild(spark, tmp_path):
    raw = raw_sales(spark, data_dir("odd"))
    store = incremental.clean_sales_store(spark, str(tmp_path / "store"), buckets=4)
    marks = incremental.yearly_marks(raw)
    for i, mark in enumerate(marks):
        incremental.load_clean_sales_increment(store, raw, mark)
        so_far = raw.where(F.col("ingested_at") <= F.lit(mark))
        if i in (0, len(marks) // 2):
            _same(store.read(), clean_sales(so_far))
    _same(store.read(), clean_sales(raw))
    # Running again with nothing new is a no-op.
    runs_before = store.last_run()[0]
    assert incremental.load_clean_sales_increment(store, raw, marks[-1]) is None
    assert store.last_run()[0] == runs_before


def test_stopped_run_is_redone_without_loss(spark, tmp_path):
    raw = raw_sales(spark, data_dir("odd"))
    store = incremental.clean_sales_store(spark, str(tmp_path / "store"), buckets=4)
    marks = incremental.yearly_marks(raw)
    incremental.load_clean_sales_increment(store, raw, marks[0])
    # Simulate a run that wrote its data but stopped before committing its mark.
    rows = raw.where(F.col("ingested_at") > F.lit(marks[0]))
    junk = rows.limit(5).withColumn("quantity", F.lit(-999))
    from cartwright.operators.cleaning import standardize_sales

    (standardize_sales(junk.select(*RAW_COLUMNS)).withColumn("bucket", F.lit(0)).write.mode("overwrite")
     .partitionBy("bucket").parquet(str(tmp_path / "store" / "data" / "run=1")))
    for mark in marks[1:]:
        incremental.load_clean_sales_increment(store, raw, mark)
    _same(store.read(), clean_sales(raw))


def test_upsert_keeps_latest_version_and_counts(spark, tmp_path):
    raw = raw_sales(spark, data_dir("odd"))
    store = incremental.latest_orders_store(spark, str(tmp_path / "latest"), buckets=4)
    for mark in incremental.yearly_marks(raw):
        incremental.upsert_latest_increment(store, raw, mark)
        # Replaying a batch already merged changes nothing.
        assert incremental.upsert_latest_increment(store, raw, mark) is None
    got = store.read()
    rows = raw.collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["order_id"], []).append(r)

    def order_key(r):
        rest = [(r[c] is None, r[c]) if r[c] is not None else (True, 0) for c in RAW_COLUMNS if c not in ("order_id", "ingested_at")]
        return (-r["ingested_at"].timestamp(), rest)

    expected = {}
    for oid, rs in by_id.items():
        best = min(rs, key=order_key)
        expected[oid] = (best, len(rs))
    got_rows = {r["order_id"]: r for r in got.collect()}
    assert set(got_rows) == set(expected)
    for oid, (best, n) in expected.items():
        g = got_rows[oid]
        assert g["record_count"] == n
        assert all(g[c] == best[c] for c in RAW_COLUMNS)


def test_yearly_marks_cover_feed(spark):
    raw = raw_sales(spark, data_dir("sf0.001"))
    marks = incremental.yearly_marks(raw)
    assert marks == sorted(marks)
    assert marks[-1] == raw.agg(F.max("ingested_at")).first()[0]
    assert all(isinstance(m, dt.datetime) for m in marks)


def test_stock_snapshot_merges_in_batches(spark, tmp_path):
    from cartwright.operators.stock import latest_stock_snapshot
    from cartwright.plans import quality
    from cartwright.plans.inputs import clean_inventory

    inv = clean_inventory(spark, data_dir("odd"))
    halves = inv.randomSplit([0.5, 0.5], seed=3)
    store = quality.stock_snapshot_store(spark, str(tmp_path / "snap"), buckets=4)
    for part in halves:
        quality.merge_into_snapshot(store, part)
    cols = ["product_id", "country_clean", "stock_quantity", "last_stock_dt", "source_rows"]
    once = latest_stock_snapshot(inv).select(*cols)
    _same(store.read().select(*cols), once)


def test_merging_shuffles_only_new_rows(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "it's"), "id", T._parse_datatype_string("id bigint, v int"), buckets=4)
    plans = []

    def combine(df):
        merged = first_per_key(df, ["id"])
        plans.append(merged._jdf.queryExecution().executedPlan().toString())
        return merged

    # Made-up rows; the second and third batch reach only some of the buckets.
    for run, rows in enumerate([[(i, 5) for i in range(40)] + [(None, 5)], [(1, 3), (None, 4)], [(1, 2), (2, 9), (90, 1)]]):
        assert store.merge(spark.createDataFrame(rows, store.schema), combine, dt.datetime(2024, 1, 1 + run)) == run
    expected = {i: 5 for i in range(40)} | {None: 4, 1: 2, 90: 1}
    found = KeyedStore(spark, store.root, "id", store.schema, buckets=4).read().collect()
    assert {r.id: r.v for r in found} == expected and len(found) == len(expected)
    # New rows are dealt out below the union with the stored ones, and nothing is above it.
    assert all(0 < plan.index("Union") < plan.index("Exchange") for plan in plans[1:])
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("keyed_store_")]


def test_larger_feeds_get_more_buckets(spark, monkeypatch):
    monkeypatch.setattr(incremental, "ROWS_PER_BUCKET", 200)
    table = incremental.incremental_clean_sales_load(spark, data_dir("sf0.001"))
    assert len(table.inputFiles()) > 16
    _same(table, clean_sales(raw_sales(spark, data_dir("sf0.001"))))
