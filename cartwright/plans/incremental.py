"""Incremental maintenance of order tables from the arriving feed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.operators.cleaning import clean_sales, standardize_sales
from cartwright.operators.latest import RAW_COLUMNS, latest_versions
from cartwright.plans import inputs
from cartwright.schemas import CLEAN_SALES_ORDERS
from cartwright.session import run_dir
from cartwright.sources.keyed_store import KeyedStore

LATEST_ORDERS = T.StructType(CLEAN_SALES_ORDERS.fields + [T.StructField("record_count", T.LongType())])
ROWS_PER_BUCKET = 1_000_000


def _increment(store: KeyedStore, raw: DataFrame, upto) -> DataFrame:
    _, mark = store.last_run()
    rows = raw
    if mark is not None:
        rows = rows.where(F.col("ingested_at") > F.lit(mark))
    if upto is not None:
        rows = rows.where(F.col("ingested_at") <= F.lit(upto))
    return rows


def _new_mark(rows: DataFrame, upto):
    if upto is not None:
        return upto
    return rows.agg(F.max("ingested_at")).first()[0]


def clean_sales_store(spark: SparkSession, root: str, buckets: int = 64) -> KeyedStore:
    return KeyedStore(spark, root, "order_id", CLEAN_SALES_ORDERS, buckets)


def load_clean_sales_increment(store: KeyedStore, raw: DataFrame, upto=None) -> int | None:
    """Merge raw rows received after the committed mark (up to ``upto``) into the standardized orders.

    The survivor rule is the full-rebuild rule (other columns in table order), so
    a later version may replace an earlier survivor; the survivor of the current
    and the new rows is the survivor of all rows received so far.
    """
    rows = _increment(store, raw, upto)
    mark = _new_mark(rows, upto)
    if mark is None:
        return None

    def combine(df: DataFrame) -> DataFrame:
        return clean_sales(df.select(*RAW_COLUMNS))

    return store.merge(standardize_sales(rows.select(*RAW_COLUMNS)), combine, mark)


def latest_orders_store(spark: SparkSession, root: str, buckets: int = 64) -> KeyedStore:
    return KeyedStore(spark, root, "order_id", LATEST_ORDERS, buckets)


def upsert_latest_increment(store: KeyedStore, raw: DataFrame, upto=None) -> int | None:
    """Merge the next arrival batch into the latest-version table; a batch at or before the mark is a no-op."""
    rows = _increment(store, raw, upto)
    mark = _new_mark(rows, upto)
    if mark is None:
        return None

    def combine(df: DataFrame) -> DataFrame:
        return standardize_sales(latest_versions(df.select(*RAW_COLUMNS, "record_count")))

    batch = standardize_sales(rows.select(*RAW_COLUMNS)).withColumn("record_count", F.lit(1).cast("bigint"))
    return store.merge(batch, combine, mark)


def yearly_marks(raw: DataFrame) -> list[_dt.datetime]:
    """Arrival-year boundaries covering the feed, used to replay it as successive runs."""
    row = raw.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    if row["lo"] is None:
        return []
    marks = [_dt.datetime(y + 1, 1, 1) for y in range(row["lo"].year, row["hi"].year + 1)]
    return [m for m in marks if m <= row["hi"]] + [row["hi"]]


def _buckets_for(raw: DataFrame) -> int:
    """Enough buckets that a task can sort its orders in memory."""
    return max(16, -(-raw.count() // ROWS_PER_BUCKET))


def incremental_clean_sales_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the feed as yearly runs into a fresh store and return the resulting table."""
    raw = inputs.raw_sales(spark, tables_dir)
    store = clean_sales_store(spark, f"{run_dir(spark, 'incremental_clean_sales')}/store", buckets=_buckets_for(raw))
    for mark in yearly_marks(raw):
        load_clean_sales_increment(store, raw, mark)
    return store.read()


def upsert_latest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed batch by batch (by arrival year) and return the latest version per order."""
    raw = inputs.raw_sales(spark, tables_dir)
    store = latest_orders_store(spark, f"{run_dir(spark, 'upsert_latest_orders')}/store", buckets=_buckets_for(raw))
    for mark in yearly_marks(raw):
        upsert_latest_increment(store, raw, mark)
    return store.read()
