"""Comparing Spark results with DuckDB results as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from decimal import Decimal
from functools import cache

import duckdb
from pyspark.sql import SparkSession

from cartwright.operators.cleaning import clean_inventory, clean_products, standardize_sales
from cartwright.plans.reference_sql import CLEANED_TABLES
from cartwright.sources.tables import load_raw


@cache
def cleaned_tables(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Folders of the cleaned tables that reference SQL starts from.

    The cleaning functions have tests of their own with expected values derived by hand.
    """
    raw, folder = load_raw(spark, tables_dir), tempfile.mkdtemp(prefix="cartwright-cleaned-")
    cleaned = standardize_sales(raw["sales_orders"]), clean_products(raw["products"]), clean_inventory(raw["inventory"])
    for name, df in zip(CLEANED_TABLES, cleaned, strict=True):
        df.write.parquet(f"{folder}/{name}")
    return {name: f"{folder}/{name}/*.parquet" for name in CLEANED_TABLES}


def duck_rows(spark: SparkSession, tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("sales_orders", "products", "inventory"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    for name, files in cleaned_tables(spark, tables_dir).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, Decimal)):
        return Decimal(v).normalize() if Decimal(v) != 0 else Decimal(0)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def normalized(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    cols, drows = duck_rows(spark_df.sparkSession, tables_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    s = normalized(spark_rows(spark_df))
    d = normalized(drows)
    if s != d:
        only_s = [r for r in s if r not in d][:5]
        only_d = [r for r in d if r not in s][:5]
        raise AssertionError(f"{len(s)} vs {len(d)} rows; only spark {only_s}; only duckdb {only_d}")
