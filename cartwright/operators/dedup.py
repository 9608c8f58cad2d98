"""Keeping one row per key by a deterministic order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def table_order(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Every non-key column in schema order, ascending, NULLs after any value.

    Strings compare by code point (Spark compares UTF-8 bytes, which agrees).
    """
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order_by`` (default: table order).

    NULL keys form one group. Written as ``row_number() == 1`` so Spark plans a
    partial group limit before the shuffle: each map task forwards at most one row
    per key, which keeps a hot key from flooding one reducer.
    """
    keys = list(keys)
    order = list(order_by) if order_by is not None else table_order(df, keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__cartwright_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Keys seen in two or more rows, with their row count (NULL keys group together)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)
