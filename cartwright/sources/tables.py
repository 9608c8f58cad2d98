"""Reading the raw tables with explicit schemas and publishing named views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartwright.schemas import RAW_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of a raw table stored as Parquet inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one raw table with an explicit schema (no inference).

    Text columns are read as stored, so '' stays apart from NULL; Spark prunes the
    columns and pushes filters of each query down to the Parquet scan.
    """
    return spark.read.schema(schema or RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def load_raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three raw tables: sales_orders, products and inventory."""
    return {name: read_table(spark, tables_dir, name) for name in RAW_SCHEMAS}


def register_views(frames: Mapping[str, DataFrame]) -> None:
    """Publish DataFrames as named, replaceable temporary views for SQL users."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
