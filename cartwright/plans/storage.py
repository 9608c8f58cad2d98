"""Jobs that store cleaned data for other readers: partitioned valid sales and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.plans import inputs
from cartwright.session import run_dir
from cartwright.sources.csv_export import export_and_verify


def store_by_month(valid: DataFrame, path: str) -> None:
    """Write valid sales partitioned by order_month ('yyyy-MM', NULL for undated orders).

    Dynamic partition overwrite replaces only the months present in the input, so
    a rerun over the same input leaves the same table and other months stay.
    Rows are range-partitioned on (order_month, order_id): each write task covers
    a narrow run of months, so few files land per month, while a month that holds
    a large share of all orders is split over several tasks by order id instead
    of going to one writer.
    """
    rows = valid.withColumn("order_month", F.date_format("order_dt", "yyyy-MM"))
    (
        rows.repartitionByRange("order_month", "order_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_month")
        .parquet(path)
    )


def read_month_store(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read the month-partitioned store; filters on order_month prune partitions."""
    full = T.StructType(list(schema.fields)).add("order_month", "string")
    return spark.read.schema(full).parquet(path)


def partitioned_valid_sales_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store valid sales by order month and return the table read back whole."""
    valid = inputs.valid_sales(spark, tables_dir)
    path = f"{run_dir(spark, 'valid_sales_by_month')}/valid_sales"
    store_by_month(valid, path)
    return read_month_store(spark, path, valid.schema)


def export_clean_sales_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the standardized orders to a CSV folder, read it back and check it is unchanged."""
    return export_and_verify(inputs.clean_sales(spark, tables_dir), f"{run_dir(spark, 'clean_sales_csv')}/clean_sales_orders")
