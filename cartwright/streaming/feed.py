"""Reading the order feed as a stream and keeping the first arrival of every order.

A micro-batch keeps the first-arriving row of every order_id that no earlier batch
held. The order ids of earlier batches are read from what those batches stored, so
nothing but files grows with the number of orders, and no executor has to hold them.

Sinks write each micro-batch into its own ``batch_id=<n>`` folder with
overwrite, so a batch replayed after a stop replaces its own output and never
doubles it; the checkpoint records which batches are done.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.operators.dedup import first_per_key, table_order
from cartwright.schemas import SALES_ORDERS
from cartwright.sources.store import path_exists
from cartwright.sources.tables import table_path

ORDER_IDS = T.StructType([SALES_ORDERS["order_id"]])


def table_feed(spark: SparkSession, tables_dir: str, name: str = "sales_orders") -> DataFrame:
    """A stored raw table as a stream, whether it is one Parquet file or a folder of part files.

    Spark takes a plain path for a folder; a pattern, here one that only the table's own name
    matches, may name either.
    """
    return read_feed(spark, f"{table_path(tables_dir, name)[:-1]}[t]")


def read_feed(
    spark: SparkSession,
    source_dir: str,
    max_files_per_trigger: int | None = None,
    schema: T.StructType = SALES_ORDERS,
) -> DataFrame:
    """The raw order feed as a stream of Parquet files arriving in ``source_dir``, explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def first_arrivals(batch: DataFrame, stored: str, batch_id: int) -> DataFrame:
    """The first-arriving row of each order id in ``batch`` that no earlier batch wrote to ``stored``.

    Rows that arrived together are ordered by their other columns in table order, NULLs last.
    """
    arrival = [F.col("ingested_at").asc_nulls_first(), *table_order(batch, ["order_id", "ingested_at"])]
    first = first_per_key(batch, ["order_id"], arrival)
    if batch_id == 0:
        return first
    earlier = read_batches(batch.sparkSession, stored, ORDER_IDS).where(F.col("batch_id") < batch_id)
    seen = earlier.select(F.col("order_id").alias("_seen"))
    return first.join(seen, F.col("order_id").eqNullSafe(F.col("_seen")), "left_anti")


def store_first_arrivals(batch: DataFrame, stored: str, batch_id: int, columns: list[Column | str]) -> DataFrame:
    """Write ``columns`` of the batch's :func:`first_arrivals` to ``stored`` and return them read back."""
    rows = first_arrivals(batch, stored, batch_id).select("order_id", *columns)
    write_batch(rows, stored, batch_id)
    return batch.sparkSession.read.schema(rows.schema).parquet(f"{stored}/batch_id={batch_id}")


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's output to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def read_batches(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs of a sink, with their ``batch_id``."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, sink):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(sink)


def run_until_caught_up(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "update"
) -> None:
    """Process everything available now, batch by batch, then stop (resumable from ``checkpoint``)."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
