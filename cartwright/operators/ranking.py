"""Global ranking and running totals without funnelling all rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.session import shared_dir


def global_rank_and_running_sum(
    df: DataFrame, order_by: Sequence[Column], value: str, partitions: int | None = None
) -> DataFrame:
    """Add ``rank`` (1, 2, ... by ``order_by``, no gaps) and ``running`` (sum of ``value``
    over ranks 1..rank) to every row.

    A window without a partition key would move every row into one task. Instead
    rows are range-partitioned by the sort order, tagged with their partition and
    checkpointed so the tags are fixed; each partition ranks locally, and a small
    table of per-partition counts and sums (one row per partition) supplies the
    offsets. ``order_by`` must be a total order (break ties with a unique column).
    """
    spark = df.sparkSession
    shared_dir(spark)  # checkpoints need a folder
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(n, *order_by).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_part").orderBy(*order_by)
    ranked = tagged.withColumns(
        {
            "_local_rank": F.row_number().over(local),
            "_local_sum": F.sum(value).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        }
    )
    totals = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rank_offset"),
        F.sum("_sum").over(before).alias("_sum_offset"),
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    joined = ranked.join(F.broadcast(offsets), "_part")
    running = F.col("_local_sum") + F.coalesce(F.col("_sum_offset"), F.lit(0))
    return joined.withColumns(
        {"rank": (F.col("_local_rank") + F.col("_rank_offset")).cast("bigint"), "running": running}
    ).drop("_part", "_local_rank", "_local_sum", "_rank_offset", "_sum_offset")
