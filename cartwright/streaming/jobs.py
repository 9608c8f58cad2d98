"""Streaming jobs: standardized first arrivals, running daily revenue, weekly on-time revenue, duplicate alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.config import ON_TIME_DAYS
from cartwright.functions import line_revenue, parse_date, utc_date, week_start
from cartwright.operators.cleaning import is_valid_sale, standardize_sales
from cartwright.schemas import CLEAN_SALES_ORDERS
from cartwright.session import run_dir
from cartwright.streaming.feed import (
    first_arrivals,
    read_batches,
    run_until_caught_up,
    store_first_arrivals,
    table_feed,
    write_batch,
)

MONEY = "decimal(38,2)"


def _latest_snapshot(spark: SparkSession, sink: str, schema: T.StructType, before: int) -> DataFrame:
    batches = read_batches(spark, sink, schema).where(F.col("batch_id") < before)
    last = batches.agg(F.max("batch_id")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return batches.where(F.col("batch_id") == last).drop("batch_id")


# -- standardized first arrivals -------------------------------------------------


def clean_first_arrivals(feed: DataFrame, sink: str, checkpoint: str) -> None:
    """Append each order's first-arriving row, standardized, to ``sink``; later versions are ignored."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(standardize_sales(first_arrivals(batch, sink, batch_id)), sink, batch_id)

    run_until_caught_up(feed, handle, checkpoint)


def stream_clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order feed into a standardized table where the first arrival per order wins."""
    base = run_dir(spark, "stream_clean_sales")
    feed = table_feed(spark, tables_dir)
    clean_first_arrivals(feed, f"{base}/sink", f"{base}/checkpoint")
    return read_batches(spark, f"{base}/sink", CLEAN_SALES_ORDERS).drop("batch_id")


# -- running revenue per order day -----------------------------------------------

DAILY = T.StructType(
    [
        T.StructField("order_dt", T.DateType()),
        T.StructField("orders", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
    ]
)


def revenue_by_day_stream(feed: DataFrame, sink: str, checkpoint: str) -> None:
    """Keep a running table of valid first-arrival orders and revenue per order day.

    Each micro-batch adds its new orders to the previous table and writes the
    new table as its own version, so late rows update old days; the table has
    one row per calendar day, however large the feed grows. The orders counted so
    far are kept beside the checkpoint's own files.
    """
    spark = feed.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        columns = [parse_date("order_date").alias("order_dt"), "quantity", "unit_price"]
        rows = store_first_arrivals(batch, f"{checkpoint}/orders", batch_id, columns)
        kept = rows.where(is_valid_sale() & F.col("order_dt").isNotNull())
        delta = kept.groupBy("order_dt").agg(
            F.count(F.lit(1)).alias("orders"), F.sum(line_revenue()).cast(MONEY).alias("revenue")
        )
        previous = _latest_snapshot(spark, sink, DAILY, batch_id)
        totals = previous.unionByName(delta).groupBy("order_dt").agg(
            F.sum("orders").cast("bigint").alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue")
        )
        write_batch(totals.coalesce(1), sink, batch_id)

    run_until_caught_up(feed, handle, checkpoint)


def stream_revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_revenue_by_day")
    feed = table_feed(spark, tables_dir)
    revenue_by_day_stream(feed, f"{base}/sink", f"{base}/checkpoint")
    return _latest_snapshot(spark, f"{base}/sink", DAILY, 1 << 62)


# -- weekly revenue of on-time records -----------------------------------------

WEEKLY = T.StructType(
    [
        T.StructField("week_start", T.DateType()),
        T.StructField("orders", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
        T.StructField("late_rows", T.LongType()),
        T.StructField("closed", T.BooleanType()),
    ]
)


def weekly_on_time_stream(feed: DataFrame, sink: str, checkpoint: str, on_time_days: int = ON_TIME_DAYS) -> None:
    """Weekly orders and revenue of records arriving within ``on_time_days`` of their order day.

    A week (Monday to Sunday) is closed once the feed has reached a UTC day more
    than ``on_time_days`` after its Sunday: no on-time record for it can arrive
    any more, so its orders and revenue are final. Late records still count in
    ``late_rows`` after that. The orders counted so far are kept beside the
    checkpoint's own files.
    """
    spark = feed.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = utc_date("ingested_at")
        columns = [parse_date("order_date").alias("order_dt"), arrived.alias("arrived"), "quantity", "unit_price"]
        # Noted while the orders are stored, so that the batch is read only once.
        latest = Observation()
        observed = batch.observe(latest, F.max(arrived).alias("arrived"))
        rows = store_first_arrivals(observed, f"{checkpoint}/orders", batch_id, columns)
        kept = rows.where(is_valid_sale() & F.col("order_dt").isNotNull())
        on_time = F.col("arrived") <= F.date_add("order_dt", on_time_days)
        delta = kept.groupBy(week_start("order_dt").alias("week_start")).agg(
            F.count_if(on_time).alias("orders"),
            F.sum(F.when(on_time, line_revenue())).cast(MONEY).alias("revenue"),
            F.count_if(~on_time).alias("late_rows"),
        )
        reached = latest.get.get("arrived")
        previous = _latest_snapshot(spark, sink, WEEKLY, batch_id)
        totals = previous.drop("closed").unionByName(delta).groupBy("week_start").agg(
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum("late_rows").cast("bigint").alias("late_rows"),
        )
        prior_closed = previous.where("closed").select("week_start", F.lit(True).alias("_was"))
        closes = F.date_add("week_start", 6 + on_time_days) < F.lit(reached) if reached else F.lit(False)
        out = totals.join(prior_closed, "week_start", "left").withColumn(
            "closed", F.coalesce(F.col("_was"), F.lit(False)) | closes
        )
        write_batch(out.drop("_was").coalesce(1), sink, batch_id)

    run_until_caught_up(feed, handle, checkpoint)


def stream_weekly_revenue_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_weekly_revenue_on_time")
    feed = table_feed(spark, tables_dir)
    weekly_on_time_stream(feed, f"{base}/sink", f"{base}/checkpoint")
    out = _latest_snapshot(spark, f"{base}/sink", WEEKLY, 1 << 62)
    return out.select("week_start", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                      F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"), "late_rows")


# -- duplicate order alerts --------------------------------------------------------

ALERTS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("first_ingested_at", T.TimestampType()),
        T.StructField("last_ingested_at", T.TimestampType()),
    ]
)


def duplicate_alerts_stream(feed: DataFrame, sink: str, checkpoint: str) -> None:
    """Write an alert row for every order id that has now been seen two or more times."""

    def handle(updates: DataFrame, batch_id: int) -> None:
        alerts = updates.where(F.col("n") >= 2).select(*ALERTS.fieldNames())
        write_batch(alerts, sink, batch_id)

    counts = feed.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    run_until_caught_up(counts, handle, checkpoint)


def current_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest alert per order id (counts and arrival bounds only grow)."""
    alerts = read_batches(spark, sink, ALERTS)
    return alerts.groupBy("order_id").agg(
        F.max("n").alias("n"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )


def stream_duplicate_order_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_duplicate_order_alerts")
    feed = table_feed(spark, tables_dir)
    duplicate_alerts_stream(feed, f"{base}/sink", f"{base}/checkpoint")
    return current_alerts(spark, f"{base}/sink")
