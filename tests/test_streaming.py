"""Streaming jobs give the whole-table answer when the feed arrives in pieces and the job stops midway."""

import datetime as dt
import os
import time
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from cartwright.schemas import CLEAN_SALES_ORDERS, SALES_ORDERS
from cartwright.streaming import jobs
from cartwright.streaming.feed import read_batches, read_feed
from tests.conftest import data_dir

PIECES = 4


def _split_feed(src_dir: str, out_dir: str) -> list[str]:
    """Write the feed as files in arrival order, never splitting rows with equal ingested_at."""
    table = pq.read_table(os.path.join(src_dir, "sales_orders.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("ingested_at", "ascending")]))
    ts = table.column("ingested_at").to_pylist()
    cuts, step = [0], len(ts) // PIECES
    for i in range(1, PIECES):
        j = i * step
        while 0 < j < len(ts) and ts[j] == ts[j - 1]:
            j += 1
        cuts.append(j)
    cuts.append(len(ts))
    paths = []
    os.makedirs(out_dir, exist_ok=True)
    for i in range(PIECES):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _staged(tmp_path):
    """Stage the first half of the pieces in a feed folder; return a function adding the rest."""
    pieces = _split_feed(data_dir("odd"), str(tmp_path / "pieces"))
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for p in pieces[: PIECES // 2]:
        os.link(p, feed_dir / os.path.basename(p))

    def rest():
        for p in pieces[PIECES // 2 :]:
            os.link(p, feed_dir / os.path.basename(p))
        time.sleep(0.01)

    return str(feed_dir), rest


def _run_twice(spark, tmp_path, run):
    feed_dir, rest = _staged(tmp_path)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    run(read_feed(spark, feed_dir, max_files_per_trigger=1), sink, ckpt)
    rest()
    run(read_feed(spark, feed_dir, max_files_per_trigger=1), sink, ckpt)
    return sink


@pytest.mark.parametrize("job", [jobs.clean_first_arrivals])
def test_rerun_after_completion_adds_nothing(spark, tmp_path, job):
    feed_dir, rest = _staged(tmp_path)
    rest()
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    job(read_feed(spark, feed_dir, max_files_per_trigger=2), sink, ckpt)
    first = read_batches(spark, sink, CLEAN_SALES_ORDERS).count()
    job(read_feed(spark, feed_dir, max_files_per_trigger=2), sink, ckpt)
    assert read_batches(spark, sink, CLEAN_SALES_ORDERS).count() == first


def test_feed_reads_a_file_or_a_folder_of_parts(spark, tmp_path):
    whole = data_dir("sf0.001")
    spark.read.parquet(f"{whole}/sales_orders.parquet").repartition(3).write.parquet(str(tmp_path / "sales_orders.parquet"))
    days = [sorted(map(tuple, jobs.stream_revenue_by_day(spark, d).collect()), key=str) for d in (whole, str(tmp_path))]
    assert days[0] and days[0] == days[1]


def _stream_two_deliveries(spark, tmp_path, run):
    """Stream orders made up for the test: two deliveries, each with order 1 and an order without an id."""

    def order(order_id, quantity, day):
        arrived = dt.datetime(2024, 3, day, 12, tzinfo=dt.timezone.utc)
        return (order_id, "2024-03-04", 7, "de", "done", quantity, Decimal("2.00"), "5", arrived)

    deliveries = [[order(1, 3, 6), order(1, 2, 5), order(None, 1, 5)], [order(1, 9, 7), order(None, 9, 7), order(2, 4, 7)]]
    feed_dir, sink, ckpt = (str(tmp_path / name) for name in ("feed", "sink", "ckpt"))
    for rows in deliveries:
        spark.createDataFrame(rows, SALES_ORDERS).coalesce(1).write.mode("append").parquet(feed_dir)
        run(read_feed(spark, feed_dir), sink, ckpt)
    # Orders seen so far are kept in files, so executors need no memory for them.
    assert not os.path.exists(f"{ckpt}/state")
    return sink


def test_daily_revenue_counts_an_order_once_without_state_in_memory(spark, tmp_path):
    sink = _stream_two_deliveries(spark, tmp_path, jobs.revenue_by_day_stream)
    days = jobs._latest_snapshot(spark, sink, jobs.DAILY, 1 << 62).collect()
    assert [tuple(r) for r in days] == [(dt.date(2024, 3, 4), 3, Decimal("14.00"))]


def test_weekly_revenue_counts_an_order_once_without_state_in_memory(spark, tmp_path):
    sink = _stream_two_deliveries(spark, tmp_path, jobs.weekly_on_time_stream)
    weeks = jobs._latest_snapshot(spark, sink, jobs.WEEKLY, 1 << 62).collect()
    assert [tuple(r) for r in weeks] == [(dt.date(2024, 3, 4), 3, Decimal("14.00"), 0, False)]


def test_clean_orders_keep_the_first_arrival_without_state_in_memory(spark, tmp_path):
    sink = _stream_two_deliveries(spark, tmp_path, jobs.clean_first_arrivals)
    kept = read_batches(spark, sink, CLEAN_SALES_ORDERS).select("order_id", "quantity").collect()
    assert {tuple(r) for r in kept} == {(1, 2), (None, 1), (2, 4)} and len(kept) == 3


def test_weekly_revenue_reads_each_delivery_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(quantity):
        read.add(1)
        return quantity

    def run(feed, sink, checkpoint):
        jobs.weekly_on_time_stream(feed.withColumn("quantity", counted("quantity")), sink, checkpoint)

    _stream_two_deliveries(spark, tmp_path, run)
    assert read.value == 6


def test_weekly_revenue_closes_weeks_by_every_record_and_keeps_them_after_an_empty_delivery(spark, tmp_path):
    def order(order_id, month):  # orders made up for the test
        arrived = dt.datetime(2024, month, 6, 12, tzinfo=dt.timezone.utc)
        return (order_id, "2024-03-04", 7, "de", "done", 3, Decimal("2.00"), "5", arrived)

    feed_dir, sink, ckpt = (str(tmp_path / name) for name in ("feed", "sink", "ckpt"))
    closed = []
    # First an empty file, then an order, then only its copy, delivered much later.
    for rows in ([], [order(1, 3)], [order(1, 6)], []):
        spark.createDataFrame(rows, SALES_ORDERS).coalesce(1).write.mode("append").parquet(feed_dir)
        jobs.weekly_on_time_stream(read_feed(spark, feed_dir), sink, ckpt)
        closed.append([r.closed for r in jobs._latest_snapshot(spark, sink, jobs.WEEKLY, 1 << 62).collect()])
    assert closed == [[], [False], [True], [True]]
