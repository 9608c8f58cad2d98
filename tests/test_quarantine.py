"""Splitting off invalid orders takes no memory that grows with the orders of a product or a task."""

import datetime as dt

from cartwright.operators.quality import quarantine_reasons
from cartwright.plans.quality import split_quarantine
from cartwright.schemas import PRODUCTS, SALES_ORDERS


def test_quarantine_sorts_no_order_rows(spark, tmp_path, monkeypatch):
    orders = spark.createDataFrame([(1, "2024-03-04", 7, "de", "done", 3, None, "5", dt.datetime(2024, 3, 5))], SALES_ORDERS)
    products = spark.createDataFrame([(7, "Books", "Fiction", None, None)], PRODUCTS)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.maxConcurrentOutputFileWriters": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        tagged = quarantine_reasons(orders, products)
        assert "SortMergeJoin" not in tagged._jdf.queryExecution().executedPlan().toString()
        writers = []
        monkeypatch.setattr(
            "cartwright.plans.quality.write_table",
            lambda df, path, partition_by: writers.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            or df.write.partitionBy(*partition_by).parquet(path),
        )
        accepted, quarantined = split_quarantine(tagged, str(tmp_path / "orders"))
        assert writers == ["2"] and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
        assert accepted.count() == 0 and [r["reasons"] for r in quarantined.collect()] == [["bad_price"]]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
