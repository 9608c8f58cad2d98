"""CSV export round trips and the month-partitioned store."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from cartwright.operators.cleaning import standardize_sales
from cartwright.plans import inputs, storage
from cartwright.plans.storage import read_month_store, store_by_month
from cartwright.schemas import SALES_ORDERS
from cartwright.sources.csv_export import export_and_verify
from tests.compare import normalized, spark_rows
from tests.conftest import data_dir

T0 = dt.datetime(2024, 1, 2, 3, 4, 5, 123456, tzinfo=dt.timezone.utc)

# Made-up rows for the test: padded, empty, NULL, quoted, multi-line and non-ASCII text.
TRICKY = [
    (1, " 2024-01-01", 1, " de", "Done", 1, D("1.00"), "", T0),
    (2, "", None, "de ", None, None, None, None, T0),
    (3, None, 3, "", "", 0, D("0.00"), " 10 %", T0),
    (4, "2024/02/29", 4, 'say "hi", ok', "line\nbreak", 5, D("99999.99"), "12.5", T0),
    (5, "05.03.2024", 5, "Österreich", "Česko ✓", 7, D("2.50"), "\\", T0),
    (6, "x" * 5000, 6, "a,b;c\tq", "  ", -1, D("-3.10"), "%", T0),
]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    df = standardize_sales(spark.createDataFrame(TRICKY, SALES_ORDERS))
    copy = export_and_verify(df, str(tmp_path / "csv"))
    assert normalized(spark_rows(copy)) == normalized(spark_rows(df))
    header = next(p for p in (tmp_path / "csv").iterdir() if p.name.endswith(".csv")).read_text().splitlines()[0]
    assert header.startswith("order_id,order_date,product_id")


def test_export_job_on_odd_tables(spark):
    out = storage.export_clean_sales_csv(spark, data_dir("odd"))
    clean = inputs.clean_sales(spark, data_dir("odd"))
    assert out.count() == clean.count()
    assert out.exceptAll(clean).count() == 0


def test_month_store_rerun_and_partition_replacement(spark, tmp_path):
    valid = inputs.valid_sales(spark, data_dir("odd"))
    path = str(tmp_path / "store")
    store_by_month(valid, path)
    first = read_month_store(spark, path, valid.schema).count()
    store_by_month(valid, path)
    again = read_month_store(spark, path, valid.schema)
    assert first == again.count() == valid.count()
    assert again.where(F.col("order_month").isNull()).count() == valid.where(F.col("order_dt").isNull()).count()
    # Rewriting one month replaces only that month.
    one_month = valid.where(F.date_format("order_dt", "yyyy-MM") == "2024-07").limit(3)
    store_by_month(one_month, path)
    after = read_month_store(spark, path, valid.schema)
    assert after.where("order_month = '2024-07'").count() == one_month.count()
    assert after.where("order_month <> '2024-07' OR order_month IS NULL").count() == valid.where(
        "order_dt IS NULL OR date_format(order_dt, 'yyyy-MM') <> '2024-07'").count()
    plan = after.where("order_month = '2024-07'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan


def test_partitioned_store_job(spark):
    out = storage.partitioned_valid_sales_store(spark, data_dir("odd"))
    valid = inputs.valid_sales(spark, data_dir("odd"))
    expected = valid.withColumn("order_month", F.date_format("order_dt", "yyyy-MM"))
    assert out.columns == expected.columns
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_recent_sales_prunes_months_of_the_store(spark, tmp_path):
    from cartwright.operators.stock import recent_sales

    valid = inputs.valid_sales(spark, data_dir("odd"))
    path = str(tmp_path / "store")
    store_by_month(valid, path)
    stored = read_month_store(spark, path, valid.schema)
    pruned = recent_sales(stored)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan and "(order_month#" in plan
    expected = recent_sales(valid)
    assert pruned.exceptAll(expected).count() == 0 and expected.exceptAll(pruned).count() == 0


def test_sales_report_run_matches_each_job(spark, tmp_path):
    from cartwright.plans import runs
    from cartwright.plans.catalog import find_job

    tables = data_dir("odd")
    summary = {r["report"]: r for r in runs.sales_report_run(spark, tables, str(tmp_path / "run")).collect()}
    assert len(summary) == 14
    for name, row in summary.items():
        stored = spark.read.parquet(row["path"])
        expected = find_job(name)(spark, tables)
        assert stored.columns == expected.columns, name
        assert stored.count() == row["rows"] == expected.count(), name
        assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0, name


def test_verify_same_catches_small_changes(spark):
    import pytest

    from cartwright.sources.csv_export import fingerprint, verify_same

    base = spark.createDataFrame([(1, "a", None), (2, None, "a"), (2, None, "a")], "k int, x string, y string")
    shuffled = spark.createDataFrame([(2, None, "a"), (1, "a", None), (2, None, "a")], "k int, x string, y string")
    verify_same(base, shuffled.repartition(3))
    changes = [
        [(1, None, "a"), (2, None, "a"), (2, None, "a")],  # value moved to the neighbouring column
        [(1, "a", None), (2, None, "a")],  # a repeated row lost
        [(1, "a", ""), (2, None, "a"), (2, None, "a")],  # NULL became ''
        [(1, "a", None), (2, None, "a"), (2, None, "b")],  # one value changed
    ]
    for rows in changes:
        other = spark.createDataFrame(rows, "k int, x string, y string")
        assert fingerprint(other) != fingerprint(base)
        with pytest.raises(ValueError):
            verify_same(base, other)


def test_csv_keeps_text_that_looks_like_the_null_mark(spark, tmp_path):
    rows = [(1, "\\N"), (2, "\\\\N"), (3, None), (4, ""), (5, "\\N\n"), (6, "N")]
    df = spark.createDataFrame(rows, "id long, label string")
    copy = export_and_verify(df, str(tmp_path / "csv"))
    assert sorted(map(tuple, copy.collect())) == rows


def test_export_computes_its_source_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def counted(row):
        computed.add(1)
        return row

    rows = spark.sparkContext.parallelize([(1, "a"), (2, None), (3, "")], 2).map(counted)
    copy = export_and_verify(spark.createDataFrame(rows, "id long, label string"), str(tmp_path / "csv"))
    assert computed.value == 3 and copy.count() == 3
