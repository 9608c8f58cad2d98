"""Jobs that explain the dirt in the raw feed and catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.operators import drift, quality, stock
from cartwright.plans import inputs
from cartwright.session import run_dir
from cartwright.sources.keyed_store import KeyedStore
from cartwright.sources.store import materialize, write_table


def conflicting_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.conflicting_versions(inputs.raw_sales(spark, tables_dir), "order_id")


def conflicting_product_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.conflicting_product_versions(inputs.raw_products(spark, tables_dir))


def orders_lost_to_dedup_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = inputs.raw_sales(spark, tables_dir)
    return quality.orders_lost_to_dedup_order(raw, inputs.clean_sales(spark, tables_dir))


def order_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.order_status_changes(inputs.raw_sales(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrival_profile(inputs.raw_sales(spark, tables_dir))


def unmapped_country_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmapped_country_spellings(inputs.clean_sales(spark, tables_dir))


SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("country_clean", T.StringType()),
        T.StructField("stock_quantity", T.IntegerType()),
        T.StructField("last_stock_dt", T.DateType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("warehouse_country", T.StringType()),
    ]
)


def stock_snapshot_store(spark: SparkSession, root: str, buckets: int = 16) -> KeyedStore:
    """The snapshot table: one row per product and standardized warehouse country."""
    return KeyedStore(spark, root, ["product_id", "country_clean"], SNAPSHOT_SCHEMA, buckets)


def merge_into_snapshot(store: KeyedStore, clean_rows: DataFrame, mark=None) -> int | None:
    """Merge clean inventory rows (mapped country not NULL) into the snapshot table."""
    rows = clean_rows.where(F.col("country_clean").isNotNull())
    as_snapshot = stock.latest_stock_snapshot(rows).select(*SNAPSHOT_SCHEMA.fieldNames())

    def combine(df: DataFrame) -> DataFrame:
        both = df.select(*SNAPSHOT_SCHEMA.fieldNames())
        return stock.latest_stock_snapshot(both, weight="source_rows").select(*SNAPSHOT_SCHEMA.fieldNames())

    return store.merge(as_snapshot, combine, mark)


def inventory_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the cleaned stock rows into a fresh snapshot table and return it."""
    store = stock_snapshot_store(spark, f"{run_dir(spark, 'inventory_snapshot')}/store")
    merge_into_snapshot(store, inputs.clean_inventory(spark, tables_dir))
    return store.read().select("product_id", "country_clean", "stock_quantity", "last_stock_dt", "source_rows")


def split_quarantine(tagged: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write tagged order rows once, partitioned into accepted and quarantined rows.

    Returns (accepted, quarantined) read back from ``path``; together they hold
    exactly the input rows. Accepted rows drop the empty reasons. Each task keeps a
    file of both parts open; otherwise Spark would sort its rows by part in memory.
    """
    out = tagged.withColumn("split", F.when(F.size("reasons") > 0, "quarantined").otherwise("accepted"))
    conf, open_files = tagged.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(open_files)
    conf.set(open_files, "2")
    try:
        write_table(out, path, partition_by=["split"])
    finally:
        conf.set(open_files, before)
    schema = out.schema
    stored = tagged.sparkSession.read.schema(schema).parquet(path)
    accepted = stored.where(F.col("split") == "accepted").drop("split", "reasons")
    quarantined = stored.where(F.col("split") == "quarantined").drop("split")
    return accepted, quarantined


def quarantine_invalid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order rows failing any check, each with every reason; the accepted rest is stored beside them."""
    raw = inputs.raw_sales(spark, tables_dir)
    tagged = quality.quarantine_reasons(raw, inputs.raw_products(spark, tables_dir))
    accepted, quarantined = split_quarantine(tagged, f"{run_dir(spark, 'quarantine')}/orders")
    counts = accepted.agg(F.count(F.lit(1))).first()[0] + quarantined.agg(F.count(F.lit(1))).first()[0]
    if counts != raw.agg(F.count(F.lit(1))).first()[0]:
        raise ValueError("accepted and quarantined rows do not add up to the input")
    return quarantined.select(*raw.columns, "reasons")


def feed_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival month and text column: new value shapes and how far the mix moved from the month before."""
    return drift.drift_by_month(materialize(drift.shape_counts(inputs.raw_sales(spark, tables_dir)), spark, "feed_shapes"))
