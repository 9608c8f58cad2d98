"""Writing intermediate and result tables under a run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.session import run_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system that Spark uses for it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what a previous attempt left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, spark: SparkSession, name: str, path: str | None = None, view: str | None = None) -> DataFrame:
    """Write ``df`` to a table, publish it as a temporary view and return the stored rows.

    Reading the stored table back cuts the lineage, so later reports reuse the
    rows instead of recomputing the cleaning, and a lost executor costs a re-read
    rather than a recomputation.
    """
    target = path or f"{run_dir(spark, name)}/{name}"
    write_table(df, target)
    stored = spark.read.schema(df.schema).parquet(target)
    if view:
        stored.createOrReplaceTempView(view)
    return stored
