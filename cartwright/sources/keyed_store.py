"""A table keyed by one column, updated in runs with a committed progress mark.

Layout under ``root``:

* ``data/run=<r>/`` -- Parquet rows as rewritten by run ``r``, in Spark's own hash
  buckets, so merging does not shuffle stored rows again. A run rewrites only the
  buckets its new rows fall into and never touches files of earlier runs.
* ``commits/run=<r>/`` -- one row per committed run: the mark (the latest
  ``ingested_at`` it loaded) and the buckets it rewrote.

The current table is, per bucket, the data of the latest committed run that
rewrote it. A run commits only after its data is written; a run that stops
before committing leaves files no reader looks at, and the rerun (which takes
the same run number) replaces them. So a stop at any point loses nothing and
doubles nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.sources.store import path_exists

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run", T.IntegerType()),
        T.StructField("mark", T.TimestampType()),
        T.StructField("buckets", T.ArrayType(T.IntegerType())),
    ]
)


class KeyedStore:
    """Versioned, bucketed storage of one row per key (one or more columns), for incremental merges."""

    def __init__(self, spark: SparkSession, root: str, key: str | list[str], schema: T.StructType, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = [key] if isinstance(key, str) else list(key)
        self.schema = schema
        self.buckets = buckets

    def bucket_of(self) -> F.Column:
        """The bucket that Spark writes a row to."""
        return F.pmod(F.hash(*self.keys), F.lit(self.buckets))

    def commits(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/commits"):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits")

    def last_run(self) -> tuple[int | None, object]:
        """(latest committed run, its mark), or (None, None) before the first commit."""
        row = self.commits().orderBy(F.desc("run")).select("run", "mark").first()
        return (None, None) if row is None else (row["run"], row["mark"])

    def _current_runs(self) -> DataFrame:
        # One row per bucket: bounded by the bucket count.
        return (
            self.commits()
            .select("run", F.explode("buckets").alias("bucket"))
            .groupBy("bucket")
            .agg(F.max("run").alias("run"))
        )

    @contextmanager
    def _table(self, run: int) -> Iterator[str]:
        """A catalog name for the rows of ``run`` while the block lasts; only the catalog can tell Spark of buckets."""
        name = f"keyed_store_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        keys = ", ".join(f"`{k}`" for k in self.keys)
        path = f"{self.root}/data/run={run}".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (compression 'zstd', recursiveFileLookup 'true') "
            f"CLUSTERED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")  # the files stay, as the table only points to them

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """Current rows (optionally only of some buckets)."""
        current: dict[int, list[int]] = {}
        for row in self._current_runs().collect():
            if buckets is None or row["bucket"] in buckets:
                current.setdefault(row["run"], []).append(row["bucket"])
        parts = []
        for run, kept in sorted(current.items()):
            with self._table(run) as name:
                rows = self.spark.table(name)
            parts.append(rows if len(kept) == self.buckets else rows.where(self.bucket_of().isin(kept)))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], self.schema)

    def merge(self, new_rows: DataFrame, combine: Callable[[DataFrame], DataFrame], mark) -> int | None:
        """Merge ``new_rows`` into the table and commit ``mark``; returns the committed run.

        ``combine`` receives the current rows of the touched buckets stacked on the
        new rows (same schema) and returns one row per key. Only new rows are
        shuffled: they go to the buckets where the current rows already are. Nothing
        is written when there are no new rows.
        """
        last, _ = self.last_run()
        run = 0 if last is None else last + 1
        touched = [r["bucket"] for r in new_rows.select(self.bucket_of().alias("bucket")).distinct().collect()]
        if not touched:
            return None
        rows = new_rows.select(*self.schema.fieldNames()).repartition(self.buckets, *self.keys)
        if last is not None:
            rows = self.read(touched).unionByName(rows)
        with self._table(run) as name:
            combine(rows).select(*self.schema.fieldNames()).write.insertInto(name, overwrite=True)
        commit = self.spark.createDataFrame([(run, mark, sorted(touched))], COMMIT_SCHEMA).drop("run")
        commit.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/run={run}")
        return run
