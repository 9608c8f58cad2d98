"""Tables that outlast the session which wrote them, and are replaced whole.

Layout under ``root``:

* ``data/<run>/<name>/`` -- one table as Parquet, never changed once written.
* ``published/<run>/`` -- one row per table of a complete run, with its number.

Readers take the published run with the greatest number, so all tables change together and a run
that stops half-way changes nothing. Older runs stay on disk for readers that still use them, until
the owner of ``root`` removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.sources.store import path_exists, write_table

ENTRIES = "number bigint, name string, path string"


def published_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Name and folder of each table of the latest published run; empty before the first one."""
    if not path_exists(spark, f"{root}/published"):
        return {}
    runs = spark.read.schema(ENTRIES).option("recursiveFileLookup", "true").parquet(f"{root}/published")
    latest = runs.groupBy("number").agg(F.collect_list(F.struct("name", "path")).alias("tables")).orderBy(F.desc("number")).first()
    return {t.name: t.path for t in latest.tables} if latest else {}


def open_tables(spark: SparkSession, root: str, database: str = "default") -> dict[str, DataFrame]:
    """Name the published tables in the session's catalog and return them.

    A catalog table that already points into ``root`` moves to the latest run in one step. One of the same
    name that holds other data is an error and stays as it is.
    """
    found = {}
    for name, path in published_tables(spark, root).items():
        table = f"`{database}`.`{name}`"
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
        else:
            details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
            if f"{root.split(':', 1)[-1].lstrip('/')}/data/" not in details.get("Location", ""):
                raise ValueError(f"{table} is another table, at {details.get('Location')}")
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        found[name] = spark.table(table)
    return found


def publish(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, database: str = "default") -> dict[str, DataFrame]:
    """Store ``tables`` as one new run under ``root``, make it the current one and open it by name."""
    run = uuid.uuid4().hex
    for name, df in tables.items():
        write_table(df, f"{root}/data/{run}/{name}")
    number = 0
    if path_exists(spark, f"{root}/published"):
        number = spark.read.schema(ENTRIES).option("recursiveFileLookup", "true").parquet(f"{root}/published").agg(F.max("number")).first()[0] + 1
    entries = [(number, name, f"{root}/data/{run}/{name}") for name in tables]
    write_table(spark.createDataFrame(entries, ENTRIES).coalesce(1), f"{root}/published/{run}")
    return open_tables(spark, root, database)
