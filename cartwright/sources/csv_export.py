"""Lossless CSV export of cleaned tables for outside tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# NULL is written as \N; an empty string is written as a quoted "".
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}

READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def _texts(df: DataFrame, pattern: str, by: str) -> DataFrame:
    """Replace ``pattern`` in text that starts with a backslash; all other text skips the costly match."""

    def replaced(c: str) -> Column:
        return F.when(F.startswith(F.col(c), F.lit("\\")), F.regexp_replace(c, pattern, by)).otherwise(F.col(c))

    return df.withColumns({f.name: replaced(f.name) for f in df.schema if isinstance(f.dataType, T.StringType)})


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header line, keeping NULL apart from '' and spaces intact.

    Text that looks like the NULL mark gets one more backslash, which reading takes off again.
    """
    _texts(df, r"^(\\+N)\z", r"\\$1").write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`export_csv` back with the given schema."""
    return _texts(spark.read.options(**READ_OPTIONS).schema(schema).csv(path), r"^\\(\\+N)\z", "$1")


def _fingerprint_parts(df: DataFrame) -> list[Column]:
    cols = [x for c in df.columns for x in (F.col(c).isNull(), F.col(c))]
    first = F.xxhash64(*cols).cast("decimal(38,0)")
    second = F.xxhash64(F.lit("second"), *cols).cast("decimal(38,0)")
    sums = [F.coalesce(F.sum(h), F.lit(0)) for h in (first, second)]
    return [part.alias(name) for part, name in zip([F.count(F.lit(1)), *sums], ("rows", "first", "second"), strict=True)]


def fingerprint(df: DataFrame) -> tuple:
    """Order-free summary of a DataFrame's multiset of rows, computed in one pass.

    Row count plus the sums of two independent 64-bit row hashes. Each column is
    hashed beside its NULL flag, because Spark's hashes skip NULL inputs and would
    otherwise let a value move between neighbouring columns unnoticed. The global
    aggregation combines partial sums per task, so no rows are shuffled.
    """
    return tuple(df.agg(*_fingerprint_parts(df)).first())


def verify_same(source: DataFrame, copy: DataFrame) -> None:
    """Raise unless both DataFrames hold the same multiset of rows (by :func:`fingerprint`)."""
    if fingerprint(source) != fingerprint(copy.select(*source.columns)):
        raise ValueError("the CSV round trip changed the data")


def export_and_verify(df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` to CSV at ``path``, read it back, check it equals the source and return the copy.

    The source is fingerprinted while it is written, so it is computed only once.
    """
    written = Observation()
    export_csv(df.observe(written, *_fingerprint_parts(df)), path)
    copy = read_csv_export(df.sparkSession, path, df.schema)
    source = written.get
    if (source["rows"], source["first"], source["second"]) != fingerprint(copy):
        raise ValueError("the CSV round trip changed the data")
    return copy
