"""Profiling raw tables: completeness, empties, duplicates, domains, ranges, histograms.

Multi-column profiles compute every column's measures in one aggregation (one
scan, partial aggregation per task) and then turn the single wide row into one
row per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.functions import ratio_half_up


def _is_text(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, T.StringType)


def _rows_per_column(wide: DataFrame, table: str, cols: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Turn one row holding ``{col}__{measure}`` fields into one row per column."""
    entries = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"`{c}__{m}`").alias(m) for m in measures]) for c in cols
    ]
    exploded = wide.select(F.explode(F.array(*entries)).alias("e"))
    return exploded.select(F.lit(table).alias("table_name"), "e.column_name", *[f"e.{m}" for m in measures])


def completeness(df: DataFrame, table: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Row count and non-NULL count per column; '' and blank text count as present."""
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(c)).alias(f"{c}__non_null_count") for c in cols]
    wide = df.agg(*aggs)
    for c in cols:
        wide = wide.withColumn(f"{c}__row_count", F.col("__rows"))
    return _rows_per_column(wide, table, cols, ["row_count", "non_null_count"])


def null_and_empty_counts(df: DataFrame, table: str, cols: Sequence[str] | None = None) -> DataFrame:
    """NULL count and exactly-'' count per column; non-text columns are never empty."""
    cols = list(cols or df.columns)
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null_count"))
        empty = F.count_if(F.col(c) == F.lit("")) if _is_text(df, c) else F.lit(0).cast("bigint")
        aggs.append(empty.alias(f"{c}__empty_count"))
    return _rows_per_column(df.agg(*aggs), table, cols, ["null_count", "empty_count"])


def missing_rate(df: DataFrame, table: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows, exactly-'' count and percent NULL-or-'' (2 places, NULL on an empty table) per text column."""
    cols = list(cols or [c for c in df.columns if _is_text(df, c)])
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c) == F.lit("")).alias(f"{c}__empty_count"))
        aggs.append(F.count_if(F.col(c).isNull() | (F.col(c) == F.lit(""))).alias(f"{c}__missing"))
    wide = df.agg(*aggs)
    for c in cols:
        pct = ratio_half_up(F.col(f"`{c}__missing`") * F.lit(100), F.col("__rows"), 2, "decimal(5,2)")
        wide = wide.withColumn(f"{c}__row_count", F.col("__rows")).withColumn(f"{c}__missing_pct", pct)
    return _rows_per_column(wide, table, cols, ["row_count", "empty_count", "missing_pct"])


def profile_tables(tables: Mapping[str, DataFrame], profile) -> DataFrame:
    """Apply a per-table profile to several tables and stack the results."""
    frames = [profile(df, name) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def distinct_sample(df: DataFrame, col: str, n: int = 20) -> DataFrame:
    """Up to ``n`` distinct values of ``col``, chosen repeatably by the MD5 of the text.

    Hashing mixes the layouts in use better than a plain sort would; NULL sorts last.
    """
    values = df.select(col).distinct()
    return values.orderBy(F.md5(F.col(col).cast("string")).asc_nulls_last(), F.col(col).asc_nulls_last()).limit(n)


def distinct_values(df: DataFrame, cols: Mapping[str, str]) -> DataFrame:
    """Distinct (column_name, value) pairs for the given columns, one scan.

    ``cols`` maps output column_name -> column of ``df``. Values compare exactly;
    NULL appears once per column.
    """
    entries = [F.struct(F.lit(name).alias("column_name"), F.col(c).cast("string").alias("value")) for name, c in cols.items()]
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.column_name", "e.value").distinct()


def pattern_violations(df: DataFrame, col: str, pattern: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose non-NULL ``col`` does not match ``pattern`` (whole-string patterns use \\A and \\z)."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.rlike(pattern)).select(*keep, col)


def numeric_range(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Minimum and maximum of each column over non-NULL values, as ``min_{col}`` and ``max_{col}``."""
    aggs: list[Column] = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)


def conversion_audit(df: DataFrame, col: str) -> DataFrame:
    """Rows, NULLs after conversion and values blank once written as text and trimmed."""
    c = F.col(col)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(c.isNull()).alias("null_values"),
        F.count_if(F.trim(c.cast("string")) == F.lit("")).alias("empty_strings"),
    )


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the non-NULL values of ``col``: bin, lower, upper, n.

    With minimum m, maximum M and width w = (M - m) / bins, bin i holds
    m + (i-1)w <= v < m + iw and the last bin also holds M. Every bin is listed,
    empty ones with n = 0; a constant column gives one bin with lower = upper = m;
    no values give no rows. The minimum and maximum are scalar subqueries, so the
    values are scanned for them once and never joined to anything.
    """
    v = F.col(col).cast("double")
    values = df.select(v.alias("v")).where(F.col("v").isNotNull())
    lo = values.select(F.min("v")).scalar()
    hi = values.select(F.max("v")).scalar()
    w = (hi - lo) / F.lit(float(bins))

    def lower(i: Column) -> Column:
        return lo + (i - F.lit(1)).cast("double") * w

    guess = F.least(F.greatest(F.floor((F.col("v") - lo) / w) + F.lit(1), F.lit(1)), F.lit(bins)).cast("int")
    fixed = (
        F.when(hi == lo, F.lit(1))
        .when(F.col("v") < lower(guess), guess - F.lit(1))
        .when((guess < F.lit(bins)) & (F.col("v") >= lower(guess + F.lit(1))), guess + F.lit(1))
        .otherwise(guess)
    )
    counts = values.groupBy(fixed.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    all_bins = all_bins.where(lo.isNotNull() & ((hi > lo) | (F.col("bin") == 1)))
    out = all_bins.join(counts, "bin", "left").select(
        "bin",
        F.when(hi == lo, lo).otherwise(lower(F.col("bin"))).alias("lower"),
        F.when(hi == lo, hi).otherwise(lo + F.col("bin").cast("double") * w).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
    return out.orderBy("bin")
