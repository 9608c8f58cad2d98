"""Cheap estimates that stay bounded in memory at any scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, keys: Sequence[str] = (), lg_k: int = 14, alias: str = "distinct") -> DataFrame:
    """Estimated number of distinct non-NULL values of ``col`` per group, as a whole number in a double.

    Uses HyperLogLog sketches (``hll_sketch_agg``): each task builds a sketch of
    at most 2^lg_k registers per group and sketches merge before and after the
    shuffle. Small groups stay in the sketch's exact coupon mode; the relative
    error for large ones is about 1.04 / sqrt(2^lg_k).
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")
    if keys:
        return df.groupBy(*keys).agg(estimate.alias(alias))
    return df.agg(estimate.alias(alias))


def heavy_hitters(df: DataFrame, col: str, min_share: float = 0.01, share_col: str = "share_pct") -> DataFrame:
    """Values of ``col`` holding at least ``min_share`` of the non-NULL rows, with their share in percent.

    Counting is a single aggregation that combines partially in every task, so a
    value holding a third of all rows reaches the shuffle as one row per task.
    The total comes from a scalar subquery over the counts, not over the rows.
    """
    rows = df.where(F.col(col).isNotNull())
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    share = F.col("_n").cast("double") * F.lit(100.0) / total.cast("double")
    return counts.where(F.col("_n") >= total * F.lit(min_share)).select(col, share.alias(share_col))


def approx_quantiles(
    df: DataFrame, col: str, keys: Sequence[str], probabilities: Sequence[float], names: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Exact row count and approximate quantiles of ``col`` per group.

    ``percentile_approx`` keeps a bounded summary per group and task and returns
    values that occur in the data; the rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx(F.col(col), list(probabilities), accuracy)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return out.select(*keys, "n_rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
