"""Statistical operators: iterative outlier trimming and least-squares fits."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TrimResult:
    rounds: int
    kept_rows: int
    removed_rows: int
    lower_bound: float | None
    upper_bound: float | None


def three_sigma_trim(df: DataFrame, col: str, k: int = 3) -> TrimResult:
    """Repeatedly drop integer values farther than ``k`` population standard deviations from the mean.

    The column is first reduced to (value, count) pairs by one distributed
    aggregation; each round then sums count, value and value squared over the
    kept interval, exactly, as decimals. The cut is exact too: with n rows, sum
    S1, sum of squares S2 and D = n*S2 - S1^2, value v is kept when
    (n*v - S1)^2 <= k^2 * D, decided in integer arithmetic on the driver from
    the three sums. Rounds stop after the first that removes nothing.
    """
    values = df.select(F.col(col).cast("bigint").alias("v")).where(F.col("v").isNotNull())
    hist = values.groupBy("v").agg(F.count(F.lit(1)).alias("c")).persist()
    try:
        total = None
        lo = hi = None
        rounds = 0
        mean = sd = None
        while True:
            kept = hist if lo is None else hist.where(F.col("v").between(lo, hi))
            row = kept.agg(
                F.sum("c").alias("n"),
                F.sum(F.col("v").cast("decimal(38,0)") * F.col("c")).alias("s1"),
                F.sum(F.col("v").cast("decimal(38,0)") * F.col("v") * F.col("c")).alias("s2"),
                F.min("v").alias("vmin"),
                F.max("v").alias("vmax"),
            ).first()
            n = int(row["n"] or 0)
            if total is None:
                total = n
            if n == 0:
                return TrimResult(rounds, 0, total, None, None)
            s1, s2 = int(row["s1"]), int(row["s2"])
            d = n * s2 - s1 * s1
            r = math.isqrt(k * k * d)
            # Kept integers v satisfy |n*v - s1| <= r.
            new_lo = -((r - s1) // n)
            new_hi = (s1 + r) // n
            mean = Fraction(s1, n)
            sd = math.sqrt(Fraction(d, n * n))
            if new_lo <= int(row["vmin"]) and new_hi >= int(row["vmax"]):
                return TrimResult(rounds, n, total - n, float(mean) - k * sd, float(mean) + k * sd)
            # Values removed earlier stay removed, so the kept interval only shrinks.
            lo = new_lo if lo is None else max(lo, new_lo)
            hi = new_hi if hi is None else min(hi, new_hi)
            rounds += 1
    finally:
        hist.unpersist()


def least_squares_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares of ``y`` on ``x`` over rows with both present: n, slope, intercept, r2.

    Built-in regression aggregates combine partially per task. slope, intercept
    and r2 are NULL for fewer than two rows or a constant ``x``.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    out = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(ys, xs).alias("slope"),
        F.regr_intercept(ys, xs).alias("intercept"),
        F.regr_r2(ys, xs).alias("r2"),
        F.var_pop(xs).alias("_vx"),
    )
    fit = (F.col("n") >= 2) & (F.col("_vx") > 0)
    return out.select(
        "n",
        F.when(fit, F.col("slope")).alias("slope"),
        F.when(fit, F.col("intercept")).alias("intercept"),
        F.when(fit, F.col("r2")).alias("r2"),
    )
