"""How the make-up of the order feed changes from month to month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions import utc_date

TEXT_COLUMNS = ("order_date", "country", "status", "discount_pct")


def shape_counts(raw: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Rows per UTC arrival month, column and shape: the value with every digit replaced by 9, or NULL.

    Rows that look alike in all columns are counted together first, so the feed itself is
    shuffled only once and pre-aggregated.
    """
    month = F.date_format(utc_date("ingested_at"), "yyyy-MM").alias("arrival_month")
    alike = raw.groupBy(month, *[F.regexp_replace(c, "[0-9]", "9").alias(c) for c in columns]).count()
    shapes = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("shape")) for c in columns])
    return alike.select("arrival_month", "count", F.inline(shapes)).groupBy("arrival_month", "column_name", "shape").agg(F.sum("count").alias("n"))


def drift_by_month(counts: DataFrame) -> DataFrame:
    """New shapes of each month, and how far its mix lies from that of the latest earlier month.

    ``counts`` is what ``shape_counts`` returns. Each month's shares are set against the
    following month's by adding them there with a minus sign, so NULL shapes need no join.
    """
    arrivals = counts.groupBy("column_name", "arrival_month").agg(F.sum("n").alias("arrivals"))  # calendar-sized
    months = arrivals.selectExpr(
        "*",
        "lead(arrival_month) OVER (PARTITION BY column_name ORDER BY arrival_month) AS following",
        "lag(arrival_month) OVER (PARTITION BY column_name ORDER BY arrival_month) IS NULL AS is_first",
    )
    share = F.col("n") / F.col("arrivals")
    sides = F.array(
        F.struct(F.col("arrival_month").alias("month"), share.alias("share")),
        F.struct(F.col("following").alias("month"), (-share).alias("share")),
    )
    shares = counts.join(months, ["column_name", "arrival_month"]).select("column_name", "shape", F.inline(sides)).where("month is not null")
    apart = shares.groupBy("month", "column_name", "shape").agg(F.abs(F.sum("share")).alias("difference"))
    drift = apart.groupBy(F.col("month").alias("arrival_month"), "column_name").agg((F.sum("difference") / 2).alias("drift"))
    first_seen = counts.groupBy("column_name", "shape").agg(F.min("arrival_month").alias("arrival_month"))
    new = first_seen.groupBy("column_name", "arrival_month").agg(F.count(F.lit(1)).alias("new_shapes"))
    keys = ["column_name", "arrival_month"]
    return months.join(new, keys, "left").join(drift, keys).select(
        "arrival_month",
        "column_name",
        "arrivals",
        F.coalesce("new_shapes", F.lit(0)).alias("new_shapes"),
        F.when(~F.col("is_first"), F.col("drift")).alias("drift"),
    )
