"""Choosing the latest received version of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.schemas import SALES_ORDERS

RAW_COLUMNS = SALES_ORDERS.fieldNames()


def latest_versions(rows: DataFrame, count_col: str = "record_count") -> DataFrame:
    """Per order_id, the raw row with the greatest ingested_at (ties: other columns first in
    table order, NULLs last) and the sum of ``count_col`` over the id's rows.

    One aggregation: the minimum of a struct led by the negated arrival time,
    combined partially in each task before the shuffle.
    """
    others = [c for c in RAW_COLUMNS if c not in ("order_id", "ingested_at")]
    fields = [(-F.unix_micros("ingested_at")).alias("t")]
    for i, c in enumerate(others):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    fields.append(F.col("ingested_at").alias("ingested_at"))
    picked = rows.groupBy("order_id").agg(
        F.min(F.struct(*fields)).alias("_p"), F.sum(count_col).cast("bigint").alias(count_col)
    )
    cols = {c: F.col(f"_p.v{i}") for i, c in enumerate(others)}
    cols["ingested_at"] = F.col("_p.ingested_at")
    return picked.select("order_id", *[cols[c].alias(c) for c in RAW_COLUMNS if c != "order_id"], count_col)
