"""Data-quality findings on the raw feed: conflicting versions, lost orders, quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.config import COUNTRY_ALIASES, MAX_QUANTITY, MIN_QUANTITY, ON_TIME_DAYS
from cartwright.functions import parse_date, parse_percent, standardize_country, standardize_status, utc_date
from cartwright.operators.cleaning import is_valid_sale


def _differs(c: str) -> Column:
    """True when a column's values are not all equal within a group (NULL equals NULL, differs from values)."""
    col = F.col(c)
    mixed_null = (F.count_if(col.isNull()) > 0) & (F.count(col) > 0)
    return mixed_null | F.coalesce(F.min(col) != F.max(col), F.lit(False))


def conflicting_versions(df: DataFrame, key: str) -> DataFrame:
    """Per repeated key: rows ``n``, distinct rows ``versions`` and the columns whose values differ.

    Exact copies collapse in a first aggregation over all columns, so both steps
    combine partially before their shuffles and no group is ever collected.
    """
    others = [c for c in df.columns if c != key]
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    flags = [_differs(c).alias(f"_d_{i}") for i, c in enumerate(others)]
    per_key = copies.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("n"), F.count(F.lit(1)).alias("versions"), *flags
    )
    names = F.array(*[F.when(F.col(f"_d_{i}"), F.lit(c)) for i, c in enumerate(others)])
    return per_key.where(F.col("n") > 1).select(
        key, "n", F.col("versions").cast("bigint"), F.filter(names, lambda x: x.isNotNull()).alias("differing_columns")
    )


def conflicting_product_versions(products: DataFrame) -> DataFrame:
    """Catalogue ids listed more than once with differing rows: rows, price spread, categories."""
    versions = conflicting_versions(products, "product_id").where(F.col("versions") > 1).select("product_id", "n")
    prices = products.groupBy("product_id").agg(
        F.min("base_price").alias("min_base_price"), F.max("base_price").alias("max_base_price")
    )
    # Distinct categories first, so each id carries only its few labels into the list.
    cats = (
        products.where(F.col("category").isNotNull())
        .select("product_id", "category")
        .distinct()
        .groupBy("product_id")
        .agg(F.array_sort(F.collect_list("category")).alias("categories"))
    )
    out = versions.join(prices, "product_id", "left").join(cats, "product_id", "left")
    return out.select(
        "product_id",
        "n",
        "min_base_price",
        "max_base_price",
        F.coalesce(F.col("categories"), F.array().cast("array<string>")).alias("categories"),
    )


def orders_lost_to_dedup_order(
    raw: DataFrame, clean: DataFrame, min_qty: int = MIN_QUANTITY, max_qty: int = MAX_QUANTITY
) -> DataFrame:
    """Orders whose surviving row is invalid although another raw version is valid."""
    valid_raw = (
        raw.where(is_valid_sale(min_qty, max_qty)).groupBy("order_id").agg(F.count(F.lit(1)).alias("valid_versions"))
    )
    lost = clean.where(~is_valid_sale(min_qty, max_qty)).select(
        "order_id", F.col("quantity").alias("survivor_quantity"), F.col("unit_price").alias("survivor_unit_price")
    )
    joined = lost.join(valid_raw, lost["order_id"].eqNullSafe(valid_raw["order_id"]), "inner")
    return joined.select(lost["order_id"], "survivor_quantity", "survivor_unit_price", "valid_versions")


def _ordering_fields(df: DataFrame, skip: Sequence[str]) -> list[Column]:
    fields: list[Column] = []
    for i, c in enumerate([c for c in df.columns if c not in skip]):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return fields


def order_status_changes(raw: DataFrame) -> DataFrame:
    """(first, last) standardized status pairs of repeated orders, with how many orders show each.

    First and last versions come from one aggregation: the minimum of a struct led
    by ``ingested_at`` (first) or by its negation (last), ties broken by the other
    columns in table order with NULLs last.
    """
    ties = _ordering_fields(raw, ["order_id", "ingested_at"])
    micros = F.unix_micros("ingested_at")
    first = F.min(F.struct(micros.alias("t"), *ties, F.col("status").alias("s")))
    last = F.min(F.struct((-micros).alias("t"), *ties, F.col("status").alias("s")))
    per_order = raw.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), first.alias("first"), last.alias("last")
    )
    pairs = per_order.where(F.col("n") > 1).select(
        standardize_status(F.col("first.s")).alias("first_status"),
        standardize_status(F.col("last.s")).alias("last_status"),
    )
    return pairs.groupBy("first_status", "last_status").agg(F.count(F.lit(1)).alias("orders"))


CANONICAL_COUNTRIES = tuple(COUNTRY_ALIASES)


def quarantine_reasons(
    raw: DataFrame, products: DataFrame, min_qty: int = MIN_QUANTITY, max_qty: int = MAX_QUANTITY
) -> DataFrame:
    """Every raw order row with ``reasons``: the sorted distinct codes of the checks it fails.

    Codes: missing_date, bad_date, bad_quantity, bad_price, bad_discount,
    unknown_country, unknown_product. Rows that pass everything get an empty array.

    The distinct product ids are the hashed side of the join, so that order rows
    stream past them and no task has to sort the orders of a popular product.
    """
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    tagged = raw.join(known.hint("shuffle_hash"), "product_id", "left").select(*raw.columns, "_known")
    d, q, p, t = F.col("order_date"), F.col("quantity"), F.col("unit_price"), F.col("discount_pct")
    missing_date = d.isNull() | (d == "")
    checks = [
        ("missing_date", missing_date),
        ("bad_date", ~missing_date & parse_date(d).isNull()),
        ("bad_quantity", ~F.coalesce(q.between(min_qty, max_qty), F.lit(False))),
        ("bad_price", ~F.coalesce(p > 0, F.lit(False))),
        ("bad_discount", t.isNotNull() & (t != "") & parse_percent(t).isNull()),
        ("unknown_country", ~F.coalesce(standardize_country("country").isin(list(CANONICAL_COUNTRIES)), F.lit(False))),
        ("unknown_product", F.col("product_id").isNull() | F.col("_known").isNull()),
    ]
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])
    reasons = F.array_sort(F.filter(codes, lambda x: x.isNotNull()))
    return tagged.select(*raw.columns, reasons.alias("reasons"))


def late_arrival_profile(raw: DataFrame, late_after_days: int = ON_TIME_DAYS) -> DataFrame:
    """Per UTC arrival month: arrivals, undated rows, rows late by more than the limit and the longest delay."""
    arrived = utc_date("ingested_at")
    dt = parse_date("order_date")
    delay = F.datediff(arrived, dt)
    rows = raw.select(F.date_format(arrived, "yyyy-MM").alias("arrival_month"), dt.alias("_dt"), delay.alias("_delay"))
    return rows.groupBy("arrival_month").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(F.col("_dt").isNull()).alias("undated"),
        F.count_if(F.col("_delay") > late_after_days).alias("late_rows"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


def unmapped_country_spellings(clean: DataFrame, canonical: Sequence[str] = CANONICAL_COUNTRIES) -> DataFrame:
    """Raw country spellings the alias list leaves unmapped, with their order counts."""
    c = F.col("country_clean")
    kept = clean.where(c.isNull() | ~c.isin(list(canonical)))
    return kept.groupBy("country").agg(F.count(F.lit(1)).alias("orders"))
