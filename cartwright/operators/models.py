"""Learned views of the sales: product segments, revenue forecasts, order anomalies, spelling classifier.

All statistics are Spark aggregates (regression sums, approximate medians) over
groups whose size is bounded by the calendar or the catalogue, never by the
order count; order-level scoring is a join with per-product statistics.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.config import COUNTRY_ALIASES
from cartwright.functions import line_revenue

MONEY = "decimal(38,2)"


# -- price and volume segments ------------------------------------------------------


def price_volume_segments(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Each catalogued product as cheap or premium and as a fast or slow mover.

    List price is the smallest non-NULL base_price of the id; units and revenue
    come from valid sales (0 when unsold). Prices at or below the median list
    price are cheap, above it premium (unknown without a price); products selling
    at least the median units are fast movers. Medians are approximate
    percentiles over products, taken as scalar subqueries.
    """
    sold = valid.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"), F.sum(line_revenue()).cast(MONEY).alias("revenue")
    )
    catalogue = products.groupBy("product_id").agg(F.min("base_price").alias("list_price"))
    rows = catalogue.join(sold, "product_id", "left").select(
        "product_id",
        "list_price",
        F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
    )
    median_price = rows.select(F.percentile_approx("list_price", 0.5, 10_000)).scalar()
    median_units = rows.select(F.percentile_approx("units_sold", 0.5, 10_000)).scalar()
    price_segment = (
        F.when(F.col("list_price").isNull(), "unknown").when(F.col("list_price") <= median_price, "cheap").otherwise("premium")
    )
    volume_segment = F.when(F.col("units_sold") >= median_units, "fast mover").otherwise("slow mover")
    return rows.withColumns({"price_segment": price_segment, "volume_segment": volume_segment}).withColumn(
        "segment", F.concat_ws(" ", "price_segment", "volume_segment")
    )


# -- monthly revenue forecast ---------------------------------------------------------


def _month_index(month: Column) -> Column:
    return F.substring(month, 1, 4).cast("int") * F.lit(12) + F.substring(month, 6, 2).cast("int") - F.lit(1)


def _index_month(idx: Column) -> Column:
    year = F.floor(idx / 12).cast("int")
    month = (idx % 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def _join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL (NULL categories are a group of their own)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def monthly_history(enriched: DataFrame, key: str = "category") -> DataFrame:
    """Revenue per key and month index, months without sales filled with 0 between the key's first and last month."""
    dated = enriched.where(F.col("order_dt").isNotNull())
    monthly = dated.groupBy(key, _month_index(F.date_format("order_dt", "yyyy-MM")).alias("idx")).agg(
        F.sum("revenue").cast(MONEY).alias("revenue")
    )
    span = monthly.groupBy(key).agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    spine = span.select(key, F.explode(F.sequence("lo", "hi")).alias("idx"))
    return _join_keys(spine, monthly, [key, "idx"], "left").withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY))


def seasonal_trend_forecast(history: DataFrame, key: str = "category", horizon: int = 3) -> DataFrame:
    """Forecast the ``horizon`` months after the last month of ``history`` per key.

    Model: a least-squares linear trend over the month index times a seasonal
    factor per calendar month (revenue over trend for that month across the
    years seen, 1 when undefined). Forecasts are floored at 0.
    """
    y = F.col("revenue").cast("double")
    x = F.col("idx").cast("double")
    fit = history.groupBy(key).agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.avg(y).alias("mean"),
        F.count(F.lit(1)).alias("history_months"),
    )
    trend = F.coalesce(F.col("intercept") + F.col("slope") * x, F.col("mean"))
    fitted = _join_keys(history, fit, [key]).withColumn("trend", trend)
    season = fitted.groupBy(key, (F.col("idx") % 12).alias("moy")).agg(
        F.when(F.sum("trend") > 0, F.sum(y) / F.sum("trend")).otherwise(F.lit(1.0)).alias("factor")
    )
    last = history.select(F.max("idx")).scalar()
    ahead = fit.select(
        key, "slope", "intercept", "mean", "history_months", F.explode(F.sequence(last + 1, last + horizon)).alias("idx")
    ).withColumn("moy", F.col("idx") % 12)
    out = _join_keys(ahead, season, [key, "moy"], "left")
    point = (F.coalesce(F.col("intercept") + F.col("slope") * F.col("idx"), F.col("mean"))) * F.coalesce(F.col("factor"), F.lit(1.0))
    return out.select(
        key,
        _index_month(F.col("idx")).alias("month"),
        F.greatest(point, F.lit(0.0)).cast(MONEY).alias("forecast_revenue"),
        "history_months",
    )


# -- order anomalies -----------------------------------------------------------------


#: Spread of log prices within a product, before its own orders say more.
USUAL_PRICE_SPREAD = 0.1


def _robust_stats(df: DataFrame, keys: list[str], col: str, prefix: str) -> DataFrame:
    """Per key: median, count, median absolute deviation and mean absolute deviation of ``col``.

    Rows are first counted per key and value, so a product with very many orders is small
    before its values are brought together.
    """
    values = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("n"))
    med = values.groupBy(*keys).agg(F.percentile(col, 0.5, F.col("n")).alias(f"{prefix}_median"), F.sum("n").alias(f"{prefix}_n"))
    away = F.abs(F.col(col) - F.col(f"{prefix}_median"))
    mad = values.join(med, keys).groupBy(*keys).agg(
        F.percentile(away, 0.5, F.col("n")).alias(f"{prefix}_mad"), (F.sum(away * F.col("n")) / F.sum("n")).alias(f"{prefix}_meandev")
    )
    return med.join(mad, keys)


def flag_order_anomalies(orders: DataFrame, threshold: float = 6.0, prior_orders: int = 30) -> DataFrame:
    """Orders whose quantity or unit price is far from what is normal for their product.

    Quantities are heavy-tailed (mostly 1-10, some up to 100), so both measures
    are compared on a log scale: log(1 + quantity) and log(unit price). Normal is
    the product's approximate median; spread is the median absolute deviation
    (mean absolute deviation when that is 0, never below 0.05). The robust score
    is 0.6745 * |x - median| / spread and scores above ``threshold`` flag the
    order. What is normal for a product is blended with what is normal over all
    orders as if ``prior_orders`` further orders had shown it, so products with few
    orders are scored too. Zero, negative and missing quantities or prices are flagged
    as invalid without scoring.
    """
    lq = F.log1p(F.col("quantity").cast("double"))
    lp = F.log(F.col("unit_price").cast("double"))
    ok = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & (F.col("quantity") > 0) & (F.col("unit_price") > 0)
    base = orders.where(ok).select("product_id", lq.alias("q"), lp.alias("p"))
    per_product = _robust_stats(base, ["product_id"], "q", "q").join(_robust_stats(base, ["product_id"], "p", "p"), "product_id")
    overall = base.select(F.percentile_approx("q", 0.5, 1_000)).scalar()
    overall_dev = base.select(F.percentile_approx(F.abs(F.col("q") - overall), 0.5, 1_000)).scalar()

    def spread(prefix: str) -> Column:
        raw = F.when(F.col(f"{prefix}_mad") > 0, F.col(f"{prefix}_mad")).otherwise(F.col(f"{prefix}_meandev"))
        return F.greatest(raw, F.lit(0.05))

    joined = orders.join(per_product, "product_id", "left")
    orders_seen = F.greatest(F.coalesce(F.col("q_n"), F.lit(0)) - 2, F.lit(0))  # two orders can't tell which of them is odd

    def blended(own: Column, usual: Column) -> Column:
        return (orders_seen * F.coalesce(own, F.lit(0.0)) + prior_orders * usual) / (orders_seen + prior_orders)

    q_med = blended(F.col("q_median"), overall)
    q_score = F.lit(0.6745) * F.abs(lq - q_med) / blended(spread("q"), F.greatest(overall_dev, F.lit(0.05)))
    p_score = F.lit(0.6745) * F.abs(lp - F.col("p_median")) / blended(spread("p"), F.lit(USUAL_PRICE_SPREAD))
    invalid = ~F.coalesce(ok, F.lit(False))
    reason = (
        F.when(invalid, "invalid_value")
        .when(q_score > threshold, F.when(lq > q_med, "bulk_quantity").otherwise("low_quantity"))
        .when(p_score > threshold, "price_outlier")
    )
    out = joined.select(
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        F.round(F.expm1(q_med), 2).alias("expected_quantity"),
        F.when(~invalid, q_score).alias("quantity_score"),
        F.round(F.exp(F.col("p_median")), 2).alias("expected_unit_price"),
        F.when(~invalid, p_score).alias("price_score"),
        reason.alias("reason"),
    )
    return out.where(F.col("reason").isNotNull())


# -- country spelling classifier -------------------------------------------------------

CANONICAL = tuple(COUNTRY_ALIASES)
ALL_ALIASES = tuple(a for spellings in COUNTRY_ALIASES.values() for a in spellings)


def spelling_training_rows(orders: DataFrame) -> DataFrame:
    """Distinct raw spellings the alias list maps, labelled with their country and weighted by orders."""
    mapped = orders.where(F.lower("country").isin(list(ALL_ALIASES)))
    return mapped.groupBy("country", "country_clean").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def spelling_features() -> list:
    """Transformers from the ``country`` spelling to hashed character 1- to 3-gram features."""
    stages = [
        SQLTransformer(statement="SELECT *, " + _TEXT + " AS text FROM __THIS__"),
        RegexTokenizer(inputCol="text", outputCol="chars", pattern="", gaps=True, toLowercase=False, minTokenLength=1),
    ]
    for n in (1, 2, 3):
        stages.append(NGram(n=n, inputCol="chars", outputCol=f"g{n}"))
    stages.append(SQLTransformer(statement="SELECT *, concat(g1, g2, g3) AS grams FROM __THIS__"))
    stages.append(HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 12, binary=True))
    return stages


# Spelling as the classifier sees it: trimmed, lower-case, with word boundaries marked.
_TEXT = "concat('^', lower(trim(coalesce(country, ''))), '$')"


def train_spelling_classifier(orders: DataFrame) -> tuple[PipelineModel, list[str]]:
    """Fit multinomial logistic regression on the spellings the alias list maps.

    The training set is the distinct mapped spellings (tens of rows however large
    the feed), weighted by how many orders use each.
    """
    rows = spelling_training_rows(orders)
    indexer = StringIndexer(inputCol="country_clean", outputCol="label").fit(rows)
    featurize = Pipeline(stages=spelling_features()).fit(rows)
    train = indexer.transform(featurize.transform(rows))
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=200, regParam=0.01)
    model = PipelineModel(stages=[*featurize.stages, lr.fit(train)])
    return model, list(indexer.labels)


def classify_spellings(
    model: PipelineModel,
    labels: list[str],
    spellings: DataFrame,
    training: DataFrame,
    min_probability: float = 0.5,
    max_edits: int = 2,
) -> DataFrame:
    """Predicted canonical country for each ``country`` spelling, with its probability.

    A prediction stands only when the spelling is also within ``max_edits``
    character edits (trimmed, lower-case) of a training spelling of the predicted
    country, found by an equi-join on that country; otherwise, and for blank
    spellings or low probabilities, the answer is 'unknown'. ``nearest_spelling``
    and ``edits`` show the evidence. Training spellings, trimmed and lower-cased,
    are entries of the alias lists, so each candidate meets at most as many
    spellings as its country has aliases.
    """
    scored = IndexToString(inputCol="prediction", outputCol="_predicted", labels=labels).transform(model.transform(spellings))
    prob = F.array_max(vector_to_array("probability"))
    norm = F.lower(F.trim(F.coalesce("country", F.lit(""))))
    cand = scored.select(*spellings.columns, F.col("_predicted"), prob.alias("_prob"), norm.alias("_norm"))
    known = training.select(
        F.col("country_clean").alias("_predicted"), F.lower(F.trim("country")).alias("_known")
    ).distinct()
    paired = cand.join(known, "_predicted", "left").withColumn("_edits", F.levenshtein("_norm", "_known"))
    best = paired.groupBy(*spellings.columns, "_predicted", "_prob", "_norm").agg(
        F.min(F.struct("_edits", "_known")).alias("_best")
    )
    edits = F.col("_best._edits")
    accept = (F.col("_norm") != "") & (F.col("_prob") >= min_probability) & (edits <= max_edits)
    return best.select(
        *spellings.columns,
        F.when(accept, F.col("_predicted")).otherwise(F.lit("unknown")).alias("predicted_country"),
        F.when(F.col("_norm") != "", F.col("_prob")).alias("probability"),
        F.col("_best._known").alias("nearest_spelling"),
        edits.alias("edits"),
    )
