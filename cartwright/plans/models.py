"""Jobs built on learned or fitted views of the sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.operators import models
from cartwright.operators.cleaning import sales_with_products
from cartwright.operators.quality import unmapped_country_spellings
from cartwright.plans import inputs
from cartwright.sources.store import materialize


def product_price_volume_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued products as cheap or premium and fast or slow movers."""
    return models.price_volume_segments(inputs.valid_sales(spark, tables_dir), inputs.raw_products(spark, tables_dir))


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str, horizon: int = 3) -> DataFrame:
    """Revenue forecast per category for the ``horizon`` months after the data ends."""
    enriched = sales_with_products(inputs.valid_sales(spark, tables_dir), inputs.clean_products(spark, tables_dir))
    return models.seasonal_trend_forecast(models.monthly_history(enriched), horizon=horizon)


def quantity_anomaly_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized orders whose quantity or price is abnormal for their product."""
    return models.flag_order_anomalies(inputs.clean_sales(spark, tables_dir))


def country_spelling_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmapped country spellings with order counts and the country a classifier trained on mapped spellings suggests."""
    # Training and prediction read the spellings many times, so orders are deduplicated once and only these columns stored.
    spellings = inputs.clean_sales(spark, tables_dir).select("country", "country_clean")
    clean = materialize(spellings, spark, "country_spellings")
    model, labels = models.train_spelling_classifier(clean)
    training = models.spelling_training_rows(clean)
    return models.classify_spellings(model, labels, unmapped_country_spellings(clean), training)
