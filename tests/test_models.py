"""Learned views: held-out accuracy and brute-force checks."""

import pytest
from pyspark.sql import functions as F

from cartwright.operators import models
from cartwright.plans import inputs
from cartwright.plans import models as model_jobs
from cartwright.operators.cleaning import sales_with_products
from tests.conftest import data_dir


def _typos(word: str) -> list[str]:
    """One-edit variants (deletion, swap, doubling) of a spelling, made up for the test."""
    out = set()
    for i in range(len(word)):
        out.add(word[:i] + word[i + 1 :])
        out.add(word[:i] + word[i] + word[i:])
        if i + 1 < len(word):
            out.add(word[:i] + word[i + 1] + word[i] + word[i + 2 :])
    return sorted(v for v in out if len(v) >= 5 and v != word)


def test_spelling_classifier_held_out_typos(spark):
    clean = inputs.clean_sales(spark, data_dir("sf0.01"))
    model, labels = models.train_spelling_classifier(clean)
    training = models.spelling_training_rows(clean)
    long_aliases = {"germany": "Germany", "deutschland": "Germany", "poland": "Poland", "polska": "Poland",
                    "czechia": "Czech Republic", "austria": "Austria", "netherlands": "Netherlands",
                    "slovakia": "Slovakia", "sweden": "Sweden", "france": "France", "italy": "Italy", "spain": "Spain"}
    seen = {r[0].strip().lower() for r in training.select("country").collect()}
    cases = [(t, c) for a, c in long_aliases.items() if a in seen for t in _typos(a)]
    df = spark.createDataFrame(cases, "country string, truth string")
    got = models.classify_spellings(model, labels, df.select("country"), training).join(df, "country").collect()
    correct = sum(1 for r in got if r["predicted_country"] == r["truth"])
    assert len(got) == len(cases)
    assert correct / len(cases) >= 0.8, correct / len(cases)
    wrong = sum(1 for r in got if r["predicted_country"] not in (r["truth"], "unknown"))
    assert wrong / len(cases) <= 0.05


def test_spelling_classifier_job(spark):
    out = {r["country"]: r for r in model_jobs.country_spelling_classifier(spark, data_dir("sf0.01")).collect()}
    assert out[" de"]["predicted_country"] == "Germany" if " de" in out else True
    assert out["de "]["predicted_country"] == "Germany"
    assert out["Portugal"]["predicted_country"] == "unknown"
    assert out[None]["predicted_country"] == "unknown"


def test_anomaly_detector_finds_bulk_orders(spark):
    clean = inputs.clean_sales(spark, data_dir("sf0.01"))
    flagged = model_jobs.quantity_anomaly_detector(spark, data_dir("sf0.01"))
    bulk = clean.where(F.col("quantity").between(550, 650) & (F.col("unit_price") > 0)).select("order_id")
    caught = bulk.join(flagged.where("reason = 'bulk_quantity'"), "order_id").count()
    assert bulk.count() > 0 and caught == bulk.count()
    normal = clean.where(F.col("quantity").between(1, 10) & (F.col("unit_price") > 0) & (F.col("unit_price") < 10000))
    false_alarms = normal.select("order_id").join(flagged.where("reason IN ('bulk_quantity', 'low_quantity')"), "order_id").count()
    assert false_alarms / normal.count() < 0.01
    assert flagged.where("reason = 'invalid_value'").count() == clean.where(
        "quantity IS NULL OR unit_price IS NULL OR quantity <= 0 OR unit_price <= 0").count()


def test_forecast_backtest_beats_flat_mean(spark):
    tables = data_dir("sf0.01")
    enriched = sales_with_products(inputs.valid_sales(spark, tables), inputs.clean_products(spark, tables))
    history = models.monthly_history(enriched).cache()
    last = history.agg(F.max("idx")).first()[0]
    train = history.where(F.col("idx") <= last - 3)
    held = history.where(F.col("idx") > last - 3)
    fc = models.seasonal_trend_forecast(train, horizon=3)
    fc = fc.withColumn("idx", F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int") - 1)
    big = held.groupBy("category").agg(F.sum("revenue").alias("s")).where("s > 100000").select("category")
    joined = fc.join(held, ["category", "idx"]).join(big, "category")
    means = train.groupBy("category").agg(F.avg("revenue").alias("mean"))
    rows = joined.join(means, "category").select(
        F.abs(F.col("forecast_revenue") - F.col("revenue")).alias("e_model"),
        F.abs(F.col("mean") - F.col("revenue")).alias("e_mean")).collect()
    assert rows
    assert sum(float(r[0]) for r in rows) <= sum(float(r[1]) for r in rows)


def test_forecast_covers_every_category(spark):
    out = model_jobs.monthly_revenue_forecast(spark, data_dir("odd"))
    enriched = sales_with_products(inputs.valid_sales(spark, data_dir("odd")), inputs.clean_products(spark, data_dir("odd")))
    cats = enriched.where("order_dt IS NOT NULL").select("category").distinct().count()
    assert out.count() == 3 * cats
    assert out.where("forecast_revenue < 0").count() == 0


def test_segments(spark):
    out = model_jobs.product_price_volume_segments(spark, data_dir("odd"))
    products = inputs.raw_products(spark, data_dir("odd"))
    assert out.count() == products.select("product_id").distinct().count()
    counts = {r[0]: r[1] for r in out.groupBy("volume_segment").count().collect()}
    assert counts.get("fast mover", 0) >= counts.get("slow mover", 0) * 0.8
    assert out.where("list_price IS NULL AND price_segment <> 'unknown'").count() == 0


@pytest.mark.parametrize("orders", [5, 29, 30])
def test_wild_price_is_flagged_however_few_orders_a_product_has(spark, orders):
    rows = [(i, 1 + i // orders, 2, 10.0 + i % 3) for i in range(orders * 3)]
    rows[0] = (0, 1, 2, 90_000.0)
    sales = spark.createDataFrame(rows, "order_id long, product_id long, quantity int, unit_price double")
    flagged = models.flag_order_anomalies(sales).where("reason = 'price_outlier'").collect()
    assert [r.order_id for r in flagged] == [0]


def test_spelling_classifier_reads_orders_deduplicated_once(spark, monkeypatch):
    read = []
    train = models.train_spelling_classifier
    monkeypatch.setattr(models, "train_spelling_classifier", lambda orders: read.append(orders) or train(orders))
    model_jobs.country_spelling_classifier(spark, data_dir("sf0.001"))
    assert "Window" not in read[0]._jdf.queryExecution().toString()
