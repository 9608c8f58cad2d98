"""Toxicity scores from character n-grams.

A linear classifier over the n-grams that a text contains once, twice or four times, each
scaled by its naive Bayes log-count ratio: how much likelier toxic texts are to contain it
that often than others. N-grams are hashed into a fixed number of buckets, so the model has
the same size for any corpus, and they also catch endings and spellings that a word list misses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.slices import by_size
from cartwright.sources.store import materialize

BUCKET_BITS = 20
LEVELS = (1, 2, 4)
FEATURES = len(LEVELS) << BUCKET_BITS


def ngrams(texts: list[str | None], sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram of every text, case ignored: the text's number and the n-gram's bucket."""
    gap = " " * max(sizes)  # keeps n-grams of neighbouring texts apart
    parts = [f"{gap}{(t or '').lower()}{gap}".replace("\n", " ").encode() for t in texts]
    owner = np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) for p in parts])
    letters = np.frombuffer(b"".join(parts), dtype=np.uint8).astype(np.uint32) * np.uint32(2654435761)
    rolling, found = np.zeros(len(letters), dtype=np.uint32), []
    for n in range(1, max(sizes) + 1):
        rolling = rolling[: max(0, len(letters) - n + 1)] * np.uint32(0x01000193) + letters[n - 1 :]
        if n in sizes:
            found.append((rolling ^ np.uint32(n)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate([owner[: len(f)] for f in found]), np.concatenate(found)


def features(owner: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts and their features: each bucket, with a number for every level that its count reaches."""
    pairs, counts = np.unique(owner.astype(np.int64) << BUCKET_BITS | bucket, return_counts=True)
    owner, bucket = pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)
    reached = [counts >= least for least in LEVELS]
    return np.concatenate([owner[r] for r in reached]), np.concatenate([bucket[r] | k << BUCKET_BITS for k, r in enumerate(reached)])


@dataclass
class NgramClassifier:
    """Weights by feature, zero for those that say nothing, and the intercept."""

    weights: np.ndarray
    intercept: float
    sizes: tuple[int, ...]

    def __post_init__(self) -> None:
        self.telling = self.weights.reshape(len(LEVELS), -1).any(axis=0)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each text."""
        owner, bucket = ngrams(texts, self.sizes)
        telling = np.flatnonzero(self.telling[bucket])
        owner, feature = features(owner[telling], bucket[telling])
        total = np.bincount(owner, self.weights[feature], len(texts)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def fit(row: np.ndarray, col: np.ndarray, labels: np.ndarray, ratio: np.ndarray, ridge: float = 1e-3, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression by accelerated gradient steps.

    Text ``row[k]`` has column ``col[k]``, whose value is its log-count ratio.
    """
    value = ratio[col]
    w, previous, b, b_previous, turn = np.zeros(len(ratio)), np.zeros(len(ratio)), 0.0, 0.0, 1.0
    ahead, b_ahead = w, b
    step = 4 / (np.sum(value**2) / len(labels) * 0.25 + ridge) / 4
    for _ in range(rounds):
        total = np.bincount(row, value * ahead[col], len(labels)) + b_ahead
        error = 1 / (1 + np.exp(-np.clip(total, -50, 50))) - labels
        w = ahead - step * (np.bincount(col, value * error[row], len(ratio)) / len(labels) + ridge * ahead)
        b = b_ahead - step * error.mean()
        following = (1 + np.sqrt(1 + 4 * turn * turn)) / 2
        ahead, b_ahead = w + (turn - 1) / following * (w - previous), b + (turn - 1) / following * (b - b_previous)
        previous, b_previous, turn = w, b, following
    return w, float(b)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_per_label: int) -> DataFrame:
    """doc_id, text and label of at most ``most_per_label`` documents with each label, picked by a hash of doc_id."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    picked = [known.where(F.col("label") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_label) for x in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")  # at most twice most_per_label rows


def telling_features(sample: DataFrame, texts: tuple[int, int], sizes: tuple[int, ...], most_features: int) -> tuple[np.ndarray, np.ndarray]:
    """The features that tell the labels apart best, in order, and their log-count ratios.

    ``texts`` are the numbers of texts with label 0 and 1. Tasks add up their texts before they
    are shuffled, and only ``most_features`` rows leave Spark.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, FEATURES), dtype=np.int32)
        for batch in batches:
            for part in by_size(batch):
                owner, found = features(*ngrams(part["text"].to_pylist(), sizes))
                label = part["label"].to_numpy()[owner]
                for x in (0, 1):
                    counts[x] += np.bincount(found[label == x], minlength=FEATURES).astype(np.int32)
        found = np.flatnonzero(counts.any(axis=0))
        for low in range(0, len(found), 100_000):
            part = found[low : low + 100_000]
            yield pa.record_batch({"feature": pa.array(part.astype(np.int32)), "outside": pa.array(counts[0][part]), "inside": pa.array(counts[1][part])})

    counts = sample.mapInArrow(count, "feature int, outside int, inside int").groupBy("feature")
    counts = counts.agg((F.sum("outside") + 1).alias("outside"), (F.sum("inside") + 1).alias("inside"))
    ratio = F.log(F.col("inside") / (texts[1] + 2)) - F.log(F.col("outside") / (texts[0] + 2))
    strength = F.abs("ratio") * F.sqrt(F.when(F.col("ratio") > 0, F.col("inside")).otherwise(F.col("outside") / 10))
    best = counts.withColumn("ratio", ratio).orderBy(strength.desc(), "feature").limit(most_features).select("feature", "ratio").toArrow()
    best = best.sort_by("feature")
    return best["feature"].to_numpy().astype(np.int64), best["ratio"].to_numpy()


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", sizes: tuple[int, ...] = (4, 6), most_per_label: int = 1500, most_features: int = 20_000) -> NgramClassifier:
    """Fit the classifier to labelled documents.

    ``most_per_label`` bounds the documents used of each label. Spark counts their n-grams; the
    regression then sees which of the ``most_features`` most telling ones each text has, so its
    memory doesn't depend on the length of texts. Rows without a label are ignored, and a
    document that carries both labels counts once for each. Without any text of one of the
    labels the classifier answers label 1's smoothed share for every text.
    """
    sample = materialize(labelled_sample(docs, labels, label, most_per_label), docs.sparkSession, "labelled_texts")
    texts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    zeros, ones = texts.get(0, 0), texts.get(1, 0)
    weights = np.zeros(FEATURES, dtype=np.float32)
    if not zeros or not ones:
        return NgramClassifier(weights, float(np.log((ones + 1) / (zeros + 1))), sizes)
    telling, ratio = telling_features(sample, (zeros, ones), sizes, most_features)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = np.full(FEATURES, -1, dtype=np.int32)
        column[telling] = np.arange(len(telling))
        for batch in batches:
            for part in by_size(batch):
                owner, found = features(*ngrams(part["text"].to_pylist(), sizes))
                use = np.flatnonzero(column[found] >= 0)
                use = use[np.lexsort((column[found[use]], owner[use]))]
                ends = np.searchsorted(owner[use], np.arange(len(part)), side="right")
                kept = np.split(column[found[use]].astype("<u4"), ends[:-1])
                yield pa.record_batch({"label": part["label"], "columns": pa.array([x.tobytes() for x in kept], pa.binary())})

    rows = sample.mapInArrow(keep, "label int, columns binary").toArrow()  # at most twice most_per_label rows
    found = sorted(zip(rows["columns"].to_pylist(), rows["label"].to_pylist(), strict=True))  # the order of rows doesn't matter
    row = np.repeat(np.arange(len(found)), [len(x) // 4 for x, _ in found])
    col = np.frombuffer(b"".join(x for x, _ in found), dtype="<u4").astype(np.int64)
    w, intercept = fit(row, col, np.array([y for _, y in found], dtype=np.int64), ratio)
    weights[telling] = w * ratio
    return NgramClassifier(weights, intercept, sizes)


def scorer(docs: DataFrame, model: NgramClassifier) -> Callable[[Column], Column]:
    """A column function giving the score of a text; NULL and empty texts get the intercept's."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        batch = pa.record_batch({"text": pa.array(texts, pa.string(), from_pandas=True)})
        parts = [shared.value.score(part["text"].to_pylist()) for part in by_size(batch)]
        return pd.Series(np.concatenate([np.zeros(0), *parts]))

    return toxicity
