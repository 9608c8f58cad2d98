"""Quality scores from a handful of statistics of each text.

Good and poor texts each get a normal distribution over transformed statistics: how long the
text is and how much of it is capitals, symbols, repeated words and so on. The covariances are
shrunk towards their mean and the identity, so small or constant samples stay usable, and a
score compares the two densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.sources.store import materialize

STATISTICS = ("words", "capitals", "symbols", "word_length", "repeats", "variety", "pauses", "digits", "lines")
_CLASS = np.zeros(128, dtype=np.uint8)
_CLASS[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ",."]] = 1
_CLASS[[ord(c) for c in ",."]] = 2
_CLASS[ord("0") : ord("9") + 1] = 3
_CLASS[ord("A") : ord("Z") + 1] = 4
_CLASS[ord("a") : ord("z") + 1] = 5
_CLASS[ord("\n")] = 6


def statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS``: logarithms of counts, square roots of shares. NULL counts as empty."""
    text = text or ""
    words = text.split()
    letters = np.frombuffer(text.encode(), dtype=np.uint8)
    _, symbols, pauses, digits, capitals, small, lines = np.bincount(_CLASS[letters[letters < 128]], minlength=7).tolist()
    count = len(words)
    repeats = sum(map(str.__eq__, words, words[1:]))
    root = lambda part, whole: (part / max(whole, 1)) ** 0.5
    ratio = lambda a, b: float(np.log((a + 1) / (b + 1)))
    return [
        float(np.log1p(count)), root(capitals, capitals + small), root(symbols, len(text)), ratio(len(text), count),
        root(repeats, count), ratio(len(set(words)), count), root(pauses, count), root(digits, len(text)), ratio(lines, count),
    ]


@dataclass
class QuadraticDiscriminant:
    """Scale of the statistics, and mean, Cholesky factor and log prior for labels 0 and 1."""

    center: np.ndarray
    scale: np.ndarray
    classes: list[tuple[np.ndarray, np.ndarray, float]]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        standard = (rows - self.center) / self.scale
        density = []
        for mean, factor, prior in self.classes:
            apart = np.linalg.solve(factor, (standard - mean).T)
            density.append(prior - np.log(np.diag(factor)).sum() - 0.5 * (apart**2).sum(axis=0))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(counts: np.ndarray, means: np.ndarray, covariances: np.ndarray, shrinkage: float = 0.5, ridge: float = 0.01) -> QuadraticDiscriminant:
    """Build the classifier from the two labels' counts, means and covariances.

    A label without rows takes the other's distribution, so that only the prior speaks.
    """
    if counts.sum() == 0:
        means, covariances = np.zeros_like(means), np.stack([np.eye(means.shape[1])] * 2)
    elif (counts == 0).any():
        seen = int(counts.argmax())
        means, covariances = np.stack([means[seen]] * 2), np.stack([covariances[seen]] * 2)
    share = (counts + 1) / (counts.sum() + 2)
    center = share @ means
    within = np.tensordot(share, covariances, 1)
    scale = np.sqrt(np.diag(within) + share @ (means - center) ** 2) + 1e-6
    classes = []
    for k in (0, 1):
        shrunk = ((1 - shrinkage) * covariances[k] + shrinkage * within) / np.outer(scale, scale) + ridge * np.eye(len(scale))
        classes.append(((means[k] - center) / scale, np.linalg.cholesky(shrunk), float(np.log(share[k]))))
    return QuadraticDiscriminant(center, scale, classes)


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """doc_id and the probability of label 1 for each row of ``docs``.

    ``labels`` has doc_id and the label, 0 or 1; other values are ignored. Texts are read
    once: their statistics are stored, summed up over every labelled document and then
    scored. NULL texts count as empty, repeated rows are kept, other columns are ignored,
    an empty table gives no rows.
    """

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    measured = materialize(docs.select("doc_id", measure("text").alias("x")), docs.sparkSession, "text_statistics")
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    n = len(STATISTICS)
    x = [F.col("x")[i] for i in range(n)]
    pairs = [(i, j) for i in range(n) for j in range(i + 1)]
    sums = measured.join(known, "doc_id").groupBy("label").agg(F.count("*"), *[F.avg(c) for c in x], *[F.covar_pop(x[i], x[j]) for i, j in pairs])
    counts, means, covariances = np.zeros(2), np.zeros((2, n)), np.zeros((2, n, n))
    for k, count, *values in sums.collect():  # one row per label
        counts[k], means[k] = count, values[:n]
        for (i, j), v in zip(pairs, values[n:], strict=True):
            covariances[k, i, j] = covariances[k, j, i] = v
    model = fit(counts, means, covariances)

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_numpy())) if len(rows) else np.zeros(0))

    return measured.select("doc_id", score("x").alias("score"))
