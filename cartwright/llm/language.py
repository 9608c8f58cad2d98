"""The language of each text, by character models of the languages seen in labelled documents.

Each language has an interpolated Kneser-Ney model over runs of five characters. A run is a
64-bit number, the models of all languages share one sorted array of runs per length, and a
text goes to the language in which it has the lowest cross-entropy per character. Models too
large for memory stay a table of counts, and texts meet them in joins with the same result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.slices import by_size
from cartwright.sources.store import materialize

ORDER = 5
_BITS = 12  # of a character in a run; rarer scripts share codes
_DISCOUNT = 0.75


def _letter_codes() -> np.ndarray:
    """For each code point the code of its lower-case letter, or a space's."""
    codes = np.full(sys.maxunicode + 1, 32, dtype=np.int64)
    for c in range(sys.maxunicode + 1):
        if chr(c).isalpha():
            codes[c] = 33 + ord(chr(c).lower()[0]) % ((1 << _BITS) - 33)  # never a space's
    return codes


_CODES: list[np.ndarray] = []


def runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``ORDER`` characters with the number of its text, and each text's letters.

    Case is ignored and all between letters counts as one space, also around the text.
    """
    if not _CODES:
        _CODES.append(_letter_codes())
    parts = [np.frombuffer(f" {t or ''} ".encode("utf-32-le"), dtype="<u4") for t in texts]
    codes = _CODES[0][np.concatenate(parts)] if parts else np.zeros(0, dtype=np.int64)
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    letters = np.bincount(owner[codes != 32], minlength=len(parts))
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32) | (owner[1:] != owner[:-1])
    codes, owner = codes[keep], owner[keep]
    size = max(0, len(codes) - ORDER + 1)
    found = np.zeros(size, dtype=np.int64)
    for k in range(ORDER):
        found = found << _BITS | codes[k : k + size]
    inside = owner[:size] == owner[len(owner) - size :]
    return owner[:size][inside], found[inside], letters


@dataclass
class _Table:
    """Runs of one length in order, their log-probabilities by language, and what unseen ends of their beginnings cost."""

    runs: np.ndarray
    logs: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


class LanguageModels:
    """Kneser-Ney models built from ``counts``, a row per run and a column per language."""

    def __init__(self, languages: list[str], found: np.ndarray, counts: np.ndarray) -> None:
        self.languages = languages
        levels = [(found, counts.astype(np.float64))]
        for order in range(ORDER - 1, 0, -1):
            longer, seen = levels[-1]
            ends, place = np.unique(longer & ((1 << _BITS * order) - 1), return_inverse=True)
            kinds = np.zeros((len(ends), len(languages)))
            np.add.at(kinds, place, seen > 0)
            levels.append((ends, kinds))
        self.floor = np.log(1 / max(2, len(levels[-1][0])))
        self.tables: list[_Table] = []
        for order, (keys, count) in enumerate(reversed(levels), 1):
            contexts, place = np.unique(keys >> _BITS, return_inverse=True)
            total, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
            np.add.at(total, place, count)
            np.add.at(kinds, place, count > 0)
            rest = np.where(total > 0, _DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            shorter = np.exp(self._logs(keys & ((1 << _BITS * (order - 1)) - 1), order - 1))
            chance = np.maximum(count - _DISCOUNT, 0) / np.maximum(total, 1)[place] + rest[place] * shorter
            self.tables.append(_Table(keys, np.log(chance).astype(np.float32), contexts, np.log(rest).astype(np.float32)))

    def _logs(self, found: np.ndarray, order: int) -> np.ndarray:
        """Log-probability of each run's last character after the others, by language."""
        if order == 0:
            return np.full((len(found), len(self.languages)), self.floor, dtype=np.float32)
        table = self.tables[order - 1]
        if not len(table.runs):
            return self._logs(found, order - 1)
        at = np.minimum(np.searchsorted(table.runs, found), len(table.runs) - 1)
        logs = table.logs[at]
        new = np.flatnonzero(table.runs[at] != found)
        if len(new):
            unseen = found[new]
            context = np.minimum(np.searchsorted(table.contexts, unseen >> _BITS), len(table.contexts) - 1)
            known = (table.contexts[context] == unseen >> _BITS)[:, None]
            logs[new] = self._logs(unseen & ((1 << _BITS * (order - 1)) - 1), order - 1) + np.where(known, table.backoff[context], 0)
        return logs

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nats per run of each text in each language, and each text's numbers of runs and letters."""
        owner, found, letters = runs(texts)
        logs = self._logs(found, ORDER)
        size = np.bincount(owner, minlength=len(texts))
        total = np.zeros((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            total[:, k] = np.bincount(owner, logs[:, k], len(texts))
        return -total / np.maximum(size, 1)[:, None], size, letters


@dataclass
class StoredModels:
    """The same models as a stored table of ``counts`` (lang, run, n), for any number of runs."""

    languages: list[str]
    counts: DataFrame

    def logs(self, asked: DataFrame) -> DataFrame:
        """``run`` and ``logs``, an array by language, for each distinct run of ``asked``."""
        levels = [self.counts]
        for order in range(ORDER - 1, 0, -1):
            levels.append(levels[-1].groupBy("lang", _end(order).alias("run")).agg(F.count("*").alias("n")))
        spark = asked.sparkSession
        languages = spark.createDataFrame([(x,) for x in self.languages], "lang string")
        asked = materialize(asked.select("run").where("run is not null").distinct(), spark, "asked_runs")
        floor = 1 / max(2, levels[-1].select("run").distinct().count())
        shorter = None
        for order, counts in enumerate(reversed(levels), 1):
            before = F.shiftright("run", _BITS).alias("context")
            contexts = counts.groupBy("lang", before).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
            chances = asked.select(_end(order).alias("run")).distinct().crossJoin(F.broadcast(languages))  # a row per language
            chances = chances.withColumns({"context": before, "end": _end(order - 1)}).join(counts, ["lang", "run"], "left").join(contexts, ["lang", "context"], "left")
            chances = chances.withColumn("rest", F.lit(floor)) if shorter is None else chances.join(shorter, ["lang", "end"])
            seen = F.greatest(F.col("n") - _DISCOUNT, F.lit(0.0)) / F.col("total")
            chance = F.coalesce(seen, F.lit(0.0)) + F.coalesce(_DISCOUNT * F.col("kinds") / F.col("total"), F.lit(1.0)) * F.col("rest")
            found = materialize(chances.select("lang", "run", chance.alias("chance")), spark, "run_chances")
            shorter = found.select("lang", F.col("run").alias("end"), F.col("chance").alias("rest"))
        by_language = [F.max(F.when(F.col("lang") == x, F.log("chance"))) for x in self.languages]
        return found.groupBy("run").agg(F.array(*by_language).alias("logs"))

    def cross_entropy(self, docs: DataFrame) -> DataFrame:
        """doc_id, entropy (an array by language), size and letters for each row of ``docs``."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in by_size(batch):
                    owner, found, letters = runs(part["text"].to_pylist())
                    size = np.bincount(owner, minlength=len(part))
                    order = np.lexsort((found, owner))
                    owner, found = owner[order], found[order]
                    first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])][: len(owner)])
                    times = np.diff(np.r_[first, len(owner)])
                    empty = np.flatnonzero(size == 0)  # texts without runs keep their row
                    text = np.r_[owner[first], empty]
                    run = pa.array(np.r_[found[first], np.zeros(len(empty), dtype=np.int64)], mask=np.arange(len(text)) >= len(first))
                    rows = part.select(["row", "doc_id"]).take(pa.array(text))
                    yield pa.record_batch({"row": rows["row"], "doc_id": rows["doc_id"], "size": pa.array(size[text]), "letters": pa.array(letters[text]), "run": run, "times": pa.array(np.r_[times, np.zeros(len(empty), dtype=np.int64)])})

        rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
        pieces = materialize(rows.mapInArrow(run, "row long, doc_id long, size long, letters long, run long, times long"), docs.sparkSession, "text_runs")
        total = [F.coalesce(-F.sum(F.col("times") * F.col("logs")[k]), F.lit(0.0)) / F.greatest("size", F.lit(1)) for k in range(len(self.languages))]
        return pieces.join(self.logs(pieces), "run", "left").groupBy("row", "doc_id", "size", "letters").agg(F.array(*total).alias("entropy")).drop("row")


def _end(order: int) -> Column:
    """The last ``order`` characters of a run."""
    return F.col("run").bitwiseAND(F.lit((1 << _BITS * order) - 1))


def train(docs: DataFrame, most_in_memory: int = 1_000_000) -> LanguageModels | StoredModels:
    """Count the runs of every document that has a text and a ``lang``, and build the models.

    Tasks add up counts before they are shuffled. Every counted run is kept: up to
    ``most_in_memory`` of them, over all languages, make models in memory, more stay a table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        size = 0

        def summed() -> Iterator[pa.RecordBatch]:
            for lang, parts in waiting.items():
                found, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)
                yield pa.record_batch({"lang": pa.array([lang] * len(found), pa.string()), "run": pa.array(found), "n": pa.array(counts)})

        for batch in batches:
            for lang in sorted(set(batch["lang"].to_pylist())):
                for part in by_size(batch.filter(pc.equal(batch["lang"], lang))):
                    counted = np.unique(runs(part["text"].to_pylist())[1], return_counts=True)
                    waiting.setdefault(lang, []).append(counted)
                    size += len(counted[0])
                    if size > 5_000_000:
                        yield from summed()
                        waiting, size = {}, 0
        yield from summed()

    known = docs.select("lang", "text").where("lang is not null and text is not null")
    counts = known.mapInArrow(run, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    counts = materialize(counts, docs.sparkSession, "language_runs")
    if counts.count() > most_in_memory:
        return StoredModels(sorted(r.lang for r in counts.select("lang").distinct().collect()), counts)
    rows = counts.toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    found, place = np.unique(rows["run"].to_numpy(), return_inverse=True)
    table = np.zeros((len(found), len(languages)))
    column = {lang: k for k, lang in enumerate(languages)}
    table[place, [column[x] for x in rows["lang"].to_pylist()]] = rows["n"].to_numpy()
    return LanguageModels(languages, found, table)


def identify(docs: DataFrame, models: LanguageModels | StoredModels, limits: dict[str, float] | None = None) -> DataFrame:
    """doc_id, language, score and cross_entropy for each row of ``docs``, and whether it is ``accepted``.

    ``language`` is ``und`` for texts that are NULL or have no letter, and where no language was
    learned. ``score`` is the language's probability among the learned ones. A text is accepted
    if its cross-entropy is within the language's entry in ``limits`` (see ``calibrate``).
    Repeated rows are kept, other columns are ignored, an empty table gives no rows.
    """
    stored = isinstance(models, StoredModels)
    languages, limits = models.languages, limits or {}
    shared = None if stored else docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, "und"], dtype=object)
        for batch in batches:
            for part in [batch] if stored else by_size(batch):
                if stored:
                    entropy = part["entropy"].flatten().to_numpy().reshape(len(part), -1)
                    size, letters = part["size"].to_numpy(), part["letters"].to_numpy()
                else:
                    entropy, size, letters = shared.value.cross_entropy(part["text"].to_pylist())
                if not languages:
                    entropy = np.zeros((len(part), 1))
                best = entropy.argmin(axis=1)
                least = entropy[np.arange(len(part)), best]
                score = 1 / np.exp(np.minimum((least[:, None] - entropy) * size[:, None], 0)).sum(axis=1)
                unknown = (letters == 0) | (not languages)
                best[unknown], score[unknown] = len(languages), 0.0
                accepted = ~unknown & (least <= np.array([limits.get(x, np.inf) for x in names])[best])
                yield pa.record_batch({"doc_id": part["doc_id"], "language": pa.array(names[best], pa.string()), "score": pa.array(score), "cross_entropy": pa.array(least), "accepted": pa.array(accepted)})

    texts = models.cross_entropy(docs) if stored else docs.select("doc_id", "text")
    return texts.mapInArrow(run, "doc_id long, language string, score double, cross_entropy double, accepted boolean")


def calibrate(docs: DataFrame, share: float = 0.995, most_in_memory: int = 1_000_000) -> dict[str, float]:
    """For each language the cross-entropy that ``share`` of its documents stay within under models that never saw them.

    Each half of the documents is judged by models of the other half; copies of a text are in the
    same half. A language that only one half has gets no limit, so that texts in it are accepted.
    """
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    parts = [identify(docs.where(half == k), train(docs.where(half != k), most_in_memory)) for k in (0, 1)]
    found = parts[0].unionByName(parts[1]).where("language <> 'und'").groupBy("language")
    return {r[0]: r[1] for r in found.agg(F.percentile_approx("cross_entropy", share, 1000)).collect()}  # a row per language
