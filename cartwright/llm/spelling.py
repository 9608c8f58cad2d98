"""Spelling variants: words of a corpus that differ by one letter, grouped under their usual form.

Every word is cut into grams of varying length: from each place the longest gram that a
frequency-pruned dictionary holds. One edit affects a bounded number of a word's grams, and that
bound is known for each word; so two words one edit apart share at least one gram among the
rarest few of each, one more than an edit can affect. Words therefore meet only in the lists of
their rarest grams. A shared gram lies beside the edit, which leaves either all before the gram
or all behind it unchanged, so lists are kept per gram and unchanged side. Pairs that meet are
verified letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.grouped import blocks, whole_groups
from cartwright.sources.store import materialize

SHORTEST, LONGEST = 3, 5  # letters of a gram; words need more than LONGEST letters
_START, _END = "\x02", "\x03"
_OTHER = re.compile("[^A-Za-zÀ-ÿ]")
# For each Latin-1 byte its lower-case ASCII letter, itself from À on, or else a space.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))


def word_runs(text: str, min_length: int, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """Runs of at least ``min_length`` letters in Latin-1, only A-Z in lower case, from slices of about ``size`` letters."""
    low = 0
    while low < len(text):
        gap = _OTHER.search(text, low + size) if len(text) - low > size else None
        high = gap.start() if gap else len(text)
        yield [w for w in text[low:high].encode("latin-1", "replace").translate(_LOWER).split() if len(w) >= min_length]
        low = high


def _utf8(word: bytes) -> bytes:
    return word if word.isascii() else word.decode("latin-1").encode()


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5, damage: int = 199) -> DataFrame:
    """``word`` and ``n``, its occurrences, for words of enough letters and occurrences in ``docs``.

    To have known misspellings in every corpus, one in ``damage`` pairs of a document and a word
    loses one letter there, chosen by a checksum of ``doc_id`` and word; 0 turns this off.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                start = crc32(f"{doc_id}:".encode())
                for words in word_runs(text.as_py() or "", min_length):
                    total.update(words)
                    for word in [w for w in set(words) if crc32(_utf8(w), start) % damage == 0] if damage else []:
                        place, times = crc32(_utf8(word), start) % len(word), words.count(word)
                        total[word] -= times
                        total[word[:place] + word[place + 1 :]] += times
                if len(total) > 500_000:
                    yield _counted(total, min_length)
                    total.clear()
        yield _counted(total, min_length)

    counts = docs.select("doc_id", "text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _counted(total: Counter[bytes], min_length: int) -> pa.RecordBatch:
    kept = {w: n for w, n in total.items() if n and len(w) >= min_length}
    return pa.record_batch({"word": pa.array([w.decode("latin-1") for w in kept], pa.string()), "n": pa.array(kept.values(), pa.int64())})


def gram_dictionary(words: DataFrame, min_count: int = 20, max_grams: int = 100_000) -> dict[str, int]:
    """Grams that at least ``min_count`` words have, and how many have them.

    Rare grams are pruned, as a shorter one leads to few words already. Only the ``max_grams``
    most frequent ones are kept, which bounds what tasks receive; any dictionary gives the same pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for word in batch["word"].to_pylist():
                s = _START + word + _END
                total.update({s[i : i + q] for q in range(SHORTEST, LONGEST + 1) for i in range(len(s) - q + 1)})
            if len(total) > 500_000:
                yield pa.record_batch({"gram": pa.array(total.keys(), pa.string()), "n": pa.array(total.values(), pa.int64())})
                total.clear()
        yield pa.record_batch({"gram": pa.array(total.keys(), pa.string()), "n": pa.array(total.values(), pa.int64())})

    counts = words.select("word").mapInArrow(run, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") >= min_count).orderBy(F.desc("n"), "gram").limit(max_grams).collect()
    return {r.gram: r.n for r in rows}


class Decomposer:
    """Cuts words into the grams of a dictionary and bounds how many of them one edit affects."""

    def __init__(self, dictionary: dict[str, int]) -> None:
        self.dictionary = dictionary
        self.growing = {g[:-1] for g in dictionary if len(g) > SHORTEST}  # an edit behind these can lead to a longer gram

    def grams(self, word: str) -> tuple[list[tuple[int, int]], int]:
        """Start and end of the gram from each place of the marked word, and the most that one edit affects."""
        s = _START + word + _END
        spans, change = [], [0] * (len(s) + 2)
        for start in range(len(s) - SHORTEST + 1):
            end = start + SHORTEST
            while end - start < LONGEST and s[start : end + 1] in self.dictionary and end < len(s):
                end += 1
            spans.append((start, end))
            change[start] += 1
            change[end + (s[start:end] in self.growing)] -= 1
        affected = most = 0
        for place in range(len(s)):
            affected += change[place]
            if place:  # the mark at the start is never edited
                most = max(most, affected)
        return spans, most

    def rarest(self, word: str) -> list[tuple[int, int]]:
        """The rarest grams of ``word``: one more than an edit can affect."""
        s = _START + word + _END
        spans, most = self.grams(word)
        ranked = sorted((self.dictionary.get(s[start:end], 0), s[start:end], start, end) for start, end in spans)
        return [(start, end) for *_, start, end in ranked[: most + 1]]


def _common(text: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray, step: int) -> np.ndarray:
    """How many symbols of ``text`` agree from places ``a`` and ``b`` on, at most ``size``, going by ``step``."""
    found = np.zeros(len(a), dtype=np.int64)
    rows = np.flatnonzero(size > 0)
    k = 0
    while len(rows):
        rows = rows[text[a[rows] + k * step] == text[b[rows] + k * step]]
        k += 1
        found[rows] = k
        rows = rows[size[rows] > k]
    return found


def one_edit_apart(words: list[str], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` and ``b`` (places in ``words``) differ by one letter put in, left out or replaced."""
    text = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
    size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    end = np.cumsum(size)
    start, short, long = end - size, np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
    head = _common(text, start[a], start[b], short, 1)
    tail = _common(text, end[a] - 1, end[b] - 1, short, -1)
    return (long - short <= 1) & (head + tail >= long - 1) & ~((long == short) & (head == long))


def near_words(words: DataFrame, pairs: int = 1_000_000) -> DataFrame:
    """Every ordered pair (``word``, ``near``) of ``words`` that is one edit apart, once, with ``near_n``.

    ``words`` has distinct ``word`` values of more than five letters, and ``n``. Lists are compared
    in blocks of about ``pairs`` pairs, so a long one never fills a task's memory.
    """
    spark = words.sparkSession
    cut = spark.sparkContext.broadcast(Decomposer(gram_dictionary(words)))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides, rows = [], []
            for row, word in enumerate(batch["word"].to_pylist()):
                s = _START + word + _END
                for start, end in cut.value.rarest(word):
                    sides += [f"<{start}:{s[:end]}", f">{len(s) - end}:{s[start:]}"]
                    rows += [row, row]
            place = pa.array(rows, pa.int64())
            yield pa.record_batch({"side": pa.array(sides, pa.string()), "word": batch["word"].take(place), "n": batch["n"].take(place)})

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, "side"):
            letters = table["letters"].to_numpy()
            code = group * (int(letters.max()) + 2) + letters
            rows = np.arange(len(code))
            behind = np.searchsorted(code, code + 1, side="right") - rows - 1  # partners: at most one letter more
            for low, high in blocks(behind, pairs):
                a = np.repeat(rows[low:high], behind[low:high])
                if not len(a):
                    continue
                b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(behind[low:high]) - behind[low:high], behind[low:high])
                near = one_edit_apart(table["word"].slice(low, int(b.max()) + 1 - low).to_pylist(), a - low, b - low)
                a, b = np.concatenate([a[near], b[near]]), np.concatenate([b[near], a[near]])
                found = table.take(pa.array(b)).select(["word", "n"]).rename_columns(["near", "near_n"])
                yield from found.add_column(0, "word", table["word"].take(pa.array(a))).to_batches()

    keys = words.select("word", "n").mapInArrow(listed, "side string, word string, n long").withColumn("side", F.xxhash64("side"))
    keys = keys.withColumn("letters", F.length("word")).repartition("side").sortWithinPartitions("side", "letters")
    return keys.mapInArrow(compared, "word string, near string, near_n long").distinct()


def spelling_variants(counts: DataFrame, factor: int = 5) -> DataFrame:
    """Each word with the usual form that it is probably a variant of.

    ``counts`` has distinct words of more than five letters and ``n``. ``form`` is the near word
    of largest ``n`` (ties: the first by code point), if that is at least ``factor`` times the
    word's own; ``root`` is where following forms ends, the word itself if it has none.
    ``n_near`` counts near words, ``form_n`` is the form's ``n``. No words give no rows.
    """
    spark = counts.sparkSession
    counts = materialize(counts, spark, "word_counts")
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    usual = F.when(-F.col("best.order") >= factor * F.col("n"), F.col("best"))
    rows = counts.join(near, "word", "left").select("word", usual["near"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-usual["order"]).alias("form_n"))
    rows = materialize(rows, spark, "word_forms")
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each turn doubles the steps taken
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), spark, "word_roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
