"""Documents that quote benchmark items, also with some words or characters changed, added or left out.

A random walk reads a text from the start of a word: at each step it notes the character where
it stands and, by a random bit of the step and the character, stays or moves on. Two texts a few
edits apart mostly fall back into step, so that what they note differs in few places. Some of the
steps are sampled to a key, and every place of a document with a key of an item becomes a candidate
for a window of the item's size. Walks are added until simulated quotes are found at a target rate.
The part of the item around a shared key is compared first, for many candidates at once, and an
exact edit distance over words and over characters decides about the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.slices import by_size
from cartwright.sources.store import materialize

_WORD = re.compile(r"\w+")
_STEPS, _FEW_STEPS = 32, 12  # of a walk, and of one through items with fewer characters than that
_UNSPACED = 0x0E00  # from this code point on, walks start at every character, as many scripts have no spaces
_PART = 32  # characters compared at once, the bits of a number
_CODES = 128  # characters with equal codes count as equal in the first comparison, which loses no quote


def words_of(text: str | None) -> list[str]:
    """Lower-case words without punctuation."""
    return _WORD.findall((text or "").lower())


def edit_search(item: list[int], text: list[int]) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some run of ``text``, and where that run ends.

    Columns of the dynamic-programming table are kept as the bits of whole numbers.
    """
    places: dict[int, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best, end = score, 0
    for k, word in enumerate(text):
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        more, fewer = (down | ~(across | up)) & full, up & across
        score += bool(more & top) - bool(fewer & top)
        more, fewer, diagonal = more << 1 & full, fewer << 1 & full, same | down
        up, down = (fewer | ~(diagonal | more)) & full, more & diagonal
        if score < best:
            best, end = score, k + 1
    return best, end


class Walk:
    """One random walk and the keys that it gives ``items``, arrays of characters, from all their starts."""

    def __init__(self, items: list[tuple[int, np.ndarray]], steps: int, rng: np.random.Generator) -> None:
        self.moves = rng.integers(0, 2, (steps, 256))
        self.sampled = np.isin(np.arange(steps), rng.permutation(steps)[: steps // 2])
        sizes = np.array([len(x) + steps for _, x in items])
        symbols = np.concatenate([np.pad(x, (0, steps)) for _, x in items])
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        starts = _starts(symbols)
        starts, halves, keys, ends = self._keys(symbols, starts, None)
        inside = symbols[ends] > 0  # walks that leave the item depend on what follows a quote
        starts, self.keys = starts[inside], keys[inside]
        order = np.argsort(self.keys, kind="stable")
        self.keys = self.keys[order]
        self.items = np.repeat([k for k, _ in items], sizes)[starts][order]
        self.offsets = (starts - first[starts])[order]
        self.begun, self.known = np.zeros(1 << 22, dtype=bool), np.zeros(1 << 22, dtype=bool)
        self.begun[halves[inside] >> np.uint64(42)] = True
        self.known[self.keys >> np.uint64(42)] = True

    def _keys(self, symbols: np.ndarray, at: np.ndarray, begun: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts, keys after half of the steps, whole keys and last places; ``begun`` marks the halves worth going on from."""
        starts, key, half = at, np.zeros(len(at), dtype=np.uint64), np.zeros(0, dtype=np.uint64)
        for step, (moves, sampled) in enumerate(zip(self.moves, self.sampled, strict=True)):
            if step == len(self.moves) // 2:
                half = key * np.uint64(0xD6E8FEB86659FD93)
                if begun is not None:
                    use = np.flatnonzero(begun[half >> np.uint64(42)])
                    starts, at, key, half = starts[use], at[use], key[use], half[use]
            seen = symbols.take(at, mode="clip")
            if sampled:
                key = key * np.uint64(0x9E3779B97F4A7C15) + seen.astype(np.uint64) + np.uint64(1)
            last, at = at, at + moves.take(seen & 255)
        return starts, half, key * np.uint64(0xD6E8FEB86659FD93), last

    def find(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Those of ``starts`` with a key of an item, the item, and the key's place in it."""
        found = [self._keys(symbols, starts[low : low + 16384], self.begun) for low in range(0, len(starts), 16384)]
        at, keys = (np.concatenate([np.zeros(0, dtype=kind), *[f[k] for f in found]]) for k, kind in ((0, np.int64), (2, np.uint64)))
        use = np.flatnonzero(self.known[keys >> np.uint64(42)])
        at, keys = at[use], keys[use]
        low = np.searchsorted(self.keys, keys)
        count = np.searchsorted(self.keys, keys, side="right") - low
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(at, count), self.items[entry], self.offsets[entry]


def _starts(symbols: np.ndarray) -> np.ndarray:
    """Where words begin, and every character of scripts that may have no spaces."""
    begins = (symbols != 32) & (symbols != 0)
    begins[1:] &= (symbols[:-1] == 32) | (symbols[:-1] == 0) | (symbols[1:] >= _UNSPACED)
    return np.flatnonzero(begins)


def _edited(symbols: np.ndarray, edits: int, by_word: bool, together: bool, rng: np.random.Generator) -> np.ndarray:
    """``symbols`` with random edits to characters or to whole words, spread or in one or two places."""
    units = np.split(symbols, np.flatnonzero(symbols == 32)) if by_word else list(symbols.reshape(-1, 1))
    if together:
        near = edits // 2
        chosen = np.r_[rng.integers(0, len(units) - near + 1) + np.arange(near), rng.integers(0, len(units) - edits + near + 1) + np.arange(edits - near)]
    else:
        chosen = rng.permutation(len(units))[:edits]
    other = np.array([32, 1, 1, 1]) if by_word else np.array([1])  # a character that no item has
    for k, kind in zip(chosen.tolist(), rng.integers(0, 3, len(chosen)).tolist(), strict=True):
        units[k] = (other, other[:0], np.r_[units[k], other])[kind]
    return np.concatenate([symbols[:0], *units])


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)


class ItemIndex:
    """A bounded block of items with as many walks as it takes to find quotes at the rate ``recall``."""

    def __init__(self, items: list[tuple[int, list[str]]], similarity: float, recall: float = 0.99, most_walks: int = 12) -> None:
        self.similarity = similarity
        self.item_ids = [i for i, _ in items]
        self.vocabulary = {w: k for k, w in enumerate(sorted({w for _, words in items for w in words}), 1)}
        self.words = [np.array([self.vocabulary[w] for w in words]) for _, words in items]
        self.characters = [_characters(" ".join(words)) for _, words in items]
        self.sizes = np.array([len(x) for x in self.characters])
        self.before = np.cumsum(self.sizes) - self.sizes  # characters of earlier items
        self.word_at = np.concatenate([np.cumsum(x == 32) for x in self.characters])
        counts = np.array([-(-len(x) // _PART) for x in self.characters])
        self.first_part = np.cumsum(counts) - counts
        bounds = [np.arange(n + 1) * len(x) // n for n, x in zip(counts, self.characters, strict=True)]
        self.part_start = np.concatenate([b[:-1] for b in bounds])
        self.part_size = np.concatenate([np.diff(b) for b in bounds])
        self.places = np.zeros((len(self.part_start), _CODES), dtype=np.uint32)
        for x, first, b in zip(self.characters, self.first_part, bounds, strict=True):
            for k in range(len(b) - 1):
                np.bitwise_or.at(self.places[first + k], x[b[k] : b[k + 1]] % _CODES, np.uint32(1) << np.arange(b[k + 1] - b[k], dtype=np.uint32))
        self.walks: list[Walk] = []
        self._add_walks(recall, most_walks)

    def allowed(self, size: int) -> int:
        """Edits that a quote of ``size`` words or characters may have."""
        return int((1 - self.similarity) * size + 1e-9)

    def _add_walks(self, recall: float, most_walks: int) -> None:
        """Add walks until enough simulated quotes, with all the edits that are allowed, share a key with their item."""
        rng = np.random.default_rng(7)
        groups = [(steps, group) for steps in (_STEPS, _FEW_STEPS) if (group := [(k, x) for k, x in enumerate(self.characters) if (len(x) >= _STEPS) == (steps == _STEPS)])]
        copies, owners = [], []
        for k, x in enumerate(self.characters):
            for by_word in (False, True):
                edits = self.allowed(len(self.words[k]) if by_word else len(x))
                for together in (False, True):
                    copies.append(np.r_[_edited(x, edits, by_word, together, rng), 0])
                    owners.append(k)
        symbols, owner = np.concatenate(copies), np.repeat(np.arange(len(copies)), [len(x) for x in copies])
        starts, missed = _starts(symbols), np.ones(len(copies), dtype=bool)
        while missed.sum() > (1 - recall) * len(copies) and len(self.walks) < most_walks * len(groups):
            for steps, group in groups:
                self.walks.append(Walk(group, steps, rng))
                at, item, _ = self.walks[-1].find(symbols, starts)
                missed[owner[at][np.array(owners)[owner[at]] == item]] = False
        self.recall = 1 - missed.mean()

    def _similar_parts(self, symbols: np.ndarray, at: np.ndarray, items: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and items of the candidates whose part around the shared key is similar too."""
        middle = np.minimum(offsets + 4, self.sizes[items] - 1)
        parts = np.searchsorted(np.cumsum(self.part_size), self.before[items] + middle, side="right")
        begin = at - offsets + self.part_start[parts]
        _, once = np.unique(parts * (len(symbols) // 4 + 64) + (begin + 256) // 4, return_index=True)
        kept = []
        most = (1 - self.similarity) * 1.25  # some more than the share allowed in all, as the key may be in a worse part
        slack = int(most * _PART) + 2
        codes = np.concatenate([np.zeros(512, dtype=np.int64), symbols % _CODES, np.zeros(512, dtype=np.int64)])
        places, one = self.places.ravel(), np.uint32(1)
        for low in range(0, len(once), 8192):
            pick = once[low : low + 8192]
            row, place, size = parts[pick] * _CODES, begin[pick] + 512 - slack, self.part_size[parts[pick]]
            last = (size - 1).astype(np.uint32)
            up, down = np.full(len(pick), ~np.uint32(0)), np.zeros(len(pick), dtype=np.uint32)
            score, best = size.astype(np.uint32), size.astype(np.uint32)
            entry, same, across, more, bit = np.empty_like(row), *(np.empty_like(up) for _ in range(4))
            for _ in range(_PART + 2 * slack):  # as in edit_search, a column for each candidate
                np.take(codes, place, out=entry, mode="clip")
                entry += row
                place += 1
                np.take(places, entry, out=same, mode="clip")
                np.bitwise_and(same, up, out=across)
                across += up
                across ^= up
                across |= same
                np.bitwise_or(across, up, out=more)
                np.invert(more, out=more)
                more |= down
                across &= up  # now the places where the distance falls
                np.right_shift(more, last, out=bit)
                bit &= one
                score += bit
                np.right_shift(across, last, out=bit)
                bit &= one
                score -= bit
                np.minimum(best, score, out=best)
                more <<= one
                across <<= one
                same |= down
                np.bitwise_and(more, same, out=down)
                more |= same
                np.invert(more, out=up)
                up |= across
            kept.append(pick[best <= most * size])
        chosen = np.concatenate([np.zeros(0, dtype=np.int64), *kept])
        return (at - offsets)[chosen], items[chosen]

    def _verified(self, items: list[np.ndarray], symbols: np.ndarray, ends: np.ndarray, at: np.ndarray, item: np.ndarray, start: np.ndarray, done: set[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int]]:
        """Fewest edits, and where the quote ends in ``symbols``, by text and item, for windows of each ``item`` from ``start``."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        rows = np.unique(np.stack([np.searchsorted(ends, at, side="right"), item, start]), axis=1)
        checked: tuple[int, int, int] = (-1, -1, 0)
        for t, i, begin in rows.T.tolist():
            n = len(items[i])
            allowed = self.allowed(n)
            if (t, i) in done or best.get((t, i), (n, 0))[0] == 0 or (checked[:2] == (t, i) and begin - checked[2] <= allowed):
                continue
            checked = t, i, begin
            low, high = int(ends[t - 1]) if t else 0, int(ends[t]) - 1
            a, b = max(low, begin - allowed), min(high, begin + n + 2 * allowed)
            wanted, window = items[i].tolist(), symbols[a:b].tolist()
            if sum(map(set(wanted).__contains__, window)) < n - allowed:
                continue  # too few symbols of the item for any quote
            edits, end = edit_search(wanted, window)
            if edits <= allowed and edits < best.get((t, i), (n + 1, 0))[0]:
                best[t, i] = edits, a + end
        return best

    def leaks(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, float]]:
        """(text, item, word where the passage ends, edits, similarity) for each item that a text quotes."""
        get = self.vocabulary.get
        split = [words_of(t) for t in texts]
        symbols = _characters("".join([" ".join(p) + "\0" for p in split]))
        starts = _starts(symbols)
        found = [walk.find(symbols, starts) for walk in self.walks]
        at, item, offset = (np.concatenate([f[k] for f in found]) for k in range(3))
        ends = np.cumsum([len(p) + 1 for p in split])  # an unknown word keeps texts apart
        words = np.array([x for p in split for x in (*[get(w, 0) for w in p], 0)], dtype=np.int64)
        text, spaces = np.cumsum(symbols == 0)[at], np.cumsum(symbols == 32)
        word = spaces[at] + (ends - np.array([len(p) + 1 for p in split]) - np.r_[0, spaces[symbols == 0][:-1]])[text]
        quoted = self._verified(self.words, words, ends, word, item, word - self.word_at[self.before[item] + offset], set())
        for (t, i), (edits, end) in quoted.items():
            yield t, self.item_ids[i], end - (int(ends[t - 1]) if t else 0), edits, 1 - edits / len(self.words[i])
        ends = np.flatnonzero(symbols == 0) + 1
        start, item = self._similar_parts(symbols, at, item, offset)
        middle = np.clip(start + self.sizes[item] // 2, 0, len(symbols) - 1)
        for (t, i), (edits, end) in self._verified(self.characters, symbols, ends, middle, item, start, set(quoted)).items():
            low = int(ends[t - 1]) if t else 0
            yield t, self.item_ids[i], int((symbols[low:end] == 32).sum()) + 1, edits, 1 - edits / len(self.characters[i])


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.99, min_letters: int = 15, block_items: int = 5000) -> DataFrame:
    """Every pair of a document and a benchmark item that the document quotes.

    A quote is a passage that the item turns into with edits to at most ``1 - similarity`` of
    its words, or of its characters. Unchanged quotes are always found, whatever the item's
    length and script, and edited ones at the rate ``recall`` or more in a simulation with all
    allowed edits, spread and clustered. Items with fewer than ``min_letters`` letters and
    digits say too little and are passed over.

    Returns doc_id, item_id, last_word (place in the document), edits and similarity, which
    count characters for quotes that have too many changed words. The
    benchmark is worked through in blocks of ``block_items`` items, which bounds what is
    sent to the tasks. NULL texts quote nothing, repeated rows give repeated results, other
    columns are ignored, and an empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    items = materialize(benchmark.select("item_id", "text").distinct(), spark, "benchmark_items")
    blocks = max(1, -(-items.count() // block_items))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        known = [(r.item_id, words) for r in sorted(rows, key=lambda r: (r.item_id is None, r.item_id, r.text)) if sum(map(len, words := words_of(r.text))) >= min_letters]
        if not known:
            continue
        index = spark.sparkContext.broadcast(ItemIndex(known, similarity, recall))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                step = max(20, 100_000 // len(index.value.item_ids))  # bounds the candidates in memory
                for part in by_size(batch, most_rows=step):
                    ids = part["doc_id"].to_pylist()
                    rows = [(ids[t], *quote) for t, *quote in index.value.leaks(part["text"].to_pylist())]
                    columns = zip(*rows, strict=True) if rows else [[]] * 5
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "item_id", "last_word", "edits", "similarity"])

        schema = "doc_id long, item_id long, last_word long, edits long, similarity double"
        part = docs.select("doc_id", "text").mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "doc_id long, item_id long, last_word long, edits long, similarity double")
    return found
