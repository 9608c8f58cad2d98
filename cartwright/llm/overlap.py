"""Documents that share most of their word shingles: an exact join by Jaccard similarity.

Each document is a set of hashed shingles with a bitmap of about two bits per shingle. Documents
that share a key, drawn from their smallest hashes, meet in tiles of similar set size. There the
bit counts of two bitmaps bound from above how much their sets can share. What passes is verified
by intersecting the sorted sets.

Equal sets count as one, and a tile verifies no pair that its earlier links connect already, so a
large group of near copies never yields all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.grouped import blocks, whole_groups
from cartwright.llm.near_duplicates import connected
from cartwright.sources.store import materialize

_SMALL = 40  # sets up to this size meet by single shingles, which loses none of their links
_KEYS, _MINIMA = 28, 3  # keys of larger sets, and smallest hashes in each
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words; all words as one run if there are fewer."""
    found = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), dtype=np.uint64, count=len(found))
    size = min(words, len(hashes))
    if not size:
        return hashes
    runs = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        runs = runs * _ODD + hashes[k : k + len(runs)]
    runs = np.sort(_mixed(runs))
    return runs[np.append(True, runs[1:] != runs[:-1])]


def meeting_keys(hashes: np.ndarray, similarity: float) -> np.ndarray:
    """Keys of which two sets of at least ``similarity`` share one.

    Small sets use as many of their smallest hashes as cannot all be missing from the other set.
    Larger ones use the smallest hashes of three parts of the hash range for each key: sets at the limit of
    0.85 share none of 28 such keys in less than one of 10**11 cases. These come first, each in its place, with
    zeros where there is none.
    """
    n = len(hashes)
    single = hashes[: n - math.ceil(similarity * n - 1e-9) + 1] if n <= _SMALL else hashes[:0]
    if n < similarity * _SMALL - 1:
        return np.concatenate([np.zeros(_KEYS, dtype=np.uint64), single])
    bounds = (np.arange(_KEYS * _MINIMA, dtype=np.float64) * (2.0**64 / (_KEYS * _MINIMA))).astype(np.uint64)
    first = np.searchsorted(hashes, bounds)
    last = np.append(first[1:], n)
    least = np.where(first < last, hashes[np.minimum(first, n - 1)], np.uint64(0)).reshape(_KEYS, _MINIMA)
    keys = np.arange(1, _KEYS + 1, dtype=np.uint64)
    for k in range(_MINIMA):
        keys = _mixed(keys * _ODD + least[:, k])
    return np.concatenate([np.where(least.any(axis=1), keys, np.uint64(0)), single])


def bitmap(hashes: np.ndarray, width: int = 0) -> np.ndarray:
    """One bit set per hash in ``width`` bits, a power of two; by default about two bits for each hash."""
    width = width or 64 << max(0, math.ceil(math.log2(max(1, len(hashes)) / 32)))
    bits = np.zeros(width, dtype=bool)
    bits[(hashes & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").view("<u8")


def word_sets(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """doc_id, n_shingles, digest (16 bytes that name the set), keys and bits for each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys, bits = [], [], [], []
            for text in batch["text"].cast(pa.binary()):
                found = shingle_set(text.as_py(), words)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                keys.append(meeting_keys(found, similarity).view(np.int64))
                bits.append(bitmap(found).tobytes())
            ends = pa.array(np.cumsum([0, *map(len, keys)]).astype(np.int32))
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *keys])))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.binary()), "keys": lists, "bits": pa.array(bits, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, digest binary, keys array<long>, bits binary")


class _Tile:
    """Documents of one tile, by set size, with what says which of them are to be compared."""

    def __init__(self, table: pa.Table, similarity: float) -> None:
        self.n, self.own, self.part, self.cross = (table[c].to_numpy() for c in ("n_shingles", "own", "part", "cross"))
        self.similarity = similarity

    def similar(self, bits: np.ndarray, pairs: int = 500_000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs of rows whose bit counts allow enough shared shingles, and how many these can be."""
        n, rows = self.n, np.arange(len(self.n))
        behind = np.searchsorted(n, np.floor(n / self.similarity + 1e-9), side="right") - rows - 1
        for low, high in blocks(behind * bits.shape[1], pairs):
            count = behind[low:high]
            a = np.repeat(rows[low:high], count)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
            met = (self.own[a] | self.own[b]) & (~self.cross[a] | (self.part[a] != self.part[b]))
            a, b = a[met], b[met]
            x, y = bits[a], bits[b]
            most = np.minimum(n[a] - np.bitwise_count(x & ~y).sum(axis=1), n[b] - np.bitwise_count(y & ~x).sum(axis=1))
            able = most >= self.similarity / (1 + self.similarity) * (n[a] + n[b]) - 1e-6
            yield a[able], b[able], most[able]


def _tiles(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[tuple[pa.Table, _Tile]]:
    for table, group in whole_groups(batches, "tile"):
        ends = np.append(np.flatnonzero(np.diff(group)) + 1, len(group))
        for low, high in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
            if high - low > 1:
                part = table.slice(low, high - low)
                yield part, _Tile(part, similarity)


def _folded(bits: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of numbers, all cut to the shortest by laying their parts over each other."""
    width = min(map(len, bits)) // 8
    return np.stack([np.bitwise_or.reduce(np.frombuffer(b, dtype="<u8").reshape(-1, width)) for b in bits])


_MEMBER = "tile long, doc_id long, n_shingles long, own boolean, part long, cross boolean"


def tile_members(rows: DataFrame, similarity: float, tile_rows: int = 2000, tile_shingles: int = 2_000_000) -> DataFrame:
    """The members of each tile that may be similar to another one by their bitmaps.

    ``rows`` has key, its ``place`` among the ``keys`` of its document, doc_id, n_shingles, keys and bits. Two
    documents that share several keys are only looked at under the first. A tile holds the documents of a key whose sizes lie in one band
    or the one below. One with more than ``tile_rows`` documents or ``tile_shingles`` shingles is dealt out by
    pairs of parts, so that every two documents still meet in one tile.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, tile in _tiles(batches, similarity):
            found = np.zeros(len(table), dtype=bool)
            earlier = np.array(table["keys"].to_pylist())[:, : table["place"][0].as_py()]
            for a, b, _ in tile.similar(_folded(table["bits"].to_pylist())):
                first = ~((earlier[a] == earlier[b]) & (earlier[a] != 0)).any(axis=1)
                found[a[first]] = found[b[first]] = True
            if found.any():
                yield from table.drop_columns(["place", "keys", "bits"]).filter(pa.array(found)).to_batches()

    band = F.floor(F.log("n_shingles") / -math.log(similarity) + 1e-9)
    rows = rows.withColumn("own", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn("band", F.when(F.col("own"), band).otherwise(band + 1))
    sizes = rows.groupBy("key", "band").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("shingles"), F.max("own").alias("met")).where("met and rows > 1")
    parts = F.greatest(F.ceil(F.col("rows") / tile_rows), F.ceil(F.col("shingles") / tile_shingles))
    rows = rows.join(sizes.select("key", "band", parts.alias("parts")), ["key", "band"])
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tile = F.xxhash64("key", "band", F.least("part", "other"), F.greatest("part", "other"))
    rows = rows.select(tile.alias("tile"), "doc_id", "n_shingles", "own", "part", (F.col("part") != F.col("other")).alias("cross"), F.least("place", F.lit(_KEYS)).alias("place"), F.slice("keys", 1, _KEYS).alias("keys"), "bits")
    return rows.repartition("tile").sortWithinPartitions("tile", "n_shingles").mapInArrow(run, _MEMBER)


def tile_links(members: DataFrame, similarity: float) -> DataFrame:
    """Edges (a, b) that connect the members of each tile as their links do; ``members`` also has ``hashes``.

    The likeliest pairs are verified first, and pairs that are connected by then are passed over.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, tile in _tiles(batches, similarity):
            sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table["hashes"]]
            width = 256 << math.ceil(math.log2(max(1, int(np.median(tile.n)) / 32)))  # eight bits for each shingle
            label = np.arange(len(sets))
            for a, b, most in tile.similar(np.stack([bitmap(x, width) for x in sets])):
                order = np.argsort((tile.n[a] + tile.n[b]) / most, kind="stable")
                a, b = a[order], b[order]
                while len(a):
                    for x, y in zip(a[:200].tolist(), b[:200].tolist(), strict=True):
                        if label[x] != label[y]:
                            shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                            if shared >= similarity * (len(sets[x]) + len(sets[y]) - shared) - 1e-6:
                                label[label == max(label[x], label[y])] = min(label[x], label[y])
                    a, b = a[200:], b[200:]
                    apart = label[a] != label[b]
                    a, b = a[apart], b[apart]
            doc_ids, rows = table["doc_id"].to_numpy(), np.flatnonzero(label != np.arange(len(label)))
            yield pa.record_batch({"a": doc_ids[label[rows]], "b": doc_ids[rows]})

    return members.repartition("tile").sortWithinPartitions("tile", "n_shingles").mapInArrow(run, "a long, b long").distinct()


def hashed_sets(docs: DataFrame, asked: DataFrame, words: int, small: int = 1_000_000) -> DataFrame:
    """doc_id and the shingle ``hashes`` of the documents that the table ``asked`` names; up to ``small`` ids are broadcast."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), words).tobytes() for t in batch["text"].cast(pa.binary())]
            yield pa.record_batch({"doc_id": batch["doc_id"], "hashes": pa.array(found, pa.binary())})

    asked = F.broadcast(asked) if asked.count() <= small else asked
    return docs.select("doc_id", "text").join(asked, "doc_id").mapInArrow(run, "doc_id long, hashes binary")


def overlapping(docs: DataFrame, words: int = 4, similarity: float = 0.85) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles (its distinct shingles) and component_id.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own included.
    Two documents link if their shingle sets have a Jaccard similarity of at least ``similarity``.
    Letters A-Z count as lower case. Texts that are NULL or have no word link with nothing. Rows
    with equal ids are one document with the links of all of them; those without an id have no
    component. Other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    sets = materialize(word_sets(docs, words, similarity), spark, "word_sets")
    full = sets.where("n_shingles > 0 and doc_id is not null")
    same = full.groupBy("digest").agg(F.min("doc_id").alias("least"))
    copies = materialize(full.select("doc_id", "digest").join(same, "digest").where("doc_id <> least").select(F.col("doc_id").alias("b"), F.col("least").alias("a")), spark, "equal_sets")
    firsts = full.join(copies.select(F.col("b").alias("doc_id")), "doc_id", "left_anti")
    keys = firsts.select("doc_id", F.posexplode("keys").alias("place", "key")).where("key <> 0").repartition("key")
    shared = keys.groupBy("key").count().where("count > 1").select("key")
    rows = materialize(keys.join(shared, "key"), spark, "shared_keys").join(sets.select("doc_id", "n_shingles", "keys", "bits"), "doc_id")
    members = materialize(tile_members(rows, similarity), spark, "overlap_tiles")
    found = hashed_sets(docs, materialize(members.select("doc_id").distinct(), spark, "overlap_documents"), words)
    edges = tile_links(members.join(found, "doc_id"), similarity).unionByName(copies.select("a", "b"))
    labels = connected(edges).select(F.col("a").alias("doc_id"), F.col("b").alias("label"))
    return sets.join(labels, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id"))
