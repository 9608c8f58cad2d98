"""Near-duplicate documents by 64-bit SimHash fingerprints and sharded BK-trees.

Two documents are linked when their fingerprints differ in few bits. Linked fingerprints
must agree on some blocks of bits, so each fingerprint goes to one shard for every choice
of two blocks, and only fingerprints of the same shard are compared. Inside a shard they
form a BK-tree: a child hangs below its parent under the number of bits in which the two
differ, and a search follows only the edges that the radius allows. A shard that is too
large is split by further bits, which again loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.sources.store import materialize

BITS = 64


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text: a bit is set if over half of the shingles' XXH64 values set it.

    Words are runs of non-space bytes, A-Z in lower case. A text with fewer words than
    ``shingle`` is one shingle; one without words (or NULL) gets zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = [0, *ends[:-1].tolist()]
    stops = (ends - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], seed) for a, b in zip(starts, stops[min(shingle, len(words)) - 1 :], strict=False)]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row (doc_id, fingerprint) per row of ``docs``; the fingerprint's bits are those of a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], dtype=np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(found.view(np.int64))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


class BKForest:
    """One BK-tree for each shard of ``values``; rows of a shard stand together and differ."""

    def __init__(self, shard: np.ndarray, values: np.ndarray) -> None:
        self.values = values
        first = np.flatnonzero(np.diff(shard, prepend=-1))
        self.root = np.repeat(first, np.diff(np.append(first, len(shard))))
        parent, edge = np.full(len(values), -1), np.zeros(len(values), dtype=np.int64)
        rows, node = np.arange(len(values)), self.root.copy()
        while True:
            left = rows != node[rows]
            rows = rows[left]
            if not len(rows):
                break
            distance = np.bitwise_count(values[rows] ^ values[node[rows]]).astype(np.int64)
            place = node[rows] * (BITS + 1) + distance
            order = np.argsort(place, kind="stable")
            rows, place, distance = rows[order], place[order], distance[order]
            heads = np.flatnonzero(np.diff(place, prepend=-1))
            parent[rows[heads]], edge[rows[heads]] = node[rows[heads]], distance[heads]
            node[rows] = np.repeat(rows[heads], np.diff(np.append(heads, len(rows))))
        self.children = np.flatnonzero(parent >= 0)
        codes = parent[self.children] * (BITS + 1) + edge[self.children]
        order = np.argsort(codes, kind="stable")
        self.children, self.codes = self.children[order], codes[order]

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query row, row within ``radius`` bits of it in the same shard), level by level."""
        node = self.root[queries]
        while len(queries):
            distance = np.bitwise_count(self.values[queries] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            yield queries[near], node[near]
            low = np.searchsorted(self.codes, node * (BITS + 1) + np.maximum(distance - radius, 0))
            count = np.searchsorted(self.codes, node * (BITS + 1) + np.minimum(distance + radius, BITS), side="right") - low
            skip = np.repeat(low - np.cumsum(count) + count, count)
            queries, node = np.repeat(queries, count), self.children[skip + np.arange(len(skip))]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked rows; a group's label is its smallest row."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def linked_rows(shard: np.ndarray, values: np.ndarray, radius: int, pairs: int = 2_000_000) -> np.ndarray:
    """For each row the smallest row that links of at most ``radius`` bits inside its shard lead to."""
    labels = np.arange(len(values))
    forest = BKForest(shard, values)
    size = np.bincount(forest.root, minlength=len(values))[forest.root]
    queries = np.flatnonzero(size > 1)
    block = np.cumsum(size[queries]) // pairs
    for part in np.split(queries, np.flatnonzero(np.diff(block)) + 1):
        for a, b in forest.search(part, radius):
            _merge(labels, a, b)
    return labels


def _mask(bits: range | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _split(bits: list[int], parts: int) -> list[list[int]]:
    return [list(map(int, x)) for x in np.array_split(bits, parts)]


def links(prints: DataFrame, radius: int, max_shard: int = 2000) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits of each other.

    A shard gives at most one edge per fingerprint, towards the smallest one it is
    connected to, so a dense group never yields all its pairs. ``max_shard`` bounds the
    fingerprints of a shard; larger ones are split further until they fit.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            rows = rest if batch is None else _columns(batch) if rest is None else [np.concatenate(x) for x in zip(rest, _columns(batch), strict=True)]
            if rows is None or not len(rows[0]):
                continue
            shard = np.cumsum((np.diff(rows[0], prepend=rows[0][0]) != 0) | (np.diff(rows[1], prepend=rows[1][0]) != 0))
            done = len(shard) if batch is None else int(np.searchsorted(shard, shard[-1]))
            rest = [x[done:] for x in rows]
            values = rows[2][:done]
            labels = linked_rows(shard[:done], values.view(np.uint64), radius)
            linked = np.flatnonzero(labels != np.arange(done))
            yield pa.record_batch({"a": pa.array(values[linked]), "b": pa.array(values[labels[linked]])})

    blocks = _split(list(range(BITS)), radius + 2)
    masks = {_mask(x + y): x + y for x, y in combinations(blocks, 2)}
    rows = prints.select("fingerprint").distinct().withColumn("mask", F.explode(F.array(*map(F.lit, masks))))
    shards = None
    while True:
        rows = rows.withColumn("part", F.col("fingerprint").bitwiseAND(F.col("mask")))
        large = rows.groupBy("mask", "part").count().where(F.col("count") > max_shard).select("mask", "part")
        large = materialize(large, prints.sparkSession, "large_shards")
        last = large.isEmpty()
        fits = rows if last else rows.join(large, ["mask", "part"], "left_anti")
        fits = fits.select("mask", "part", "fingerprint")
        shards = fits if shards is None else shards.unionByName(fits)
        if last:
            break
        finer: dict[int, list[int]] = {}
        children = []
        for mask, bits in masks.items():
            parts = [bits + x for x in _split([b for b in range(BITS) if b not in bits], radius + 1)]
            children += [F.lit(mask), F.array(*[F.lit(_mask(x)) for x in parts])]
            finer |= {_mask(x): x for x in parts}
        rows = rows.join(large, ["mask", "part"], "left_semi").select("fingerprint", F.explode(F.create_map(*children)[F.col("mask")]).alias("mask")).distinct()
        masks = finer
    dealt = shards.repartition("mask", "part").sortWithinPartitions("mask", "part", "fingerprint")
    return dealt.mapInArrow(run, "a long, b long").distinct()


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch[c].to_numpy(zero_copy_only=False) for c in ("mask", "part", "fingerprint")]


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def connected(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (a, b) but the smallest of its component, as ``a``, with that smallest one as ``b``.

    Each round first hangs a node's larger neighbours under its smallest neighbour, then
    its smaller neighbours and itself. Rounds are stored in the shared folder, so a lost
    executor costs a re-read, and they end once nothing changes.
    """
    spark = edges.sparkSession
    small = F.least("a", "b").alias("b")
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), small).where("a <> b"), spark, "components")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        stars = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        hung = stars.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = materialize(hung.unionByName(least.withColumnRenamed("m", "b")).distinct(), spark, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now


def hex_digits(value: Column) -> Column:
    """Sixteen lower-case hexadecimal digits of a long's 64 bits."""
    return F.lpad(F.lower(F.hex(value)), BITS // 4, "0")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (a long) and component_id.

    ``component_id`` is the smallest ``doc_id`` that links between fingerprints of at most
    ``radius`` differing bits lead to, the document's own included. Empty and NULL texts
    share fingerprint zero and link like any other. Repeated rows are kept, other columns
    are ignored, an empty table gives no rows.
    """
    spark = docs.sparkSession
    prints = materialize(fingerprints(docs, shingle), spark, "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    hung = connected(links(prints, radius))
    members = hung.unionByName(hung.select(F.col("b").alias("a"), "b").distinct()).select(F.col("a").alias("fingerprint"), F.col("b").alias("root"))
    members = members.join(groups, "fingerprint")
    linked = members.join(members.groupBy("root").agg(F.min("least").alias("component")), "root").select("fingerprint", "component")
    named = groups.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("component", "least").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
