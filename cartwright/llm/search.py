"""Ranked lexical search: the documents that match each query text best.

Documents are indexed in shards, each with a list of places and occurrences for every term.
A shard is searched in two ways at once. The short lists of a query are worked off term by
term into summed scores. These sums then count as one more list, with a known highest value,
beside the long lists, and all of them are gone through document by document: a run of
documents is skipped when the highest values of its lists cannot lift it among the best, and a
long list is only read for documents that can still get there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.sources.store import materialize

_FILTER = 1 << 22  # bits that mark the terms of all queries
_RUN = 64  # documents skipped or read together
# For each byte of UTF-8 its lower-case ASCII letter or digit, itself from 128 on, or else a space.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: bytes | None, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """Terms of a UTF-8 text, from one slice of about ``size`` bytes after another: runs of ASCII letters, digits and all other characters beyond ASCII."""
    plain = (text or b"").translate(_LOWER)
    low = 0
    while low < len(plain):
        high = plain.find(b" ", low + size)
        high = len(plain) if high < 0 else high
        yield plain[low:high].split()
        low = high


class _Shard:
    """Collects the terms of some documents that a query may ask for."""

    def __init__(self, wanted: np.ndarray) -> None:
        self.wanted = wanted
        self.numbers: dict[bytes, int] = {}
        self.doc_ids: list[int] = []
        self.sizes: list[int] = []
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def _number(self, term: bytes) -> int:
        bit = crc32(term) % _FILTER
        return len(self.numbers) if self.wanted[bit >> 3] >> (bit & 7) & 1 else -1

    def add(self, doc_id: int, text: bytes | None) -> None:
        size = 0
        for words in terms(text):
            size += len(words)
            for term in set(words).difference(self.numbers):
                self.numbers[term] = self._number(term)
            found = np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64, count=len(words))
            codes, counts = np.unique(found[found >= 0], return_counts=True)
            self.parts.append((codes << 32 | len(self.doc_ids), counts))
        self.doc_ids.append(doc_id)
        self.sizes.append(size)

    def rows(self, name: str) -> pa.RecordBatch:
        codes, place = np.unique(np.concatenate([p[0] for p in self.parts] or [np.zeros(0, np.int64)]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([p[1] for p in self.parts] or [np.zeros(0)]), len(codes)).astype(np.int64)
        number = codes >> 32
        starts = np.flatnonzero(np.diff(number, prepend=-1))
        term = {n: t for t, n in self.numbers.items() if n >= 0}
        names = [None, *[term[n].decode() for n in number[starts].tolist()]]
        ends = pa.array([0, len(self.sizes), *(len(self.sizes) + np.append(starts[1:], len(codes))[: len(starts)]).tolist()], pa.int32())
        places = np.concatenate([np.arange(len(self.sizes)), codes & 0xFFFFFFFF])
        ids = pa.array([self.doc_ids, *[None] * len(starts)], pa.list_(pa.int64()))
        return pa.record_batch({
            "shard": pa.array([name] * len(names)), "term": pa.array(names, pa.string()), "doc_ids": ids,
            "places": pa.ListArray.from_arrays(ends, pa.array(places.astype(np.int32))),
            "counts": pa.ListArray.from_arrays(ends, pa.array(np.concatenate([self.sizes, counts]).astype(np.int64))),
        })


def build_index(docs: DataFrame, queries: DataFrame, shard_terms: int = 4_000_000) -> DataFrame:
    """The inverted index of ``docs`` for the terms of ``queries``, in shards of about ``shard_terms`` terms.

    Each row is one term's list in one shard: ``places`` of documents in the shard and ``counts``
    there. The row with a NULL term lists all documents of its shard, their ids and their numbers
    of terms. Terms are chosen by a bit filter of fixed size, so what tasks receive does not grow
    with the queries; a few terms that no query has may be listed too.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = {crc32(t) % _FILTER for b in batches for x in b["text"].cast(pa.binary()) for words in terms(x.as_py()) for t in words}
        yield pa.record_batch({"bit": pa.array(bits, pa.int64())})

    wanted = np.zeros(_FILTER // 8, dtype=np.uint8)
    marked = queries.select("text").mapInArrow(mark, "bit long").distinct().toArrow()["bit"].to_numpy()
    np.bitwise_or.at(wanted, marked >> 3, np.uint8(1) << (marked & 7).astype(np.uint8))
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        shard, size = _Shard(shared.value), 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
                shard.add(doc_id, text.as_py())
                size += 1 + shard.sizes[-1]
                if size > shard_terms:
                    yield shard.rows(f"{part}-{number}")
                    shard, size, number = _Shard(shared.value), 0, number + 1
        if shard.doc_ids:
            yield shard.rows(f"{part}-{number}")

    known = docs.select("doc_id", "text").where("doc_id is not null")
    return known.mapInArrow(run, "shard string, term string, doc_ids array<long>, places array<int>, counts array<long>")


class ShardSearch:
    """The lists of one shard, ready for queries; ``documents`` and ``total`` count those with terms, and all terms, of the corpus."""

    def __init__(self, index: pa.Table, documents: int, total: int) -> None:
        lists = zip(index["term"].to_pylist(), index["places"], index["counts"], strict=True)
        found = {t: (p.values.to_numpy(), c.values.to_numpy()) for t, p, c in lists}
        self.doc_ids = next(x.values.to_numpy() for x in index["doc_ids"] if x.is_valid)
        length = 75 + 25 * found.pop(None)[1] * documents // max(total, 1)
        self.starts = np.arange(0, len(length), _RUN)
        self.short: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self.long: dict[str, tuple[np.ndarray, np.ndarray]] = {}  # a value for each document, and the highest of each run
        for term, (places, counts) in found.items():
            values = 1_000_000_000 * counts // (1000 * counts + 12 * length[places])
            if 4 * len(places) < len(length):
                self.short[term] = places, values
            else:
                every = np.zeros(len(length), dtype=np.int64)
                every[places] = values
                self.long[term] = every, np.maximum.reduceat(every, self.starts)

    def best(self, query: list[tuple[str, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for a query's terms and weights: highest first, then by id."""
        sums = np.zeros(len(self.doc_ids), dtype=np.int64)
        for term, weight in query:
            if term in self.short:
                places, values = self.short[term]
                sums[places] += weight * values
        least = max(1, int(np.partition(sums, -k)[-k]) if len(sums) >= k else 1)
        long = sorted(((int(weight * self.long[t][1].max()), weight, *self.long[t]) for t, weight in query if t in self.long), key=lambda x: -x[0])
        highest = np.maximum.reduceat(sums, self.starts)
        for _, weight, _, tops in long:
            highest += weight * tops
        found, scores, at = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), 0
        while len(runs := np.flatnonzero(highest[at:] >= least)[:32] + at):
            at = int(runs[-1]) + 1
            docs = (runs[:, None] * _RUN + np.arange(_RUN)).ravel()
            docs = docs[docs < len(sums)]
            score, left = sums[docs], sum(x[0] for x in long)
            for most, weight, values, _ in long:
                able = score + left >= least
                docs, score, left = docs[able], score[able], left - most
                score += weight * values[docs]
            found, scores = np.append(found, docs), np.append(scores, score)
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            found, scores = found[scores >= least], scores[scores >= least]
        order = np.lexsort((self.doc_ids[found], -scores))[:k]
        return self.doc_ids[found[order]], scores[order]


def _searcher(queries: Broadcast[dict[int, list[tuple[str, int]]]], documents: int, total: int, k: int) -> Callable[[pa.Table], pa.Table]:
    def run(shard: pa.Table) -> pa.Table:
        lists = ShardSearch(shard, documents, total)
        rows = [(query, *lists.best(weights, k)) for query, weights in queries.value.items()]
        query = np.repeat([r[0] for r in rows], [len(r[1]) for r in rows]).astype(np.int64)
        ids, scores = (np.concatenate([np.zeros(0, dtype=np.int64), *[r[c] for r in rows]]) for c in (1, 2))
        return pa.table({"query": query, "doc_id": ids, "score": scores})

    return run


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 20, block_terms: int = 500_000) -> DataFrame:
    """The ``k`` best documents for each query: item_id, rank (from 1), doc_id and score.

    ``queries`` has item_id and text. A term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))`` with N
    documents that have terms and df that have this one; a document's score adds up, for each
    occurrence in the query, the weight times a share that grows with the term's occurrences and falls
    with the document's length. Equal scores rank by ``doc_id``, and documents without any term of
    the query have no rank. Only whole numbers are added, so results do not depend on partitioning.

    Queries are sent to the tasks in blocks of about ``block_terms`` terms. Repeated queries count
    once, those with equal ids but different texts are ranked apart, and NULL or empty texts match
    nothing. Rows without a ``doc_id`` are left out, repeated documents are ranked each, other
    columns are ignored, and an empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    queries = materialize(queries.select("item_id", "text").distinct().withColumn("query", F.monotonically_increasing_id()), spark, "search_queries")
    index = materialize(build_index(docs, queries), spark, "search_index")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, text in zip(batch["query"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
                found = Counter(t for part in terms(text.as_py()) for t in part)
                yield pa.record_batch({"query": pa.array([query] * len(found), pa.int64()), "term": pa.array([t.decode() for t in found], pa.string()), "times": pa.array(found.values(), pa.int64())})

    whole = "aggregate(counts, 0L, (a, x) -> a + x)"
    corpus = index.where("term is null").agg(F.sum(F.size(F.filter("counts", lambda n: n > 0))).alias("documents"), F.sum(F.expr(whole)).alias("total")).first()
    documents, total = corpus.documents or 0, corpus.total or 0
    known = index.where("term is not null").groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1)))
    asked = queries.mapInArrow(split, "query long, term string, times long").join(known, "term")
    asked = materialize(asked.select("query", "term", (weight * F.col("times")).alias("weight")), spark, "search_terms")
    blocks = max(1, -(-asked.count() // block_terms))
    found = None
    for block in range(blocks):
        texts: dict[int, list[tuple[str, int]]] = {}
        for r in asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toLocalIterator():
            texts.setdefault(r.query, []).append((r.term, r.weight))
        run = _searcher(spark.sparkContext.broadcast(texts), documents, total, k)
        part = index.groupBy("shard").applyInArrow(run, "query long, doc_id long, score long")
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.join(queries.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
