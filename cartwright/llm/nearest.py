"""Nearest vectors by inner product, through vantage-point trees over shards of the vectors.

A tree splits its vectors by their distance to one of them, again and again. A search skips a
branch when the triangle inequality shows that nothing in it can be among the nearest found
so far. One more coordinate gives all vectors of a shard the same length, which turns the
largest inner product into the smallest distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLACK = 1e-9  # rounding of scores and distances must not decide


@dataclass
class _Node:
    low: int  # rows of the branch
    high: int
    point: np.ndarray | None = None  # vantage point; None for a leaf
    inner: _Node | None = None
    outer: _Node | None = None
    ranges: tuple[tuple[float, float], ...] = ()  # of distances to the point, inside and outside


class VantagePointTree:
    """A tree over ``vectors``; ``order`` gives the original row of each of its rows."""

    def __init__(self, vectors: np.ndarray, leaf: int = 256) -> None:
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.reach = float(norms.max(initial=0))
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(self.reach - norms, 0))])
        self.order = np.arange(len(vectors))
        self.root = self._split(0, len(vectors), leaf)
        self.points = self.points[self.order]

    def _split(self, low: int, high: int, leaf: int) -> _Node:
        if high - low <= leaf:
            return _Node(low, high)
        rows = self.order[low:high]
        point = self.points[rows[0]]
        distance = np.linalg.norm(self.points[rows] - point, axis=1)
        by_distance = np.argsort(distance, kind="stable")
        self.order[low:high], distance = rows[by_distance], distance[by_distance]
        middle = len(rows) // 2
        ranges = (distance[0], distance[middle - 1]), (distance[middle], distance[-1])
        return _Node(low, high, point, self._split(low, low + middle, leaf), self._split(low + middle, high, leaf), ranges)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, original row) that hold each query's ``k`` nearest rows and all ties with the last.

        ``own`` is each query's own original row, or -1, which is left out. Branches are skipped
        if their least distance times ``factor`` exceeds that of the k-th nearest found: 1 is
        exact, larger factors skip more.
        """
        place = np.full(len(self.order) + 1, -1)
        place[self.order] = np.arange(len(self.order))
        own = place[own]
        best = np.full((len(queries), k), -np.inf)
        length = np.einsum("ij,ij->i", queries, queries) + self.reach
        padded = np.column_stack([queries, np.zeros(len(queries))])
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def visit(node: _Node, active: np.ndarray) -> None:
            if not len(active):
                return
            if node.point is None:
                scores = padded[active] @ self.points[node.low : node.high].T
                mine = np.flatnonzero((own[active] >= node.low) & (own[active] < node.high))
                scores[mine, own[active[mine]] - node.low] = -np.inf
                both = np.concatenate([best[active], scores], axis=1)
                best[active] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
                query, row = np.nonzero((scores >= best[active].min(axis=1)[:, None] - _SLACK) & (scores > -np.inf))
                found.append((active[query], row + node.low, scores[query, row]))
                return
            distance = np.sqrt(np.maximum(length[active] - 2 * (padded[active] @ node.point), 0))
            inside = distance <= node.ranges[0][1]
            for near, far, first, chosen in ((node.inner, node.outer, 0, inside), (node.outer, node.inner, 1, ~inside)):
                some, away = active[chosen], distance[chosen]
                visit(near, some)
                low, high = node.ranges[1 - first]
                least = np.maximum(np.maximum(low - away, away - high), 0)
                bound = np.sqrt(np.maximum(length[some] - 2 * best[some].min(axis=1), 0))
                visit(far, some[least * factor <= bound + _SLACK])

        visit(self.root, np.arange(len(queries)))
        query, row, score = (np.concatenate(x) for x in zip(*found, strict=True))
        near = score >= best.min(axis=1)[query] - _SLACK
        return query[near], self.order[row[near]]


def usable(vector: Column) -> Column:
    """Whether a vector is neither NULL nor zero and all of its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0, shard_rows: int = 4096, block_rows: int = 4096) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have vec_id and embedding. Every usable vector is indexed in the tree of one shard,
    and blocks of queries meet each shard, so a task holds ``shard_rows`` vectors and
    ``block_rows`` queries on average. Returns query_id, rank from 1, vec_id and score; ties
    go to the smaller vec_id. A query's own vec_id is no candidate. Vectors that are not
    usable, or of another length than the query's, take no part; other columns are ignored;
    an empty table on either side gives no rows. Repeated rows are candidates once each.
    """
    score_type = "query_id long, vec_id long, score double"

    def search(key: tuple, rows: pa.Table, asked: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not len(rows) or not len(asked):
            return empty
        matrix = lambda t: np.array(t["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(t), -1)
        ids, points = rows["vec_id"].to_numpy(), matrix(rows)
        order = np.lexsort((ids, *points.T))
        same = np.concatenate([[False], (points[order[1:]] == points[order[:-1]]).all(axis=1)])
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
        order = np.sort(order[np.arange(len(order)) - first <= k])  # of equal vectors only the k + 1 smallest ids can matter
        ids, points = ids[order], points[order]
        asked_ids, asked_points = asked["vec_id"].to_numpy(), matrix(asked)
        by_id = np.argsort(ids, kind="stable")
        at = by_id[np.minimum(np.searchsorted(ids[by_id], asked_ids), len(ids) - 1)]
        own = np.where(ids[at] == asked_ids, at, -1)
        query, row = VantagePointTree(points).search(asked_points, own, min(k, len(ids)), factor)
        score = (asked_points[query] * points[row]).sum(axis=1)
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        start = np.searchsorted(query, query)
        keep = (np.arange(len(query)) - start < k) & (asked_ids[query] != ids[row])
        return pa.table({"query_id": asked_ids[query[keep]], "vec_id": ids[row[keep]], "score": score[keep]})

    value = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", value.alias("embedding")).where(usable(F.col("embedding")))
    asked = queries.select("vec_id", value.alias("embedding")).where(usable(F.col("embedding")))
    shards, blocks = (max(1, -(-t.count() // n)) for t, n in ((vectors, shard_rows), (queries, block_rows)))
    size, place = F.size("embedding").alias("size"), F.xxhash64("vec_id")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.select("*", size, F.pmod(place, F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"))
    asked = asked.select("*", size, every(shards).alias("shard"), F.pmod(place, F.lit(blocks)).cast("int").alias("block"))
    key = ["size", "shard", "block"]
    found = rows.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, score_type)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
