"""Packing documents into fixed-length training sequences without reordering them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cartwright.llm.tokens import ID, encoder

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_ARROW = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Cut positions, the last one included, of the cheapest split of a token stream.

    ``positions`` are the allowed cuts in ascending order, from 0 to the stream's
    length and at most ``window`` apart; ``penalties`` is the price of each. A window
    between two cuts costs its padding to ``window`` tokens, or nothing where its
    length is a power of two (short ones for a small charge), plus the penalty of its end. The best predecessor of a
    cut minimises ``cost + position`` over a sliding range, which a monotone queue
    keeps at its head, so the work is linear in the number of allowed cuts.
    """
    at, price = positions.tolist(), penalties.tolist()
    shorter, more = [], window // 16  # a shorter sequence still takes a place in a batch
    for size in (window // 2, window // 4):
        if size and window & (window - 1) == 0:
            found = np.searchsorted(positions, positions - size)
            shorter.append(np.where(positions[found] == positions - size, found, -1).tolist())
    key, cost, before = [0] * len(at), [0] * len(at), [0] * len(at)
    queue, head = [0], 0
    for j in range(1, len(at)):
        p = at[j]
        while at[queue[head]] < p - window:
            head += 1
        i = queue[head]
        best = key[i] + window - p
        for exact in shorter:
            e = exact[j]
            if e >= 0 and cost[e] + more < best:
                i, best = e, cost[e] + more
        before[j] = i
        cost[j] = best = best + price[j]
        key[j] = best = best + p
        while len(queue) > head and key[queue[-1]] >= best:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j > 0:
        cuts.append(at[j])
        j = before[j]
    return cuts[::-1]


def _allowed_cuts(ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray, window: int, sentence_penalty: int, word_penalty: int) -> tuple[np.ndarray, np.ndarray]:
    sentences = np.flatnonzero(ends_sentence[np.minimum(ids, len(ends_sentence) - 1)]) + 1
    grid = np.arange(0, len(ids), max(1, window // 16))
    positions = np.unique(np.concatenate([grid, sentences, ends, [0, len(ids)]]))
    penalties = np.full(len(positions), word_penalty)
    penalties[np.searchsorted(positions, sentences)] = sentence_penalty
    penalties[np.searchsorted(positions, ends)] = 0
    return positions, penalties


class _Stream:
    """Documents of one partition waiting to be cut; the last window waits for what follows."""

    def __init__(self, base: int) -> None:
        self.next_sequence = base
        self.docs: list[tuple[int | None, int, int]] = []  # doc_id, ids already emitted, all ids
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, 0, len(ids)))
        self.parts.append(ids)
        self.size += len(ids)

    def emit(self, ends_sentence: np.ndarray, last: bool, window: int, sentence_penalty: int, word_penalty: int) -> pa.RecordBatch | None:
        if not self.size:
            return None
        ids = np.concatenate(self.parts)
        ends = np.cumsum([len(p) for p in self.parts])
        cuts = choose_cuts(*_allowed_cuts(ids, ends, ends_sentence, window, sentence_penalty, word_penalty), window)
        if not last:
            cuts.pop()
        if not cuts:
            return None
        done = cuts[-1]
        stops = np.unique(np.concatenate([ends[ends < done], cuts])).astype(np.int64)
        starts = np.concatenate([[0], stops[:-1]]).astype(np.int64)[: len(stops)]
        doc = np.searchsorted(ends, starts, side="right")
        sequence = np.searchsorted(cuts, starts, side="right")
        doc_start = np.concatenate([[0], ends[:-1]])
        before = np.array([d[1] for d in self.docs])
        data = ids[:done].astype(ID, copy=False)
        offsets = np.concatenate([[0], stops]).astype(np.int32) * ID.itemsize
        batch = pa.record_batch(
            [
                pa.array([self.docs[i][0] for i in doc], pa.int64()),
                pa.array(starts - doc_start[doc] + before[doc]),
                pa.array(stops - starts),
                pa.array(np.array([d[2] for d in self.docs])[doc]),
                pa.array(sequence + self.next_sequence),
                pa.array(starts - np.concatenate([[0], cuts]).astype(np.int64)[sequence]),
                pa.Array.from_buffers(pa.binary(), len(stops), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]),
            ],
            schema=_ARROW,
        )
        self.next_sequence += len(cuts)
        keep = int(np.searchsorted(ends, done, side="right"))
        used = done - int(doc_start[keep]) if keep < len(ends) else 0
        self.docs = [(d, n + (used if k == 0 else 0), total) for k, (d, n, total) in enumerate(self.docs[keep:])]
        self.parts = [p[used:] if k == 0 else p for k, p in enumerate(self.parts[keep:])]
        self.size = len(ids) - done
        return batch


def pack(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0, sentence_penalty: int = 2, word_penalty: int = 16, buffer_tokens: int = 1_000_000) -> DataFrame:
    """Cut the token stream of ``docs`` into sequences of at most ``window`` tokens.

    Each document gives the ids of its text (NULL: none) and then ``end_id``. Documents
    follow one another in the order each task reads them, so nothing is shuffled, and
    dynamic programming picks the cuts: free at a document's end, ``sentence_penalty``
    padding tokens' worth at a sentence's end, ``word_penalty`` elsewhere.

    Returns one row per piece, a run of one document's ids inside one sequence:
    ``start`` is the piece's place in its document, ``offset`` its place in the sequence,
    ``ids`` the ids as little-endian unsigned 32-bit values. Repeated rows are packed once
    per row, other columns are ignored, and an empty table gives no rows. A task holds
    ``buffer_tokens`` ids and the document it reads, whatever the partition's size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        vocabulary = encode.tokenizer.get_vocab(with_added_tokens=True)
        ends_sentence = np.zeros(max(vocabulary.values()) + 2, dtype=bool)
        ends_sentence[[i for word, i in vocabulary.items() if word.endswith((".", "!", "?", "Ċ"))]] = True  # Ċ stands for a line feed
        stream = _Stream(TaskContext.get().partitionId() << 33)
        costs = (window, sentence_penalty, word_penalty)
        end = np.array([end_id], dtype=ID)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                (ids,) = encode.encode([text.as_py()])
                stream.add(doc_id, np.concatenate([np.frombuffer(ids, dtype=ID), end]))
                if stream.size >= buffer_tokens and (rows := stream.emit(ends_sentence, False, *costs)) is not None:
                    yield rows
        if (rows := stream.emit(ends_sentence, True, *costs)) is not None:
            yield rows

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
