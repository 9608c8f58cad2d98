"""Token ids in compact binary files, written and read by Spark tasks.

A file is a run of blocks. A block holds whole documents and ranks its ids by how
often they occur there, so frequent ids become small numbers. Each rank takes one to
four bytes; its length goes into a two-bit code, four codes to a control byte, and the
control bytes stand apart from the data bytes. Readers therefore find every value's
place with table lookups on whole arrays, without a loop over values.

Block layout, little-endian: magic, then the counts of documents, tokens, distinct ids
and data bytes (64-bit each), document ids (64-bit), a byte per document telling whether
its id is NULL, tokens per document (64-bit), distinct ids by rank (32-bit), control
bytes, data bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm.files import create, one_task_each, open_file
from cartwright.llm.tokens import ID, encoder

MAGIC = b"CWTOKEN1"
_HEAD = struct.Struct("<8s4q")
#: Bytes of each of the four values that a control byte describes.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of unsigned 32-bit ``values``."""
    codes = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(values) // 4) * 4, dtype=np.uint8)
    padded[: len(values)] = codes
    quads = padded.reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    used = np.arange(4, dtype=np.uint8) <= codes[:, None]
    return control, np.ascontiguousarray(values, dtype=ID).view(np.uint8).reshape(-1, 4)[used]


def decode_values(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` values that ``encode_values`` stored."""
    lengths = _LENGTHS[control].reshape(-1)[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    values = data[starts].astype(ID)
    for k in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > k)
        values[longer] |= data[starts[longer] + k].astype(ID) << np.uint32(8 * k)
    return values


def pack_block(doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    """One block of ``documents``, arrays of ids."""
    ids = np.concatenate(documents)
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), dtype=ID)
    rank[by_rank] = np.arange(len(by_rank), dtype=ID)
    control, data = encode_values(rank[ids])
    return b"".join(
        (
            _HEAD.pack(MAGIC, len(documents), len(ids), len(by_rank), len(data)),
            np.array([d or 0 for d in doc_ids], dtype="<i8").tobytes(),
            bytes(d is None for d in doc_ids),
            np.array([len(d) for d in documents], dtype="<i8").tobytes(),
            by_rank.astype(ID).tobytes(),
            control.tobytes(),
            data.tobytes(),
        )
    )


def read_blocks(stream) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, tokens per document and all ids of each block of an open file."""
    while head := stream.read(_HEAD.size):
        magic, docs, tokens, distinct, size = _HEAD.unpack(head)
        if magic != MAGIC:
            raise ValueError("not a token file, or a damaged one")
        take = lambda kind, n: np.frombuffer(stream.read(n * np.dtype(kind).itemsize), dtype=kind)
        doc_ids, missing, lengths = take("<i8", docs), take("u1", docs), take("<i8", docs)
        by_rank, control, data = take(ID, distinct), take("u1", -(-tokens // 4)), take("u1", size)
        yield [None if m else d for d, m in zip(doc_ids.tolist(), missing, strict=True)], lengths, by_rank[decode_values(control, data, tokens)]


def write(docs: DataFrame, target: str, tokenizer: str, end_id: int, block_tokens: int = 2_000_000) -> DataFrame:
    """Encode every text of ``docs`` and write the ids under the folder ``target``, by ascending ``doc_id``.

    Each document gets the ids of its text (NULL: none) and then ``end_id``. Rows with a
    NULL ``doc_id`` come first; repeated rows are kept, ordered by text; other columns
    are ignored. Returns the stored manifest, one row per file: part, path, documents,
    tokens. A task keeps ``block_tokens`` ids in memory and the document it reads.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], dtype=ID)
        part = TaskContext.get().partitionId()
        path, total_docs, total_tokens = f"{target}/data/part-{part:06d}.tokens", 0, 0
        waiting: list[int | None] = []
        ids: list[np.ndarray] = []
        size = 0
        with create(path) as out:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                    (found,) = encode.encode([text.as_py()])
                    ids.append(np.concatenate([np.frombuffer(found, dtype=ID), end]))
                    waiting.append(doc_id)
                    size += len(ids[-1])
                    if size >= block_tokens:
                        out.write(pack_block(waiting, ids))
                        total_docs, total_tokens, size = total_docs + len(ids), total_tokens + size, 0
                        waiting, ids = [], []
            if ids:
                out.write(pack_block(waiting, ids))
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "documents": total_docs + len(ids), "tokens": total_tokens + size}])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(run, "part long, path string, documents long, tokens long")
    files.write.parquet(f"{target}/manifest")
    return docs.sparkSession.read.parquet(f"{target}/manifest")


def read(spark: SparkSession, target: str) -> DataFrame:
    """The documents that ``write`` stored under ``target``, one row each.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own, and
    ``ids`` holds them as little-endian unsigned 32-bit values.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["before"]
                with open_file(row["path"]) as stream:
                    for doc_ids, lengths, ids in read_blocks(stream):
                        ends = np.cumsum(lengths)
                        offsets = np.concatenate([[0], ends]).astype(np.int32) * ID.itemsize
                        yield pa.record_batch(
                            {
                                "doc_id": pa.array(doc_ids, pa.int64()),
                                "start": pa.array(start + ends - lengths),
                                "n_tokens": pa.array(lengths),
                                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                            }
                        )
                        start += len(ids)

    files = spark.read.parquet(f"{target}/manifest")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    files = files.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return one_task_each(files).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
