"""Parts of record batches that tasks can work through in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_size(batch: pa.RecordBatch, column: str = "text", most_rows: int = 500, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive slices whose texts in ``column`` have at most ``most_bytes`` together; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, low = np.cumsum(sizes), 0
    while low < len(batch):
        before = int(ends[low - 1]) if low else 0
        high = min(low + most_rows, max(low + 1, int(np.searchsorted(ends, before + most_bytes, side="right"))))
        yield batch.slice(low, high - low)
        low = high
