"""Arrow batches of sorted rows, cut so that groups stay whole."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold every row of each group of equal ``key`` numbers, and the number of each row's group."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if (keys != keys[-1]).any() else 0
        if last or (rest and rest[-1][key][-1].as_py() != keys[0]):
            yield _numbered(pa.Table.from_batches([*rest, batch.slice(0, last)]), key)
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield _numbered(pa.Table.from_batches(rest), key)


def _numbered(table: pa.Table, key: str) -> tuple[pa.Table, np.ndarray]:
    keys = table[key].to_numpy()
    return table, np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)


def blocks(counts: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose ``counts`` add up to about ``most``."""
    total = np.cumsum(counts) // most
    ends = [*(np.flatnonzero(np.diff(total)) + 1).tolist(), len(counts)]
    yield from zip([0, *ends[:-1]], ends, strict=True)
