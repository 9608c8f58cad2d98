"""Files that tasks write and read themselves, in a folder the whole cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a URI (``file:``, ``hdfs:``, ``s3:`` ...) or an absolute path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


@contextmanager
def create(path: str) -> Iterator:
    """A stream whose file appears under ``path`` only once it is complete.

    Every attempt writes to a name of its own, so a repeated or speculative task
    never leaves half a file, nor mixes its bytes with another attempt's.
    """
    store, target = resolve(path)
    folder, _, name = target.rpartition("/")
    store.create_dir(folder, recursive=True)
    attempt = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(attempt, compression=None) as out:
        yield out
    store.move(attempt, target)


def open_file(path: str):
    """A readable, buffered stream of the file at ``path``."""
    store, target = resolve(path)
    return store.open_input_stream(target, compression=None, buffer_size=1 << 20)


def one_task_each(files: DataFrame) -> DataFrame:
    """Spread the rows of a small table of files so that each file is read by its own task."""
    return files.repartition(max(1, min(files.count(), 100_000)))
