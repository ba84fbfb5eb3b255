"""What the text operators share: texts in blocks, values worth remembering."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa


class Memo(dict):
    """What ``make`` gives for a key, kept while the key is in use.

    Half of the keys are held at least since they were last asked for; never more than ``2 * size`` are held.
    """

    def __init__(self, make: Callable, size: int = 500_000):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


_kept: list[Callable] = []


def kept_between_tasks(make: Callable) -> Callable:
    """``make`` with its last result kept for later tasks of this process, until one of them reads :func:`blocks` for other work."""
    cached = lru_cache(maxsize=1)(make)
    _kept.append(cached)
    return cached


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_bounds(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column laid end to end, and the bounds of each text in them (null: empty)."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(batches: Iterator[pa.RecordBatch], size: int = 1 << 21, using: Callable | None = None) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``size`` bytes of column ``text``; one longer text stands alone.

    One process serves many jobs, so what earlier ones left there is let go first, except for what ``using`` gave.
    """
    for cached in _kept:
        if cached is not using:
            cached.cache_clear()
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bounds(batch.column("text"))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last
