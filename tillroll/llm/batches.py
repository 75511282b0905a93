"""Cutting the batches that Python functions receive into runs of bounded text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Texts worked on together have about this many characters, or are a single longer one.
CHARACTERS = 1 << 22


def runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges whose sizes add up to at most ``limit``; a larger item is a range of its own."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def text_runs(batches: Iterator[pd.Series], limit: int = CHARACTERS) -> Iterator[pd.Series]:
    """The texts of all batches in runs of bounded length, so that results never pile up for a whole batch."""
    for texts in batches:
        sizes = np.fromiter((len(t) if t else 0 for t in texts), np.int64, len(texts))
        for start, stop in runs(sizes, limit):
            yield texts.iloc[start:stop]


def arrow_runs(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHARACTERS) -> Iterator[pa.RecordBatch]:
    """Record batches cut so that the texts of ``column`` have a bounded length in bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        for start, stop in runs(sizes, limit):
            yield batch.slice(start, stop - start)
