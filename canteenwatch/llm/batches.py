"""Arrow batches cut by size, and lists of numbers kept one after another in one array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def parts(batches: Iterator[pa.RecordBatch], size: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Slices whose column ``size`` adds up to ``limit`` at most, or of one larger row."""
    for batch in batches:
        low, total = 0, np.cumsum(batch.column(size).to_numpy())
        while low < len(total):
            before = total[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(low, high - low)
            low = high


def list_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where each of the lists of these sizes begins, and the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def pick_lists(values: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of ``rows`` one after another, and where each row's begin."""
    sizes = bounds[rows + 1] - bounds[rows]
    picked = list_bounds(sizes)
    return values[np.arange(picked[-1]) + np.repeat(bounds[rows] - picked[:-1], sizes)], picked


class Numbered(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number
