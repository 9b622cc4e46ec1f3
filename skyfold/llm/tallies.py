"""Counting equal items of a batch before they are shuffled."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from skyfold.llm.text import LOWER


def distinct(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The place of one item of each key, by ascending key, and how often the key occurs."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(keys) else np.zeros(0, np.int64)
    ends = np.r_[first[1:], len(keys)].astype(np.int64) if len(keys) else first
    if counts is None:
        return order[first], ends - first
    sums = np.r_[0, np.cumsum(counts[order])]
    return order[first], sums[ends] - sums[first]


def lower_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of UTF-8 text from ``starts`` to ``ends`` as strings, A-Z in lower case."""
    offsets = np.r_[0, np.cumsum(ends - starts)]
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    values = pa.py_buffer(LOWER[data[places]].tobytes())
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64).tobytes()), values).cast(pa.string())
