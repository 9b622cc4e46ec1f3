"""Vectorised word splitting and hashing of Arrow text columns, shared by the text operators.

A text column is one long byte buffer plus the offset of each document, so words of many
documents are found and hashed with a few numpy passes instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.session import new_run_dir
from skyfold.sources.storage import materialize

ASCII_SPACE = np.zeros(256, bool)
ASCII_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Letters and digits; every character outside ASCII belongs to a word.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Byte values with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_CHUNK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(20)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_INVERSE = pow(int(_BASE), -1, 2**64)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(int(_BASE), n), _powers(_INVERSE, n)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def bounded_batches(spark: SparkSession, megabytes: int = 16) -> None:
    """Bound the bytes of text that a Python worker receives at once, whatever the text lengths."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", f"{megabytes}m")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, so that it is computed once."""
    return materialize(df, new_run_dir(df.sparkSession, purpose))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 document offsets; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def slices(offsets: np.ndarray, limit: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; a longer document is a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends (byte positions) of all words, and the first word number of each document.

    ``is_word`` says for each byte value whether it belongs to a word. Words never span documents.
    """
    low, high = int(offsets[0]), int(offsets[-1])
    inside = np.zeros(high - low + 2, bool)
    inside[1:-1] = is_word[data[low:high]]
    filled = offsets[:-1][np.diff(offsets) > 0] - low  # first bytes of documents that have any
    starts = inside[1:-1] & ~inside[:-2]
    starts[filled] = inside[1:-1][filled]
    ends = inside[1:-1] & ~inside[2:]
    last = filled[1:] - 1
    ends[last] = inside[1:-1][last]
    starts, ends = np.flatnonzero(starts) + low, np.flatnonzero(ends) + low + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each word. ``codes`` maps byte values first, for example to lower case."""
    table = _BYTE_CODES if codes is None else _BYTE_CODES[codes]
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):  # in chunks, so that scratch memory doesn't grow with a document
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _CHUNK, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        up, down = _POWERS.upto(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(table[data[low:high]] * up[:-1], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        i = j
    return mix(out)


def sequence_hash(hashes: np.ndarray) -> tuple[int, int]:
    """A 128-bit hash of a whole sequence of word hashes, as two signed 64-bit numbers."""
    up = _POWERS.upto(len(hashes))[0]
    sums = np.array([(hashes * up).sum(), (mix(hashes) * up).sum() + np.uint64(len(hashes))], np.uint64)
    first, second = mix(sums).view(np.int64).tolist()
    return first, second


def run_hashes(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """A hash of each run of ``n`` consecutive words, by first word; ``seed`` picks the function."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    factor = np.uint64(int(_BASE) + 2 * seed)
    for k in range(n):
        total = total * factor + hashes[k : k + count]
    return mix(total)


def sample_texts(docs: DataFrame, pattern: str, n: int) -> list[str]:
    """The texts matching ``pattern`` of the ``n`` documents with the smallest hashed ids, for learning.

    The ids are chosen before any text is moved, and of rows that repeat an id one is taken, so the
    driver receives ``n`` texts and no more.
    """
    usable = docs.where(F.col("text").rlike(pattern) & F.col("doc_id").isNotNull()).select("doc_id")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen.distinct()), "doc_id")
    return [row["text"] for row in texts.groupBy("doc_id").agg(F.min("text").alias("text")).orderBy("doc_id").collect()]
