"""Finds benchmark passages in training documents with a distributed positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.text import ALPHANUMERIC, LOWER, bounded_batches, column_bytes, find_words, slices, stored, word_hashes

_SEGMENT = "docs array<long>, bounds binary, terms binary, lists binary, positions binary"
_PHRASE = "item_id string, terms array<long>"


def build_index(docs: DataFrame, segment_bytes: int = 1 << 20) -> DataFrame:
    """A positional inverted index of all words of ``docs``, as a stored table of index segments.

    A segment covers some documents of about ``segment_bytes`` together: their ids and first word
    numbers, the hashes of their distinct words in order, and each word's list of positions. A
    longer document is a segment of its own.
    """
    bounded_batches(docs.sparkSession)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            for first, last in slices(offsets, segment_bytes):
                starts, ends, bounds = find_words(data, offsets[first : last + 1], ALPHANUMERIC)
                hashes = word_hashes(data, starts, ends, LOWER)
                order = np.argsort(hashes, kind="stable")
                terms, lists = np.unique(hashes[order], return_index=True)
                parts = bounds.astype(np.int32), terms, lists.astype(np.int32), order.astype(np.int32)
                ids = pa.array([batch.column("doc_id").slice(first, last - first).to_pylist()], pa.list_(pa.int64()))
                yield pa.record_batch([ids, *([p.tobytes()] for p in parts)], names=["docs", "bounds", "terms", "lists", "positions"])

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, _SEGMENT), "word-index")


def phrases(items: DataFrame, words: int = 10) -> DataFrame:
    """``item_id`` and word hashes of each run of ``words`` words of ``items``.

    An item of fewer words, but not none, is one phrase.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            starts, ends, bounds = find_words(data, offsets, ALPHANUMERIC)
            hashes = word_hashes(data, starts, ends, LOWER).view(np.int64)
            ids, found = [], []
            for item, low, high in zip(batch.column("item_id").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                for i in range(low, max(low + 1, high - words + 1) if high > low else low):
                    ids.append(item)
                    found.append(hashes[i : min(i + words, high)].tolist())
            yield pa.record_batch([pa.array(ids, pa.string()), pa.array(found, pa.list_(pa.int64()))], names=["item_id", "terms"])

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(cut, _PHRASE)


class Segment:
    """One segment of the index, opened for lookups."""

    def __init__(self, row: dict) -> None:
        self.docs = row["docs"]
        self.bounds = np.frombuffer(row["bounds"], np.int32)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.positions = np.frombuffer(row["positions"], np.int32)
        self.lists = np.append(np.frombuffer(row["lists"], np.int32), len(self.positions))
        # All lists as one sorted array, so that many lookups are one binary search.
        self._keys = (np.repeat(np.arange(len(self.terms), dtype=np.int64), np.diff(self.lists)) << 32) + self.positions

    def find(self, wanted: np.ndarray, lengths: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase numbers, first positions and whether the match is exact, for all matches.

        ``wanted`` has a phrase in each row, ``lengths`` its number of words. The candidates of a
        phrase are the positions of its rarest word here, less the word's offset. Then the lists of
        the other words, from the rarest on, keep the candidates at which that word follows at its
        offset, give or take ``slack`` words.
        """
        none = np.zeros(0, np.int64)
        if not len(self.terms) or not len(wanted):
            return none, none, none.astype(bool)
        term = np.minimum(np.searchsorted(self.terms, wanted), len(self.terms) - 1)
        used = np.arange(wanted.shape[1]) < lengths[:, None]
        missing = (self.terms[term] != wanted) & used
        phrase = np.flatnonzero(~missing.any(axis=1))
        term, used = term[phrase], used[phrase]
        sizes = np.where(used, np.diff(self.lists)[term], np.iinfo(np.int32).max)
        order = np.argsort(sizes, axis=1, kind="stable")
        rarest = order[:, 0]
        rows = np.arange(len(phrase))
        first, count = self.lists[term[rows, rarest]], sizes[rows, rarest]
        row = np.repeat(rows, count)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        start = self.positions[first[row] + nth].astype(np.int64) - rarest[row]
        exact = np.ones(len(row), bool)
        for k in range(1, wanted.shape[1]):
            word = order[row, k]
            active = used[row, word]
            key = (term[row, word].astype(np.int64) << 32) + np.maximum(start + word, 0)
            at = np.searchsorted(self._keys, key - np.minimum(slack, key & 0xFFFFFFFF))
            near = np.append(self._keys, np.iinfo(np.int64).max)[at] <= key + slack
            hit = near if not slack else self._has(key)
            keep = near | ~active
            exact &= hit & (start + word >= 0) | ~active
            row, start, exact = row[keep], start[keep], exact[keep]
        length = lengths[phrase[row]]
        doc = np.searchsorted(self.bounds, np.maximum(start, 0), "right") - 1
        inside = (start >= self.bounds[doc]) & (start + length <= self.bounds[doc + 1])
        return phrase[row][inside | ~exact], start[inside | ~exact], (exact & inside)[inside | ~exact]

    def _has(self, key: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return self._keys[at] == key


def _blocks(wanted: DataFrame, size: int) -> Iterator[tuple[list[str | None], np.ndarray, np.ndarray]]:
    """The phrases in blocks of ``size``, each small enough for every task."""
    names, lists = [], []
    for row in wanted.toLocalIterator():
        names.append(row["item_id"])
        lists.append(row["terms"])
        if len(names) == size:
            yield _block(names, lists)
            names, lists = [], []
    if names:
        yield _block(names, lists)


def _block(names: list, lists: list) -> tuple[list[str | None], np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    terms = np.zeros((len(lists), lengths.max()), np.int64)
    for row, found in zip(terms, lists, strict=True):
        row[: len(found)] = found
    return names, terms.view(np.uint64), lengths


def matches(index: DataFrame, wanted: DataFrame, slack: int = 0, block: int = 100_000) -> DataFrame:
    """All matches of phrases: ``doc_id``, ``item_id``, ``start`` and ``length`` in words, ``exact``.

    With ``slack``, proximity matches are returned too: each word of the phrase occurs within
    ``slack`` words of its place; such matches have ``exact`` false. The phrases go over the index
    in blocks of ``block``, so their number is not bounded by a task's memory.
    """
    spark, found = index.sparkSession, None
    for names, terms, lengths in _blocks(wanted, block):
        shared = spark.sparkContext.broadcast((names, terms, lengths))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, terms, lengths = shared.value
            for batch in batches:
                for row in batch.to_pylist():
                    segment = Segment(row)
                    phrase, start, exact = segment.find(terms, lengths, slack)
                    doc = np.clip(np.searchsorted(segment.bounds, np.maximum(start, 0), "right") - 1, 0, len(segment.docs) - 1)
                    yield pa.record_batch({
                        "doc_id": pa.array([segment.docs[d] for d in doc], pa.int64()),
                        "item_id": pa.array([names[p] for p in phrase], pa.string()),
                        "start": pa.array(start - segment.bounds[doc], pa.int64()),
                        "length": pa.array(lengths[phrase], pa.int64()),
                        "exact": pa.array(exact, pa.bool_()),
                    })

        part = index.mapInArrow(search, "doc_id long, item_id string, start long, length long, exact boolean")
        found = part if found is None else found.union(part)
    return found if found is not None else spark.createDataFrame([], "doc_id long, item_id string, start long, length long, exact boolean")


def word_counts(index: DataFrame) -> DataFrame:
    """``doc_id`` and ``n_words`` of every indexed document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = np.diff(np.frombuffer(row["bounds"], np.int32)).astype(np.int64)
                yield pa.record_batch({"doc_id": pa.array(row["docs"], pa.int64()), "n_words": words})

    return index.select("docs", "bounds").mapInArrow(count, "doc_id long, n_words long")


def contamination(docs: DataFrame, items: DataFrame, words: int = 10, slack: int = 2) -> DataFrame:
    """How much of each document is text of ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an exact occurrence of a phrase of
    ``words`` item words), ``items`` (ids of items with such occurrences, sorted as strings) and
    ``n_near`` (places where a phrase occurs only nearly, its words up to ``slack`` words off).
    Words are runs of letters and digits, A-Z in lower case. A null text has no words. A document
    without ``doc_id`` is reported without hits, an item without ``item_id`` counts in ``n_hit`` but
    isn't listed, and rows that repeat a ``doc_id`` share their hits. Other columns are ignored.
    """
    index = build_index(docs)
    found = stored(matches(index, phrases(items, words).distinct(), slack), "phrase-matches")
    hits = found.where("exact").groupBy("doc_id", "start").agg(F.max("length").alias("length"), F.collect_set("item_id").alias("items"))
    spans = hits.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    covered = F.expr("""aggregate(spans, named_struct('n', 0L, 'end', 0L), (a, s) -> named_struct(
        'n', a.n + greatest(0L, s.start + s.length - greatest(a.end, s.start)),
        'end', greatest(a.end, s.start + s.length))).n""")
    near = found.where("not exact").groupBy("doc_id").agg(F.countDistinct("start").alias("n_near"))
    return (
        word_counts(index)
        .join(spans.select("doc_id", covered.alias("n_hit"), "items"), "doc_id", "left")
        .join(near, "doc_id", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"))
    )
