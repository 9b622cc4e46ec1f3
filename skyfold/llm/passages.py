"""Passages that repeat within or across documents, by relative Lempel-Ziv factoring.

A document is parsed into factors, each a run of words that also stands earlier in the corpus. The
reference is the whole corpus before each word, in indexed blocks: a block is the text around an
anchor, a run of words chosen by its content alone, so that equal passages have equal anchors
wherever they stand. Only blocks whose anchor occurs again can hold a factor, and only those are
indexed; the index is spread over the cluster by content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.text import ASCII_SPACE, bounded_batches, column_bytes, find_words, run_hashes, sequence_hash, slices, stored, word_hashes
from skyfold.session import new_run_dir
from skyfold.sources.storage import materialize, remove_own_folder

_ANCHOR = 6  # words in an anchor
_FACTORS = "array<struct<start: int, length: int, source_doc: long, source_start: int>>"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, by first value."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def window_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each ``window`` consecutive words: their run of ``_ANCHOR`` words with the smallest hash."""
    runs, width = run_hashes(hashes, _ANCHOR), window - _ANCHOR + 1
    return _smallest(runs, width) if len(runs) >= width else runs[:0]


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and word hashes of each document."""
    data, offsets = column_bytes(batch.column("text"))
    for first, last in slices(offsets):
        starts, ends, bounds = find_words(data, offsets[first : last + 1], ASCII_SPACE == 0)
        hashes = word_hashes(data, starts, ends)
        for row in range(first, last):
            yield row, hashes[bounds[row - first] : bounds[row - first + 1]]


def packed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the compressed UTF-8 ``text``, which halves what a shuffle of texts moves."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            texts = pa.array((compress((t.as_py() or "").encode()) for t in batch.column("text")), pa.binary())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": texts})

    return docs.mapInArrow(pack, "doc_id long, text binary")


def _unpacked(batch: pa.RecordBatch) -> pa.RecordBatch:
    expand = zstandard.ZstdDecompressor().decompress
    texts = pa.array((expand(t.as_buffer()) for t in batch.column("text")), pa.large_binary())
    return batch.set_column(batch.schema.get_field_index("text"), "text", texts.cast(pa.large_string()))


def anchor_lists(docs: DataFrame, window: int) -> DataFrame:
    """What is looked up of each document of ``window`` words or more.

    ``anchors`` are its windows' anchors, twice if it has that run of words twice; ``w1`` and ``w2``
    are a hash of all its words.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, whole = [], [], []
            for row, hashes in _documents(batch):
                own = np.unique(window_anchors(hashes, window))
                if len(own):
                    runs, count = np.unique(run_hashes(hashes, _ANCHOR), return_counts=True)
                    rows.append(row)
                    whole.append(sequence_hash(hashes))
                    found.append(np.append(own, np.intersect1d(own, runs[count > 1], assume_unique=True)).view(np.int64))
            lists = pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, found)]).astype(np.int32), np.concatenate([np.zeros(0, np.int64), *found]))
            w1, w2 = np.array(whole, np.int64).reshape(-1, 2).T
            ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
            yield pa.record_batch([ids, pa.array(w1), pa.array(w2), lists], names=["doc_id", "w1", "w2", "anchors"])

    return docs.mapInArrow(find, "doc_id long, w1 long, w2 long, anchors array<long>")


def whole_copies(lists: DataFrame) -> DataFrame:
    """``doc_id`` and ``source_doc`` of documents that repeat all words of an earlier one.

    Such a document is a single factor, so neither it nor its copies need to be searched.
    """
    words = lists.select("doc_id", "w1", "w2")
    first = words.groupBy("w1", "w2").agg(F.min("doc_id").alias("source_doc"), F.max("doc_id").alias("last"))
    first = stored(first.where("source_doc <> last").drop("last"), "copied-documents")
    return words.join(first, ["w1", "w2"]).where("doc_id <> source_doc").select("doc_id", "source_doc").distinct()


def repeated_anchors(lists: DataFrame) -> DataFrame:
    """``doc_id`` and ``anchors``: the anchors of each document that occur more than once in the corpus."""
    rows = lists.select("doc_id", F.explode("anchors").alias("anchor"))
    # Stored, like the sources below, so that Spark can split the rows of a very common passage when joining.
    repeated = stored(rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    return rows.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))


def index_blocks(docs: DataFrame, window: int) -> DataFrame:
    """Each ``window`` words whose anchor is repeated: ``doc_id``, ``start`` and a hash of 96 bits.

    ``first`` is where the same words start first in that document.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = _unpacked(batch)
            known = batch.column("anchors").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            bounds = np.cumsum([0, *batch.column("anchors").value_lengths().fill_null(0).to_pylist()])
            for row, hashes in _documents(batch):
                own = known[bounds[row] : bounds[row + 1]]
                start = np.flatnonzero(np.isin(window_anchors(hashes, window), own))
                if not len(start):
                    continue
                h1 = run_hashes(hashes, window, 1)[start]
                _, first, same = np.unique(h1, return_index=True, return_inverse=True)
                yield pa.record_batch({
                    "doc_id": pa.repeat(batch.column("doc_id")[row], len(start)),
                    "start": start.astype(np.int32),
                    "first": start[first[same]].astype(np.int32),
                    "h1": h1.view(np.int64),
                    "h2": (run_hashes(hashes, window, 2)[start] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                })

    return docs.mapInArrow(find, "doc_id long, start int, first int, h1 long, h2 int")


def factor(starts: np.ndarray, source_docs: np.ndarray, source_starts: np.ndarray, window: int) -> Iterator[tuple[int, int, int, int]]:
    """Greedy factors of one document: start, length, source document and place in it.

    ``starts`` are the places at which ``window`` words stand earlier in the corpus, with their
    sources. A factor goes on as long as the document and the source continue alike. Where it
    ends, the next place with a source is checked, which may lie inside the last factor, so that a
    repeated passage across a factor's boundary isn't missed.
    """
    if not len(starts):
        return
    order = np.argsort(starts)
    starts, source_docs, source_starts = starts[order], source_docs[order], source_starts[order]
    goes_on = (np.diff(starts) == 1) & (np.diff(source_docs) == 0) & (np.diff(source_starts) == 1)
    first = np.flatnonzero(np.append(True, ~goes_on))
    last = np.append(first[1:], len(starts)) - 1
    for i, j in zip(first, last, strict=True):
        yield int(starts[i]), int(starts[j] - starts[i]) + window, int(source_docs[i]), int(source_starts[i])


def repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Every document without the passages of ``window`` or more words that stand earlier.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the other words, joined by one
    space) and ``factors``, the document's parse against earlier text: each factor's first word,
    length, source document and first word there. Earlier is a smaller ``doc_id``, or an earlier
    word of the same document. Words are split at ASCII white space and compared unchanged. A null
    text has no words. Rows without ``doc_id`` are neither searched nor a source; rows that repeat
    an id count as one document with the same text. Other columns are ignored.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    work = new_run_dir(spark, "passages")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    known = texts.where("doc_id is not null")
    lists = materialize(anchor_lists(known, window), f"{work}/anchors")
    copies = stored(whole_copies(lists), "document-copies")
    anchors = repeated_anchors(lists.join(copies, "doc_id", "left_anti"))
    blocks = materialize(index_blocks(packed_texts(known).join(anchors, "doc_id"), window), f"{work}/blocks")
    remove_own_folder(spark, f"{work}/anchors")
    sources = blocks.groupBy("h1", "h2").agg(
        F.min("doc_id").alias("source_doc"), F.min_by("first", "doc_id").alias("source_start"), F.count(F.lit(1)).alias("n"))
    sources = materialize(sources.where("n > 1").drop("n"), f"{work}/sources")
    repeats = blocks.join(sources, ["h1", "h2"]).where("doc_id <> source_doc or start <> source_start")
    repeats = materialize(repeats.select("doc_id", "start", "source_doc", "source_start"), f"{work}/repeats")
    for done in ("blocks", "sources"):
        remove_own_folder(spark, f"{work}/{done}")
    found = repeats.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "source_doc", "source_start")).alias("found"))
    found = found.select("doc_id", *[F.col(f"found.{c}").alias(c) for c in ("start", "source_doc", "source_start")])
    zero = F.array(F.lit(0))
    found = found.withColumn("whole", F.lit(False)).union(copies.select("doc_id", zero, F.array("source_doc"), zero, F.lit(True)))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch, rows = _unpacked(batch), []
            columns = [batch.column(c) for c in ("start", "source_doc", "source_start")]
            for i, text in enumerate(batch.column("text")):
                words = (text.as_py() or "").encode().split()
                lists = [c[i].values for c in columns]
                length = len(words) if batch.column("whole")[i].as_py() else window
                factors = [] if lists[0] is None else [*factor(*(x.to_numpy(zero_copy_only=False) for x in lists), length)]
                kept, end = [], 0
                for start, length, _, _ in factors:
                    kept += words[end:start] if start > end else []
                    end = max(end, start + length)
                kept += words[end:]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode(), factors))
            n, removed, texts, factors = zip(*rows, strict=True) if rows else [()] * 4
            flat = [f for fs in factors for f in fs]
            kinds = pa.int32(), pa.int32(), pa.int64(), pa.int32()
            parts = [pa.array([f[k] for f in flat], kind) for k, kind in enumerate(kinds)]
            items = pa.StructArray.from_arrays(parts, ["start", "length", "source_doc", "source_start"])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "kept_text": pa.array(texts, pa.string()),
                "factors": pa.ListArray.from_arrays(np.cumsum([0, *map(len, factors)]).astype(np.int32), items),
            })

    return packed_texts(texts).join(found, "doc_id", "left").mapInArrow(
        parse, f"doc_id long, n_words long, n_removed long, kept_text string, factors {_FACTORS}")
