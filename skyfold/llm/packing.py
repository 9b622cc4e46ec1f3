"""Packing tokenised documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import base64
import os
import sys
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.llm.text import bounded_batches, stored

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"
#: How the byte-level vocabulary splits text into words.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class UnevenSpaceError(ValueError):
    """A text can't be cut at its single spaces."""


class _KnownWords(dict):
    """The ids of words as they are after a single space, filled in when first asked for."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise UnevenSpaceError
        self[word] = ids = _bytes(self._encode(" " + word))
        return ids


def _bytes(ids: list[int]) -> bytes:
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


class Encoder:
    """Token ids of texts under ``byte_bpe_50k``, as little-endian 32-bit integers.

    A word after a single space is encoded the same way in every text, so up to ``remember`` words'
    ids are kept; texts with longer runs of white space or with the vocabulary's special token are
    encoded whole.
    """

    def __init__(self, tokenizer_dir: str, remember: int = 600_000) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._whole = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
        self._special = [token.content for token in self._whole.get_added_tokens_decoder().values()]
        self._remember, self._known = remember, _KnownWords(self._encode)

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self._special):
            return _bytes(self._whole.encode(text, add_special_tokens=False).ids)
        if len(self._known) > self._remember:
            self._known = _KnownWords(self._encode)
        first, *words = text.split(" ")
        try:
            return _bytes(self._encode(first)) + b"".join(map(self._known.__getitem__, words))
        except UnevenSpaceError:
            return _bytes(self._encode(text))


def token_pieces(docs: DataFrame, tokenizer_dir: str, max_tokens: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Each document's token ids and ``end_id``, in pieces of at most ``max_tokens``.

    Only a document longer than that is cut, and only its first piece is shorter than the others.
    ``start`` is the piece's place in its document and ``ids_crc32`` the checksum of its
    little-endian 32-bit ids, which ``keep_ids`` adds as the column ``ids``.
    """
    bounded_batches(docs.sparkSession)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_dir)
        for batch in batches:
            rows = defaultdict(list)
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                n = len(ids) // 4
                start, stop, piece = 0, n % max_tokens or max_tokens, 0
                while start < n:
                    part = ids[4 * start : 4 * stop]
                    row = (doc, piece, start, stop - start, zlib.crc32(part)) + (part,) * keep_ids
                    for name, value in zip(schema.names, row, strict=True):
                        rows[name].append(value)
                    start, stop, piece = stop, stop + max_tokens, piece + 1
            yield pa.record_batch([pa.array(rows[f.name], f.type) for f in schema], schema=schema)

    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int32(), "ids_crc32": pa.int64()}
    schema = pa.schema(kinds | ({"ids": pa.binary()} if keep_ids else {}))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + ", ids binary" * keep_ids)


class Plan:
    """Places pieces of equal length in groups: so many sequences, each with the same free room.

    ``rows`` holds (length, first, last, sequence, offset): of all pieces of this length, those
    numbered ``first`` to ``last`` go to the sequences from ``sequence`` on, at this offset.
    """

    def __init__(self, counts: dict[int, int], size: int) -> None:
        self.size, self.left = size, Counter({k: v for k, v in counts.items() if v})
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.sequences, self._placed = 0, Counter()
        self._free: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _put(self, length: int, n: int, sequence: int, offset: int) -> None:
        first = self._placed[length]
        self.rows.append((length, first, first + n - 1, sequence, offset))
        self._placed[length] += n
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]

    def _fix(self, n: int, *lengths: int) -> None:
        """Fill ``n`` new sequences with one piece of each of these lengths."""
        for length, offset in zip(lengths, accumulate((0, *lengths)), strict=False):
            self._put(length, n, self.sequences, offset)
        self.sequences += n

    def reduce(self) -> None:
        """Fix sets of one or two pieces that dominate every other set holding the longer piece.

        Martello and Toth's criterion: one set dominates another if the other's pieces can be
        grouped so that each group fits in the place of a piece of the first. Then some best
        packing has the first set. For the longest piece this holds for a partner that fills the
        sequence, for the piece alone if nothing fits beside it, and for the longest partner that
        fits if no two pieces fit beside it.
        """
        for length in sorted(self.left, reverse=True):  # sets that fill a sequence
            partner = self.size - length
            if length == self.size:
                self._fix(self.left[length], length)
            elif partner < length and self.left.get(partner) and self.left.get(length):
                self._fix(min(self.left[length], self.left[partner]), length, partner)
            elif partner == length and self.left.get(length, 0) > 1:
                self._fix(self.left[length] // 2, length, length)
        for length in sorted(self.left, reverse=True):
            while n := self.left.get(length):
                room = self.size - length
                small = sorted(self.left)[:2]
                least = small[0] if small[0] != length or n > 1 else self.size
                if least > room:
                    self._fix(n, length)
                    continue
                two = 2 * least if self.left[least] > 1 + (least == length) else sum(small) if len(small) > 1 else 2 * self.size
                if two <= room:
                    break  # shorter pieces leave even more room
                partner = max(k for k in self.left if k <= room and (k != length or n > 1))
                self._fix(n // 2 if partner == length else min(n, self.left[partner]), length, partner)
            else:
                continue
            break

    def best_fit(self) -> None:
        """Place the rest from the longest piece down, each where it leaves the least room."""
        for length in sorted(self.left, reverse=True):
            while n := self.left.get(length):
                room = min((r for r, runs in self._free.items() if runs and r >= length), default=self.size)
                each = room // length
                if room == self.size:
                    sequence, run = self.sequences, max(1, n // each)
                    self.sequences += run
                else:
                    sequence, run = self._free[room].pop()
                    used = min(run, max(1, n // each))
                    if used < run:
                        self._free[room].append((sequence + used, run - used))
                    run = used
                each = min(each, n)
                for k in range(each):
                    self._put(length, run, sequence, self.size - room + k * length)
                if room > each * length:
                    self._free[room - each * length].append((sequence, run))


def plan_sequences(counts: dict[int, int], size: int) -> Plan:
    """A plan for packing ``counts[length]`` pieces of each length into sequences of ``size``."""
    plan = Plan(counts, size)
    plan.reduce()
    plan.best_fit()
    return plan


def pack(docs: DataFrame, tokenizer_dir: str, max_tokens: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``; see ``token_pieces``.

    Only the number of pieces of each length reaches the driver, at most ``max_tokens`` figures, and
    the plan made there has some ten rows a length, whatever the number of documents. Each piece finds its
    place by its number among pieces of its length, counted within the partition that tokenised it
    and offset by the partitions before, so no task sees all pieces of a common length. A null text
    is empty: one piece with ``end_id`` alone. Repeated rows are packed each; other columns are ignored.
    """
    pieces = token_pieces(docs, tokenizer_dir, max_tokens, end_id, keep_ids)
    pieces = stored(pieces.withColumn("part", F.spark_partition_id()), "token-pieces")
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("length", "first", "last", "sequence", "place")])
    plan = docs.sparkSession.createDataFrame(plan_sequences(total, max_tokens).rows, schema)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    numbered = (
        pieces.withColumn("nth", F.row_number().over(within))
        .join(counts.select("length", "part", before.alias("before")), ["length", "part"])
        .withColumn("nth", F.col("nth") + F.col("before") - 1)
    )
    placed = numbered.join(F.broadcast(plan), (numbered.length == plan.length) & F.col("nth").between(F.col("first"), F.col("last")))
    return placed.select(
        "doc_id", "piece", "start", numbered.length.cast("long").alias("length"), "ids_crc32",
        (F.col("sequence") + F.col("nth") - F.col("first")).alias("sequence_id"), F.col("place").alias("offset"),
        *["ids"] * keep_ids)
