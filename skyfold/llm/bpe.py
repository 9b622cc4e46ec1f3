"""Byte-pair encoding with a word vocabulary, and decoding, by an index of where each pair occurs."""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.text import bounded_batches, column_bytes

_NONE = -1  # stands between words
_GONE = -2  # stands where a symbol was merged into the one before it
_WINDOW = 1024


class _Numbers(dict):
    """Numbers texts from 0 in the order in which they are first asked for."""

    def __init__(self, texts: Iterable[str]) -> None:
        super().__init__((text, i) for i, text in enumerate(texts))

    def __missing__(self, text: str) -> int:
        self[text] = number = len(self)
        return number


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in shown else next(spare)) for byte in range(256)]


class WordTokenizer:
    """Encodes texts as the tokenizers library does with a lower-casing vocabulary with word ends.

    ``path`` names the library's JSON file. What stands between two spaces is always encoded the
    same way, so the ids of about ``remember`` such chunks are kept, and only new words are encoded,
    many at a time.
    """

    def __init__(self, path: str, remember: int = 400_000) -> None:
        import regex
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        vocabulary, end = rules["model"]["vocab"], rules["model"]["end_of_word_suffix"]
        special = {token["content"]: token["id"] for token in rules["added_tokens"]}
        self.tokens = {i: token for token, i in (vocabulary | special).items()}
        letters = _byte_characters()
        self._inner = np.array([vocabulary[c] for c in letters], np.int32)
        self._last = np.array([vocabulary[c + end] for c in letters], np.int32)
        self._merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in rules["model"]["merges"]]
        merges = np.array(self._merges, np.int64)
        pairs = merges[:, 0] << 32 | merges[:, 1]
        self._pair_ranks = np.argsort(pairs)
        self._pairs = pairs[self._pair_ranks]
        self._lowest = np.full(max(self.tokens) + 1, len(merges))  # rank of any pair with this token
        for side in (0, 1):
            np.minimum.at(self._lowest, merges[:, side], np.arange(len(merges)))
        self._words = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._special = {" " + name: i.to_bytes(4, "little") for name, i in special.items()}
        self._splits = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self._library = Tokenizer.from_file(path)
        self._remember, self._numbers, self._ids = remember, _Numbers(self._special), list(self._special.values())

    def split(self, text: str) -> list[str]:
        """The normalised text cut at spaces. What must not be cut further starts with a space."""
        parts = self._splits.split(text)
        return [chunk for i, part in enumerate(parts) for chunk in ([" " + part] if i % 2 else self._plain(part))]

    def _plain(self, text: str) -> list[str]:
        if not text.isascii():
            if any(unicodedata.category(c) == "Cn" for c in set(text)):  # libraries differ in newer characters
                text = self._library.normalizer.normalize_str(text)
                return [" " + text[a:b] for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(text)]
            # Sigma has one lower-case form here, wherever it stands in a word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower().split(" ")

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; those that never merge come after all ranks."""
        keys = left.astype(np.int64) << 32 | right
        found = np.searchsorted(self._pairs, keys)
        found[found == len(self._pairs)] = 0
        return np.where(self._pairs[found] == keys, self._pair_ranks[found], len(self._merges)).astype(np.int32)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers.

        All words lie one after the other in one array of symbols. An index maps each pair that can
        be merged to all its places. Pairs are merged in the order of their rank, each at all its
        places at once, and the new neighbours enter the index. To keep the index small, it holds
        the next ``_WINDOW`` ranks only; ``rank_at`` knows the rest.
        """
        data, offsets = column_bytes(pa.array(words, pa.string()))
        data, offsets = data[: offsets[-1]], offsets - offsets[0]
        word = np.repeat(np.arange(len(words)), np.diff(offsets) + 1)  # of each place but the first
        symbols = np.full(len(word) + 1, _NONE, np.int32)
        ends = offsets[1:] + np.arange(len(words))
        symbols[np.arange(len(data)) + np.repeat(np.arange(1, len(words) + 1), np.diff(offsets))] = self._inner[data]
        symbols[ends] = self._last[data[offsets[1:] - 1]]
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        rank_at = self._rank(symbols[:-1], symbols[1:])
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(ranks: np.ndarray, found: np.ndarray) -> None:
            order = np.argsort(ranks, kind="stable")
            ranks, found = ranks[order], found[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for first, last in pairwise(cuts):
                rank = int(ranks[first])
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(found[first:last])

        for low in range(0, len(self._merges), _WINDOW):
            high = min(low + _WINDOW, len(self._merges))
            found = np.flatnonzero((rank_at >= low) & (rank_at < high))
            if len(found):
                enter(rank_at[found], found)
            while active:
                rank = heapq.heappop(active)
                left, right, merged = self._merges[rank]
                first = np.sort(np.concatenate(places.pop(rank)))
                first = first[np.r_[True, first[1:] != first[:-1]]]
                first = first[symbols[first] == left]  # others were merged with another neighbour
                second = after[first]
                fits = symbols[second] == right
                first, second = first[fits], second[fits]
                if left == right and len(first):  # of places that overlap, every other one from the left
                    at = np.arange(len(first))
                    run = np.maximum.accumulate(np.where(np.r_[True, second[:-1] != first[1:]], at, 0))
                    first, second = first[(at - run) % 2 == 0], second[(at - run) % 2 == 0]
                if self._lowest[merged] < rank and len(first):  # may make a pair that goes before the word's next place
                    leading = np.r_[True, np.diff(word[first - 1]) > 0]
                    if not leading.all():
                        enter(np.full(np.count_nonzero(~leading), rank), first[~leading])
                    first, second = first[leading], second[leading]
                if not len(first):
                    continue
                symbols[first], symbols[second] = merged, _GONE
                following = after[second]
                after[first], before[following] = following, first
                first = np.concatenate([before[first], first])
                rank_at[first] = ranks = self._rank(symbols[first], symbols[after[first]])
                soon = ranks < high
                if soon.any():
                    enter(ranks[soon], first[soon])
        kept = np.flatnonzero(symbols >= 0)
        ids, cuts = symbols[kept].astype("<u4").tobytes(), np.searchsorted(kept, np.r_[0, ends + 1]) * 4
        return [ids[a:b] for a, b in pairwise(cuts.tolist())]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        if len(self._ids) > self._remember:
            self._numbers, self._ids = _Numbers(self._special), list(self._special.values())
        numbers = self._numbers
        texts = [np.fromiter(map(numbers.__getitem__, self.split(text)), np.int32) for text in texts]
        new = [[c[1:]] if c[:1] == " " else self._words.findall(c) for c in islice(numbers, len(self._ids), None)]
        words = list(set().union(*new))
        ids = dict(zip(words, self.encode_words(words), strict=True))
        self._ids += [b"".join(map(ids.__getitem__, found)) for found in new]
        return [b"".join(map(self._ids.__getitem__, chunks.tolist())) for chunks in texts]

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids``, joined by spaces, as the library joins them without a decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs, with the words that it remembers."""
    return WordTokenizer(path)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, the text's token ids (binary, little-endian 32-bit) and the text decoded from them.

    Every row is encoded whole and gives one row, repeated rows and null ids included. A null text is
    empty: no ids and an empty decoded text. Other columns are ignored.
    """
    bounded_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            ids = tokenizer.encode(text.as_py() or "" for text in batch.column("text"))
            columns = [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(tokenizer.decode, ids), pa.string())]
            yield pa.record_batch(columns, ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids binary, decoded string")
