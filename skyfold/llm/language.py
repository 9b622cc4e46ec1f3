"""Language of each text, and of its parts where languages are mixed."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.llm.text import bounded_batches

#: Unicode ranges of scripts, first and last code point.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x250, 0x2AF), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7A3)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
}
LABEL = "lang string, score double, spans array<struct<lang: string, first_word: int, n_words: int>>"
_BITS = 16
_AT_ONCE = 1 << 20  # characters


def _script_table() -> np.ndarray:
    """The script number of every letter (1: a script not listed), 0 for all other characters."""
    table = np.fromiter((chr(i).isalpha() for i in range(0x110000)), np.uint8, 0x110000)
    for number, ranges in enumerate(SCRIPTS.values(), 2):
        for first, last in ranges:
            table[first : last + 1] *= number
    return table


_TABLE: list[np.ndarray] = []


def scripts_of(points: np.ndarray) -> np.ndarray:
    if not _TABLE:
        _TABLE.append(_script_table())
    return _TABLE[0][points]


def _code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in lower case, each between spaces, and where each text begins."""
    lower = [t.lower() for t in texts]
    offsets = np.cumsum([1] + [len(t) + 1 for t in lower])
    joined = " " + " ".join(lower) + "  "
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), offsets


def _trigrams(points: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """A number below 2^16 for each character and its two neighbours; other characters count as spaces."""
    c = np.where(letter, points, np.uint32(32))
    h = c[:-2] * np.uint32(0x9E3779B1) ^ c[1:-1] * np.uint32(0x85EBCA77) ^ c[2:] * np.uint32(0xC2B2AE3D)
    h ^= h >> np.uint32(15)
    return (h * np.uint32(0x27D4EB2F)) >> np.uint32(32 - _BITS)


@dataclass
class LanguageModel:
    """Letter-trigram scores of each language, and the scripts that it is written in."""

    langs: list[str]
    scores: np.ndarray  # 2^16 x languages, log probabilities
    uses: np.ndarray  # scripts x languages
    switch: float = 12.0  # what a change of language between two words costs

    @classmethod
    def fit(cls, texts: list[str], langs: list[str]) -> LanguageModel:
        names = sorted(set(langs))
        counts = np.zeros((1 << _BITS, len(names)))
        scripts = np.zeros((len(SCRIPTS) + 2, len(names)))
        for text, lang in zip(texts, langs, strict=True):
            points, _ = _code_points([text])
            script = scripts_of(points)
            own = _trigrams(points, script > 0)[script[1:-1] > 0]
            counts[:, names.index(lang)] += np.bincount(own, minlength=1 << _BITS)
            scripts[:, names.index(lang)] += np.bincount(script, minlength=len(scripts))
        scripts[0] = 0
        scores = np.log((counts + 0.1) / (counts + 0.1).sum(0))
        return cls(names, scores.astype(np.float32), scripts >= 0.01 * np.maximum(scripts.sum(0), 1))

    def label(self, texts: list[str]) -> pa.StructArray:
        """Language, score and spans of each text; see ``identify``."""
        words, sizes, i = [np.zeros((0, len(self.langs)), np.float32)], [np.zeros(0, np.int64)], 0
        ends = np.cumsum([len(t) for t in texts])
        while i < len(texts):  # some texts at a time, as the scores of characters take much memory
            j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + _AT_ONCE, "right")))
            scores, first = self._word_scores(texts[i:j])
            words.append(scores)
            sizes.append(np.diff(first))
            i = j
        scores, first = np.concatenate(words), np.append(0, np.cumsum(np.concatenate(sizes)))
        return self._result(scores, first, self._viterbi(scores, first))

    def _word_scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The score of each word in each language, and the first word of each text."""
        points, offsets = _code_points(texts)
        script = scripts_of(points)
        letter = script > 0
        own = np.where(letter[1:-1, None], self.scores[_trigrams(points, letter)], np.float32(0))
        starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
        if len(starts):
            words = np.add.reduceat(own, starts - 1, axis=0)
            words -= words.max(axis=1, keepdims=True)
            allowed = self.uses[script[starts]]
            words[~allowed & allowed.any(axis=1, keepdims=True)] -= 100
        else:
            words = np.zeros((0, len(self.langs)), np.float32)
        return words, np.searchsorted(starts, offsets)

    def _viterbi(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best language of each word, for all texts side by side, word by word."""
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        begin, longest = first[order], sizes[order]
        count = np.searchsorted(-longest, -np.arange(longest[0] if len(longest) else 0), "left")
        best, stay = np.zeros(len(words), np.int16), np.ones(words.shape, bool)
        total = np.zeros((len(order), len(self.langs)), np.float32)
        for t, k in enumerate(count.tolist()):
            row, now = begin[:k] + t, total[:k]
            top = now.max(axis=1, keepdims=True) - np.float32(self.switch)
            best[row], stay[row] = now.argmax(axis=1), now >= top
            np.maximum(now, top, out=now)
            now += words[row]
        path, state = np.zeros(len(words), np.int16), total.argmax(axis=1)
        for t in range(len(count) - 1, -1, -1):
            k = count[t]
            row, now = begin[:k] + t, state[:k]
            path[row] = now
            state[:k] = np.where(stay[row, now], now, best[row])
        return path

    def _result(self, words: np.ndarray, first: np.ndarray, path: np.ndarray) -> pa.StructArray:
        n, size = len(first) - 1, np.diff(first)
        doc = np.repeat(np.arange(n), size)
        votes = np.bincount(doc * len(self.langs) + path, minlength=n * len(self.langs)).reshape(n, -1)
        winner = votes.argmax(axis=1)
        sums = np.stack([np.bincount(doc, words[:, k], n) for k in range(len(self.langs))], axis=1)
        sure = 1 / np.exp(np.clip(sums - sums[np.arange(n), winner][:, None], -50, 50)).sum(axis=1)
        share = votes[np.arange(n), winner] / np.maximum(size, 1)
        change = np.ones(len(path), bool)
        change[1:] = (path[1:] != path[:-1]) | (doc[1:] != doc[:-1])
        at = np.flatnonzero(change)
        names = pa.array([*self.langs, "und"])
        spans = pa.StructArray.from_arrays([
            names.take(pa.array(path[at])),
            pa.array((at - first[doc[at]]).astype(np.int32)),
            pa.array(np.diff(np.append(at, len(path))).astype(np.int32)),
        ], ["lang", "first_word", "n_words"])
        spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, first).astype(np.int32)), spans)
        langs = names.take(pa.array(np.where(size > 0, winner, len(self.langs))))
        return pa.StructArray.from_arrays([langs, pa.array(np.where(size > 0, share * sure, 0.0)), spans], ["lang", "score", "spans"])


def fit(docs: DataFrame, per_lang: int = 400) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``docs``, from ``per_lang`` documents a language at most.

    Ids are hashed into ``per_lang`` slots and each language's smallest id in a slot is taken, so the
    model doesn't change from run to run, and a very common language is reduced before any shuffle.
    Rows without text or language are not learned from.
    """
    usable = docs.where("lang is not null and text is not null and doc_id is not null")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(per_lang)).alias("slot")
    chosen = usable.groupBy("lang", slot).agg(F.min("doc_id").alias("doc_id")).select("doc_id", "lang")
    texts = usable.join(F.broadcast(chosen), ["doc_id", "lang"]).groupBy("lang", "doc_id").agg(F.min("text").alias("text"))
    rows = texts.orderBy("lang", "doc_id").collect()
    if not rows:
        return LanguageModel([], np.zeros((1 << _BITS, 0), np.float32), np.zeros((len(SCRIPTS) + 2, 0), bool))
    return LanguageModel.fit([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``spans`` for each text.

    A word's script narrows its languages; letter trigrams score it in each of those; and the best
    sequence of languages is found for the whole text, where a change of language has a price.
    ``spans`` are its stretches of one language, in words; ``lang`` is the language of most words and
    ``score`` their share times the probability of that language for the whole text. A null text, or
    one without any letter, is ``und`` with score 0, and so is every text if the model knows no language.
    """

    @F.arrow_udf(LABEL)
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            yield model.label(texts) if model.langs else _unknown(len(texts))

    return label(text)


def _unknown(n: int) -> pa.StructArray:
    span = pa.struct({"lang": pa.string(), "first_word": pa.int32(), "n_words": pa.int32()})
    kind = pa.struct({"lang": pa.string(), "score": pa.float64(), "spans": pa.list_(span)})
    return pa.array([{"lang": "und", "score": 0.0, "spans": []}] * n, kind)


def identify_languages(docs: DataFrame, model: LanguageModel, column: str = "language") -> DataFrame:
    """``docs`` with the result of ``identify`` added as ``column``."""
    bounded_batches(docs.sparkSession)
    return docs.withColumn(column, identify(F.col("text"), model))
