"""Personal data: patterns, and a skip-chain conditional random field for what they miss."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.spans import apart
from skyfold.llm.text import bounded_batches, sample_texts

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Each starts where a run of digits starts, as a match further right in a run could only fail again.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_ANY = re.compile("[0-9@]")
_FOUND = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, spans string"

Span = tuple[int, int, int]  # number of the kind, start, end


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    values = [int(d) for d in digits[::-1]]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        before = text[end:at]
        start = at - (len(before) - len(before.rstrip(_LOCAL)))
        end = at + 1  # no address reaches over the sign
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield 0, start, end
        at = text.find("@", end)


def find_patterns(text: str) -> list[Span]:
    """All matches of the patterns, by kind and then by start, in code points."""
    if not _ANY.search(text):
        return []
    found = [*_emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return found


@dataclass
class Tokens:
    """The tokens with a digit or an at sign of some texts, as a graph."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray  # tokens x hashed features
    edges: list[np.ndarray]  # neighbours, and distant repeated or similar tokens: pairs of numbers


def _shape(token: str) -> str:
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", token))


def find_tokens(texts: list[str], size: int = 1 << 14) -> Tokens:
    rows, keys, features = [], [], []
    for doc, text in enumerate(texts):
        for m in _TOKEN.finditer(text) if _ANY.search(text) else ():
            token, start, end = m[0], m.start(), m.end()
            core = token.strip(".,;:!?()[]{}<>\"'*#$%&|") or token
            shape = _shape(core)
            before = text[max(0, start - 16) : start].split()[-1:]
            after = text[end : end + 16].split()[:1]
            digits = sum("0" <= c <= "9" for c in core)
            own = (f"s{shape}", f"r{re.sub('9+', '9', shape)}", f"n{min(digits, 20)}", f"l{min(len(core), 40)}",
                   f"b{_shape(before[0]) if before else ''}", f"a{_shape(after[0]) if after else ''}", f"{core[0]}{core[-1]}@{'@' in core}")
            rows.append((doc, start + token.find(core), start + token.find(core) + len(core), start, end))
            keys.append((core.lower(), shape))
            features.append([zlib.crc32(f.encode("utf-8", "surrogatepass")) % size for f in own])
    table = np.array(rows, np.int64).reshape(-1, 5)
    doc = table[:, 0]
    close = np.flatnonzero((doc[1:] == doc[:-1]) & (table[1:, 3] - table[:-1, 4] <= 1)) if len(rows) else doc
    distant: set[tuple[int, int]] = set()
    for part in (0, 1):  # each token and the next one like it in the same document
        last: dict[tuple[int, str], int] = {}
        for i, key in enumerate(keys):
            place = (rows[i][0], key[part])
            if place in last:
                distant.add((last[place], i))
            last[place] = i
    skip = np.array(sorted(distant), np.int64).reshape(-1, 2)
    return Tokens(doc, table[:, 1], table[:, 2], np.array(features, np.int64).reshape(-1, 7), [np.stack([close, close + 1], 1), skip])


@dataclass
class SkipChainCRF:
    """Scores of features, and of label pairs along neighbours and along distant similar tokens."""

    weights: np.ndarray
    pairs: list[np.ndarray]

    @classmethod
    def fit(cls, texts: list[str], steps: int = 150) -> SkipChainCRF:
        """Learn from the patterns' own findings; each kind of potential is fitted by itself."""
        tokens, n = find_tokens(texts), len(KINDS) + 1
        labels = np.zeros(len(tokens.doc), np.int64)
        first = np.searchsorted(tokens.doc, np.arange(len(texts) + 1))
        for doc, text in enumerate(texts):
            part = slice(first[doc], first[doc + 1])
            for kind, start, end in find_patterns(text):
                labels[part][(tokens.start[part] < end) & (tokens.end[part] > start)] = kind + 1
        weights, past = np.zeros((1 << 14, n)), np.full((1 << 14, n), 1e-8)
        for _ in range(steps if len(labels) else 0):
            error = np.eye(n)[labels] - _softmax(weights[tokens.features].sum(1))
            change = -1e-4 * weights
            np.add.at(change, tokens.features, error[:, None] / len(labels))
            past += change**2
            weights += 0.3 * change / np.sqrt(past)
        pairs = []
        for edges, alike in zip(tokens.edges, (0, 5), strict=True):  # repeats are expected to agree
            both = 0.5 + alike * np.eye(n)
            np.add.at(both, (labels[edges[:, 0]], labels[edges[:, 1]]), 1)
            both /= both.sum()
            pairs.append(np.clip(np.log(both / (both.sum(1, keepdims=True) * both.sum(0))), -3, 3))
        return cls(weights, pairs)

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Each token's label probabilities after loopy message passing over all its edges.

        Messages pass until none changes any more, however far evidence has to travel. After the first
        hundred rounds, steps get smaller and smaller, so that messages that swing settle too.
        """
        own = self.weights[tokens.features].sum(1)
        source = np.concatenate([e[:, k] for e in tokens.edges for k in (0, 1)])
        target = np.concatenate([e[:, 1 - k] for e in tokens.edges for k in (0, 1)])
        pair = np.concatenate([np.broadcast_to(p if k == 0 else p.T, (len(e), *p.shape)) for e, p in zip(tokens.edges, self.pairs, strict=True) for k in (0, 1)])
        sizes = [len(e) for e in tokens.edges]
        back = np.concatenate([np.arange(n) + offset for n, offset in ((sizes[0], sizes[0]), (sizes[0], 0), (sizes[1], 2 * sizes[0] + sizes[1]), (sizes[1], 2 * sizes[0]))])
        message = np.zeros((len(source), own.shape[1]))
        belief, change = own.copy(), np.inf
        for n in count():
            if change < 1e-3:
                break
            step = 0.5 * 0.97 ** max(0, n - 100)
            sent = np.logaddexp.reduce((belief[source] - message[back])[:, :, None] + pair, axis=1)
            moved = step * (sent - np.logaddexp.reduce(sent, axis=1, keepdims=True) - message)
            change = np.abs(moved).max(initial=0)
            message += moved
            belief = own.copy()
            np.add.at(belief, target, message)
        return _softmax(belief)

    def find(self, texts: list[str], least: float = 0.95) -> list[list[Span]]:
        """Spans of tokens that are personal data with a probability of ``least``; neighbours join."""
        tokens = find_tokens(texts)
        found: list[list[Span]] = [[] for _ in texts]
        if not len(tokens.doc):
            return found
        chance = self.marginals(tokens)
        label = chance.argmax(1)
        for i in np.flatnonzero((label > 0) & (chance.max(1) >= least)):
            spans, kind = found[tokens.doc[i]], int(label[i]) - 1
            start, end = int(tokens.start[i]), int(tokens.end[i])
            if spans and spans[-1][0] == kind == 3 and start - spans[-1][2] <= 3:
                start = spans.pop()[1]
            spans.append((kind, start, end))
        return found


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def format_spans(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def fit(docs: DataFrame, examples: int = 2000) -> SkipChainCRF:
    """Learn from at most ``examples`` documents that hold a digit or an at sign."""
    return SkipChainCRF.fit(sample_texts(docs, "[0-9@]", examples))


def personal_data(docs: DataFrame, model: SkipChainCRF) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers.

    Returns ``doc_id``, the number of pattern matches of each kind, ``base`` (those matches) and
    ``spans`` (with the model's), both as ``kind:start:end`` in code points, by kind and start. The
    model adds a span where a token is personal data by its form, its neighbours and the labels of
    similar tokens elsewhere in the document, and no pattern match overlaps it. A null text is
    empty. Other columns are ignored.
    """
    bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            base = [find_patterns(t) for t in texts]
            more = shared.value.find(texts)
            spans = [sorted(b + apart(m, b, 1)) for b, m in zip(base, more, strict=True)]
            counts = {f"n_{kind}": pa.array([sum(s[0] == k for s in b) for b in base], pa.int64()) for k, kind in enumerate(KINDS)}
            yield pa.record_batch({"doc_id": batch.column("doc_id")} | counts | {
                "base": pa.array(map(format_spans, base), pa.string()), "spans": pa.array(map(format_spans, spans), pa.string())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, _FOUND)
