"""Credentials in texts: patterns, and a character network for what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.spans import apart
from skyfold.llm.text import bounded_batches, stored

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_NAMES = tuple(b"password passwd secret token apikey api_key".split())
_ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("(?<![0-9a-f])[0-9a-f]{16,}")
_CANDIDATE = re.compile("(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}+")
_BEFORE, _AFTER, _WIDTH = 24, 16, 80  # characters of context before and after a candidate, and in a window
_ROUNDS = 4  # times that the network goes through all windows
_GRADES = 64  # steps of a grade in one unit of log-odds
_FOUND = "doc_id long, n_assign long, n_access long, n_hex long, base string, spans string"

Span = tuple[int, int, int]  # start, number of the kind, end


def find_patterns(text: str) -> list[Span]:
    """All matches of the patterns, by start and then by kind, in code points."""
    found = []
    low = text.encode("utf-8", "surrogatepass").lower()
    if any(name in low for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)])


def find_candidates(text: str, base: list[Span]) -> list[Span]:
    """The pattern matches, and all other tokens of 12 or more characters."""
    more = [(m.start(), 3, m.end()) for m in _CANDIDATE.finditer(text)]
    return base + apart(more, base, 0)


def _windows(text: str, start: int, end: int) -> np.ndarray:
    """A candidate with its surroundings as character numbers: 0 outside the text, 1 not ASCII.

    One window holds a short candidate. A longer one has several, which overlap; the first has what
    stands before the candidate and the last what follows it.
    """
    low = start - _BEFORE
    last = max(low, end + _AFTER - _WIDTH)
    high = last + _WIDTH
    part = "\0" * max(0, -low) + text[max(0, low) : high]
    codes = np.frombuffer(part.ljust(high - low, "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes > 127, 1, codes).astype(np.uint8)
    return np.lib.stride_tricks.sliding_window_view(codes, _WIDTH)[[*range(0, last - low, _WIDTH // 2), last - low]]


@dataclass
class CharacterNetwork:
    """One convolution over characters, the strongest response of each filter, and a weighted sum."""

    filters: np.ndarray  # width x character x filter
    bias: np.ndarray
    weights: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 1.0

    @classmethod
    def of(cls, values: np.ndarray) -> CharacterNetwork:
        """The network whose parameters are views of ``values``."""
        n = len(values) // (5 * 128 + 2)
        filters, bias, weights = np.split(values, [5 * 128 * n, (5 * 128 + 1) * n])
        return cls(filters.reshape(5, 128, n), bias, weights)

    def _respond(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = x.shape[1] - len(self.filters) + 1
        out = sum(f[x[:, k : k + steps]] for k, f in enumerate(self.filters)) + self.bias
        best = out.argmax(axis=1)
        return np.take_along_axis(out, best[:, None], 1)[:, 0], best

    def grade(self, x: np.ndarray) -> np.ndarray:
        """How suspicious each window is before calibration, in whole steps, so that windows can be counted by it."""
        raw = [np.maximum(self._respond(x[i : i + 512])[0], 0) @ self.weights[:-1] for i in range(0, len(x), 512)]
        return np.rint(_GRADES * np.clip(np.concatenate([np.zeros(0), *raw]) + self.weights[-1], -30, 30)).astype(np.int64)

    def _chance(self, grades: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale[0] * grades / _GRADES + self.scale[1])))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability of each candidate to be a secret."""
        return self._chance(self.grade(x))

    def judge(self, candidates: list[np.ndarray]) -> np.ndarray:
        """The probability of each candidate, that of its most suspicious window."""
        if not candidates:
            return np.zeros(0)
        firsts = np.cumsum([0, *map(len, candidates[:-1])])
        return np.maximum.reduceat(self.score(np.concatenate(candidates)), firsts)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, recall: float = 0.98) -> CharacterNetwork:
        """Train on labelled windows in memory; a fifth is kept for calibration and the threshold."""
        state = _begin()
        net = cls.of(state[0])
        if len(set(y.tolist())) < 2:
            return net
        apart = np.random.default_rng(7).random(len(y)) < 0.2
        learn = ~apart
        if len({*zip(y.tolist(), apart.tolist(), strict=True)}) < 4:  # too few to keep some of both kinds apart
            apart = learn = np.ones(len(y), bool)
        for turn in range(_ROUNDS):
            _learn(state, x[learn], y[learn], turn)
        net.calibrate(net.grade(x[apart]), y[apart], np.ones(apart.sum()), recall)
        return net

    def calibrate(self, grades: np.ndarray, y: np.ndarray, n: np.ndarray, recall: float) -> None:
        """Fit the probabilities to ``n`` windows of each grade and label, and choose the threshold.

        It is the highest that finds the share ``recall`` of the secrets, and at least one half.
        """
        rows, scale = np.stack([grades / _GRADES, np.ones(len(grades))], 1), np.array([1.0, 0.0])
        for _ in range(500):  # Newton steps, shortened so that no log-odds moves by more than one
            chance = 1 / (1 + np.exp(-rows @ scale))
            slope = rows.T @ (n * (chance - y)) + [scale[0] - 1, 0]
            step = np.linalg.solve((rows.T * (n * chance * (1 - chance))) @ rows + np.diag([1, 1e-9]), slope)
            far = np.abs(rows @ step).max()
            scale -= step / (1 + far)
            if far < 1e-9:
                break
        self.scale = (float(scale[0]), float(scale[1]))
        found = self._chance(grades[y == 1])
        order = np.argsort(found)
        below = np.cumsum(n[y == 1][order])
        self.threshold = max(0.5, float(found[order][np.searchsorted(below, (1 - recall) * below[-1], "right")]))


def _begin(filters: int = 12) -> np.ndarray:
    """The parameters to start from and, in a second row, the squares of their past slopes."""
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(0, 0.1, 5 * 128 * filters), np.zeros(filters), rng.normal(0, 0.3, filters + 1)])
    return np.stack([values, np.full(len(values), 1e-8)])


def _learn(state: np.ndarray, x: np.ndarray, y: np.ndarray, turn: int) -> None:
    """Improve ``state`` with every window, in batches of which a quarter are secrets.

    The rarer kind is repeated. Few windows are gone through several times.
    """
    net, past = map(CharacterNetwork.of, state)
    rng = np.random.default_rng(turn)
    kinds = [(np.flatnonzero(y == kind), size) for kind, size in ((0, 48), (1, 16))]
    steps = max(100, *(-(-len(kind) // size) for kind, size in kinds))
    for batch in np.concatenate([np.resize(rng.permutation(kind), (steps, size)) for kind, size in kinds if len(kind)], 1):
        top, best = net._respond(x[batch])
        hidden = np.append(np.maximum(top, 0), np.ones((len(batch), 1)), 1)
        error = (1 / (1 + np.exp(-hidden @ net.weights)) - y[batch]) / len(batch)
        down = error[:, None] * net.weights[:-1] * (top > 0)
        slope = np.zeros_like(net.filters)
        unit = np.broadcast_to(np.arange(best.shape[1]), best.shape)
        for k in range(len(slope)):
            np.add.at(slope[k], (np.take_along_axis(x[batch], best + k, 1), unit), down)
        changes = (slope, down.sum(0), hidden.T @ error)
        for value, change, seen in zip((net.filters, net.bias, net.weights), changes, (past.filters, past.bias, past.weights), strict=True):
            seen += change**2
            value -= 0.05 * change / np.sqrt(seen)


def format_spans(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of all candidates, and whether a pattern matches there."""
    for batch in batches:
        x, y = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            for start, kind, end in find_candidates(text, find_patterns(text)):
                x.append(_windows(text, start, end))
                y += [kind < 3] * len(x[-1])
        yield pa.record_batch({"window": pa.array([w.tobytes() for part in x for w in part], pa.binary()), "secret": pa.array(y, pa.bool_())})


def _arrays(windows: pa.Array, labels: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(windows.to_pylist()), np.uint8).reshape(-1, _WIDTH), np.array(labels.to_pylist(), float)


def fit(docs: DataFrame, examples: int = 20_000, recall: float = 0.98) -> CharacterNetwork:
    """Learn from every candidate of every document.

    The labelled findings are the patterns' matches; the other candidates are taken as harmless. Equal
    windows are learned as one. The windows are dealt to learners, about ``examples`` to each, and windows
    of a rare kind to several, so that each learner sees both kinds. All learners start a round
    from the same parameters, and the next round starts from the mean of theirs. A fifth of the windows is
    kept apart; all their occurrences are counted for the calibration and the threshold.
    """
    bounded_batches(docs.sparkSession)
    windows = docs.select("text").mapInArrow(_label, "window binary, secret boolean")
    windows = stored(windows.groupBy("window", "secret").agg(F.count("*").alias("n")), "credential-windows")
    windows = windows.withColumn("apart", F.pmod(F.hash("window"), F.lit(5)) == 0)
    sizes = {(row["secret"], row["apart"]): row["n"] for row in windows.groupBy("secret", "apart").agg(F.count("*").alias("n")).collect()}
    state = _begin()
    if len({secret for secret, _ in sizes}) < 2:
        return CharacterNetwork.of(state[0])
    few = len(sizes) < 4  # too few to keep some of both kinds apart
    harmless, secret = (sizes.get((kind, False), 0) + few * sizes.get((kind, True), 0) for kind in (False, True))
    learners = -(-(harmless + secret) // examples)
    copies = [min(learners, -(-other // (3 * own))) for own, other in ((harmless, secret), (secret, harmless))]
    again = F.explode(F.sequence(F.lit(1), F.when(F.col("secret"), copies[1]).otherwise(copies[0])))
    dealt = windows.where(F.lit(few) | ~F.col("apart")).select("window", "secret", again.alias("copy"))
    dealt = dealt.withColumn("learner", F.pmod(F.pmod(F.xxhash64("window"), F.lit(learners)) + F.col("copy"), F.lit(learners)))
    parts = dealt.repartition(learners, "learner").groupBy("learner").agg(F.array_sort(F.collect_list(F.struct("window", "secret"))).alias("part"))
    parts = stored(parts.select("part"), "credential-learners")
    for turn in range(_ROUNDS):
        state = _mean_state(parts, state, turn)
    net = CharacterNetwork.of(state[0])

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, _ = _arrays(batch.column("window"), batch.column("secret"))
            yield pa.record_batch({"grade": pa.array(net.grade(x)), "secret": batch.column("secret"), "n": batch.column("n")})

    kept = windows.where(F.lit(few) | F.col("apart")).select("window", "secret", "n").mapInArrow(grade, "grade long, secret boolean, n long")
    rows = kept.groupBy("grade", "secret").agg(F.sum("n").alias("n")).orderBy("grade", "secret").collect()
    net.calibrate(*(np.array([row[name] for row in rows], kind) for name, kind in (("grade", int), ("secret", float), ("n", float))), recall)
    return net


def _mean_state(parts: DataFrame, state: np.ndarray, turn: int) -> np.ndarray:
    """The mean of what all learners make of ``state``, summed in whole numbers, so that their order doesn't matter."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(state.size + 1, np.int64)  # the last counts learners
        for batch in batches:
            for part in batch.column("part"):
                own = state.copy()
                _learn(own, *_arrays(part.values.field("window"), part.values.field("secret")), turn)
                total += np.append(np.rint(own.ravel() * 2**32), 1).astype(np.int64)
        if total[-1]:
            yield pa.record_batch({"place": pa.array(np.arange(len(total))), "value": pa.array(total)})

    rows = parts.mapInArrow(learn, "place long, value long").groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()
    total = np.array([row["value"] for row in rows], float)
    mean = (total[:-1] / total[-1] / 2**32).reshape(state.shape)
    return np.stack([mean[0], np.maximum(mean[1], 1e-8)])


def secrets(docs: DataFrame, model: CharacterNetwork) -> DataFrame:
    """Where each document holds passwords, tokens and keys.

    Returns ``doc_id``, the number of matches of each pattern, ``base`` (those matches) and ``spans``
    (with the network's, of kind ``model``), both as ``kind:start:end`` in code points, by start. The
    network judges every candidate with its surroundings, whatever its length. It adds those above its threshold and
    never takes a pattern match away. A null text is empty. Other columns are ignored.
    """
    bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, spans, places, x = [], [], [], []
            for i, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                base.append(find_patterns(text))
                spans.append(list(base[-1]))
                for c in find_candidates(text, base[-1])[len(base[-1]) :]:
                    places.append((i, c))
                    x.append(_windows(text, c[0], c[2]))
            for (i, c), chance in zip(places, shared.value.judge(x), strict=True):
                if chance >= shared.value.threshold:
                    spans[i].append(c)
            counts = {f"n_{kind}": pa.array([sum(s[1] == k for s in b) for b in base], pa.int64()) for k, kind in enumerate(KINDS[:3])}
            yield pa.record_batch({"doc_id": batch.column("doc_id")} | counts | {
                "base": pa.array(map(format_spans, base), pa.string()),
                "spans": pa.array([format_spans(sorted(s)) for s in spans], pa.string())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, _FOUND)
