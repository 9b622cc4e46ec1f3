"""Toxic documents by their nearest labelled examples."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.llm.text import ALPHANUMERIC, LOWER, bounded_batches, column_bytes, find_words, slices, stored, word_hashes

_BLOCK = 64  # examples in a block of the index
_EVIDENCE = "array<struct<doc_id: long, label: int, similarity: double>>"
_JUDGED = f"doc_id long, toxic double, near double, square double, evidence {_EVIDENCE}, words array<long>, uses array<double>"


def _word_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row of a slice, and the (row, word hash, count) of all words in its documents, by row."""
    data, offsets = column_bytes(column)
    for first, last in slices(offsets):
        starts, ends, bounds = find_words(data, offsets[first : last + 1], ALPHANUMERIC)
        words, word = np.unique(word_hashes(data, starts, ends, LOWER), return_inverse=True)
        row = np.repeat(np.arange(last - first), np.diff(bounds))
        key, count = np.unique(row * max(1, len(words)) + word, return_counts=True)
        yield first, key // max(1, len(words)), words[key % max(1, len(words))], count


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` up to its ``last``, one range after the other."""
    size = last - first
    return np.repeat(last - np.cumsum(size), size) + np.arange(size.sum())


def telling(texts: pa.Array, labels: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """How much more each term counts for telling the classes apart, and 1 for terms that don't.

    That is the difference between the shares of toxic and of other examples with the term, in standard
    errors. Without it, the many rare words of a long text would drown the few that matter.
    """
    held = np.zeros((2, len(terms)))
    for first, row, word, _ in _word_counts(texts):
        np.add.at(held, (labels[row + first], np.searchsorted(terms, word)), 1)
    size = np.bincount(labels, minlength=2)
    share = held.sum(0) / len(labels)
    error = np.sqrt(share * (1 - share) * (1 / size).sum())
    return np.maximum(1, np.abs(held[1] / size[1] - held[0] / size[0]) / np.maximum(error, 1e-9))


@dataclass
class ExampleIndex:
    """Labelled examples in sparse block-max lists over the TF-IDF weights of all their words.

    A term's list has an entry for each block of examples that holds it, with its largest weight
    there and its postings. A query's product with the largest weights bounds its product with every
    example of a block, so blocks that can't hold a nearer example are skipped and the nearest
    examples are exact.
    """

    terms: np.ndarray
    importance: np.ndarray  # of each term
    ids: np.ndarray
    labels: np.ndarray
    entries: np.ndarray  # each term's first entry, and the end
    blocks: np.ndarray  # of each entry
    tops: np.ndarray
    postings: np.ndarray  # each entry's first posting, and the end
    examples: np.ndarray  # of each posting
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    @classmethod
    def build(cls, texts: pa.Array, ids: np.ndarray, labels: np.ndarray, terms: np.ndarray, importance: np.ndarray, prior: float) -> ExampleIndex:
        parts = [(row + first, np.searchsorted(terms, word), count) for first, row, word, count in _word_counts(texts)]
        row, term, count = (np.concatenate(part) for part in zip(*parts, strict=True))
        weight = (1 + np.log(count)) * importance[term]
        weight /= np.sqrt(np.bincount(row, weight**2))[row]
        strength = weight * np.log(np.bincount(term))[term]  # like examples share a block
        strongest = np.zeros(len(labels), np.int64)
        by_strength = np.argsort(strength, kind="stable")
        strongest[row[by_strength]] = term[by_strength]
        order = np.lexsort((ids, strongest, labels))
        example = np.argsort(order)[row]
        by_term = np.lexsort((example, term))
        term, example, weight = term[by_term], example[by_term], weight[by_term]
        block = example // _BLOCK
        start = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (block[1:] != block[:-1])))
        index = cls(terms, importance, ids[order], labels[order], np.searchsorted(term[start], np.arange(len(terms) + 1)), block[start],
                    np.maximum.reduceat(weight, start), np.append(start, len(term)), example, weight)
        index.calibrate(prior)
        return index

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the ``k`` examples with the largest products with the query, and the products."""
        first, last = self.entries[term], self.entries[term + 1]
        entry, own = _ranges(first, last), np.repeat(weight, last - first)
        block = self.blocks[entry]
        bound = np.bincount(block, own * self.tops[entry], -(-len(self.labels) // _BLOCK))
        order = np.argsort(-bound, kind="stable")
        found, score = np.zeros(0, np.int64), np.zeros(0)
        i, step = 0, 4
        while i < len(order) and bound[order[i]] > 0 and (len(score) < k or bound[order[i]] * (1 + 1e-9) >= score[-1]):
            chosen = np.zeros(len(order), bool)
            chosen[order[i : i + step]] = True
            use = chosen[block]
            first, last = self.postings[entry[use]], self.postings[entry[use] + 1]
            posting = _ranges(first, last)
            product = np.bincount(self.examples[posting], np.repeat(own[use], last - first) * self.weights[posting])
            hit = np.flatnonzero(product)
            found, score = np.append(found, hit), np.append(score, product[hit])
            best = np.lexsort((found, -score))[:k]
            found, score = found[best], score[best]
            i, step = i + step, 2 * step
        return found, score

    def calibrate(self, prior: float, k: int = 12) -> None:
        """Turn votes into probabilities: the share of toxic examples at each vote, never falling.

        Each example is judged by the others; ``prior`` is the share of toxic documents among all
        labelled ones, which the chosen examples don't have.
        """
        votes = np.zeros(len(self.labels))
        order = np.argsort(self.examples, kind="stable")
        bounds = np.searchsorted(self.examples[order], np.arange(len(self.labels) + 1))
        term = np.repeat(np.arange(len(self.terms)), np.diff(self.postings[self.entries]))
        for i in range(len(self.labels)):
            own = order[bounds[i] : bounds[i + 1]]
            found, score = self.nearest(term[own], self.weights[own], len(self.labels))
            other = (found != i) & (score < 0.999)  # copies of the example tell nothing
            near = score[other][:k] ** 2
            votes[i] = (near * self.labels[found[other][:k]]).sum() / (near.sum() + 0.01)
        toxic = self.labels == 1
        mass = np.where(toxic, prior / max(1, toxic.sum()), (1 - prior) / max(1, (~toxic).sum()))
        groups: list[list[float]] = []  # vote, toxic mass, mass; neighbours merge until shares rise
        for i in np.argsort(votes, kind="stable"):
            groups.append([votes[i], mass[i] * toxic[i], mass[i]])
            while len(groups) > 1 and (groups[-2][1] * groups[-1][2] >= groups[-1][1] * groups[-2][2] or groups[-2][0] == groups[-1][0]):
                _, a, b = groups.pop()
                groups[-1][1] += a
                groups[-1][2] += b
        at, hits, total = np.array(groups).T
        self.steps = at, hits / total


@dataclass
class Model:
    """The index, and in how many of ``total`` documents each word occurs (``word``, ``n``)."""

    index: ExampleIndex
    counts: DataFrame
    total: int


def _document_counts(docs: DataFrame) -> DataFrame:
    """In how many of all documents each word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, word, _ in _word_counts(batch.column("text")):
                words, n = np.unique(word, return_counts=True)
                yield pa.record_batch({"word": words.view(np.int64), "n": n})

    found = docs.select("text").mapInArrow(count, "word long, n long")
    return stored(found.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> Model | None:
    """An index of labelled examples: ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    At most ``per_class`` examples of each class are taken, those with the smallest hashed ids, with
    all their words. How common each word is and how common the class is comes from all documents
    and all labels. None if nothing can be learned.
    """
    bounded_batches(docs.sparkSession)
    usable = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_class).drop("nth")
    examples = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toArrow().combine_chunks()
    prior = usable.agg(F.avg("toxic")).first()[0]
    label = examples.column("toxic").to_numpy().astype(np.int64)
    if len(set(label.tolist())) < 2:
        return None
    texts = examples.column("text").combine_chunks()
    terms = np.unique(np.concatenate([word for _, _, word, _ in _word_counts(texts)]))
    if not len(terms):
        return None
    total, counts = docs.count(), _document_counts(docs)
    wanted = docs.sparkSession.createDataFrame(pa.table({"word": terms.view(np.int64)}))
    held = counts.join(F.broadcast(wanted), "word").toArrow()
    n = np.zeros(len(terms))
    n[np.searchsorted(terms, held.column("word").to_numpy().view(np.uint64))] = held.column("n").to_numpy()
    idf = np.log((total + 1) / (n + 1)) + 0.1
    index = ExampleIndex.build(texts, examples.column("doc_id").to_numpy(), label, terms, idf * telling(texts, label, terms), prior)
    return Model(index, counts, total)


def _compare(docs: DataFrame, index: ExampleIndex, k: int = 12) -> DataFrame:
    """Each document's products with its nearest examples, and its words that no example has."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            rows = [(0.0, 0.0, 0.0, [], [], [])] * batch.num_rows
            for first, row, word, count in _word_counts(batch.column("text")):
                at = np.minimum(np.searchsorted(index.terms, word), len(index.terms) - 1)
                known, use = index.terms[at] == word, 1 + np.log(count)
                bounds = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else row
                for i, j in zip(bounds, np.append(bounds[1:], len(row)), strict=False):
                    has = known[i:j]
                    term = at[i:j][has]
                    weight = use[i:j][has] * index.importance[term]
                    found, score = index.nearest(term, weight, k)
                    evidence = [{"doc_id": d, "label": t, "similarity": s} for d, t, s in zip(
                        index.ids[found[:3]].tolist(), index.labels[found[:3]].tolist(), score[:3].tolist(), strict=True)]
                    rows[first + row[i]] = ((score**2 * index.labels[found]).sum(), (score**2).sum(), (weight**2).sum(),
                                            evidence, word[i:j][~has].view(np.int64), use[i:j][~has])
            toxic, near, square, evidence, words, uses = zip(*rows, strict=True) if rows else [()] * 6
            kind = pa.list_(pa.struct({"doc_id": pa.int64(), "label": pa.int32(), "similarity": pa.float64()}))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "toxic": pa.array(toxic, pa.float64()), "near": pa.array(near, pa.float64()),
                "square": pa.array(square, pa.float64()), "evidence": pa.array(evidence, kind),
                "words": pa.array(words, pa.list_(pa.int64())), "uses": pa.array(uses, pa.list_(pa.float64()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compare, _JUDGED)


def toxicity(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``score`` (the probability that the text is toxic) and ``evidence`` of each document.

    ``evidence`` has the three nearest examples with their labels and cosines over all words. Words
    that no example has only lengthen a document's vector, so they are weighted by a join with the
    document counts, which can be larger than memory. A text that shares no word with an example has
    no evidence. Null counts as empty. Without a model every score is 0. Other columns are ignored.
    """
    bounded_batches(docs.sparkSession)
    if model is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(0.0).alias("score"), F.array().cast(_EVIDENCE).alias("evidence"))
    steps = model.index.steps

    @F.pandas_udf("double")
    def calibrated(vote: pd.Series) -> pd.Series:
        return pd.Series(np.interp(vote, *steps))

    judged = stored(_compare(docs, model.index).withColumn("row", F.monotonically_increasing_id()), "toxicity")
    other = judged.selectExpr("row", "inline(arrays_zip(words, uses))").toDF("row", "word", "use")
    idf = F.log(F.lit(model.total + 1.0) / (F.coalesce("n", F.lit(0)) + 1)) + 0.1
    more = other.join(model.counts, "word", "left").groupBy("row").agg(F.sum((F.col("use") * idf) ** 2).alias("more"))
    whole = judged.drop("words", "uses").join(more, "row", "left").withColumn("square", F.col("square") + F.coalesce("more", F.lit(0.0)))
    vote = F.coalesce(F.try_divide("toxic", F.col("near") + 0.01 * F.col("square")), F.lit(0.0))
    cosines = F.transform("evidence", lambda e: e.withField("similarity", e["similarity"] / F.sqrt("square")))
    return whole.select("doc_id", calibrated(vote).alias("score"), cosines.alias("evidence"))
