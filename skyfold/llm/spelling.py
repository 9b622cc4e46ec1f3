"""Grouping rare spellings with the common word that they are one letter away from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.tallies import distinct, lower_strings
from skyfold.llm.text import LOWER, bounded_batches, column_bytes, find_words, slices, stored, word_hashes

#: The first byte of all characters from U+00C0 to U+00FF, which have two bytes.
_LATIN = 0xC3
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), _LATIN]] = True


def latin_runs(data: np.ndarray) -> np.ndarray:
    """1 for each byte of UTF-8 text that belongs to A-Z, a-z or U+00C0 to U+00FF, else 0."""
    letters = _LETTER[data]
    letters[1:] |= data[:-1] == _LATIN
    return letters.view(np.uint8)


def count_words(docs: DataFrame, shortest: int = 6) -> DataFrame:
    """``word`` and ``n`` of all runs of Latin letters with at least ``shortest`` letters.

    Only A-Z are lower-cased. A null text has no words; every repeated row counts.
    """
    bounded_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            letters, wide = latin_runs(data), np.r_[0, np.cumsum(data == _LATIN, dtype=np.int32)]
            parts = [[np.zeros(0, kind) for kind in (np.uint64, np.int64, np.int64, np.int64)]]
            for low, high in slices(offsets):
                starts, ends, _ = find_words(letters, offsets[low : high + 1], np.array([False, True]))
                long = ends - starts - (wide[ends] - wide[starts]) >= shortest
                starts, ends = starts[long], ends[long]
                hashes = word_hashes(data, starts, ends, LOWER)
                one, n = distinct(hashes)
                parts.append([hashes[one], starts[one], ends[one], n])
            hashes, starts, ends, n = map(np.concatenate, zip(*parts, strict=True))
            one, n = distinct(hashes, n)
            yield pa.record_batch([lower_strings(data, starts[one], ends[one]), pa.array(n, pa.int64())], ["word", "n"])

    texts = docs.where("text is not null").select("text")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of each interval (end exclusive), after the interval that it belongs to."""
    sizes = high - low
    owner = np.repeat(np.arange(len(low)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes - low, sizes)


class SuffixIndex:
    """An FM-index over words, each ended by a delimiter, that is read from the words' last letter on.

    Suffixes with the same beginning are neighbours in the sorted order, so all places where a text
    occurs are one interval of ranks. ``extend`` puts a letter before each text. Delimiters sort by
    position, which keeps words apart.
    """

    def __init__(self, words: list[str]) -> None:
        codes = np.frombuffer("".join(word + "\0" for word in words).encode("utf-32-le"), np.int32)
        n = len(codes)
        ends = codes == 0
        rank = np.where(ends, np.cumsum(ends), codes + np.int64(len(words)))
        step = 1
        while True:  # sort by twice as many letters each time
            following = np.zeros(n, np.int64)
            following[: max(n - step, 0)] = rank[step:]
            # Ends have a rank of their own, so nothing behind them matters.
            _, rank = np.unique(rank << 32 | following, return_inverse=True)
            if not n or rank.max() == n - 1:
                break
            step *= 2
        order = np.empty(n, np.int64)
        order[rank] = np.arange(n)
        self.letters = codes[order - 1].astype(np.int64)  # the letter before each suffix
        self.word = (np.cumsum(ends) - ends)[order]
        by_letter = np.argsort(self.letters, kind="stable")
        self.starts = by_letter[: len(words)]  # the ranks of whole words
        self._steps = self.letters[by_letter] << 32 | by_letter
        self.alphabet = np.unique(self.letters[self.letters > 0])
        self.n_words = len(words)

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of ``letter`` followed by what stands at ranks ``low`` to ``high`` (exclusive)."""
        return np.searchsorted(self._steps, letter << 32 | low), np.searchsorted(self._steps, letter << 32 | high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each interval's number with every letter that stands before it; small intervals are read, others tried."""
        sizes = high - low
        wide = np.flatnonzero(sizes > len(self.alphabet))
        few = np.where(sizes > len(self.alphabet), 0, sizes)
        owner, places = _spread(low, low + few)
        pairs = np.unique(owner << 32 | self.letters[places])
        pairs = np.concatenate([pairs[pairs & 0xFFFFFFFF > 0], (wide[:, None] << 32 | self.alphabet).ravel()])
        return pairs >> 32, pairs & 0xFFFFFFFF


def one_error(index: SuffixIndex, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place in ``words``, indexed word) that differ by one letter after the first ``exact`` letters.

    The index must hold its words backwards, so that a word is matched from its first letter on. A
    search is an interval of ranks with its word, how much of it is matched, and whether the one
    error was made. All searches advance by a letter at a time.
    """
    sizes = np.array([len(word) for word in words], np.int64)
    letters = np.zeros((len(words), int(sizes.max(initial=0)) + 1), np.int64)
    letters[np.arange(letters.shape[1]) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
    # Searches without an error start behind the delimiters, which sort before all letters.
    clean = (np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), index.n_words))
    wrong = tuple(np.zeros((3, 0), np.int64))
    found = []
    for k in range(letters.shape[1]):
        query, low, high = clean
        free = exact[query] <= k
        q, lo, hi = query[free], low[free], high[free]
        owner, letter = index.branches(lo, hi)
        new_low, new_high = index.extend(letter, lo[owner], hi[owner])
        added = (q[owner], new_low, new_high)
        other = (letter != letters[q[owner], k]) & (k < sizes[q[owner]])
        replaced = tuple(column[other] for column in added)
        left_out = tuple(column[k < sizes[q]] for column in (q, lo, hi))
        wrong = tuple(map(np.concatenate, zip(wrong, added, strict=True)))
        done = sizes[wrong[0]] == k
        found.append(_ended(index, *(column[done] for column in wrong)))
        wrong = _matched(index, letters[:, k], *(column[~done] for column in wrong))
        wrong = tuple(map(np.concatenate, zip(wrong, replaced, left_out, strict=True)))
        clean = _matched(index, letters[:, k], *(column[sizes[query] > k] for column in clean))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _matched(index: SuffixIndex, letters: np.ndarray, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """The searches that go on with their word's next letter."""
    low, high = index.extend(letters[query], low, high)
    some = low < high
    return query[some], low[some], high[some]


def _ended(index: SuffixIndex, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indexed words that begin where these searches have arrived."""
    first, last = index.extend(np.zeros(len(low), np.int64), low, high)
    owner, places = _spread(first, last)
    return query[owner], index.word[index.starts[places]]


def near_words(words: DataFrame, per_index: int = 100_000) -> DataFrame:
    """``word``, ``near`` and ``near_n`` of all pairs of words that differ by one letter.

    ``words`` has distinct ``word`` of two or more letters, and ``n``. One error leaves the first or
    the second half of a word as it is. So each word is searched once from its first letter, with the
    first half exact, and once from its last letter. Only words with the same half meet in a task: those
    to find are indexed under each half that a word of a neighbouring length may have. Halves that more than
    ``per_index`` words share are dealt over several indexes, each of which is asked.
    """
    spark = words.sparkSession
    sides = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    sides = sides.withColumn("text", F.expr("if(backwards, reverse(word), word)"))
    half = "cast(if(backwards, ({0} + 1) div 2, {0} div 2) as int)"
    asked = sides.selectExpr("backwards", f"left(text, {half.format('length(text)')}) half", "word", "text")
    lengths = ", ".join(half.format(f"(length(text) + {d})") for d in (-1, 0, 1))
    held = sides.selectExpr("backwards", "word", "text", "n", f"explode(array_distinct(array({lengths}))) size")
    held = held.where("size > 0").selectExpr("backwards", "left(text, size) half", "word", "text", "n")
    common = held.groupBy("backwards", "half").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > per_index)
    common = common.select("backwards", "half", F.ceil(F.col("held") / per_index).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    held = held.join(common, ["backwards", "half"], "left").withColumn("part", F.pmod(F.xxhash64("word"), parts))
    asked = asked.join(common, ["backwards", "half"], "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    both = held.select("backwards", "half", "part", "word", "text", "n").unionByName(
        asked.select("backwards", "half", "part", "word", "text", F.lit(None).cast("long").alias("n")))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), words.count() * 3 // per_index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)  # a task's share of the words
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        for backwards in (False, True):
            side = table.filter(pc.equal(table["backwards"], backwards))
            held = side.filter(pc.is_valid(side["n"])).group_by(["text", "word", "n"]).aggregate([])
            asked = side.filter(pc.is_null(side["n"])).group_by(["text", "word"]).aggregate([])
            index = SuffixIndex([text[::-1] for text in held["text"].to_pylist()])
            for first in range(0, len(asked), 20_000):
                queries = asked.slice(first, 20_000)
                texts = queries["text"].to_pylist()
                sizes = np.array([len(text) for text in texts], np.int64)
                query, found = one_error(index, texts, (sizes + backwards) // 2)
                pairs = np.unique(query << 32 | found)
                query, found = pairs >> 32, pairs & 0xFFFFFFFF
                columns = [queries["word"].take(query), held["word"].take(found), held["n"].take(found)]
                yield from pa.table(columns, ["word", "near", "near_n"]).to_batches()

    dealt = both.repartition(tasks, "backwards", "half", "part").select("backwards", "word", "text", "n")
    return dealt.mapInArrow(search, "word string, near string, near_n long").distinct()


def spelling_variants(counts: DataFrame, least: int = 5, times: int = 5) -> DataFrame:
    """Each word with its usual form, if it is a rare spelling of a more common word.

    ``counts`` has distinct ``word`` and ``n``; words rarer than ``least`` are left out. Two words are near if
    they differ by one letter added, left out or replaced. ``form`` is the most common near word,
    ties going to the smallest, if it is at least ``times`` as common as the word itself, else null; ``form_n`` is
    its count. ``root`` follows the forms to the last one. ``n_near`` counts the near words. An
    empty table gives an empty result.
    """
    words = stored(counts.where(F.col("n") >= least).select("word", "n"), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")),
        "spelling-forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the way towards the last form; counts grow along it, so there is no circle
        roots = stored(roots, "spelling-roots")
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ahead.join(roots, "root", "left_semi").isEmpty():
            break
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
