"""Phrases whose words stand together more often than their parts would by chance."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.tallies import distinct, lower_strings
from skyfold.llm.text import ASCII_SPACE, LOWER, bounded_batches, column_bytes, find_words, mix, run_hashes, slices, stored, word_hashes

#: Bytes that end a piece of text; phrases don't reach across them.
_STOP = np.zeros(256, bool)
_STOP[[*b".,;:!?\n\x0b\f\r"]] = True
_WORD = ~(_STOP | ASCII_SPACE)
_FILTER_BITS = 27
#: How many phrases' counts travel in one row.
_WIDTH = 64


class Words:
    """The words of some rows: a key of word and language, the piece each stands in, and its row."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray) -> None:
        self.starts, self.ends, firsts = find_words(data, offsets, _WORD)
        self.row = np.repeat(np.arange(len(languages)), np.diff(firsts))
        self.keys = mix(word_hashes(data, self.starts, self.ends, LOWER) + languages[self.row])
        low = int(offsets[0])
        stops = np.cumsum(_STOP[data[low : int(offsets[-1])]], dtype=np.int32)
        self.piece = self.row + stops[self.starts - low]  # grows at each stop and at each row

    def together(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each one on stand in one piece."""
        return self.piece[: len(self.piece) - n + 1] == self.piece[n - 1 :]


def _texts(docs: DataFrame) -> DataFrame:
    """Texts with a language and a hash of its name."""
    bounded_batches(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    return docs.where("text is not null").select("text", lang.alias("lang"), F.xxhash64(lang).alias("code"))


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[int, Words]]:
    """The words of a batch, some rows at a time, with the number of the first row."""
    data, offsets = column_bytes(batch.column("text"))
    codes = batch.column("code").to_numpy().view(np.uint64)
    for low, high in slices(offsets):
        yield low, Words(data, offsets[low : high + 1], codes[low:high])


def word_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``word``, ``key`` and ``n`` of words that occur ``least`` times in a language.

    A row with a null word holds the number of all words of the language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, parts, totals = column_bytes(batch.column("text"))[0], [], np.zeros(len(batch), np.int64)
            for low, words in _parts(batch):
                one, n = distinct(words.keys)
                parts.append((words.keys[one], words.starts[one], words.ends[one], words.row[one] + low, n))
                found = np.bincount(words.row)
                totals[low : low + len(found)] += found
            if not parts:
                continue
            keys, starts, ends, row, n = map(np.concatenate, zip(*parts, strict=True))
            one, n = distinct(keys, n)
            columns = [batch.column("lang").take(pa.array(row[one])), lower_strings(data, starts[one], ends[one]), keys[one].view(np.int64), n]
            yield pa.record_batch(columns, names)
            yield pa.record_batch([batch.column("lang"), pa.nulls(len(batch), pa.string()), pa.nulls(len(batch), pa.int64()), totals], names)

    names = ["lang", "word", "key", "n"]
    found = _texts(docs).mapInArrow(count, "lang string, word string, key long, n long")
    return found.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")).where(F.col("word").isNull() | (F.col("n") >= least))


class KeyFilter:
    """Says of a key whether it may be in a column: always if it is, rarely if it isn't.

    It has 16 MB whatever the number of keys, and comes from Spark as at most two million numbers.
    """

    def __init__(self, keys: DataFrame) -> None:
        column = keys.columns[0]
        place = f"shiftright({column}, 6) & {(1 << _FILTER_BITS - 6) - 1}"
        bits = keys.selectExpr(f"{place} place", f"shiftleft(1L, cast({column} & 63 as int)) bit").groupBy("place")
        found = bits.agg(F.bit_or("bit").alias("bits")).toArrow()
        self._bits = np.zeros(1 << _FILTER_BITS - 6, np.uint64)
        self._bits[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        places = (keys >> np.uint64(6)) & np.uint64(len(self._bits) - 1)
        return (self._bits[places] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


def _lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix of keys as a list column."""
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel().view(np.int64)))


def candidates(docs: DataFrame, totals: dict[int, int], known: KeyFilter, sizes: tuple[int, ...], least: int) -> DataFrame:
    """``parts`` (keys of the words) of every phrase that can occur ``least`` times in its language.

    ``known`` holds the keys of single words, or of pairs of words, that are frequent: every phrase with
    another one in it is left out. Each batch reports its phrases. A batch with more than one word in
    ``least`` of its language, of which there are fewer than ``least``, keeps phrases that it holds once to
    itself. It says so, and the sum bounds a phrase's count from above.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((known, totals))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = shared.value
        for batch in batches:
            codes, found, words = batch.column("code").to_numpy(), {n: [] for n in sizes}, np.zeros(len(batch), np.int64)
            for low, part in _parts(batch):
                counted = np.bincount(part.row)
                words[low : low + len(counted)] += counted
                width = min(sizes) - 1
                fine = known(part.keys if width == 1 else run_hashes(part.keys, 2))
                for n in sizes:
                    count = len(part.keys) - n + 1
                    if count <= 0:
                        continue
                    usable = part.together(n)
                    for k in range(n - min(width, 2) + 1):
                        usable = usable & fine[k : k + count]
                    first = np.flatnonzero(usable)
                    hashes = run_hashes(part.keys, n)[first]
                    one, times = distinct(hashes)
                    rows = part.keys[first[one][:, None] + np.arange(n)]
                    found[n].append((hashes[one], rows, part.row[first[one]] + low, times))
            code, row_code = np.unique(codes, return_inverse=True)
            share = np.bincount(row_code, words, len(code)).astype(np.int64).tolist()
            hidden = np.array([int(least * n > totals[c]) for c, n in zip(code.tolist(), share, strict=True)], np.int64)
            yield pa.record_batch([pa.array(code), pa.nulls(len(code), pa.list_(pa.int64())), pa.array(hidden)], names)
            for parts in found.values():
                if not parts:
                    continue
                hashes, rows, row, times = map(np.concatenate, zip(*parts, strict=True))
                one, times = distinct(hashes, times)
                code_of, above = row_code[row[one]], times - hidden[row_code[row[one]]]
                kept = above > 0
                yield pa.record_batch([pa.array(code[code_of[kept]]), _lists(rows[one[kept]]), pa.array(above[kept])], names)

    names = ["code", "parts", "n"]
    found = _texts(docs).mapInArrow(report, "code long, parts array<long>, n long")
    found = stored(found.groupBy("code", "parts").agg(F.sum("n").alias("n")), "phrase-candidates")
    shared.unpersist()
    hidden = found.where("parts is null").select("code", F.col("n").alias("hidden"))
    return found.where("parts is not null").join(hidden, "code").where(F.col("n") + F.col("hidden") >= least).select("parts")


class PhraseTrie:
    """A double-array trie of phrases, each a row of word keys that ends in zeros.

    Words are numbered, and a number is spelt in digits of a byte, so that a node has 256 children at
    most. The child of the node at place ``s`` for digit ``d`` lies at ``base[s] + d`` if ``check`` there names ``s``.
    """

    def __init__(self, phrases: np.ndarray) -> None:
        self.words = np.unique(phrases[phrases != 0])
        self.digits = max(1, (len(self.words).bit_length() + 7) // 8)
        numbers = np.searchsorted(self.words, phrases)
        spelt = np.stack([numbers >> 8 * k & 255 for k in reversed(range(self.digits))], 2)
        spelt[phrases == 0] = -1
        node, edges, n = np.zeros(len(phrases), np.int64), [], 1
        for digit in spelt.reshape(len(phrases), -1).T:
            on = digit >= 0
            ways, child = np.unique(node[on] << 8 | digit[on], return_inverse=True)
            edges.append((ways >> 8, ways & 255))
            node[on] = n + child
            n += len(ways)
        parent, digit = map(np.concatenate, zip(*edges, strict=True))
        self._place(n, parent, digit)
        self.ends = self._slots[node]  # where each phrase ends

    def _place(self, n: int, parent: np.ndarray, digit: np.ndarray) -> None:
        """Lay out the nodes, those with most children first; edge ``i`` leads to node ``i + 1``."""
        children = np.bincount(parent, minlength=n)
        firsts = np.searchsorted(parent, np.arange(n))
        base, used = np.zeros(n, np.int64), np.zeros(2 * n + 1024, bool)
        used[:256] = True
        rng = np.random.default_rng(5)
        several = np.flatnonzero(children > 1)
        for node in several[np.argsort(-children[several], kind="stable")].tolist():
            mine = digit[firsts[node] : firsts[node] + children[node]]
            while True:
                tries = rng.integers(256, len(used) - 256, 16)
                free = np.flatnonzero(~used[tries[:, None] + mine].any(1))
                if len(free):
                    break
                used = np.r_[used, np.zeros(len(used) // 4, bool)]
            base[node] = tries[free[0]]
            used[base[node] + mine] = True
        single = np.flatnonzero(children == 1)
        gaps = np.flatnonzero(~used)
        if len(gaps) < len(single):
            gaps = np.r_[gaps, np.arange(len(used), len(used) + len(single))]
        base[single] = gaps[: len(single)] - digit[firsts[single]]
        self._slots = np.r_[0, base[parent] + digit]
        size = int(max(self._slots.max(), base.max())) + 257
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.base[self._slots] = base
        self.check[self._slots[1:]] = self._slots[parent]

    def count(self, words: Words, longest: int, counts: np.ndarray) -> None:
        """Add to ``counts``, by place, how often each phrase stands in ``words``."""
        number = np.searchsorted(self.words, words.keys)
        number[number == len(self.words)] = 0
        known = self.words[number] == words.keys
        first = np.flatnonzero(known)
        state = np.zeros(len(first), np.int32)
        for k in range(longest):
            if k:  # the next word must be known and stand in the same piece
                on = first + k < len(known)
                first, state = first[on], state[on]
                on = known[first + k] & (words.piece[first + k] == words.piece[first])
                first, state = first[on], state[on]
            for place in reversed(range(self.digits)):
                after = self.base[state] + (number[first + k] >> 8 * place & 255)
                on = self.check[after] == state
                first, state = first[on], after[on]
            if k:
                counts += np.bincount(state, minlength=len(counts))


def count_phrases(docs: DataFrame, phrases: DataFrame, longest: int, per_trie: int = 1_000_000) -> DataFrame:
    """``parts`` and ``n``, how often each of these phrases occurs.

    Tries hold ``per_trie`` phrases at most. Each is broadcast on its own and passes over all texts once.
    """
    spark = docs.sparkSession
    blocks = -(-phrases.count() // per_trie)
    results = [spark.createDataFrame([], "parts array<long>, n long")]
    for block in range(blocks):
        rows = phrases.where(F.pmod(F.xxhash64("parts"), F.lit(blocks)) == block).toArrow()["parts"].combine_chunks()
        sizes = pc.list_value_length(rows).to_numpy()
        matrix = np.zeros((len(rows), longest), np.uint64)
        matrix[np.arange(longest) < sizes[:, None]] = rows.flatten().to_numpy().view(np.uint64)
        results.append(_count(spark, docs, matrix))
    return reduce(DataFrame.union, results)


def _count(spark: SparkSession, docs: DataFrame, phrases: np.ndarray) -> DataFrame:
    """Each task counts all phrases in its texts; Spark sums the counts, many of them in a row."""
    shared = spark.sparkContext.broadcast((PhraseTrie(phrases), phrases))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, phrases = shared.value
        counts = np.zeros(len(trie.base), np.int64)
        for batch in batches:
            for _, words in _parts(batch):
                trie.count(words, phrases.shape[1], counts)
        n = np.zeros(-(-len(phrases) // _WIDTH) * _WIDTH, np.int64)
        n[: len(phrases)] = counts[trie.ends]
        rows = n.reshape(-1, _WIDTH)
        filled = np.flatnonzero(rows.any(1))
        yield pa.record_batch([filled, *rows[filled].T], ["row", *columns])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value[1]
        for batch in batches:
            n = np.stack([batch.column(c).to_numpy() for c in columns], 1).ravel()
            number = (batch.column("row").to_numpy()[:, None] * _WIDTH + np.arange(_WIDTH)).ravel()[n > 0]
            found, n = phrases[number], n[n > 0]
            sizes = np.count_nonzero(found, axis=1)
            for size in np.unique(sizes).tolist():
                yield pa.record_batch([_lists(found[sizes == size, :size]), pa.array(n[sizes == size])], ["parts", "n"])

    columns = [f"n{i}" for i in range(_WIDTH)]
    found = _texts(docs).mapInArrow(count, ", ".join(f"{c} long" for c in ["row", *columns]))
    found = found.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns])
    found = stored(found.mapInArrow(spell, "parts array<long>, n long"), "phrase-counts")
    shared.unpersist()
    return found


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, inside: int = 100, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much their words belong together.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and those into words at spaces and tabs, with
    A-Z in lower case. A phrase needs ``a`` >= ``least`` occurrences. Cut in two parts with ``l`` and ``r``
    occurrences, its score is floor(1000 * a * n / (l * r)), ``n`` being all words of the language; the lowest
    cut counts, ties going to the shortest first part. A phrase is left out if a longer frequent one that
    holds it occurs at least ``inside`` percent as often. Phrases are ordered by score, ``a`` and text.

    A null language is ``und`` and a null text is empty. Repeated rows count each; other columns are ignored.
    """
    words = stored(word_counts(docs, least), "phrase-words")
    totals = words.where("word is null").groupBy("lang").agg(F.sum("n").alias("total"))
    sums = {row["code"]: row["total"] for row in totals.select(F.xxhash64("lang").alias("code"), "total").collect()}
    words = words.where("word is not null")
    pairs = candidates(docs, sums, KeyFilter(words.select("key")), (2,), least)
    pairs = count_phrases(docs, pairs, 2).where(F.col("n") >= least)
    counted = pairs
    if longest > 2:
        longer = candidates(docs, sums, _pair_filter(pairs), tuple(range(3, longest + 1)), least)
        counted = pairs.union(count_phrases(docs, longer, longest).where(F.col("n") >= least))
    return _ranked(words, totals, counted, inside, top)


def _pair_filter(pairs: DataFrame) -> KeyFilter:
    """A filter of pairs of words by the hash that ``run_hashes`` gives them."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("parts").flatten().to_numpy().view(np.uint64)
            yield pa.record_batch([run_hashes(keys, 2)[::2].view(np.int64)], ["key"])

    return KeyFilter(pairs.select("parts").mapInArrow(hashed, "key long"))


def _ranked(words: DataFrame, totals: DataFrame, phrases: DataFrame, inside: int, top: int) -> DataFrame:
    """Score the phrases, drop those inside others, and rank the rest by language."""
    known = words.select(F.array("key").alias("parts"), "n").union(phrases)
    cuts = phrases.select("parts", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(parts) - 1)")).alias("cut"))
    cuts = cuts.withColumns({"left": F.expr("slice(parts, 1, cut)"), "right": F.expr("slice(parts, cut + 1, size(parts))")})
    cuts = cuts.join(known.select(F.col("parts").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(known.select(F.col("parts").alias("right"), F.col("n").alias("r")), "right")

    spelt = phrases.select("parts", F.posexplode("parts").alias("place", "key")).join(words.select("key", "lang", "word"), "key")
    spelt = spelt.groupBy("parts").agg(
        F.first("lang").alias("lang"), F.array_join(F.expr("transform(array_sort(collect_list(struct(place, word))), w -> w.word)"), " ").alias("phrase"))
    wide = "cast({} as decimal(38, 0))"
    score = F.expr(f"({wide.format('1000 * a')} * total) div ({wide.format('l')} * r)")
    scored = cuts.join(spelt, "parts").join(totals, "lang").withColumn("score", score)
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("lowest")
    scored = scored.groupBy("parts", "lang", "phrase", "a", "total").agg(lowest)

    spans = F.expr("""flatten(transform(sequence(2, size(parts) - 1), w ->
        transform(sequence(1, size(parts) - w + 1), i -> slice(parts, i, w))))""")
    held = phrases.where("size(parts) > 2").select(F.explode(spans).alias("parts"), "n").groupBy("parts").agg(F.max("n").alias("longer"))
    kept = scored.join(held, "parts", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))

    found = kept.select("lang", "phrase", "a", "lowest.l", "lowest.r", F.col("total").alias("n"), "lowest.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # A language's best phrases are among the best of any share of them, so few reach one task.
    shares = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for n in (shares, math.isqrt(shares), 1):
        window = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(n))).orderBy(*order)
        found = found.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= top)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
