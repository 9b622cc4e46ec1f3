"""Word operators against brute-force versions, on small texts made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from skyfold.llm import bpe, collocations, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_odd_rows(spark, texts):
    """Texts with repeated ids, nulls and columns named like those that the operators use."""
    rows = [(i // 2, text, ("en", None, "de")[i % 3], "word", 1) for i, text in enumerate([*texts, None, "", " \t\n"])]
    rows.append((None, "A row without an id", "en", None, None))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, word string, n int").repartition(3)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_are_encoded_as_the_library_does(spark, tokenizer_file):
    rng = random.Random(1)
    pieces = ["<|endoftext|>", "<|ENDOFTEXT|>", "'S", "'ll", "aaaa", "Σσς", "İ", "é", "é", "漢字", "🙂", "\x1c", "͸", "1²", "-_-", " ", "\n"]
    texts = ["".join(rng.choice([*pieces, *"abcdehinorst "]) for _ in range(rng.randrange(40))) for _ in range(400)]
    texts.append("the winding river " * 60_000)  # a million characters
    docs = with_odd_rows(spark, texts)
    library = Tokenizer.from_file(tokenizer_file)
    expected = Counter()
    for row in docs.collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        expected[row["doc_id"], b"".join(i.to_bytes(4, "little") for i in ids), library.decode(ids, skip_special_tokens=False)] += 1
    found = bpe.encode_and_decode(docs, tokenizer_file)
    assert Counter((row[0], bytes(row[1]), row[2]) for row in found.collect()) == expected
    assert bpe.encode_and_decode(docs.where("false"), tokenizer_file).count() == 0


def test_remembered_words_are_forgotten_in_time(tokenizer_file):
    tokenizer = bpe.WordTokenizer(tokenizer_file, remember=3)
    first = tokenizer.encode(["one two three four"])
    assert tokenizer.encode(["five six"]) and tokenizer.encode(["one two three four"]) == first


def near(a, b):
    """Whether one letter added, left out or replaced turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def test_spelling_variants(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(6, 9))) for _ in range(250)} | {"x" * 3000, "x" * 2999}
    counts = {word: rng.choice([1, 5, 6, 30, 31, 160, 900]) for word in words}
    known = {word: n for word, n in counts.items() if n >= 5}
    expected = {}
    for word, n in known.items():
        others = sorted((other for other in known if near(word, other)), key=lambda w: (-known[w], w))
        form = others[0] if others and known[others[0]] >= 5 * n else None
        expected[word] = [form, n, len(others), known.get(form)]

    def root(word):
        return root(expected[word][0]) if expected[word][0] else word

    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {row["word"]: row for row in spelling.spelling_variants(table).collect()}
    assert {w: [r["form"], r["n"], r["n_near"], r["form_n"]] for w, r in found.items()} == expected
    assert {w: r["root"] for w, r in found.items()} == {w: root(w) for w in expected}
    assert any(r["form"] != r["root"] for r in found.values() if r["form"])
    assert spelling.spelling_variants(table.where("false")).count() == 0


def test_words_that_share_a_half_are_dealt_over_several_indexes(spark):
    words = [f"common{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
    table = spark.createDataFrame([(word, 5) for word in words], "word string, n long")
    pairs = {(row["word"], row["near"]) for row in spelling.near_words(table, per_index=10).collect()}
    assert pairs == {(a, b) for a in words for b in words if near(a, b)}


def test_words_are_counted(spark):
    docs = with_odd_rows(spark, ["Straße STRASSE strasse", "naïveté÷naïveté, Ωmega omegas", "Strasse1strasse " * 3])
    expected = Counter(w.translate(LOWER) for row in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", row["text"] or ""))
    assert {r["word"]: r["n"] for r in spelling.count_words(docs).collect()} == {w: n for w, n in expected.items() if len(w) >= 6}
    assert spelling.count_words(docs.where("false")).count() == 0


def test_collocations(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["New York", "a b", "a", "b", "of", "Été", "of the city.", "x,", "y\t", "\n"]) for _ in range(60)) for _ in range(90)]
    docs = with_odd_rows(spark, texts)
    counts, total = defaultdict(Counter), Counter()
    for row in docs.collect():
        lang = row["lang"] or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", (row["text"] or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    expected = []
    for lang, found in counts.items():
        phrases = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= 9}
        held = {p[i : i + k]: 0 for p in phrases for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        for p, a in phrases.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    held[p[i : i + k]] = max(held[p[i : i + k]], a)
        rows = []
        for p, a in phrases.items():
            if 100 * held.get(p, 0) < 90 * a:
                score, cut = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        expected += [(lang, i, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:20], 1)]
    found = collocations.collocations(docs, least=9, inside=90, top=20)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert collocations.collocations(docs.where("false")).count() == 0


def test_phrases_are_counted_by_several_tries(spark):
    docs = with_odd_rows(spark, ["one two three four one two"] * 4)
    words = collocations.word_counts(docs, 1)
    totals = {row["code"]: row["n"] for row in words.where("word is null").selectExpr("xxhash64(lang) code", "n").collect()}
    known = collocations.KeyFilter(words.where("word is not null").select("key"))
    pairs = collocations.candidates(docs, totals, known, (2,), 1)
    whole, split = (sorted(map(tuple, collocations.count_phrases(docs, pairs, 2, n).collect())) for n in (1000, 2))
    assert whole and whole == split
