"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from peerlens.llm import spelling
from peerlens.llm.spelling import spelling_variants


def edits(word, letters):
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}


def plain(texts, min_length=5, min_count=3):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    letters, forms, near = {c for w in words for c in w}, {}, {}
    for word, n in words.items():
        near[word] = [x for x in edits(word, letters) if x in words and x != word]
        best = min(near[word], key=lambda x: (-words[x], x), default=None)
        forms[word] = best if best and words[best] >= 2 * n else None
    def root(word):
        return root(forms[word]) if forms[word] else word
    return {(w, forms[w], root(w), n, len(near[w]), words.get(forms[w])) for w, n in words.items()}


def found(df):
    got = [tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("limit, long", [(200_000, 1000), (50, 4)])
def test_random_words(spark, monkeypatch, limit, long):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", limit)
    monkeypatch.setattr(spelling, "LONG_WORD", long)
    monkeypatch.setattr(spelling, "PIECE_BYTES", 100)
    rng = random.Random(3)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(1, 9))) for _ in range(900)]
    texts = [" ".join(rng.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=rng.randint(0, 400))) for _ in range(60)]
    table = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    assert found(spelling_variants(table, 2, 2)) == plain(texts, 2, 2)


def test_odd_texts(spark):
    long = "abcdefghij" * 20
    texts = [None, "", "123 ... Ā中", "Word's WORDS words-words", f"{long} {long}x {long}", f"{long} {long}x {long}x {long}", "letter letter letter lettre lettre ÉTUDE Étude ÉTUDE étude",
             "colour colour colour color color color color color color", "aaaaa aaaaa aaaaa aaaaaa aaaaaa aaaaaa aaaaaa aaaaaa aaaaaa"]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    assert found(spelling_variants(table)) == plain(texts)


def test_very_long_words(spark):
    long = "abcdefghij" * 30_000
    texts = [f"{long} {long} {long}", *[f"{long}x {long}x {long}x"] * 2]
    assert found(spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"))) == {(long, f"{long}x", f"{long}x", 3, 1, 6), (f"{long}x", None, f"{long}x", 6, 1, None)}


def test_chain_of_forms(spark):
    texts = ["abcdef " * 3, "abcdeg " * 6, "abcdhg " * 12, "abidhg " * 24, "ajidhg " * 48]
    got = {r.word: r.root for r in spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert set(got.values()) == {"ajidhg"} and len(got) == 5


def test_no_words(spark):
    assert found(spelling_variants(spark.createDataFrame([], "text string"))) == set()


def test_whole_table(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    assert found(spelling_variants(documents)) == plain([r.text for r in documents.select("text").collect()])
