"""The stored model against plain dictionaries of counts."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from peerlens.llm import language_model
from peerlens.llm.language_model import document_scores, score_documents, train_language_model


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain(rows):
    """Scores by the textbook formulas."""
    split = {i: [*(x for x in lower(t).translate(dict.fromkeys(range(9, 14), " ")).split(" ") if x), None] for i, t in rows}
    held = {i: crc32(str(i).encode()) % 5 == 1 for i, _ in rows}
    words, pairs, triples = Counter(), Counter(), Counter()
    for i, w in split.items():
        if not held[i]:
            words.update(w)
            pairs[None, w[0]] += 1
            triples.update(zip([None, *w], w, w[1:]))
    pairs.update((v, w) for _, v, w in triples)
    follows, shares = Counter(w for _, w in pairs), defaultdict(Counter)
    for (u, _), c in pairs.items():
        shares[u][min(c, 3)] += 1
    total, size = sum(words.values()), len(words)
    def discounts(counts):
        n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
        y = n[0] / max(1, n[0] + 2 * n[1])
        return [0.0, *(min(k, max(0.1, k - (k + 1) * y * n[k] / n[k - 1])) if n[k - 1] and n[k] else 0.75 for k in (1, 2, 3))]
    dw, dp, dt = (discounts(x.values()) for x in (follows, pairs, triples))
    left = sum(dw[min(c, 3)] for c in follows.values()) / max(1, len(pairs)) if pairs else 1.0
    alone = lambda w: max(0, follows[w] - dw[min(follows[w], 3)]) / max(1, len(pairs)) + left / (size + 1)
    context = Counter()
    for (u, _), c in pairs.items():
        context[u] += c
    def chance(u, w):
        if not context[u]:
            return alone(w)
        c = pairs[u, w]
        return max(0, c - dp[min(c, 3)]) / context[u] + sum(dp[k] * n for k, n in shares[u].items()) / context[u] * alone(w)
    begun, kinds = Counter(), defaultdict(Counter)
    for (t, u, _), c in triples.items():
        begun[t, u] += c
        kinds[t, u][min(c, 3)] += 1
    def chance_of_third(t, u, w):
        if not begun[t, u]:
            return chance(u, w)
        c = triples[t, u, w]
        return (max(0, c - dt[min(c, 3)]) + sum(dt[k] * n for k, n in kinds[t, u].items()) * chance(u, w)) / begun[t, u]
    return {i: (held[i], len(w), sum(x in words for x in w), total, sum(math.log10((words[x] + 0.5) / (total + 0.5 * (size + 1))) for x in w), math.log10(chance(None, w[0])) + sum(math.log10(chance_of_third(*x)) for x in zip([None, *w], w, w[1:]))) for i, w in split.items()}


def assert_same(got, want):
    assert set(got) == set(want)
    for i, row in want.items():
        assert got[i][:4] == row[:4] and got[i][4:] == pytest.approx(row[4:], rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("size", [1 << 25, 100_000])
def test_whole_table(spark, data_root, monkeypatch, size):
    monkeypatch.setattr(language_model, "RANGE_BYTES", size)
    folder = os.path.join(data_root, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()]
    got = {r[0]: tuple(r)[1:] for r in document_scores(spark, folder).collect()}
    assert_same(got, plain(rows))
    held = [r for r in got.values() if r[0]]
    assert sum(r[5] for r in held) > sum(r[4] for r in held)


def test_odd_texts(spark, tmp_path):
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "a"), (4, "A a a"), (6, "é É b\x0bc\x00"), (7, "x " * 9000), (8, "a b"), (9, "a b")]
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int").write.parquet(str(tmp_path / "documents.parquet"))
    assert_same({r[0]: tuple(r)[1:] for r in document_scores(spark, str(tmp_path)).collect()}, plain(rows))


def test_a_word_is_scored_by_the_two_before_it(spark):
    texts = spark.createDataFrame([("a b c",), ("x b y",)] * 9, "text string")
    asked = spark.createDataFrame([(1, "a b c"), (2, "a b y")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_documents(asked, train_language_model(texts)).collect()}
    assert score[1] > score[2] + 0.5


def test_no_training_documents(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in score_documents(df, train_language_model(df.limit(0))).collect()] == [(1, 3, 0, 0.0, 0.0)]
