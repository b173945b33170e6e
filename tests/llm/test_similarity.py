"""The signature-tree join against a comparison of every pair."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from peerlens.llm import similarity
from peerlens.llm.similarity import keep_one_per_component, link_sets, similar_components, similar_documents


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain(documents, n=4, percent=85):
    """Sizes and components from all pairs that share a shingle."""
    sets, holders = {}, {}
    for i, text in documents:
        w = [x for x in lower(text).translate(dict.fromkeys(range(9, 14), " ")).split(" ") if x]
        sets[i] = {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    parent = {i: i for i in sets}
    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for pair in {(a, b) for x in holders.values() for a in x for b in x if a < b}:
        a, b = map(sets.get, pair)
        if 100 * len(a & b) >= percent * len(a | b):
            x, y = sorted(map(root, pair))
            parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def made_up(seed, families=12, copies=15):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(3))
    out = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "ONE "), (5, "one two"), (6, "a\x0bb c"), (7, "a b c d")]
    passage = [word() for _ in range(20)]
    for _ in range(families):
        base = [word() for _ in range(rng.randrange(10, 120))] + passage
        for _ in range(rng.randrange(1, copies)):
            text = [word() if rng.random() < 0.012 else w for w in base]
            out.append((len(out), rng.choice([" ", "\n"]).join(text)))
    return out


@pytest.mark.parametrize("block", [similarity.BLOCK_BYTES, 9_000])
def test_components_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similarity, "BLOCK_BYTES", block)
    documents = made_up(4)
    df = spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, id int")
    assert {r[0]: tuple(r)[1:] for r in similar_components(df).collect()} == plain(documents)


def test_tree_joins_what_all_pairs_join():
    rng = np.random.default_rng(2)
    for _ in range(30):
        base = rng.integers(0, 1 << 60, (3, 60)).astype(np.uint64)
        sets = [np.unique(np.where(rng.random(60) < 0.1, rng.integers(0, 1 << 60, 60).astype(np.uint64), base[rng.integers(3)])[: rng.integers(40, 61)]) for _ in range(20)]
        got, want = link_sets(sets, np.arange(20), 80), np.arange(20)
        for a in range(20):
            for b in range(a):
                common = len(np.intersect1d(sets[a], sets[b]))
                if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                    want[want == want[a]] = want[b]
        assert ((got[:, None] == got) == (want[:, None] == want)).all()


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    documents = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()]
    assert {r[0]: tuple(r)[1:] for r in similar_documents(spark, folder).collect()} == plain(documents)


def test_one_document_of_each_component_stays(spark):
    text = " ".join(f"w{k}" for k in range(90))
    df = spark.createDataFrame([(5, text, "x"), (2, text + " end", "y"), (9, None, "z"), (8, "", None), (None, "t", "u"), (7, "other", "v")], "doc_id long, text string, component_id string")
    kept = keep_one_per_component(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {2, 9, 8, None, 7}
    assert similar_components(df.limit(0)).count() == 0


def test_unlinked_sets_are_compared_many_at_once(monkeypatch):
    calls, plain_may_link = [], similarity.SignatureTree.may_link
    monkeypatch.setattr(similarity.SignatureTree, "may_link", lambda *args: calls.append(1) or plain_may_link(*args))
    random_numbers = np.random.default_rng(5)
    base = random_numbers.integers(0, 1 << 62, 120).astype(np.uint64)
    sets = [np.unique(np.append(base[random_numbers.random(120) < 0.75], random_numbers.integers(0, 1 << 62, 30).astype(np.uint64))) for _ in range(400)]
    assert len(set(link_sets(sets, np.arange(400), 85))) == 400
    assert len(calls) < 400
