"""Benchmark passages found by suffix arrays against a plain search for every window."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np

from peerlens.llm import decontaminate
from peerlens.llm.decontaminate import benchmark_contamination, remove_contaminated, suffix_array

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(documents, items, window=10):
    """For each document: words, words in windows, items, by looking each window up."""
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + window]), set()).add(item)
    sizes, out = sorted({len(x) for x in windows}), {}
    for doc, text in documents:
        w, hit, seen = words(text), set(), set()
        for i in range(len(w)):
            for n in sizes:
                if (k := tuple(w[i : i + n])) in windows and len(k) == n:
                    hit.update(range(i, i + n))
                    seen |= windows[k]
        ids = sorted(str(x) for x in seen if x is not None)
        out[doc] = (len(w), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit))
    return out


def test_suffixes_are_in_order():
    rng = np.random.default_rng(3)
    w = rng.integers(0, 4, 500).astype(np.uint64)
    order = suffix_array(w, 10)
    keys = [tuple(w[i : i + 10]) for i in order]
    assert keys == sorted(keys) and sorted(order) == list(range(500))


def test_counts_match_a_plain_search(spark, tmp_path):
    rng = random.Random(5)
    vocabulary = ["a", "B", "c9", "é", "dd", "Eé", "f"]
    say = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(1, say(25)), (2, say(12)), (3, "a c9"), (3, "a c9"), (4, ""), (5, None), (None, say(14)), (11, "Q!q?Q")]
    documents = [(0, None), (1, ""), (2, "..."), (3, "A-C9"), (4, items[0][1]), (5, "qq q Q,q")]
    documents += [(i, say(rng.randrange(60)) + (items[i % 3][1] if i % 4 else "") + say(5)) for i in range(6, 60)]
    documents += [(60, say(3000) + items[1][1] * 3), (61, "a"), (62, "c9")]
    spark.createDataFrame(items, "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(*d, 7) for d in documents], "doc_id long, text string, n_words int").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r[0]: tuple(r)[1:6] for r in benchmark_contamination(spark, str(tmp_path)).collect()}
    assert got == plain(documents, items)
    kept = remove_contaminated(*(spark.read.parquet(str(tmp_path / f"{t}.parquet")) for t in ("documents", "benchmark")))
    assert kept.columns == ["doc_id", "text", "n_words"]
    assert {r.doc_id for r in kept.collect()} == {k for k, v in got.items() if not v[4]}


def test_rows_are_removed_by_their_own_text(spark, monkeypatch):
    passage, other = (" ".join(f"{letter}{i}" for i in range(12)) for letter in "pq")
    benchmark = spark.createDataFrame([("1", passage), ("2", other)], "item_id string, text string")
    rows = [(None, f"x {passage} y"), (None, "clean"), (1, f"{other}."), (1, "clean too"), (1, "clean too"), (2, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    clean = sorted((r for r in rows if "p1" not in (r[1] or "") and "q1" not in (r[1] or "")), key=repr)
    for size in (decontaminate.PASS_BYTES, 20):  # one slice of the benchmark, and several
        monkeypatch.setattr(decontaminate, "PASS_BYTES", size)
        assert sorted(map(tuple, remove_contaminated(documents, benchmark).collect()), key=repr) == clean


def test_repetitive_texts_are_searched_in_slices(monkeypatch):
    words, items = np.array([7] * 300 + [0, 7, 7, 8] + [7] * 20 + [0], np.uint64), np.array([7] * 30 + [8] + [7] * 15, np.uint64)
    ends = np.repeat([31, 46], [31, 15])
    whole = [sorted(zip(*decontaminate.verbatim_matches(words, items, ends, 10)))]
    for size in (1, 7, 1000):
        monkeypatch.setattr(decontaminate, "SLICE_PLACES", size)
        whole.append(sorted(zip(*decontaminate.verbatim_matches(words, items, ends, 10))))
    assert whole[0] and all(x == whole[0] for x in whole)


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = lambda t, *c: [tuple(r) for r in spark.read.parquet(os.path.join(folder, f"{t}.parquet")).select(*c).collect()]
    got = {r[0]: tuple(r)[1:6] for r in benchmark_contamination(spark, folder).collect()}
    assert got == plain(rows("documents", "doc_id", "text"), rows("benchmark", "item_id", "text"))


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, "some words")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert [tuple(r)[:4] for r in benchmark_contamination(spark, str(tmp_path)).collect()] == [(1, 2, 0, 0)]


def test_large_benchmarks_keep_rows_of_one_id_apart(spark, monkeypatch):
    passages = [" ".join(f"w{k}x{j}" for j in range(12)) for k in range(6)]
    benchmark = spark.createDataFrame([(f"q{k}", text) for k, text in enumerate(passages)], "item_id string, text string")
    rows = [(1, passages[0]), (1, f"{passages[1]} and more"), (None, passages[2]), (None, "nothing"), (2, f"{passages[3]} {passages[4]}")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = lambda: sorted((str(r.doc_id), r.n_words, sorted(p.item_id for p in r.passages)) for r in decontaminate.find_benchmark_passages(documents, benchmark).collect())
    whole = found()
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 100)
    assert found() == whole and len(whole) == len(rows)
