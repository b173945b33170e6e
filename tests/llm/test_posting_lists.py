"""Search through posting lists against scores of every pair."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from peerlens.llm import posting_lists
from peerlens.llm.posting_lists import CentroidGraph, balanced_parts, near_embeddings, nearest_vectors


def plain(rows, asked, k=20):
    """Ids by query, with the score of the last one, and all scores."""
    good = {i: np.array(v, float) for i, v in rows if v is not None and len(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    ids, matrix, out = np.array([*good]), np.array([*good.values()]), {}
    for q in (i for i in asked if i in good):
        scores = (matrix * good[q]).sum(1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(scores[i])) for i in order]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return out


def recall(got, want):
    assert got.keys() == want.keys()
    for q, rows in got.items():
        assert [r for r, _, _ in rows] == list(range(1, len(want[q]) + 1))
        assert [(-s, i) for _, i, s in rows] == sorted((-s, i) for _, i, s in rows)
    # Equal scores are equally near.
    return np.mean([s >= want[q][-1][1] - 1e-9 for q, rows in got.items() for _, _, s in rows])


@pytest.mark.parametrize("clustered", [True, False])
def test_recall(spark, monkeypatch, clustered):
    monkeypatch.setattr(posting_lists, "LIST_ROWS", 20)
    monkeypatch.setattr(posting_lists, "WIDTH", 16)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(50, 12)) * 4 * clustered
    rows = [(i, (centres[i % 50] + rng.normal(size=12)).tolist()) for i in range(3000)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "id long, vector array<double>, list string")
    assert recall(found(nearest_vectors(table.where("id % 10 = 0"), table, 5)), plain(rows, range(0, 3000, 10), 5)) >= 0.9


def test_odd_and_equal_vectors(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "BLOCK_ROWS", 7)
    same = [0.1, 0.7, 0.3]
    rows = [(1, None), (2, [0.0] * 3), (3, [None, 1.0, 1.0]), (4, [math.nan, 1.0, 1.0]), (5, [math.inf, 1.0, 1.0]), (6, []), *[(i, same) for i in range(10, 100)], (100, [1.0, 1.0, 1.0]), (101, [-1.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    got, want = found(nearest_vectors(table, table.union(table))), plain(rows, range(200))
    assert {q: [(i, s) for _, i, s in v] for q, v in got.items()} == {q: [(i, pytest.approx(s)) for i, s in v] for q, v in want.items()}


def test_more_lists_give_no_more_results(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "LIST_ROWS", 20)
    counted, best = spark.sparkContext.accumulator(0), posting_lists._best

    def counting(*args):
        for batch in best(*args):
            counted.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(posting_lists, "_best", counting)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.random.default_rng(3).normal(size=(2000, 12)))], "id long, vector array<double>")
    assert nearest_vectors(table.where("id % 10 = 0"), table, 5).count() == 1000
    # Each query reads dozens of lists, and each of them has five vectors to give.
    assert 0 < counted.value < 200 * 5 * 2 * posting_lists.ONE_IN


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "id long, vector array<float>")
    assert found(nearest_vectors(table, table.limit(0))) == found(nearest_vectors(table.limit(0), table)) == {}
    assert found(nearest_vectors(table, table)) == {1: [(1, 2, 2.0)], 2: [(1, 1, 2.0)]}


def test_parts_are_balanced_and_every_centroid_is_found():
    sample = np.random.default_rng(1).normal(size=(4000, 8))
    assert {len(p) for p in balanced_parts(sample, 64)} <= {62, 63}
    graph = CentroidGraph(sample, 500)
    nodes, _ = graph.search(sample[:300], 10)
    true = np.argsort(graph.norms - 2 * sample[:300] @ graph.points.T, axis=1)[:, :10]
    assert np.mean([len(np.intersect1d(a, b)) / 10 for a, b in zip(nodes, true)]) > 0.97


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "embeddings.parquet")).select("vec_id", "embedding").collect()]
    assert recall(found(near_embeddings(spark, folder)), plain(rows, [i for i, _ in rows if i % 20 == 0])) >= 0.9
