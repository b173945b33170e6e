"""The bit-sliced search against scores of every pair."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from peerlens.llm import vectors
from peerlens.llm.vectors import nearest_embeddings


def plain(rows, k=10):
    good = {i: [math.floor(1024 * float(x)) for x in v] for i, v in rows if v is not None and len(v) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in good if i % 100 == 0):
        best = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q and len(v) == len(good[q]))[:k]
        out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    return out


@pytest.mark.parametrize("block", [8192, 60])
def test_odd_and_tied_vectors(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    rng = np.random.default_rng(1)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=9)]) for i in range(350)]
    rows[3:60] = [(i, rows[3][1]) for i in range(3, 60)]
    rows[70:75] = [(70, None), (71, []), (72, [None] * 9), (73, [math.nan] * 9), (74, [math.inf] * 9)]
    rows[80:83] = [(80, [500.0] * 9), (81, [-0.0] * 9), (82, [1.0] * 4)]
    rows += [(400, [2.0] * 4), (500, [0.0] * 9), (600, [1e-9] * 3)]
    spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, id string").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert {tuple(r) for r in nearest_embeddings(spark, str(tmp_path)).collect()} == plain(rows)


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "embeddings.parquet")).select("vec_id", "embedding").collect()]
    assert {tuple(r) for r in nearest_embeddings(spark, folder).collect()} == plain(rows)
