"""The stages one after another, on the tables and on an empty corpus."""

from __future__ import annotations

import os

from corpus_pipeline import STAGES, run, without_boilerplate


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    sizes, first = [docs.count()], docs
    for _, stage in STAGES[:-1]:
        after = stage(spark, docs, folder).checkpoint()
        assert after.dtypes == docs.dtypes and after.join(docs, "doc_id", "left_anti").count() == 0
        sizes.append(after.count())
        docs = after
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.5 * sizes[0]
    assert without_boilerplate(spark, first, folder).count() == sizes[0]
    out = run(spark, folder)
    texts = docs.select("doc_id", "text").join(out, "doc_id")
    assert out.count() == sizes[-1] == texts.where("text = decoded").count()


def test_empty_corpus(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(os.path.join(folder, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert run(spark, str(tmp_path)).count() == 0
