"""Quality and toxicity scores on labels held out from training, and on odd rows."""

from __future__ import annotations

import os

import pytest

from peerlens.llm.quality import document_quality, score_quality
from peerlens.llm.toxicity import document_toxicity, remove_toxic, toxicity_severity


def held_out(spark, folder, scores, label):
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    return scores.join(labels.select("doc_id", f"{label}"), "doc_id").where("crc32(string(doc_id)) % 5 = 0").collect()


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = held_out(spark, folder, document_quality(spark, folder), "quality")
    bad, good = ([r.predicted for r in rows if r.quality == q] for q in (0, 1))
    assert sum(good) > 0.97 * len(good) and sum(bad) < 0.25 * len(bad)


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = held_out(spark, folder, document_toxicity(spark, folder).withColumnRenamed("toxic", "rejected"), "toxic")
    clean, toxic = ([r.rejected for r in rows if r.toxic == t] for t in (0, 1))
    assert sum(clean) < 0.01 * len(clean) and sum(toxic) > 0.85 * len(toxic)


# Made-up labels and texts for the odd cases.
ODD = [(1, None), (2, ""), (3, "..."), (4, "fine words here " * 9), (5, "é"), (6, "vile words here " * 9), (7, "a" * 50_000), (None, "no id")]


@pytest.mark.parametrize("labels", [[], [(4, 1)], [(i, i % 2) for i in range(1, 9)] + [(None, 1), (3, None)]])
def test_odd_rows_get_a_score(spark, labels):
    documents = spark.createDataFrame([(*r, "x") for r in ODD], "doc_id long, text string, label string")
    quality = score_quality(documents, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(quality) == len(ODD) and all(0 <= r.score <= 1 for r in quality)
    toxic = spark.createDataFrame(labels, "doc_id long, toxic int")
    severity = toxicity_severity(documents, toxic).collect()
    assert len(severity) == len(ODD) and all(0 <= r.severity <= 3 for r in severity)
    assert remove_toxic(documents, toxic).columns == documents.columns
    assert score_quality(documents.limit(0), toxic.withColumnRenamed("toxic", "quality")).count() == 0
