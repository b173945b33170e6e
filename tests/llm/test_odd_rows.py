"""Every operator on made-up rows with nulls, empty and very long texts, repeated rows, and columns named like its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from peerlens.llm import decontaminate, html, language_model, pieces, quality, secrets, similarity, toxicity

LONG = " ".join(f"word{i % 997} of{i}" for i in range(60_000))
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
TEXTS = [(1, "a plain text\nwith two lines", "a"), (1, "a plain text\nwith two lines", "a"), (2, None, "b"), (3, "", None), (4, " \n\t \n", "c"),
         (5, LONG, "d"), (6, LONG, "e"), (None, "a text without an id", "f"), (7, "x", "g"), (8, f"before {PASSAGE} after", "h"), (None, None, None)]
# Names that the operators use for columns of their own.
CLASHING = ["id", "label", "line", "site", "set", "band", "candidates", "size", "key", "word", "words", "held", "own", "kept", "lines", "document",
            "passages", "n_words", "n_shingles", "component_id", "reached", "severity", "score", "difference", "piece", "probability", "features",
            "part", "count", "n_lines", "n_removed", "decoded", "n_tokens"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = spark.createDataFrame(TEXTS, "doc_id long, text string, source string")
    return rows.select("*", *[F.lit("extra").alias(c) for c in CLASHING])


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(1, 1, 0), (1, 1, 0), (3, 0, 1), (5, 1, 0), (7, None, None), (8, 0, 1), (None, 1, 1), (99, 0, 1)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int").withColumn("text", F.lit("extra")).withColumn("label", F.lit("extra"))


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [("a", PASSAGE), ("a", PASSAGE), ("b", None), ("c", ""), (None, "no such words here")]
    return spark.createDataFrame(rows, "item_id string, text string").withColumn("doc_id", F.lit("extra"))


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=repr)


ALL = sorted((row[0] for row in TEXTS), key=repr)


def test_benchmark_passages(odd, benchmark):
    found = decontaminate.find_benchmark_passages(odd, benchmark)
    assert ids(found) == ALL and ids(found.where("size(passages) > 0")) == [8]
    kept = decontaminate.remove_contaminated(odd, benchmark)
    assert kept.columns == odd.columns and ids(kept) == [i for i in ALL if i != 8]


def test_pieces(odd):
    coded = pieces.encode_pieces(odd, pieces.read_model())
    assert sorted((tuple(r) for r in coded.select("doc_id", "decoded").collect()), key=repr) == sorted(((i, t) for i, t, _ in TEXTS), key=repr)


def test_secrets(odd, spark):
    assert secrets.scan_for_secrets(odd).where("doc_id != 5 and doc_id != 6").count() == 0
    assert secrets.scan_for_secrets(odd.limit(0)).count() == 0


def test_language_model(odd):
    model = language_model.train_language_model(odd)
    got = language_model.score_documents(odd, model)
    assert ids(got) == ALL and got.where("isnan(score) or score is null or score > 0").count() == 0
    assert {r.n_tokens for r in got.where("doc_id in (2, 3, 4)").collect()} == {1}


def test_similarity(odd):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_components(odd).collect()}
    assert got[2] == (0, 2) and got[3] == (0, 3) and got[4] == (0, 4) and got[7] == (1, 7)
    assert got[5][1] == got[6][1] == 5 and got[1][1] == 1
    kept = similarity.keep_one_per_component(odd)
    assert kept.columns == odd.columns and set(ids(kept)) == {1, 2, 3, 4, 5, 7, 8, None}


@pytest.mark.parametrize("score, column", [(quality.score_quality, "score"), (toxicity.toxicity_severity, "severity")])
def test_classifiers(odd, labels, score, column):
    for known in (labels, labels.limit(0)):
        got = score(odd, known)
        assert ids(got) == ALL and got.where(f"{column} is null or isnan({column})").count() == 0
        assert score(odd.limit(0), known).count() == 0


def test_toxic_rows_go_whole(odd, labels):
    kept = toxicity.remove_toxic(odd, labels)
    assert kept.columns == odd.columns and set(ids(kept)) <= set(ALL)


def test_pages(spark):
    rows = [(1, None), (2, ""), (3, "<p>"), (3, "<p>"), (None, "<article><p>" + "long text " * 20_000 + "</p></article>"), (4, "<<<&&&> not & markup"), (5, "\x00")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("extra")).withColumn("named", F.lit("extra"))
    got = html.extract_main_text(pages).collect()
    assert len(got) == len(rows) and all(r.text is not None for r in got)
    assert {r.text for r in got if r.page_id in (1, 2, 3)} == {""}


def test_pipeline_stages(spark, odd, labels, benchmark, tmp_path):
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = odd.withColumn("n_chars", F.length("text").cast("bigint"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == odd.columns + ["n_chars"]
    assert 8 not in ids(docs) and {1, 2, 3, 4, 5, 7} <= set(ids(docs))
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == docs.count()
