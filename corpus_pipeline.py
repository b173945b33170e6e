"""Cleans a corpus of documents for training a language model, stage by stage.

Each stage takes what the one before has kept: toxic documents go, then lines that stand on many sites, then all but one
of each group of similar documents, then documents that repeat benchmark items. The last stage encodes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.llm.decontaminate import remove_contaminated
from peerlens.llm.lines import remove_boilerplate
from peerlens.llm.pieces import encode_pieces, read_model
from peerlens.llm.similarity import keep_one_per_component
from peerlens.llm.toxicity import remove_toxic
from peerlens.session import new_run_dir
from peerlens.sources.tables import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_boilerplate(docs).select(docs.columns).withColumn("n_chars", F.length("text").cast("bigint"))


def without_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_per_component(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_pieces(docs, read_model())


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("n-gram Jaccard join", without_similar),
    ("benchmark decontamination", without_benchmark),
    ("SentencePiece encoding and decoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each result is stored and read again by the next."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
