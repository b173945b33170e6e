"""Rates the quality of texts by how well dictionaries of good and of bad text compress them.

Two zstandard dictionaries are trained, on pieces of good and of bad labelled text. A text is compressed with each,
piece by piece, since a dictionary helps little once a compressor has seen much of a long text. The difference of
the two sizes, divided by their sum, becomes a probability through a logistic curve. That is fitted on labelled
documents that the dictionaries have not seen.

Null and empty texts have no size and get the score of an even difference. If no labelled text of one kind is there
to learn from, every score is the share of good labels, or 0.5 without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.llm.labelled import fit_logistic, training_documents
from peerlens.llm.text import buffers
from peerlens.sources.tables import table_path

TRAINING_DOCUMENTS = 20_000
#: Pieces of text for each dictionary.
TRAINING_PIECES = 4_000
PIECE_BYTES = 1 << 10
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
GOOD_FROM = 0.3


def pieces(data: memoryview) -> list[memoryview]:
    return [data[k : k + PIECE_BYTES] for k in range(0, len(data), PIECE_BYTES)]


def _piece_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(label, bytes(x)) for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()) for x in pieces(memoryview(text.encode()))]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["label", "piece"])


def difference(texts: pa.Array, dictionaries: list[bytes]) -> np.ndarray:
    """Per text how much smaller the second dictionary makes it than the first, from -1 to 1."""
    data, offsets = buffers(texts)
    data, sizes = memoryview(data), np.zeros((2, len(texts)))
    for own, raw in zip(sizes, dictionaries):
        known = zstandard.ZstdCompressionDict(raw)
        known.precompute_compress(level=LEVEL)
        squeeze = zstandard.ZstdCompressor(dict_data=known, level=LEVEL, write_content_size=False, write_dict_id=False).compress
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            own[i] = sum(len(squeeze(x)) for x in pieces(data[a:b]))
    return (sizes[0] - sizes[1]) / np.maximum(1, sizes.sum(0))


def _scored(batches: Iterator[pa.RecordBatch], dictionaries: list[bytes]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(difference(batch.column("text"), dictionaries))], [*rows.schema.names, "difference"])


def train_dictionaries(training: DataFrame) -> list[bytes]:
    """Dictionaries of bad and of good text, or nothing if one kind of text is missing."""
    rows, out = training.mapInArrow(_piece_rows, "label int, piece binary").persist(), []
    for label in (0, 1):
        own = rows.where(F.col("label") == label).orderBy(F.xxhash64("piece"), "piece").limit(TRAINING_PIECES).toArrow()
        samples = own.column("piece").to_pylist()
        if not samples:
            return []
        try:
            out.append(zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes())
        except zstandard.ZstdError:  # too little text: the text itself serves
            out.append(b"".join(samples)[-DICTIONARY_BYTES:])
    rows.unpersist()
    return out


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document ``doc_id`` and ``score``, the probability that its quality label would be 1."""
    training = training_documents(documents, labels, "quality", TRAINING_DOCUMENTS).where("label in (0, 1)")
    half = F.crc32(F.concat(F.lit("half "), F.col("doc_id").cast("string"))) % 2
    dictionaries = train_dictionaries(training.where(half == 0))
    if not dictionaries:
        share = training.agg(F.avg("label")).first()[0]
        return documents.select("doc_id", F.lit(0.5 if share is None else share).alias("score"))
    seen = training.where(half == 1).select("label", "text").mapInArrow(partial(_scored, dictionaries=dictionaries), "label int, difference double").toArrow()
    slope, intercept = map(float, fit_logistic(seen.column("difference").to_numpy()[:, None], seen.column("label").to_numpy()))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", "text").mapInArrow(partial(_scored, dictionaries=dictionaries), f"doc_id {kind}, difference double")
            .select("doc_id", (1 / (1 + F.exp(-(F.col("difference") * slope + intercept)))).alias("score")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents, with those marked whose labels were held out."""
    documents, labels = (spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "labels"))
    return score_quality(documents, labels).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "score",
        F.when(F.col("score") >= GOOD_FROM, 1).otherwise(0).alias("predicted"))
