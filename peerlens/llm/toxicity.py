"""Predicts how severely toxic texts are, with a cumulative-link ordinal regression over the words they hold.

A text has a grade from 0 (none) upward. The model has one weight per feature, shared by all grades, and one rising
threshold per step: the chance of a grade above k is the logistic function of the summed weights of the text's
features less threshold k. The sum of these chances is the expected severity.

Features are words and beginnings of words, since abuse is inflected in many languages. Each counts once if it
is there at all, and again when it comes once, twice and three times in 500 words: what is chance in a long text may
tell in a short one.

Labels that only say toxic or not become grades by how much abuse the text holds: the number of its features that are
marked, that is, found in toxic training documents far more often than elsewhere. The toxic documents are cut into
thirds by that number.

Words are runs of digits, letters and characters beyond ASCII, with A-Z in small letters, in whole texts. Null and
empty texts, and texts of unknown words only, get the severity of a text without known words. Without labels of
both kinds the severity is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.llm.labelled import training_documents
from peerlens.llm.text import NOT_ALPHANUMERIC, U64, by_size, byte_values, hash_words
from peerlens.sources.tables import table_path

TRAINING_DOCUMENTS = 10_000
#: Bytes of a word's beginning that are a feature; None is the whole word.
BEGINNINGS = (None, 6, 8)
USUAL_WORDS, LEVELS = 500, 4
GRADES = 3
#: A feature's share of toxic documents is above the usual by so many standard errors. What speaks for a clean text
#: is left out: long texts would hold enough of it to hide abuse.
STANDS_OUT = 3.0
REJECT_FROM = 0.5
CHUNK_BYTES = 4 << 20


def hash_features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashes of words and of their beginnings, each in order and with the bounds of each text."""
    values, out = byte_values(NOT_ALPHANUMERIC), []
    for k, length in enumerate(BEGINNINGS):
        keys, ends = hash_words(texts, values, length)
        out.append((keys ^ U64(k), ends))
    return out


def level(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """0 for what is rare in a long text, up to 3 for what comes three times or more in 500 words."""
    return np.minimum(LEVELS - 1, counts / np.maximum(1, n_words / USUAL_WORDS)).astype(np.int64)


def _document_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document and feature, with the level that it reaches there."""
    for batch in batches:
        for part in by_size(batch, "text", CHUNK_BYTES):
            hashed = hash_features(part.column("text"))
            found = [np.unique(np.concatenate([keys[ends[i] : ends[i + 1]] for keys, ends in hashed]), return_counts=True) for i in range(part.num_rows)]
            text = np.repeat(np.arange(part.num_rows), [len(keys) for keys, _ in found])
            keys, counts = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(text)), part.column("label").take(pa.array(text)), pa.array(keys.view(np.int64)), pa.array(level(counts, np.diff(hashed[0][1])[text]), pa.int32())],
                ["doc_id", "label", "key", "level"])


class OrdinalModel:
    """Weights of features, one for each level, and rising thresholds."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray, thresholds: np.ndarray):
        self.keys, self.weights, self.thresholds = keys, weights.cumsum(1), thresholds

    def severity(self, sums: np.ndarray) -> np.ndarray:
        return (1 / (1 + np.exp(np.clip(self.thresholds[:, None] - sums, -30, 30)))).sum(0)

    def sums(self, texts: pa.Array) -> np.ndarray:
        """Summed weights of each text's features."""
        total = np.zeros(len(texts))
        for keys, ends in hash_features(texts):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = np.flatnonzero(self.keys[at] == keys)
            pairs, counts = np.unique((np.searchsorted(ends, known, "right") - 1) * len(self.keys) + at[known], return_counts=True)
            text, key = np.divmod(pairs, len(self.keys))
            total += np.bincount(text, self.weights[key, level(counts, np.diff(ends)[text])], len(texts))
        return total


def fit_ordinal(text: np.ndarray, word: np.ndarray, grades: np.ndarray, n_words: int, top: int, ridge: float = 0.3, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest likelihood, for texts that hold the words paired with them."""
    weights, cuts = np.zeros(n_words), np.zeros(top)  # the first threshold, then the logs of the steps up
    moments = [np.zeros((2, n_words)), np.zeros((2, top))]
    logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, steps + 1):
        thresholds = cuts[0] + np.concatenate([[0], np.cumsum(np.exp(cuts[1:]))])
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        sums = np.bincount(text, weights[word], len(grades))
        upper, lower = logistic(edges[grades + 1] - sums), logistic(edges[grades] - sums)
        upper, lower = np.where(grades == top, 1.0, upper), np.where(grades == 0, 0.0, lower)
        chance = np.maximum(upper - lower, 1e-12)
        rise, fall = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_text = rise - fall
        by_edge = np.bincount(grades, -rise, top + 1)[:top] + np.bincount(grades, fall, top + 1)[1:]
        by_cut = np.array([by_edge.sum(), *(by_edge[k:].sum() * np.exp(cuts[k]) for k in range(1, top))])
        slopes = np.bincount(word, by_text[text], n_words) + ridge * weights, by_cut
        for values, slope, (mean, square) in zip((weights, cuts), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            values -= 0.05 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        np.maximum(weights, 0, out=weights)  # more abuse is never less severe
    return weights, cuts[0] + np.concatenate([[0], np.cumsum(np.exp(cuts[1:]))])


def train_severity(training: DataFrame) -> OrdinalModel | None:
    """A model from ``doc_id, text`` and ``label`` (0, or more if toxic), or nothing if there is nothing to learn.

    Features are counted on the workers; only those that stand out come to the driver.
    """
    labels = training.select("doc_id", F.col("label") > 0).toArrow()
    ids, toxic = labels.column(0).to_numpy(), labels.column(1).to_numpy(zero_copy_only=False)
    if not len(toxic) or toxic.all() or not toxic.any():
        return None
    kind, share = training.schema["doc_id"].dataType.simpleString(), float(toxic.mean())
    held = training.select("doc_id", "label", "text").mapInArrow(_document_features, f"doc_id {kind}, label int, key bigint, level int")
    reached = [F.count_if(F.col("level") >= k).alias(f"n{k}") for k in range(LEVELS)] + [F.count_if((F.col("level") >= k) & (F.col("label") > 0)).alias(f"toxic{k}") for k in range(LEVELS)]
    excess = [((F.col(f"toxic{k}") - F.col(f"n{k}") * share) / F.sqrt(F.col(f"n{k}") * (share * (1 - share)) + 1)) for k in range(LEVELS)]
    marked = (excess[0] >= STANDS_OUT) & (F.col("toxic0") > 0.5 * F.col("n0"))
    features = (held.groupBy("key").agg(*reached).where(F.greatest(*excess) >= STANDS_OUT)
                .select("key", marked.alias("marked"), F.array(*(x >= STANDS_OUT for x in excess)).alias("levels")))
    known = features.toArrow()
    if not known.num_rows:
        return None
    keys = known.column("key").to_numpy().view(U64)
    order = np.argsort(keys)
    keys, marks = keys[order], known.column("marked").to_numpy(zero_copy_only=False)[order]
    stands_out = np.array(known.column("levels").to_pylist())[order]
    pairs = held.join(F.broadcast(training.sparkSession.createDataFrame(known.select(["key"]))), "key").select("doc_id", "key", "level").toArrow()
    place = np.argsort(ids)
    text = place[np.searchsorted(ids[place], pairs.column("doc_id").to_numpy())]
    key, level_ = np.searchsorted(keys, pairs.column("key").to_numpy().view(U64)), pairs.column("level").to_numpy()
    abuse = np.bincount(text, marks[key], len(ids))
    grades = np.zeros(len(ids), np.int64)
    grades[toxic] = 1 + np.searchsorted(np.quantile(abuse[toxic], np.arange(1, GRADES) / GRADES), abuse[toxic], "left")
    own = [(level_ >= k) & stands_out[key, k] for k in range(LEVELS)]
    weights, thresholds = fit_ordinal(np.concatenate([text[x] for x in own]), np.concatenate([key[x] * LEVELS + k for k, x in enumerate(own)]), grades, len(keys) * LEVELS, int(grades.max()))
    return OrdinalModel(keys, weights.reshape(-1, LEVELS), thresholds)


def _severities(batches: Iterator[pa.RecordBatch], model: OrdinalModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in by_size(batch, "text", CHUNK_BYTES):
            severity = model.severity(model.sums(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(severity)], ["doc_id", "severity"])


def toxicity_severity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document ``doc_id`` and ``severity``, the expected grade from 0 to 3."""
    model = train_severity(training_documents(documents, labels, "toxic", TRAINING_DOCUMENTS))
    if model is None:
        return documents.select("doc_id", F.lit(0.0).alias("severity"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(lambda b: _severities(b, model), f"doc_id {kind}, severity double")


def remove_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with their own columns, whose severity is under the limit for rejection."""
    model = train_severity(training_documents(documents, labels, "toxic", TRAINING_DOCUMENTS))
    if model is None:
        return documents

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, "text", CHUNK_BYTES):
                yield part.filter(pa.array(model.severity(model.sums(part.column("text"))) < REJECT_FROM))

    return documents.mapInArrow(kept, documents.schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is to be rejected."""
    documents, labels = (spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "labels"))
    return toxicity_severity(documents, labels).select(
        "doc_id", "severity", F.round("severity").cast("int").alias("grade"), (F.col("severity") >= REJECT_FROM).alias("toxic"))
