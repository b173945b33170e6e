"""Scans documents for secrets and removes false findings with a random forest.

A candidate is a run of at least 16 letters, digits and the signs of encoded keys, with a digit in it. Card numbers,
hashes, names in addresses and file names look alike, so a forest judges each one by its length, by changes between
letters, digits and cases, by how much of it common words cover, by the path or address it may be part of, and by the
words before it. All of this is column expressions and the forest of Spark's own library.

The forest learns from labelled findings. Where nobody has labelled any, ``clear_findings`` takes those that context
decides: a value that is assigned to a name such as ``token`` or ``password`` is a secret; a bare number or a part of
a web address is none. All others are left to the forest.

Null and empty texts have no candidates. If all labelled findings are of one kind, every candidate gets that kind; if
there are none, every candidate counts as a secret.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.session import checkpoint_root
from peerlens.sources.tables import table_path

CANDIDATE = r"(?=[A-Za-z_+/=-]*[0-9])[A-Za-z0-9_+/=-]{16,}"
CREDENTIAL = r"(?i)(token|secret|passw|pwd|credential|auth|bearer|api.?key|access.?key|private.?key)"
FEATURES = ["length", "digits", "upper", "hexadecimal", "type_changes", "case_changes", "distinct", "dictionary", "path", "quoted", "assigned", "credential", "alone"]
COMMON_WORDS = 500
TRAINING_FINDINGS = 20_000
SECRET_FROM = 0.5


def common_words(documents: DataFrame, most: int = COMMON_WORDS) -> list[str]:
    """The most frequent words of 4 to 12 small letters over all texts."""
    words = documents.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where(F.length("word").between(4, 12))
    return [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).collect()]


def share(text: Column, pattern: str) -> Column:
    """What part of a text the matches of a pattern cover."""
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.length(text)


def find_candidates(documents: DataFrame, words: list[str]) -> DataFrame:
    """One row per candidate: ``doc_id, word_index, candidate`` and the forest's features."""
    split = F.split("text", r"\s+")
    at = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("word_index")))
    found = (documents.select("doc_id", F.col("text").cast("string").alias("text")).where(F.col("text").rlike(CANDIDATE)).select("doc_id", split.alias("words"))
             .select("doc_id", "words", F.explode(F.filter(at, lambda x: x["word"].rlike(CANDIDATE))).alias("at")))
    before = lambda k: F.coalesce(F.get("words", F.col("at.word_index") - k), F.lit(""))
    word = F.col("at.word")
    context = F.concat_ws(" ", before(2), before(1), F.regexp_replace(word, CANDIDATE + ".*", ""))
    found = found.select("doc_id", F.col("at.word_index").alias("word_index"), word.alias("word"), context.alias("context"),
                         F.explode(F.array_distinct(F.regexp_extract_all(word, F.lit(f"({CANDIDATE})"), 1))).alias("candidate"))
    c = F.col("candidate")
    rate = lambda pattern: F.regexp_count(c, F.lit(pattern)) / F.length(c)
    return found.select(
        "doc_id", "word_index", "candidate", F.length(c).cast("double").alias("length"), share(c, "[0-9]").alias("digits"), share(c, "[A-Z]").alias("upper"),
        c.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double").alias("hexadecimal"),
        rate("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])").alias("type_changes"), rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])").alias("case_changes"),
        (F.size(F.array_distinct(F.split(c, ""))) / F.length(c)).alias("distinct"),
        (share(F.lower(c), "|".join(words)) if words else F.lit(0.0)).alias("dictionary"),
        F.col("word").rlike(r"://|www\.|\\|/.*/|\.[a-z]{2,4}\b").cast("double").alias("path"),
        F.col("word").rlike("[\"'`]").cast("double").alias("quoted"),
        F.col("context").rlike("[=:]").cast("double").alias("assigned"), F.col("context").rlike(CREDENTIAL).cast("double").alias("credential"),
        (F.col("word") == c).cast("double").alias("alone"))


def clear_findings(candidates: DataFrame) -> DataFrame:
    """Candidates whose context decides, with ``label`` 1 for secrets."""
    secret = (F.col("credential") == 1) & (F.col("assigned") == 1) & (F.col("path") == 0)
    none = (F.col("credential") == 0) & ((F.col("digits") == 1) | (F.col("path") == 1))
    return candidates.withColumn("label", F.when(secret, 1.0).when(none, 0.0)).where("label is not null")


def judge(candidates: DataFrame, findings: DataFrame) -> DataFrame:
    """The candidates with ``probability`` of a secret, learned from findings with the same features and a ``label``."""
    sample = findings.select(*FEATURES, "label").orderBy(F.xxhash64(*FEATURES)).limit(TRAINING_FINDINGS)
    kinds = [r.label for r in sample.select("label").distinct().collect()]
    if len(kinds) < 2:
        return candidates.withColumn("probability", F.lit(float(kinds[0]) if kinds else 1.0))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=40, maxDepth=6, featureSubsetStrategy="onethird", seed=1).fit(assemble.transform(sample))
    return forest.transform(assemble.transform(candidates)).withColumn("probability_", vector_to_array("probability")[1]).drop("probability", "rawPrediction", "prediction", "features").withColumnRenamed("probability_", "probability")


def scan_for_secrets(documents: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """Every candidate with its place, the ``probability`` that it is a secret, and the verdict."""
    checkpoint_root(documents.sparkSession)
    candidates = find_candidates(documents, common_words(documents)).checkpoint()
    return (judge(candidates, clear_findings(candidates) if findings is None else findings)
            .select("doc_id", "word_index", "candidate", "probability", (F.col("probability") >= SECRET_FROM).alias("secret")))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Possible secrets in all documents, judged by the forest."""
    return scan_for_secrets(spark.read.parquet(table_path(sf_dir, "documents")))
