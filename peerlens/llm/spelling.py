"""Groups words with their spelling variants: words that differ by one letter from a much more frequent one.

Two words are near if one inserted, deleted or replaced character turns one into the other. Chunks and grams find such pairs
without comparing all words. The shorter word is cut into two disjoint chunks, each of half its length; one edit can spoil only
one of them. The other word gives its grams of that length with their positions. So near words share a chunk and a gram whose
positions differ by one at most; they are joined on these and then verified by edit distance. Of the grams, only those are made
that lie within one place of where a chunk of such a word begins, since the join would drop all others.

A word's form is its most frequent near word, if that is at least twice as frequent. Forms have forms in turn; counts double at
each step, so the chain ends at a root after few steps.

Words are runs of the letters A-Z and U+00C0 to U+00FF in whole texts, with A-Z in small letters. Null and empty texts have none.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.session import checkpoint_root

LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000
PIECE_BYTES = 1 << 20
LONG_WORD = 1000


def small_letters(text: str) -> str:
    """The text with A-Z, and no others, in small letters."""
    return text.encode().lower().decode()


def pieces(text: str) -> Iterator[str]:
    """A long text in parts that end where no word goes on."""
    first = 0
    while first < len(text):
        last = LETTERS.match(text, min(len(text), first + PIECE_BYTES))
        last = last.end() if last else first + PIECE_BYTES
        yield text[first:last]
        first = last


def _counted(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def found() -> pa.RecordBatch:
        words = [w for w in counts if len(w) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column("text"):
            for piece in pieces(small_letters(text.as_py() or "")):
                counts.update(LETTERS.findall(piece))
                if len(counts) > COUNTED_WORDS:
                    yield found()
                    counts.clear()
    yield found()


def count_words(documents: DataFrame, min_length: int = 1, min_count: int = 1) -> DataFrame:
    """The distinct words of the ``text`` column with how often they come, ``word, n``."""
    return (documents.select(F.col("text").cast("string").alias("text")).mapInArrow(lambda b: _counted(b, min_length), "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def near_words(words: DataFrame) -> DataFrame:
    """Each ordered pair of near words once: ``word, n, other, other_n``. ``words`` has distinct ``word`` and ``n``."""
    # One bit for each letter of a word; one edit changes two bits at most, which is much quicker to test than the edit distance.
    letters = F.aggregate(F.split("word", ""), F.lit(0).cast("bigint"), lambda bits, x: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(x) % 64)))
    words = words.select("word", "n", F.length("word").alias("size"), letters.alias("letters")).where("size > 1")
    half = F.expr("size div 2")
    part = lambda at, length: F.xxhash64("length", F.expr(f"substring(word, {at} + 1, {length})"))
    chunks = (words.withColumn("length", F.col("size")).withColumn("at", F.explode(F.array(F.lit(0), F.col("size") - half)))
              .select("word", "n", "size", "letters", "at", part("at", "size div 2").alias("part")))
    # Partners of this length or one less give the chunks, which begin at 0 and at the partner's length less its half.
    grams = (words.withColumn("length", F.explode(F.expr("array(size, size - 1)")))
             .withColumn("place", F.explode(F.expr("array_distinct(filter(transform(array(0, 1, -1, 0, 1), (x, i) -> if(i < 2, x, length - length div 2 + x)), x -> x >= 0 and x + length div 2 <= size))")))
             .select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("size").alias("other_size"), F.col("letters").alias("other_letters"), "place", part("place", "length div 2").alias("part")))
    one_way = (F.col("other_size") > F.col("size")) | (F.col("word") < F.col("other"))
    # Spark's edit distance takes the square of a word's length; very long words are compared from their first difference on.
    differ = "array_position(zip_with(split(word, ''), split(other, ''), (a, b) -> a <=> b), false)"
    rest = F.expr(f"substring(other, {differ} + 1)") == F.expr(f"substring(word, {differ} + if(size = other_size, 1, 0))")
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2
    near = F.when(F.col("size") < LONG_WORD, F.levenshtein("word", "other", 1) == 1).otherwise(rest)
    pairs = chunks.join(grams, (chunks["part"] == grams["part"]) & (F.abs(F.col("at") - F.col("place")) <= 1) & one_way & alike & near).select("word", "n", "other", "other_n").distinct()
    ways = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(ways))


def roots(forms: DataFrame) -> DataFrame:
    """Where the chain of forms from each word ends: ``word, root``. ``forms`` has a ``form`` for each ``word``, without circles."""
    found = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = found.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if further.where("moved").isEmpty():
            return found
        found = further.drop("moved")


def spelling_variants(documents: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words of at least so many characters and occurrences: ``word, form, root, n, n_near, form_n``.

    ``form`` is the near word with the largest count, of equal ones the first in code-point order, and null if that count is less
    than twice the word's own. ``root`` is the last word that forms lead to, or the word itself. ``n_near`` counts near words.
    """
    checkpoint_root(documents.sparkSession)
    words = count_words(documents, min_length, min_count).checkpoint()
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = near.select("word", "n_near", F.when(-F.col("best.less") >= 2 * F.col("n"), F.col("best")).alias("best")).checkpoint()
    last = roots(near.where("best is not null").select("word", "best.form"))
    return words.join(near, "word", "left").join(last, "word", "left").select(
        "word", "best.form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), (-F.col("best.less")).alias("form_n"))
