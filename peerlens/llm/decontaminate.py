"""Finds verbatim benchmark passages in documents with suffix arrays and removes the documents that hold them.

Documents are read in shards. Each shard's words are sorted into a suffix array, and every suffix of every
benchmark item is looked up in it by binary search, so that a shard costs one sort and a few thousand
searches, whatever the documents say. No document leaves its task, so nothing is shuffled.

Words are runs of digits, letters and characters beyond ASCII, with A-Z in small letters. An item's windows are
its runs of ``window`` words, or the whole item if it is shorter. Null and empty texts have no words and no
matches. Repeated items match like single ones; an item without id matches but is not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.llm.text import NOT_ALPHANUMERIC, U64, by_size, byte_values, hash_words
from peerlens.session import checkpoint_root
from peerlens.sources.tables import table_path

WINDOW = 10
#: Bytes of text in a suffix array. A longer document gets an array of its own.
SHARD_BYTES = 8 << 20
#: Bytes of benchmark text that are searched for in one pass over the documents.
PASS_BYTES = 16 << 20
#: Places of item suffixes that are looked at together. In repetitive texts most of them lie inside longer matches.
SLICE_PLACES = 1 << 20
SPANS = "array<struct<doc_word:bigint,n_words:bigint,item_id:string,item_word:bigint>>"


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by their first ``depth`` words at least.

    Ranks of one word are packed three to a key and sorted, which gives ranks of three words, and so on.
    """
    _, ranks = np.unique(words, return_inverse=True)
    known, order = 1, None
    while order is None or known < depth:
        bits = int(ranks.max()).bit_length() + 1
        parts = max(2, 63 // bits)
        key = ranks.astype(U64) + U64(1)
        for k in range(1, parts):
            key <<= U64(bits)
            key[: max(0, len(words) - k * known)] |= ranks[k * known :].astype(U64) + U64(1)
        known *= parts
        order = np.argsort(key)
        if known < depth:
            key = key[order]
            ranks = np.empty(len(words), np.int64)
            ranks[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
    return order


def search(words: np.ndarray, order: np.ndarray, items: np.ndarray, starts: np.ndarray, lengths: np.ndarray, after: bool) -> np.ndarray:
    """For each item suffix, how many of the shard's suffixes stand before it (``after``: before or match it)."""
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(order))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        left, less = np.flatnonzero(open_), np.zeros(len(starts), bool)
        less[left] = after  # unless a word differs
        at = order[middle[left]]
        for k in range(int(lengths.max())):
            inside = lengths[left] > k
            left, at = left[inside], at[inside]
            if not len(left):
                break
            beyond = at + k >= len(words)
            here, there = words[np.minimum(at + k, len(words) - 1)], items[starts[left] + k]
            less[left[beyond | (here < there)]] = True
            less[left[~beyond & (here > there)]] = False
            same = ~beyond & (here == there)
            left, at = left[same], at[same]
        low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low


def verbatim_matches(words: np.ndarray, items: np.ndarray, item_ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The longest matches of one window at least: their starts in the shard and in the items, and their lengths.

    ``item_ends`` holds for each item word where its item ends. Zeros part texts and match nothing.
    """
    none = np.empty(0, np.int64)
    if not len(words) or not len(items):
        return none, none, none
    at = np.arange(len(items))
    first = np.concatenate([[True], item_ends[1:] != item_ends[:-1]])
    starts = at[(item_ends - at >= window) | first]
    lengths = np.minimum(item_ends[starts] - starts, window)
    order = suffix_array(words, window)
    low, high = (search(words, order, items, starts, lengths, after) for after in (False, True))
    ends = np.cumsum(high - low)
    found = [(none, none, none)]
    for begin in range(0, int(ends[-1]), SLICE_PLACES):
        number = np.arange(begin, min(begin + SLICE_PLACES, ends[-1]))
        suffix = np.searchsorted(ends, number, "right")
        item, place = starts[suffix], order[high[suffix] - ends[suffix] + number]
        # A match that begins one word earlier in both texts holds this one.
        new = first[item] | (place == 0) | (words[place - 1] != items[item - 1])
        found.append((item[new], place[new], lengths[suffix[new]]))
    item, place, size = map(np.concatenate, zip(*found))
    growing = np.arange(len(item))
    while len(growing):
        i, p = item[growing] + size[growing], place[growing] + size[growing]
        more = (i < item_ends[item[growing]]) & (p < len(words))
        more[more] = items[i[more]] == words[p[more]]
        growing = growing[more]
        size[growing] += 1
    return place, item, size


def _sliced(benchmark: DataFrame) -> tuple[DataFrame, int]:
    """The items that have a text, and the number of slices of bounded size to send them in."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    return items, (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES + 1


def _sent(items: DataFrame, slices: int, k: int) -> Broadcast:
    """Ids, words and bounds of the items of a slice, for all tasks."""
    part = items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == k).toArrow().combine_chunks()
    return items.sparkSession.sparkContext.broadcast((part.column("item_id").to_pylist(), *hash_words(part.column("text"), byte_values(NOT_ALPHANUMERIC))))


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """For each row its id, ``n_words`` and ``passages``: where it repeats benchmark items, word for word.

    A passage has the place of its first word in the document and in the item, and its length; it is as long
    as the two texts agree. The benchmark is sent to all tasks in slices of bounded size, each with its own
    pass over the documents. What the passes find is merged by a stored number of each row, as ids may be null or repeated.
    """
    spark = documents.sparkSession
    items, slices = _sliced(benchmark)
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col("text").cast("string").alias("text"))
    if slices > 1:
        checkpoint_root(spark)
        texts = texts.select(F.struct(F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("id")).alias("doc_id"), "text").checkpoint()
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words bigint, passages {SPANS}"
    found = None
    for k in range(slices):
        known = _sent(items, slices, k)
        own = texts.mapInArrow(lambda batches, known=known: _passages(batches, *known.value, window), schema)
        found = own if found is None else found.union(own)
    if slices > 1:
        found = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("passages")).alias("passages")).withColumn("doc_id", F.col("doc_id.id"))
    return found.withColumnRenamed("doc_id", id_column)


def shard_matches(texts: pa.Array, items: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Words of each text, and of each match its text, its first word there, its first of all item words, and its length."""
    hashes, ends = hash_words(texts, byte_values(NOT_ALPHANUMERIC))
    lengths = np.diff(ends)
    # One zero after each text keeps matches inside it.
    words = np.zeros(len(hashes) + len(lengths), U64)
    words[np.arange(len(hashes)) + np.repeat(np.arange(len(lengths)), lengths)] = hashes
    place, item, size = verbatim_matches(words, items, np.repeat(bounds[1:], np.diff(bounds)), window)
    begins = ends[:-1] + np.arange(len(lengths))
    text = np.searchsorted(begins, place, "right") - 1
    return lengths, text, place - begins[text], item, size


def _passages(batches: Iterator[pa.RecordBatch], ids: list, items: np.ndarray, bounds: np.ndarray, window: int) -> Iterator[pa.RecordBatch]:
    item_of = np.repeat(np.arange(len(ids)), np.diff(bounds))
    for batch in batches:
        for shard in by_size(batch, "text", SHARD_BYTES):
            lengths, doc, place, item, size = shard_matches(shard.column("text"), items, bounds, window)
            rank = np.lexsort((item, place, doc))
            doc, place, item, size = doc[rank], place[rank], item[rank], size[rank]
            spans = pa.StructArray.from_arrays(
                [pa.array(place), pa.array(size), pa.array([ids[i] for i in item_of[item]], pa.string()), pa.array(item - bounds[item_of[item]])],
                ["doc_word", "n_words", "item_id", "item_word"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(lengths) + 1)), pa.int32()), spans)
            yield pa.RecordBatch.from_arrays([shard.column("doc_id"), pa.array(lengths), lists], ["doc_id", "n_words", "passages"])


def words_covered(passages: str) -> F.Column:
    """How many words of a document lie in any of its passages."""
    end = lambda x: x["doc_word"] + x["n_words"]
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))
    add = lambda a, x: F.struct(F.greatest(a["end"], end(x)).alias("end"), (a["n"] + F.greatest(F.lit(0), end(x) - F.greatest(a["end"], x["doc_word"]))).alias("n"))
    return F.aggregate(F.array_sort(passages), start, add, lambda a: a["n"])


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, with their own columns, that repeat no window of any benchmark item.

    Each row is judged by its own text, whether its id is null, repeated or neither. Nothing is shuffled.
    """
    def clean(batches: Iterator[pa.RecordBatch], known: Broadcast) -> Iterator[pa.RecordBatch]:
        _, items, bounds = known.value
        for batch in batches:
            for shard in by_size(batch, "text", SHARD_BYTES):
                kept = np.ones(shard.num_rows, bool)
                kept[shard_matches(shard.column("text"), items, bounds, window)[1]] = False
                yield shard.filter(pa.array(kept))

    items, slices = _sliced(benchmark)
    for k in range(slices):
        documents = documents.mapInArrow(lambda batches, known=_sent(items, slices, k): clean(batches, known), documents.schema)
    return documents


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document lies in passages of benchmark items, and which items they are."""
    documents, benchmark = (spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.col("passages")["item_id"], lambda x: x.isNotNull())))
    return (find_benchmark_passages(documents, benchmark)
            .select("doc_id", "n_words", words_covered("passages").alias("n_hit"), items.alias("items"), "passages")
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                    F.coalesce(F.array_max(F.col("passages")["n_words"]), F.lit(0)).cast("bigint").alias("longest_match")))
