"""Scores texts with an interpolated modified Kneser-Ney model of words, word pairs and triples.

Spark counts the words and triples of the training documents: tasks count their own texts first, and counts then meet by
hash range. The merged counts are stored in the shared folder as sorted arrays, one file per range, which grow with the
corpus. A pair of words is stored once: the words that follow it stand in a run of their own, and few counts need more than a
byte. Workers map these files into memory and look up all the distinct words, pairs and triples of a batch at once, so
a worker holds only the pages that it touches.

A word is a run without white space, with A-Z in small letters; one end token follows the last word and is also the
context of the first. A triple's probability is its discounted share of its first two words, plus what the discounts
left over times the pair's probability. A pair counts by how many different words it follows, or how many texts it begins,
and its probability is made in the same way from its share of its first word and the word's own probability. That is by
how many different words it follows, not how often it comes, and it leaves something for words never seen. Discounts for
counts of one, two, and three or more come from the counts of counts. The first word of a text is scored by its pair.

Null texts are empty ones: an end token only. Without training documents every token has probability 1.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.llm.text import U64, WHITE_SPACE, by_size, byte_values, hash_words, mixed
from peerlens.session import new_run_dir
from peerlens.sources.tables import table_path

CHUNK_BYTES = 16 << 20
#: Bytes of text that are scored at once, with several numbers for each word.
SCORED_BYTES = 4 << 20
#: Bytes of training text for each range of words, of pairs and of triples.
RANGE_BYTES = 32 << 20
#: Words that follow a pair, up to which its figures are summed from its run. Those of longer runs are stored.
SHORT_RUN = 4
END = U64(0x5851F42D4C957F2D)
LOW = U64(0xFFFFFFFF)


def local_path(folder: str) -> str | None:
    """The folder as a path, if it is on a mounted file system."""
    if folder.startswith("file:"):
        return "/" + folder[5:].lstrip("/")
    return None if "://" in folder else folder


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Stores an array under its name at once, so that a task that runs twice does no harm."""
    path, own = local_path(folder), f".{name}-{uuid.uuid4().hex}"
    store, path = (fs.LocalFileSystem(), path) if path else fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    with store.open_output_stream(f"{path}/{own}") as out:
        np.save(out, array)
    store.move(f"{path}/{own}", f"{path}/{name}")


@lru_cache(maxsize=4096)
def mapped(folder: str, name: str) -> np.ndarray:
    """A stored array, mapped into memory. One in a remote store is copied first, to a file that has no name any more."""
    path = local_path(folder)
    if path:
        return np.load(f"{path}/{name}", mmap_mode="r")
    store, path = fs.FileSystem.from_uri(folder)
    with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(f"{path}/{name}") as remote:
        shutil.copyfileobj(remote, copy)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")


def split_ranges(sorted_keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of the equal ranges of 64-bit numbers begins in sorted keys, and the end."""
    starts = np.array([(k << 64) // ranges for k in range(ranges)], dtype=U64)
    return np.append(np.searchsorted(sorted_keys, starts), len(sorted_keys))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, with an end token after each text, and the texts' bounds."""
    words, bounds = hash_words(texts, byte_values(WHITE_SPACE))
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    out = np.full(len(words) + len(texts), END)
    out[np.arange(len(words)) + text] = words
    return out, bounds + np.arange(len(bounds))


def contexts(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The value before each one; the first of a text has that of the end token."""
    out = np.roll(values, 1)
    out[bounds[:-1]] = values[bounds[1:] - 1]
    return out


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts summed."""
    every, number = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every)
    every, number = every[order], number[order]
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if len(every) else np.empty(0, np.int64)
    return every[first], np.add.reduceat(number, first) if len(first) else number


def compressed(values: np.ndarray) -> bytes:
    """Numbers for a shuffle: first the lowest byte of each, then the next, since the higher bytes hardly differ."""
    values = np.ascontiguousarray(values).ravel()
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def decompressed(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).ravel().view(kind)


def _binary(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([compressed(x) for x in arrays], pa.binary())


def _read(table: pa.Table, column: str, kind: type) -> list[np.ndarray]:
    return [decompressed(x, kind) for x in table.column(column).to_pylist()]


def smallest(counts: np.ndarray) -> np.ndarray:
    """The same counts in as few bytes as the largest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def save_counts(folder: str, name: str, part: int, counts: np.ndarray) -> None:
    """Stores counts in a byte each. Those that need more stand beside them, with their places."""
    large = np.flatnonzero(counts >= 255)
    save(folder, f"{name}-{part}", np.minimum(counts, 255).astype(np.uint8))
    save(folder, f"{name}_large-{part}", large.astype(np.uint32))
    save(folder, f"{name}_values-{part}", smallest(counts[large]))


def stored_counts(folder: str, name: str, part: int, places: np.ndarray) -> np.ndarray:
    """The counts at these places of a range."""
    out = mapped(folder, f"{name}-{part}")[places].astype(np.int64)
    large = np.flatnonzero(out == 255)
    if len(large):
        out[large] = mapped(folder, f"{name}_values-{part}")[np.searchsorted(mapped(folder, f"{name}_large-{part}"), places[large])]
    return out


def find_in_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands in its own sorted run of ``values``, or -1."""
    low, high = starts.astype(np.int64), ends.astype(np.int64)
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        less = values[middle] < wanted[open_]
        low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
        open_ = open_[low[open_] < high[open_]]
    inside = np.flatnonzero(low < ends)
    out = np.full(len(low), -1)
    out[inside] = np.where(values[low[inside]] == wanted[inside], low[inside], -1)
    return out


class Words:
    """The training words: sorted hashes by range, with counts and, once they are stored, how they pair."""

    def __init__(self, folder: str, sizes: list[int]):
        self.folder, self.offsets = folder, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number, or -1 for unknown ones; the hashes are sorted."""
        out, at = np.full(len(hashes), -1), split_ranges(hashes, len(self.offsets) - 1)
        for k, (a, b) in enumerate(zip(at[:-1], at[1:])):
            known = mapped(self.folder, f"words-{k}")
            if a < b and len(known):
                place = np.minimum(np.searchsorted(known, hashes[a:b]), len(known) - 1)
                out[a:b] = np.where(known[place] == hashes[a:b], place + self.offsets[k], -1)
        return out

    def take(self, name: str, numbers: np.ndarray, columns: int = 0) -> np.ndarray:
        """What is stored of the words with these numbers, which are sorted."""
        out, at = np.zeros((len(numbers), columns) if columns else len(numbers), np.int64), np.searchsorted(numbers, self.offsets)
        for k, (a, b) in enumerate(zip(at[:-1], at[1:])):
            if a < b:
                out[a:b] = mapped(self.folder, f"{name}-{k}")[numbers[a:b] - self.offsets[k]]
        return out


def _count_words(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in by_size(batch, "text", CHUNK_BYTES):
            keys, counts = np.unique(tokens(part.column("text"))[0], return_counts=True)
            at = split_ranges(keys, ranges)[1:-1]
            yield pa.RecordBatch.from_arrays([pa.array(range(ranges), pa.int32()), _binary(np.split(keys, at)), _binary(np.split(counts.astype(np.uint32), at))], ["part", "keys", "counts"])


def _count_triples(batches: Iterator[pa.RecordBatch], words: Words, ranges: int) -> Iterator[pa.RecordBatch]:
    """Of each range the ``pairs`` of two words, how many different words follow each (``runs``), these ``words``, and their ``counts``.

    A text's first word follows two end tokens.
    """
    for batch in batches:
        for part in by_size(batch, "text", CHUNK_BYTES):
            hashes, bounds = tokens(part.column("text"))
            distinct, inverse = np.unique(hashes, return_inverse=True)
            number = words.find(distinct).astype(U64)[inverse]
            first, second = two_contexts(number, bounds)
            pairs, keys, counts = count_triples((first << U64(32)) | second, number)
            place = (keys >> U64(32)).astype(np.int64)
            of_pair = pair_range(pairs, ranges)
            columns = []
            for where, arrays in ((of_pair, (pairs, np.bincount(place, minlength=len(pairs)))), (of_pair[place], (keys & LOW, counts))):
                order = np.argsort(where, kind="stable")
                at = np.searchsorted(where[order], np.arange(1, ranges))
                columns += [_binary(np.split(x[order].astype(U64 if x is pairs else np.uint32), at)) for x in arrays]
            yield pa.RecordBatch.from_arrays([pa.array(range(ranges), pa.int32()), *columns], ["part", "pairs", "runs", "words", "counts"])


def two_contexts(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two values before each one; those missing at the start of a text are that of the end token."""
    second = contexts(values, bounds)
    first = np.roll(second, 1)
    first[bounds[:-1]] = second[bounds[:-1]]
    return first, second


def count_triples(pairs: np.ndarray, words: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs, the distinct triples as a pair's place and a word, both in order, and how often each triple comes."""
    distinct, place = np.unique(pairs, return_inverse=True)
    keys = (place.astype(U64) << U64(32)) | words.astype(U64)
    return distinct, *(np.unique(keys, return_counts=True) if counts is None else merged([keys], [counts]))


def pair_keys(first: np.ndarray, second: np.ndarray, end: int) -> np.ndarray:
    """Pairs as single numbers. Those with the end token sort last, as nothing follows them."""
    first, second = first.astype(U64), second.astype(U64)
    return np.where(second == U64(end), (LOW << U64(32)) | first, (first << U64(32)) | second)


def _store_triples(table: pa.Table, words: Words, ranges: int) -> pa.Table:
    """Stores a range of triples. Returns for each range of pairs how many words the pairs follow, or how many texts they begin."""
    part, end = table.column("part")[0].as_py(), U64(words.find(np.array([END]))[0])
    pairs = np.concatenate([np.repeat(*x) for x in zip(_read(table, "pairs", U64), _read(table, "runs", np.uint32))])
    pairs, keys, counts = count_triples(pairs, *(np.concatenate(_read(table, c, np.uint32)) for c in ("words", "counts")))
    place, following = (keys >> U64(32)).astype(np.int64), (keys & LOW).astype(np.uint32)
    second = pairs[place] & LOW
    begins = second == end
    ends, number = merged([pair_keys(second, following, end)], [np.where(begins, counts, 1)])

    runs = np.bincount(place, minlength=len(pairs))[pairs & LOW != end]
    following, counts = following[~begins], counts[~begins].astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(runs)])
    long = np.flatnonzero(runs > SHORT_RUN)
    figures = [np.add.reduceat(x.astype(np.int64), starts[:-1])[long] if len(runs) else runs for x in (counts, counts == 1, counts == 2)]
    for name, array in (("runs", smallest(starts)), ("triples", following), ("long", long.astype(np.uint32)), ("long_stats", smallest(np.column_stack(figures)))):
        save(words.folder, f"{name}-{part}", array)
    save_counts(words.folder, "triple_counts", part, counts)

    where = pair_range(ends, ranges)
    order = np.argsort(where, kind="stable")
    at = np.searchsorted(where[order], np.arange(1, ranges))
    kinds = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
    return pa.table({"part": pa.array(range(ranges), pa.int32()), "keys": _binary(np.split(ends[order], at)), "counts": _binary(np.split(number[order].astype(np.uint32), at)),
                     "triple_kinds": pa.array([kinds if k == 0 else [0] * 4 for k in range(ranges)])})


def _summed(table: pa.Table, column: str) -> list[int]:
    return np.array(table.column(column).to_pylist()).sum(0).tolist()


def pair_range(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Pairs are dealt by a hash of both words, since a common word may begin a third of them."""
    return ((mixed(keys) >> U64(32)) * U64(ranges) >> U64(32)).astype(np.min_scalar_type(ranges))


def by_range(where: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each range that occurs, with the places where it does."""
    order = np.argsort(where, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(where[order])) + 1) if len(where) else []:
        yield int(where[own[0]]), own


def _store_pairs(table: pa.Table, words: Words) -> pa.Table:
    """Stores a range of pairs, in the order of their runs of triples. Returns for each range of words what its pairs say of them."""
    part, end = table.column("part")[0].as_py(), int(words.find(np.array([END]))[0])
    keys, counts = merged(_read(table, "keys", U64), _read(table, "counts", np.uint32))
    save(words.folder, f"pairs-{part}", keys)
    save_counts(words.folder, "pair_counts", part, counts)
    first, second = (keys >> U64(32)).astype(np.int64), (keys & LOW).astype(np.int64)
    closing = first == int(LOW)
    first, second = np.where(closing, second, first), np.where(closing, end, second)
    order = np.argsort(first, kind="stable")
    first, counts = first[order], counts[order]
    starts = np.flatnonzero(np.append(True, first[1:] != first[:-1])) if len(keys) else first
    of_context = [np.add.reduceat(x.astype(np.int64), starts) if len(keys) else first for x in (counts, counts > 0, counts == 1, counts == 2)]
    kinds = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
    ends, following = np.unique(second, return_counts=True)
    rows = []
    for k, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
        i, j = np.searchsorted(first[starts], [a, b]), np.searchsorted(ends, [a, b])
        pack = lambda x: compressed(x.astype(np.uint32))
        rows.append([pack(first[starts][i[0] : i[1]] - a), pack(np.column_stack([x[i[0] : i[1]] for x in of_context])), pack(ends[j[0] : j[1]] - a), pack(following[j[0] : j[1]])])
    packed = dict(zip(["contexts", "shares", "ends", "following"], (pa.array(x, pa.binary()) for x in zip(*rows))))
    once = lambda x: pa.array([x if k == 0 else [0] * 4 for k in range(len(rows))])
    return pa.table({"part": pa.array(range(len(rows)), pa.int32()), "triple_kinds": once(_summed(table, "triple_kinds")), "kinds": once(kinds), **packed})


def _store_word_stats(table: pa.Table, words: Words) -> pa.Table:
    """Stores of each word how often it begins a pair, how many pairs, those of them that come once and twice, and how many words it follows."""
    part = table.column("part")[0].as_py()
    stats = np.zeros((int(words.offsets[part + 1] - words.offsets[part]), 5), np.int64)
    for place, share in zip(_read(table, "contexts", np.uint32), _read(table, "shares", np.uint32)):
        stats[place, :4] += share.reshape(-1, 4)
    for place, count in zip(_read(table, "ends", np.uint32), _read(table, "following", np.uint32)):
        stats[place, 4] += count
    save(words.folder, f"stats-{part}", smallest(stats))
    follows = stats[:, 4]
    return pa.table({"triple_kinds": pa.array([_summed(table, "triple_kinds")]), "pair_kinds": pa.array([_summed(table, "kinds")]), "word_kinds": pa.array([[int((follows == k).sum()) for k in (1, 2, 3, 4)]]), "pairs": pa.array([int(follows.sum())])})


def discounts(n: np.ndarray) -> np.ndarray:
    """What to take off a count of 0, 1, 2, and 3 or more, from how many counts are 1, 2, 3 and 4."""
    y = n[0] / max(1, n[0] + 2 * n[1])
    return np.array([0.0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.1, k) if n[k - 1] and n[k] else 0.75 for k in (1, 2, 3))])


class LanguageModel:
    """Stored counts, and what they add up to."""

    def __init__(self, words: Words, ranges: int, total: int, pairs: int, triple_kinds: np.ndarray, pair_kinds: np.ndarray, word_kinds: np.ndarray):
        self.words, self.ranges, self.total, self.pairs = words, ranges, total, pairs
        self.triple_discounts, self.pair_discounts, self.word_discounts = map(discounts, (triple_kinds, pair_kinds, word_kinds))
        held = word_kinds[0], word_kinds[1], self.size - word_kinds[0] - word_kinds[1]
        self.left = float(np.dot(held, self.word_discounts[1:])) / pairs if pairs else 1.0

    @property
    def size(self) -> int:
        return int(self.words.offsets[-1])

    def pair_stats(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What training says of each pair: how many words it follows, or how many texts it begins; its range; where its run of triples begins there;
        and how many triples begin with it, different ones, and those that come once and twice."""
        counts, starts, stats, where = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64), np.zeros((len(keys), 4), np.int64), pair_range(keys, self.ranges)
        for k, own in by_range(where):
            known, runs = (mapped(self.words.folder, f"{name}-{k}") for name in ("pairs", "runs"))
            if not len(known):
                continue
            place = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
            found = known[place] == keys[own]
            own, place = own[found], place[found]
            counts[own] = stored_counts(self.words.folder, "pair_counts", k, place)
            followed = place < len(runs) - 1
            own, place = own[followed], place[followed]
            start = starts[own] = runs[place].astype(np.int64)
            end = runs[place + 1].astype(np.int64)
            stats[own, 1] = end - start
            long = end - start > SHORT_RUN
            figures = np.searchsorted(mapped(self.words.folder, f"long-{k}"), place[long].astype(np.uint32))
            stats[own[long][:, None], [0, 2, 3]] = mapped(self.words.folder, f"long_stats-{k}")[figures]
            own, start, end = own[~long], start[~long], end[~long]
            for step in range(SHORT_RUN):
                inside = start + step < end
                own, start, end = own[inside], start[inside], end[inside]
                count = stored_counts(self.words.folder, "triple_counts", k, start + step)
                for column, more in ((0, count), (2, count == 1), (3, count == 2)):
                    stats[own, column] += more
        return counts, where, starts, stats

    def triple_counts(self, where: np.ndarray, starts: np.ndarray, lengths: np.ndarray, words: np.ndarray) -> np.ndarray:
        """How often each word came in training after a pair with this range and run."""
        counts = np.zeros(len(words), np.int64)
        for k, own in by_range(where):
            at = find_in_runs(mapped(self.words.folder, f"triples-{k}"), starts[own], starts[own] + lengths[own], words[own])
            counts[own[at >= 0]] = stored_counts(self.words.folder, "triple_counts", k, at[at >= 0])
        return counts

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Per text: tokens, known tokens, the add-one-half word score and the model's score."""
        hashes, bounds = tokens(texts)
        distinct, inverse = np.unique(hashes, return_inverse=True)
        numbers = self.words.find(distinct)
        known = numbers >= 0
        counts, stats = np.zeros(len(distinct), np.int64), np.zeros((len(distinct), 5), np.int64)
        counts[known] = self.words.take("counts", numbers[known])
        stats[known] = self.words.take("stats", numbers[known], 5)
        base = np.log10((counts + 0.5) / (self.total + 0.5 * (self.size + 1)))
        follows = stats[:, 4]
        alone = np.maximum(0, follows - self.word_discounts[np.minimum(follows, 3)]) / max(1, self.pairs) + self.left / (self.size + 1)
        begun = np.maximum(1, stats[:, 0])
        left = np.where(stats[:, 0] > 0, (np.column_stack([stats[:, 2:4], stats[:, 1] - stats[:, 2] - stats[:, 3]]) @ self.pair_discounts[1:]) / begun, 1.0)

        pairs, pair = np.unique((contexts(inverse, bounds).astype(U64) << U64(32)) | inverse.astype(U64), return_inverse=True)
        first, second = (pairs >> U64(32)).astype(np.int64), (pairs & LOW).astype(np.int64)
        both = np.flatnonzero(known[first] & known[second])
        together, where, starts, of_pair = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64), np.zeros((len(pairs), 4), np.int64)
        if len(both):
            keys = pair_keys(numbers[first[both]], numbers[second[both]], numbers[np.searchsorted(distinct, END)])
            together[both], where[both], starts[both], of_pair[both] = self.pair_stats(keys)
        chance = (np.maximum(0, together - self.pair_discounts[np.minimum(together, 3)]) / begun[first] + left[first] * alone[second])[pair]

        # The pair before a token is that of the token before it. A text's first token has none.
        before = np.roll(pair, 1)
        third = of_pair[before, 0] > 0
        third[bounds[:-1]] = False
        third = np.flatnonzero(third)
        before = before[third]
        left = np.column_stack([of_pair[:, 2:4], of_pair[:, 1] - of_pair[:, 2] - of_pair[:, 3]]) @ self.triple_discounts[1:]
        together = self.triple_counts(where[before].astype(np.min_scalar_type(self.ranges)), starts[before], of_pair[before, 1], numbers[inverse[third]])
        chance[third] = (np.maximum(0, together - self.triple_discounts[np.minimum(together, 3)]) + left[before] * chance[third]) / of_pair[before, 0]
        summed = lambda x: np.add.reduceat(x, bounds[:-1]) if len(bounds) > 1 else x[:0]
        return [np.diff(bounds), summed(known[inverse].astype(np.int64)), summed(base[inverse]), summed(np.log10(chance))]


def train_language_model(texts: DataFrame) -> LanguageModel:
    """Counts the ``text`` column into a new folder under the shared one, and returns the model that reads it."""
    folder = new_run_dir(texts.sparkSession, "language_model")
    texts = texts.select(F.col("text").cast("string").alias("text"))
    ranges = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES + 1
    schema = "part int, keys binary, counts binary"

    def store_words(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        keys, counts = merged(_read(table, "keys", U64), _read(table, "counts", np.uint32))
        save(folder, f"words-{part}", keys)
        save(folder, f"counts-{part}", smallest(counts))
        return pa.table({"part": pa.array([part], pa.int32()), "size": [len(keys)], "total": [int(counts.sum(dtype=np.int64))]})

    stored = {r.part: r for r in texts.mapInArrow(lambda b: _count_words(b, ranges), schema).groupBy("part").applyInArrow(store_words, "part int, size bigint, total bigint").collect()}
    if not stored:
        return LanguageModel(Words(folder, []), 0, 0, 0, *np.zeros((3, 4), int))
    words = Words(folder, [stored[k].size for k in range(ranges)])
    of_words = (texts.mapInArrow(lambda b: _count_triples(b, words, ranges), "part int, pairs binary, runs binary, words binary, counts binary").groupBy("part")
                .applyInArrow(lambda t: _store_triples(t, words, ranges), f"{schema}, triple_kinds array<bigint>").groupBy("part")
                .applyInArrow(lambda t: _store_pairs(t, words), "part int, triple_kinds array<bigint>, kinds array<bigint>, contexts binary, shares binary, ends binary, following binary")
                .groupBy("part").applyInArrow(lambda t: _store_word_stats(t, words), "triple_kinds array<bigint>, pair_kinds array<bigint>, word_kinds array<bigint>, pairs bigint").collect())
    return LanguageModel(words, ranges, sum(r.total for r in stored.values()), sum(r.pairs for r in of_words),
                         *(np.sum([r[k] for r in of_words], 0) for k in ("triple_kinds", "pair_kinds", "word_kinds")))


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document ``doc_id, n_tokens, n_known, base_score`` and ``score``, the log10 probability of its text."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, "text", SCORED_BYTES):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, model.score(part.column("text")))], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(scored, f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them; the rest is held out."""
    documents = spark.read.parquet(table_path(sf_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    model = train_language_model(documents.where(~held_out))
    return score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("bigint").alias("train_tokens"), "base_score", "score")
