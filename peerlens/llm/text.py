"""Words of whole texts as 64-bit hashes, computed over Arrow string columns.

The functions work on the bytes of many texts at once. Latin capitals A-Z count as small letters; every
other byte of UTF-8 stands for itself, so a separator set of ASCII bytes splits texts exactly as the
same set of characters would.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])
#: Everything in ASCII but digits and letters.
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_values(separators: bytes) -> np.ndarray:
    """What each byte adds to a word's hash: 0 for separators, more for all others."""
    values = np.arange(1, 257, dtype=U64)
    values[ord("A") : ord("Z") + 1] += U64(32)
    values[list(separators)] = 0
    return values


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and where each begins and the last ends; null is like an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8))[offsets[0] : offsets[-1]], offsets - offsets[0]


def by_size(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most so many bytes of text each, or one longer text."""
    _, offsets = buffers(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def mixed(keys: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    keys = (keys ^ (keys >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> U64(27))) * U64(0x94D049BB133111EB)
    return keys ^ (keys >> U64(31))


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    powers = np.full(n, base, U64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_starts(is_word: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions at which a word begins; no word goes on from one text to the next."""
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    at = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[at] = is_word[at]
    return np.flatnonzero(begins)


def hash_words(texts: pa.Array, values: np.ndarray, first_bytes: int | None = None, piece: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the place of each text's first word (one more entry at the end).

    With ``first_bytes``, words that begin with the same so many bytes have the same hash.
    """
    data, offsets = buffers(texts)
    bounds, found, total, first = np.zeros(len(offsets), np.int64), [np.empty(0, U64)], 0, 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + piece, "right")) - 1)
        part, own = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        if len(part):
            adds = values[part]
            starts = word_starts(adds != 0, own)
            if len(starts):
                size = 1 << max(20, int(len(part) - 1).bit_length())
                adds *= _powers(size, _BASE)[: len(part)]
                if first_bytes is None:
                    sums = np.add.reduceat(adds, starts)
                else:
                    ends = np.minimum(starts + first_bytes, np.append(starts[1:], len(part)))
                    sums = np.add.reduceat(np.append(adds, U64(0)), np.column_stack([starts, ends]).ravel())[::2]
                found.append(mixed(sums * _powers(size, _INVERSE)[starts]))
            bounds[first : last + 1] = total + np.searchsorted(starts, own)
            total += len(starts)
        else:
            bounds[first : last + 1] = total
        first = last
    return np.concatenate(found), bounds


def hash_spans(data: np.ndarray, starts: np.ndarray, piece: int = 1 << 20) -> np.ndarray:
    """Hashes of the byte strings that begin at ``starts`` and reach to the next one."""
    values, found, first = np.arange(1, 257, dtype=U64), [np.empty(0, U64)], 0
    bounds = np.append(starts, len(data))
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + piece, "right")) - 1)
        part, own = data[bounds[first] : bounds[last]], bounds[first:last] - bounds[first]
        size = 1 << max(20, int(len(part) - 1).bit_length())
        found.append(mixed(np.add.reduceat(values[part] * _powers(size, _BASE)[: len(part)], own) * _powers(size, _INVERSE)[own]))
        first = last
    return np.concatenate(found)


def shingles(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's n-word shingles in order, and their bounds; a shorter text is one shingle."""
    lengths = np.diff(bounds)
    counts = np.where(lengths >= n, lengths - n + 1, lengths > 0)
    ends = np.concatenate([[0], np.cumsum(counts)])
    start = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], counts)
    size = np.repeat(np.minimum(lengths, n), counts)
    key = size.astype(U64)
    for k in range(n):
        inside = k < size
        key = np.where(inside, mixed(key * U64(_BASE) + words[np.where(inside, start + k, 0)]), key) if len(words) else key
    return key, ends
