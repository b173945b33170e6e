"""Encodes texts as the pieces of a SentencePiece model, and decodes them again.

Texts are cut into words wherever two characters meet that no piece has side by side, such as before the marks that
stand for spaces. Each distinct word of many texts is encoded once, and its pieces are kept for the texts that follow.
New words are sorted, which makes them the leaves of a trie in depth-first order.
A forward pass along a word keeps for every prefix the last piece of its encoding. It depends on nothing that follows,
so a word starts from the state at the prefix that it shares with the one before.

Models of this kind (byte-pair encoding) join the best-scored neighbours first. They have no best sum of scores, so a
Viterbi step that adds scores would give other pieces than the model's own. Here the step takes the one piece that
fits the encoding of the prefix before it: two pieces fit if joining neighbours would leave them as they are.

Characters that the model doesn't know become bytes, and so does the mark itself where a text holds it. Decoding
therefore gives back every text exactly. Null texts have no pieces and stay null, empty ones have an empty list.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.llm.text import U64, buffers, by_size, hash_spans
from peerlens.sources.tables import table_path

MODEL_FILE = "piece_bpe_32k.model"
CHUNK_BYTES = 2 << 20
#: Words and pieces that are kept from earlier texts, 12 and 4 bytes each.
KEPT = 3_000_000
#: Words whose ids are held as Python numbers, and pairs of pieces for which a pass remembers whether they fit.
WORDS_AT_ONCE, KNOWN_PAIRS = 10_000, 50_000
MARK = "▁"


class PieceModel:
    """Pieces of a byte-pair model with byte fallback; in its strings a space stands for the mark."""

    def __init__(self, model: bytes):
        known = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = known.get_piece_size()
        self.ids, self.byte_ids, self.strings = {}, [0] * 256, [b""] * size
        for i in range(size):
            piece = known.id_to_piece(i)
            if known.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)], self.strings[i] = i, bytes([int(piece[3:5], 16)])
            elif not (known.is_control(i) or known.is_unknown(i) or known.is_unused(i)):
                piece = piece.replace(MARK, " ")
                self.ids[piece], self.strings[i] = i, piece.encode()
        self.rank, self.halves = {}, {}
        joined = sorted((x for x in self.ids if len(x) > 1), key=lambda x: -known.get_score(self.ids[x]))
        for rank, piece in enumerate(joined, 1):
            cuts = ((piece[:k], piece[k:]) for k in range(1, len(piece)))
            halves = next((c for c in cuts if all(len(x) == 1 or x in self.rank for x in c) and self.fit(*c)), None)
            if halves:
                self.halves[piece], self.rank[piece] = halves, rank
        #: Lengths of the pieces that end with the same two characters, longest first.
        self.lengths = {end: sorted({len(x) for x in own}, reverse=True) for end, own in groupby(sorted(self.rank, key=lambda x: x[-2:]), lambda x: x[-2:])}
        #: Whether a word ends between two bytes: no piece has them side by side, and the second begins a character.
        self.parts = np.ones((256, 256), bool)
        self.parts[:, 0x80:0xC0] = False
        for piece in self.rank:
            own = piece.encode()
            self.parts[list(own[:-1]), list(own[1:])] = False
        #: Hashes of words that were encoded before, in order, and their pieces.
        self.kept = np.empty(0, U64), pa.array([], pa.list_(pa.int32()))

    def fit(self, left: str, right: str) -> bool:
        """Whether joining best neighbours first leaves these two pieces side by side.

        The joins that made them are undone from the last one back. None may come later than one across the gap.
        """
        rank, limit = self.rank, len(self.ids) + 1
        while True:
            if rank.get(left + right, limit) < limit:
                return False
            a, b = rank.get(left, 0), rank.get(right, 0)
            if a > b:
                limit, left = a, self.halves[left][1]
            elif b:
                limit, right = b + 1, self.halves[right][0]  # of equal joins the left one comes first
            else:
                return True

    def encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """Piece ids of each word; the words are sorted."""
        rank, lengths, fits, before, last = self.rank, self.lengths, {}, "", [""]
        for word in words:
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for length in lengths.get(word[max(0, end - 2) : end], ()):
                    piece = word[end - length : end] if length <= end else ""
                    if piece in rank:
                        pair = last[end - length], piece
                        if length == end:
                            break
                        fit = fits.get(pair)
                        if fit is None:
                            if len(fits) > KNOWN_PAIRS:
                                fits.clear()
                            fit = fits[pair] = self.fit(*pair)
                        if fit:
                            break
                else:
                    piece = word[end - 1 : end]
                last.append(piece)
            before, ids, end = word, [], len(word)
            while end:
                piece = last[end]
                ids += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in reversed(piece.encode())]
                end -= len(piece)
            yield ids[::-1]

    def _encode_distinct(self, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> pa.ListArray:
        """Pieces of the words from ``starts`` to ``ends``; their hashes are ``keys``, in order."""
        known, pieces = self.kept
        place = np.searchsorted(known, keys)
        new = np.flatnonzero((place == len(known)) | (np.append(known, U64(0))[place] != keys))
        words = [data[a:b].tobytes().decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())]
        order = np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)
        ids = self.encode_words([words[i] for i in order])
        # Lists of Python numbers take much more memory than their arrays, so few are held at a time.
        fresh = [pa.array(islice(ids, WORDS_AT_ONCE), pa.list_(pa.int32())) for _ in range(0, len(order), WORDS_AT_ONCE)]
        place[new[order]] = len(known) + np.arange(len(order))
        every = pa.concat_arrays([pieces, *fresh])
        encoded = every.take(pa.array(place))
        if len(new) and len(every) + len(every.values) <= KEPT:
            both = np.concatenate([known, keys[new]])
            sorting = np.argsort(both, kind="stable")
            self.kept = both[sorting], every.take(pa.array(np.append(np.arange(len(known)), place[new])[sorting]))
        elif len(new) and len(encoded) + len(encoded.values) <= KEPT:
            self.kept = keys, encoded
        return encoded

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Lists of piece ids."""
        filled = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = buffers(filled)
        begins = np.ones(len(data), bool)
        begins[1:] = self.parts[data[:-1], data[1:]]
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        keys, first, word = np.unique(hash_spans(data, starts), return_index=True, return_inverse=True)
        encoded = self._encode_distinct(keys, starts[first], np.append(starts[1:], len(data))[first], data)
        pieces = encoded.take(pa.array(word))
        counts = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False))]).astype(np.int32)
        bounds = pa.array(counts[np.searchsorted(starts, offsets)], pa.int32(), mask=np.append(texts.is_null().to_numpy(zero_copy_only=False), False))
        return pa.ListArray.from_arrays(bounds, pieces.flatten())

    def decode(self, pieces: pa.ListArray) -> pa.Array:
        """The texts that the lists of piece ids stand for."""
        strings = pa.array(self.strings, pa.binary()).take(pieces.flatten())
        lengths = np.where(pieces.is_null().to_numpy(zero_copy_only=False), 0, pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), strings)
        texts = pc.utf8_slice_codeunits(pc.binary_join(lists, b"").cast(pa.string()), 1)
        return pc.if_else(pieces.is_null(), pa.scalar(None, pa.string()), texts)


@lru_cache(maxsize=2)
def load(model: bytes) -> PieceModel:
    """The model, built once per worker."""
    return PieceModel(model)


def encode_pieces(documents: DataFrame, model: bytes) -> DataFrame:
    """Per document ``doc_id``, its ``pieces`` and ``decoded``, the text that they stand for."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = load(shared.value)
        for batch in batches:
            for part in by_size(batch, "text", CHUNK_BYTES):
                pieces = own.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pieces, own.decode(pieces)], ["doc_id", "pieces", "decoded"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(coded, f"doc_id {kind}, pieces array<int>, decoded string")


def read_model(folder: str | None = None) -> bytes:
    """The model in a folder of tokenizer files, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as piece ids, and its text decoded from them."""
    documents = spark.read.parquet(table_path(sf_dir, "documents"))
    return encode_pieces(documents, read_model()).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "decoded")
