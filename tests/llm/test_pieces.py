"""Pieces equal those of the sentencepiece library, and decode to the very text."""

from __future__ import annotations

import os

import pyarrow as pa
import sentencepiece

from peerlens.llm.pieces import MARK, PieceModel, document_pieces, encode_pieces, read_model

ODD = [None, "", " ", "  a  b ", "a\nb\n\n c", "\t\tx\r\n", "a" * 3000, "<s> hi</s> <0x0A>", "ﬁ ½ ① 中文字 😀👍🏽", "\x00\x01é", "https://x.com/a?b=c&d=1234567890", "    def f(x):\n        return x"]


def test_odd_texts(spark):
    model = read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    df = spark.createDataFrame([(i, x, 0) for i, x in enumerate([*ODD, f"a{MARK}b"])], "doc_id long, text string, pieces int")
    got = {r.doc_id: r for r in encode_pieces(df, model).collect()}
    for i, text in enumerate(ODD):
        assert got[i].decoded == text and got[i].pieces == (None if text is None else library.encode(text))
    assert got[len(ODD)].decoded == f"a{MARK}b"
    assert encode_pieces(df.limit(0), model).count() == 0


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    rows = document_pieces(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.decoded == texts[r.doc_id] and r.pieces == library.encode(texts[r.doc_id]) and r.n_pieces == len(r.pieces)


def test_words_of_earlier_texts_are_not_encoded_again(monkeypatch):
    model, encoded, plain = PieceModel(read_model()), [], PieceModel.encode_words
    monkeypatch.setattr(PieceModel, "encode_words", lambda self, words: encoded.extend(words) or plain(self, words))
    first = model.encode(pa.array(["one word and another"])).to_pylist()
    seen = len(encoded)
    again = model.encode(pa.array(["one word and another", "another word"])).to_pylist()
    assert seen and len(encoded) == seen and again[0] == first[0]
    assert model.decode(pa.array([again[1]], pa.list_(pa.int32()))).to_pylist() == ["another word"]
