"""Piece encoding against the SentencePiece library, and decoding back."""

from __future__ import annotations

import os
import tracemalloc

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from gradeworks.llm.pieces import decode_documents, default_model, encode_documents, encode_texts, load_vocabulary

# Made-up texts with odd characters.
ODD = [None, "", " ", "   ", "a", " a  b ", "tab\tand\nline\r\n", "é😀 ありがとう", "x" * 300, "0" * 5000, "\x00a\x00", "\x00",
       "a\x00 b", "supercalifragilistic internationalization 2024!!", "  \n  ", "<s> </s> <0x0A>", "don't   stop" * 50]


def test_pieces_match_the_library(spark, data_root):
    texts = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    docs = texts.union(spark.createDataFrame([(-i, t) for i, t in enumerate(ODD, 1)], "doc_id long, text string"))
    vocabulary = load_vocabulary(default_model())
    model = SentencePieceProcessor(model_file=default_model())
    encoded = encode_documents(docs.repartition(3), vocabulary)
    source = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in encoded.collect():
        assert row.ids == model.encode(source[row.doc_id]), row.doc_id
        assert row.exact and row.n_pieces == len(row.ids)
    assert {r.doc_id: r.text for r in decode_documents(encoded, vocabulary).collect()} == source


def test_blank_mark_in_a_text_is_reported(spark):
    docs = spark.createDataFrame([(1, "a▁b"), (2, "a b")], "doc_id long, text string")
    assert {r.doc_id: r.exact for r in encode_documents(docs, load_vocabulary(default_model())).collect()} == {
        1: False, 2: True}


def test_many_distinct_words_take_little_memory():
    vocabulary = load_vocabulary(default_model())
    text = " ".join(f"word{i:x}" for i in range(100_000))
    tracemalloc.start()
    ids, _ = encode_texts(pa.array([text]), vocabulary)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids.tolist() == SentencePieceProcessor(model_file=default_model()).encode(text)
    assert peak < 40 * len(text)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(none, load_vocabulary(default_model())).count() == 0
