"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them.

Pieces are found by suffix-array matching.  The distinct words of a slice are
joined, their suffixes sorted, and each piece of the vocabulary looked up by
binary search, which gives all its places at once.  Every place is an edge
from one character to another.  Edges are then sorted by position and relaxed:
in each word the best-ranked edge over two neighbouring symbols joins them,
until none is left.  This is how a byte-pair vocabulary defines its encoding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from gradeworks.llm.arrays import binary_array, sliced, spans, text_bytes

SLICE_BYTES = 2 << 20
PART_BYTES = 1 << 17
MARK = "▁"  # stands for a blank in pieces
MODEL_FILE = "piece_bpe_32k.model"


class Vocabulary(NamedTuple):
    """Pieces as bytes, the rank in which they join, and the ids of single bytes."""

    pieces: list[bytes]
    rank: np.ndarray
    matched: np.ndarray
    byte_ids: np.ndarray
    within_words: bool
    bounds: np.ndarray  # of each matched piece: least and greatest first eight bytes, and next eight, as numbers


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-pair model with byte fallback from a ``.model`` file."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    pieces = [model.id_to_piece(i) for i in ids]
    plain = np.array([not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
                      for i in ids])
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    if not all(map(model.is_byte, byte_ids.tolist())):
        raise ValueError("the model has no byte fallback")
    rank = np.empty(len(pieces), np.int64)
    rank[np.argsort([-model.get_score(i) for i in ids], kind="stable")] = np.arange(len(pieces))
    stored = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.encode() if plain[i] else b""
              for i, p in enumerate(pieces)]
    joins = any(MARK in p.lstrip(MARK) for p, own in zip(pieces, plain, strict=True) if own)
    matched = np.flatnonzero(plain)
    bounds = np.array([[_number(part, fill) for part in (stored[i], stored[i][8:]) for fill in (b"\0", b"\xff")]
                       for i in matched], np.uint64).reshape(-1, 4).T.copy()
    return Vocabulary(stored, rank, matched, byte_ids, not joins, bounds)


def _eights(data: np.ndarray) -> np.ndarray:
    return np.ndarray(len(data) - 8, ">u8", data, strides=(1,)).astype(np.uint64)


def _number(piece: bytes, fill: bytes) -> int:
    return int.from_bytes(piece[:8].ljust(8, fill), "big")


def _suffix_order(head: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``places`` sorted by the 16 bytes from each; suffixes that end within the first eight sort by these alone."""
    places = places[np.argsort(head[places])]
    first = head[places]
    low, high = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
    same = np.append(False, first[1:] == first[:-1])
    tied = np.flatnonzero((same | np.append(same[1:], False)) & ((first - low) & ~first & high == 0))
    some = places[tied]
    places[tied] = some[np.lexsort((head[some + 8], head[some]))]
    return places


def find_edges(data: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and id of every place of every piece, sorted by start and length."""
    head = _eights(np.append(data, np.zeros(16, np.uint8)))
    places = _suffix_order(head, np.flatnonzero((data & 0xC0) != 0x80))
    first = head[places]
    least, greatest, next_least, next_greatest = vocabulary.bounds
    low, high = np.searchsorted(first, least), np.searchsorted(first, greatest, "right")
    size = np.array([len(vocabulary.pieces[i]) for i in vocabulary.matched])
    for i in np.flatnonzero((size > 8) & (high > low)):
        within = head[places[low[i]:high[i]] + 8]
        a, b = np.searchsorted(within, next_least[i]), np.searchsorted(within, next_greatest[i], "right")
        low[i], high[i] = low[i] + a, low[i] + b
    count = high - low
    start = places[spans(low, count)]
    which = np.repeat(np.arange(len(size)), count)
    ends = np.cumsum(count)
    for i in np.flatnonzero((size > 16) & (count > 0)):
        piece = vocabulary.pieces[vocabulary.matched[i]]
        for place in range(ends[i] - count[i], ends[i]):
            if data[start[place]: start[place] + size[i]].tobytes() != piece:
                which[place] = -1
    start, which = start[which >= 0], which[which >= 0]
    order = np.argsort(start * 1024 + size[which])
    return start[order], size[which][order], vocabulary.matched[which[order]]


def encode_words(words: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all words, one after the other, and how many each word has."""
    ended = pc.binary_join_element_wise(words, pa.scalar(b"", pa.large_binary()), pa.scalar(b"\0", pa.large_binary()))
    _, at, data = ended.buffers()
    at = np.frombuffer(at, np.int64)[: len(ended) + 1]
    data = np.frombuffer(data, np.uint8)[: at[-1]]
    start, length, piece = find_edges(data, vocabulary)
    edge = np.append(start * 1024 + length, np.iinfo(np.int64).max)
    piece = np.append(piece, -1)
    none = np.int64(len(vocabulary.rank))
    rank = np.append(vocabulary.rank, none)

    def look_up(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        key = begin * 1024 + np.minimum(end - begin, 1023)
        found = np.searchsorted(edge, key)
        return np.where(edge[found] == key, piece[found], -1)

    begin = np.flatnonzero((data & 0xC0) != 0x80)
    end = np.append(begin[1:], len(data))
    word = np.searchsorted(at, begin, "right") - 1
    inner = data[begin] != 0
    # NUL ends a word here; one within a word would be mistaken for it only in position, never in content.
    inner |= end != at[word + 1]
    begin, end, word = begin[inner], end[inner], word[inner]
    own = look_up(begin, end)
    joined = np.append(np.where(word[1:] == word[:-1], look_up(begin[:-1], end[1:]), -1), -1) if len(word) else own

    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(word):
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        best = np.minimum.reduceat(rank[joined] * len(word) + np.arange(len(word)), heads)
        more = best // len(word) < none
        sizes = np.diff(np.append(heads, len(word)))
        stays = np.repeat(more, sizes)
        done.append((word[~stays], begin[~stays], own[~stays]))
        left = best[more] % len(word)
        own[left] = joined[left]
        end[left] = end[left + 1]
        stays[left + 1] = False
        fresh = np.zeros(len(word), bool)
        fresh[left] = True
        fresh[np.maximum(left - 1, 0)] = True
        word, begin, end, own, joined, fresh = (x[stays] for x in (word, begin, end, own, joined, fresh))
        i = np.flatnonzero(fresh)
        after = np.minimum(i + 1, len(word) - 1)
        joined[i] = np.where((after > i) & (word[after] == word[i]), look_up(begin[i], end[after]), -1)

    word, begin, own = (np.concatenate(x) if done else np.zeros(0, np.int64) for x in zip(*done, strict=True)) \
        if done else (np.zeros(0, np.int64),) * 3
    order = np.argsort(begin)
    word, begin, own = word[order], begin[order], own[order]
    # A character without a piece becomes its bytes.
    width = np.where(data[begin] < 0x80, 1, np.where(data[begin] < 0xE0, 2, np.where(data[begin] < 0xF0, 3, 4)))
    width = np.where(own < 0, width, 1)
    where = spans(begin, width)
    ids = np.where(np.repeat(own, width) < 0, vocabulary.byte_ids[data[where]], np.repeat(own, width))
    return ids.astype(np.int32), np.bincount(np.repeat(word, width), minlength=len(words))


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all texts and where each text's start (n + 1)."""
    marked = pc.replace_substring(pc.fill_null(texts, ""), " ", MARK)
    data, at = text_bytes(pc.if_else(pc.equal(marked, ""), "", pc.binary_join_element_wise(MARK, marked, "")))
    starts = np.zeros(len(data), bool)
    if vocabulary.within_words and len(data):
        near = np.append(data, np.zeros(2, np.uint8))
        mark = (data == 0xE2) & (near[1:-1] == 0x96) & (near[2:] == 0x81)
        starts = mark & ~np.append(np.zeros(3, bool), mark)[: len(data)]
    starts[at[:-1][at[:-1] < len(data)]] = True
    starts = np.flatnonzero(starts)
    words = binary_array(data, np.append(starts, len(data))).dictionary_encode()
    # Words are encoded on their own, so those of a very long text go in parts.
    part = np.cumsum(pc.binary_length(words.dictionary).to_numpy()) // PART_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    ids, sizes = (np.concatenate(x) for x in zip(*(
        encode_words(words.dictionary.slice(a, b - a), vocabulary) for a, b in zip(cuts[:-1], cuts[1:], strict=True)), strict=True))
    own = words.indices.to_numpy()
    ends = np.append(0, np.cumsum(sizes[own]))
    return ids[spans((np.cumsum(sizes) - sizes)[own], sizes[own])], ends[np.searchsorted(starts, at)]


def decode_ids(ids: np.ndarray, at: np.ndarray, vocabulary: Vocabulary) -> list[bytes]:
    """The texts whose piece ids start at ``at`` (n + 1)."""
    pieces = [p.replace(MARK.encode(), b" ") for p in vocabulary.pieces]
    size = np.array([len(p) for p in pieces])
    table = np.frombuffer(b"".join(pieces), np.uint8)
    data = table[spans((np.cumsum(size) - size)[ids], size[ids])].tobytes()
    ends = np.append(0, np.cumsum(size[ids]))[at].tolist()
    return [data[a + 1:b] if data[a:a + 1] == b" " else data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``ids`` (the text's pieces), ``n_pieces`` and ``exact`` for each row.

    ``exact`` says that decoding gives the text back; it is false only for
    texts that hold the character U+2581, which the format uses for a blank.  A
    missing or empty text has no pieces.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sliced(batches, SLICE_BYTES):
            texts = table.column("text").combine_chunks()
            ids, at = encode_texts(texts, shared.value)
            back = pa.array(decode_ids(ids, at, shared.value), pa.binary())
            yield pa.RecordBatch.from_arrays([
                table.column("doc_id").combine_chunks(), pa.ListArray.from_arrays(at.astype(np.int32), ids),
                pa.array(np.diff(at)), pc.equal(back, pc.fill_null(texts, "").cast(pa.binary())),
            ], ["doc_id", "ids", "n_pieces", "exact"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, ids array<int>, n_pieces long, exact boolean")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``text`` from ``ids``; missing ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            at = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
            texts = decode_ids(ids.flatten().to_numpy(zero_copy_only=False), at, shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([t.decode() for t in texts], pa.string())],
                                             ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def piece_encoding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as pieces, with a check that they decode to its text."""
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), load_vocabulary(default_model()))
