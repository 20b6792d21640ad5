"""Words, hashes and packed arrays of text columns, for use inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = bytes([0x20, *range(0x09, 0x0E)])


def word_table(lower: bool, separators: bytes = BLANKS) -> bytes:
    """A byte map that turns separators into blanks and, if asked, A-Z into a-z."""
    table = bytearray(range(256))
    if lower:
        table[65:91] = table[97:123]
    for byte in separators:
        table[byte] = 0x20
    return bytes(table)


class Words(NamedTuple):
    """The words of several texts, in order.

    ``letters`` holds the words without gaps, word i at ``at[i]:at[i + 1]``;
    text d has the words ``first[d]`` to ``first[d + 1]``.
    """

    letters: np.ndarray
    at: np.ndarray
    first: np.ndarray

    def array(self) -> pa.Array:
        return binary_array(self.letters, self.at)

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's index into the distinct words, and those words."""
        known = self.array().dictionary_encode()
        return known.indices.to_numpy(zero_copy_only=False), known.dictionary

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """The words with one blank after each, and where each word starts."""
        lengths = np.diff(self.at)
        data = np.full(len(self.letters) + len(lengths), 0x20, np.uint8)
        data[np.arange(len(self.letters)) + np.repeat(np.arange(len(lengths)), lengths)] = self.letters
        return data, self.at + np.arange(len(self.at))


def binary_array(data: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(at) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(at, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column (null: empty) and the n + 1 text offsets."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[at[0]: at[-1]] if data else np.zeros(0, np.uint8)
    return data, at - at[0]


def words_of(data: np.ndarray, at: np.ndarray, table: bytes, kinds: np.ndarray | None = None) -> Words:
    """Split texts into words at the bytes that ``table`` maps to blanks.

    With ``kinds`` (a number for each byte value) a word also ends where the
    kind of byte changes.
    """
    data = np.frombuffer(data.tobytes().translate(table), np.uint8)
    solid = data != 0x20
    start = solid.copy()
    start[1:] &= ~solid[:-1] if kinds is None else ~solid[:-1] | (kinds[data[1:]] != kinds[data[:-1]])
    edges = at[:-1][at[:-1] < len(data)]
    start[edges] = solid[edges]
    end = solid.copy()
    end[:-1] &= ~solid[1:] | start[1:]
    where = np.flatnonzero(start)
    lengths = np.flatnonzero(end) + 1 - where
    return Words(data[solid], np.append(0, np.cumsum(lengths)), np.searchsorted(where, at))


def hashes(values: pa.Array) -> np.ndarray:
    """64-bit hashes of byte strings."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values.to_pylist()), np.uint64, len(values))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a one-to-one map)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def rolled(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of ``width`` consecutive codes from each position; the last ones wrap around."""
    out = np.zeros(len(codes), np.uint64)
    for _ in range(width):
        out = mixed(out) + codes
        codes = np.roll(codes, -1)
    return mixed(out)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``starts[i] .. starts[i] + lengths[i] - 1`` of all i, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the given ranges."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def pack(*arrays: np.ndarray, level: int = 1) -> bytes:
    """Arrays as one compressed byte string."""
    sizes = np.array([len(arrays), *(a.nbytes for a in arrays)], np.int64)
    return zstandard.compress(b"".join([sizes.tobytes(), *(np.ascontiguousarray(a).tobytes() for a in arrays)]), level)


def unpack(blob: bytes, *types: type) -> list[np.ndarray]:
    data = zstandard.decompress(blob)
    sizes = np.frombuffer(data, np.int64, len(types), 8)
    ends = 8 * (len(types) + 1) + np.cumsum(sizes)
    return [np.frombuffer(data[end - size: end], kind) for kind, size, end in zip(types, sizes, ends, strict=True)]


def unpack_all(blobs: Sequence[bytes], *types: type) -> list[np.ndarray]:
    """The arrays of several byte strings, joined."""
    parts = [unpack(blob, *types) for blob in blobs]
    return [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, kind) for i, kind in enumerate(types)]


def sliced(batches: Iterator[pa.RecordBatch], size: int, column: str = "text") -> Iterator[pa.Table]:
    """Regroup rows into tables of about ``size`` bytes of text; a longer text stands alone."""
    held: list[pa.RecordBatch] = []
    room = size
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            take = max(int(np.searchsorted(at, at[row] + room, "right")) - 1 - row, 0)
            if not take and not held:
                take = 1
            if take:
                held.append(batch.slice(row, take))
                room -= int(at[row + take] - at[row])
                row += take
            if row < batch.num_rows or room <= 0:
                yield pa.Table.from_batches(held)
                held, room = [], size
    if held:
        yield pa.Table.from_batches(held)


def text_version(text: Column) -> Column:
    """The hash that tells texts with one doc_id apart; missing and empty texts have the same."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keyed(docs: DataFrame, rest: bool = False) -> DataFrame:
    """The columns ``doc_id``, ``version`` and ``text`` that name and hold a document.

    With ``rest`` a struct of that name has all columns but the text.

    Rows with one doc_id and different texts are different documents, told
    apart by a hash of the text; a row repeated as a whole is the same
    document.  A missing doc_id counts as the smallest.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc_id"),
                       text_version(text).alias("version"), text.alias("text"),
                       *([F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("rest")] if rest else []))


def text_size(docs: DataFrame) -> int:
    """Bytes of text in all rows, by which jobs choose their number of buckets."""
    return int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
