"""Remove long repeated byte strings, found by ranking the strings of one width from each position.

Of a longest-previous-factor array only one test is computed: whether the
factor at a position has at least that width.  That is enough, because a longer
repeated string consists of repeated strings of that width, which are all found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks.llm.arrays import mixed, sliced, spans, text_bytes
from gradeworks.llm.repeats import (SLICE_BYTES, Units, covered_units, repeated_windows, window_order,
                                    with_repeats)

GRAM = 24


def _eights(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from each position as one number."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), f"{order}u8", padded, strides=(1,)).astype(np.uint64)


def _cut(data: np.ndarray, at: np.ndarray) -> Units:
    eights = _eights(data)
    grams = eights
    for step in range(8, GRAM, 8):
        grams = mixed(grams) + np.roll(eights, -step)
    return Units(data, np.arange(len(data) + 1), at, mixed(grams))


def previous_and_next(order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which positions have an equal factor before them, and which have one after them.

    ``order`` ranks the factors that start at each position.  In suffix order
    equal factors stand together.  A factor has an earlier match of full
    length if the previous or next smaller position in suffix order lies
    within its group, that is, if any smaller position stands before or
    behind it there; likewise for later matches and larger positions.
    """
    suffixes = np.argsort(order, kind="stable")
    group = np.cumsum(np.diff(order[suffixes], prepend=order[suffixes[:1]]) != 0)
    size = len(order) + 1

    def smaller_in_group(position: np.ndarray) -> np.ndarray:
        ahead = np.minimum.accumulate(position - group * size) + group * size
        behind = np.minimum.accumulate((position + group * size)[::-1])[::-1] - group * size
        return (ahead < position) | (behind < position)

    earlier, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    earlier[suffixes] = smaller_in_group(suffixes)
    later[suffixes] = smaller_in_group(len(order) - suffixes)
    return earlier, later


def _matched(data: np.ndarray, at: np.ndarray, counts: np.ndarray, width: int, keep_first: bool) -> np.ndarray:
    starts = spans(at[:-1], counts)
    heads = np.unique(_eights(data, ">"), return_inverse=True)[1]
    earlier, later = previous_and_next(window_order(heads, 8, width)[starts])
    return earlier if keep_first else earlier | later


def remove_repeated_bytes(docs: DataFrame, width: int = 200, keep_first: bool = True) -> DataFrame:
    """Remove every byte of a ``width``-byte string that occurs more than once.

    With ``keep_first`` the earliest occurrence (smallest doc_id, then start)
    stays; otherwise all go.  Strings never cross texts, occurrences may
    overlap, and all are judged on the texts as given.  ``width`` is at least
    24.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (the bytes left; a cut may split a character)
    for each row.

    A missing, empty or short text loses nothing.  Rows with one doc_id and
    different texts are different documents, in the order of a hash of the
    text; a row repeated as a whole is the same document, no second
    occurrence.  Other columns of ``docs`` are ignored.
    """
    def matched(data: np.ndarray, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _matched(data, at, counts, width, keep_first)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sliced(batches, SLICE_BYTES):
            data, at = text_bytes(table.column("text"))
            gone = covered_units(table.column("runs"), at, width)
            left = data[~gone].tobytes()
            lost = np.append(0, np.cumsum(gone))[at]
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edges = at[:-1][at[:-1] < len(data)]
            begins[edges] = gone[edges]
            ends = at - lost
            yield pa.RecordBatch.from_arrays([
                table.column("doc_id").combine_chunks(), pa.array(np.diff(at)), pa.array(np.diff(lost)),
                pa.array(np.diff(np.append(0, np.cumsum(begins))[at])),
                pa.array([left[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
            ], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = repeated_windows(docs, _cut, matched, width, GRAM, every=not keep_first)
    cleaned = with_repeats(docs, found).mapInArrow(
        drop, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(-2**63)))


def repeated_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from each document as parts of repeated 200-byte strings."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_bytes(docs, keep_first=False).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
