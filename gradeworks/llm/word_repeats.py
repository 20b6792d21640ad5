"""Remove word passages that already occurred earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks.llm.arrays import hashes, rolled, sliced, spans, text_bytes, word_table, words_of
from gradeworks.llm.repeats import (SLICE_BYTES, Units, covered_units, repeated_windows, window_order,
                                    with_repeats)

GRAM = 3
TABLE = word_table(lower=False)


def _cut(data: np.ndarray, at: np.ndarray) -> Units:
    words = words_of(data, at, TABLE)
    code, known = words.coded()
    spaced, begin = words.spaced()
    return Units(spaced, begin, words.first, rolled(hashes(known)[code], GRAM))


def _later_windows(data: np.ndarray, at: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Sort all windows by their words and mark all but the first of each."""
    words = words_of(data, at, TABLE)
    order = window_order(words.coded()[0], 1, width)[spans(words.first[:-1], counts)]
    later = np.ones(len(order), bool)
    later[np.unique(order, return_index=True)[1]] = False
    return later


def remove_repeated_words(docs: DataFrame, width: int = 20) -> DataFrame:
    """Remove every word of a ``width``-word window that also starts earlier.

    Earlier means a smaller doc_id, or the same document and an earlier
    start.  Windows are judged on the texts as given.  Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by one
    blank) for each row.

    A missing or empty text, or one shorter than a window, loses nothing.  Rows
    with one doc_id and different texts are different documents, in the order
    of a hash of the text; a row repeated as a whole is the same document and
    gets the same answer.  Other columns of ``docs`` are ignored.
    """
    def later(data: np.ndarray, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _later_windows(data, at, counts, width)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sliced(batches, SLICE_BYTES):
            words = words_of(*text_bytes(table.column("text")), TABLE)
            gone = covered_units(table.column("runs"), words.first, width)
            spaced, begin = words.spaced()
            left = spaced[np.repeat(~gone, np.diff(begin))].tobytes()
            ends = np.append(0, np.cumsum(np.where(gone, 0, np.diff(begin))))[words.first]
            lost = np.append(0, np.cumsum(gone))[words.first]
            yield pa.RecordBatch.from_arrays([
                table.column("doc_id").combine_chunks(), pa.array(np.diff(words.first)), pa.array(np.diff(lost)),
                pa.array([left[a:max(a, b - 1)].decode() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string()),
            ], ["doc_id", "n_words", "n_removed", "kept"])

    found = repeated_windows(docs, _cut, later, width, GRAM, every=False)
    cleaned = with_repeats(docs, found).mapInArrow(drop, "doc_id long, n_words long, n_removed long, kept string")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(-2**63)))


def repeated_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document as repeats of earlier 20-word passages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_words(docs).select("doc_id", "n_words", "n_removed",
                                              F.sha2("kept", 256).alias("kept_sha256"))
