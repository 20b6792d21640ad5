"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two random word boundaries into prefix, middle and suffix, and
written with the middle last.  The boundaries of a slice of texts form one
container set, in which each cut is found by its number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks.llm.arrays import sliced, text_bytes
from gradeworks.llm.boundary_set import BoundarySet

SLICE_BYTES = 2 << 20
PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def token_ends(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Boundaries of all texts' tokens, where each text's boundaries and characters start (n + 1).

    A token is a run of the letters A-Z and a-z or any other single character.
    Boundaries are character positions, each text's start included; a text takes
    one position more than it has characters.
    """
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    chars = np.searchsorted(begins, at)
    letter = LETTER[data[begins]]
    ends = ~letter | ~np.append(letter[1:], False)[: len(letter)]
    full = np.diff(chars) > 0
    ends[chars[1:][full] - 1] = True
    text = np.repeat(np.arange(len(at) - 1), np.diff(chars))
    marked = np.zeros(len(begins) + len(at) - 1, bool)
    marked[chars[:-1] + np.arange(len(at) - 1)] = True
    marked[np.flatnonzero(ends) + text[ends] + 1] = True
    positions = np.flatnonzero(marked)
    return positions, np.searchsorted(positions, chars + np.arange(len(at))), chars


def random_numbers(ids: pa.Array, seed: int) -> np.ndarray:
    """Four 32-bit numbers for each doc_id, the same in every run; a missing id is like an empty one."""
    digests = (hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids.to_pylist())
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def fill_in_middle(docs: DataFrame, seed: int = 1, percent_changed: int = 90, percent_suffix_first: int = 20) -> DataFrame:
    """Rearrange ``percent_changed`` of 100 texts, and leave the others plain.

    Returns ``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output`` for each row.  Form ``psm`` writes prefix,
    suffix, middle; ``spm``, for ``percent_suffix_first`` of 100 changed texts,
    writes the suffix first.  The cuts depend on doc_id and ``seed`` alone, and
    each falls with equal chance on any boundary.

    A missing text counts as empty; empty texts and those that hold one of the
    marks stay plain, and plain texts have no prefix_chars and middle_chars.  Rows
    with one doc_id get the same random numbers.  A text is worked on whole,
    however long.  Other columns are ignored.
    """
    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sliced(batches, SLICE_BYTES):
            data, at = text_bytes(table.column("text"))
            positions, first, chars = token_ends(data, at)
            count = np.diff(first) - 1
            drawn = random_numbers(table.column("doc_id"), seed)
            cuts = np.sort(drawn[:, :2] % (count + 1)[:, None], axis=1) + first[:-1, None]
            offsets = BoundarySet(positions).select(cuts.ravel()).reshape(-1, 2)
            offsets -= (chars[:-1] + np.arange(len(table)))[:, None]
            begins = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            where = begins[chars[:-1, None] + offsets]
            raw = data.tobytes()
            forms, outputs = [], []
            for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
                one, two = where[i].tolist()
                text = raw[a:b]
                if not text or drawn[i, 2] % 100 >= percent_changed or any(mark.encode() in text for mark in MARKS):
                    forms.append("plain")
                    outputs.append(text)
                    continue
                suffix_first = drawn[i, 3] % 100 < percent_suffix_first
                head = (PREFIX.encode(), raw[a:one]), (SUFFIX.encode(), raw[two:b])
                parts = (*(reversed(head) if suffix_first else head), (MIDDLE.encode(), raw[one:two]))
                forms.append("spm" if suffix_first else "psm")
                outputs.append(b"".join(x for part in parts for x in part))
            plain = np.array([form == "plain" for form in forms], bool)
            yield pa.RecordBatch.from_arrays([
                table.column("doc_id").combine_chunks(), pa.array(count), pa.array(forms, pa.string()),
                pa.array(offsets[:, 0], mask=plain), pa.array(offsets[:, 1] - offsets[:, 0], mask=plain),
                pa.array(outputs, pa.binary()).cast(pa.string()),
            ], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    def after(text: Column, mark: str) -> Column:
        return F.substring(text, F.length(F.substring_index(text, mark, 1)) + len(mark) + 1, F.length(text))

    def between(start: str, end: str) -> Column:
        return F.substring_index(after(output, start), end, 1)

    middle = after(output, MIDDLE)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged, with hashes of the output and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
