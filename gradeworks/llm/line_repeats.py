"""Remove lines that repeat from earlier texts, found by windows of three lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from gradeworks.llm.arrays import covered, keyed
from gradeworks.llm.repeats import with_repeats


def repeated_line_windows(docs: DataFrame, width: int = 3) -> DataFrame:
    """Windows of ``width`` lines that also start earlier, as (doc_id, version, start, windows).

    A text with fewer lines is one window, which only equals other whole texts.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    windows = F.transform(F.sequence(F.lit(0), F.greatest(F.size("lines") - width, F.lit(0))), lambda i: F.struct(
        i.cast("long").alias("start"), F.xxhash64(F.slice("lines", i + 1, width)).alias("hash"),
        F.hash(F.slice("lines", i + 1, width)).alias("more")))
    placed = (keyed(docs).select("doc_id", "version", lines.alias("lines"))
              .where(F.size("lines") > 0)
              .select("doc_id", "version", F.explode(windows).alias("window"))
              .select("doc_id", "version", "window.*"))
    place = F.struct("doc_id", "version", "start")
    first = (placed.groupBy("hash", "more").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first != last").drop("last"))
    return (placed.join(first, ["hash", "more"]).where(place != F.col("first"))
            .select("doc_id", "version", "start", F.lit(1).cast("long").alias("windows")))


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Remove every line of a ``width``-line window that also occurs earlier.

    Earlier means a smaller doc_id, or the same document and an earlier line.
    Overlapping windows merge, so a repeated block goes as a whole and its
    first occurrence stays.  Blank lines take no part and stay.  Returns all
    columns of ``docs`` with the text that is left, ``n_lines`` and
    ``n_removed`` (both without blank lines) for each row.

    A text with fewer than ``width`` lines loses all of them if an earlier
    text has just the same lines, and else none.  A missing text becomes
    empty.  Rows with one doc_id and different texts are different documents;
    a row repeated as a whole is the same document and gets the same answer.
    Columns named n_lines or n_removed are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs"), strict=True):
                lines = text.split("\n")
                full = np.flatnonzero([bool(line.strip(" ")) for line in lines])
                gone = np.zeros(len(full), bool)
                if runs.is_valid:
                    starts = runs.values.field("start").to_numpy()
                    gone = covered(starts, np.full(len(starts), min(width, len(full))), len(full))
                lost = set(full[gone].tolist())
                rows.append((len(full), len(lost),
                             "\n".join(x for i, x in enumerate(lines) if i not in lost) if lost else text))
            counts, removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(counts, pa.int64()),
                                              pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             ["rest", "n_lines", "n_removed", "text"])

    joined = with_repeats(docs, repeated_line_windows(docs, width), rest=True)
    schema = StructType([joined.schema["rest"]]).add("n_lines", LongType()).add("n_removed", LongType())
    cleaned = joined.mapInArrow(drop, schema.add("text", StringType()))
    return cleaned.select("rest.*", "text", "n_lines", "n_removed").select(*docs.columns, "n_lines", "n_removed")


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that repeat from earlier three-line windows."""
    return remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
