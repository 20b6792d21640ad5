"""A text quality classifier: logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from gradeworks.llm.arrays import hashes, mixed, sliced, text_bytes, word_table, words_of

BITS = 18
SAMPLE_ROWS = 20_000
SLICE_BYTES = 8 << 20
TABLE = word_table(lower=False)
# Letters, digits and bytes beyond ASCII make words; marks make words of their own.
KINDS = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of all texts, and where each text's start (n + 1).

    A word followed by itself is one feature whatever the word, so that
    repetition is learnt as such.
    """
    words = words_of(*text_bytes(texts), TABLE, KINDS)
    code, known = words.coded()
    one = hashes(known)[code]
    after = np.roll(one, -1)
    two = np.where(one == after, np.uint64(1), mixed(one + np.uint64(1)) + after)
    single = np.diff(words.first)
    out = np.empty(2 * len(one), np.int32)
    out[0::2] = one >> np.uint64(64 - BITS)
    out[1::2] = mixed(two) >> np.uint64(64 - BITS)
    last = 2 * words.first[1:][single > 0] - 1  # the pair that would run into the next text
    out[last] = out[last - 1]
    return out, 2 * words.first


def train(rows: list[tuple[np.ndarray, int]], epochs: int = 3, alpha: float = 2.0, beta: float = 0.1,
          l1: float = 0.002, l2: float = 0.01) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates; the last one is the bias.

    A feature's value is its share of the text's features, times 10.
    """
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weight(i: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[i]) <= l1, 0, (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    shuffled = np.random.default_rng(0)
    examples = []
    for found, label in rows:
        index, count = np.unique(found, return_counts=True)
        examples.append((np.append(index, size - 1), np.append(10 * count / max(1, len(found)), 1.0), label))
    for _ in range(epochs):
        for row in shuffled.permutation(len(examples)):
            i, x, label = examples[row]
            w = weight(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            step = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha
            z[i] += g - step * w
            n[i] += g * g
    return weight(np.arange(size))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights fitted to ``labels.quality`` on at most ``sample_rows`` labelled documents.

    The sample is the labelled doc_ids with the smallest hashes, so it is
    even over the corpus and the same at every run.  Rows without a label
    are left out; of several labels for one doc_id the largest counts.
    Without any labelled text all weights are zero and every score is 0.5.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sliced(batches, SLICE_BYTES):
            found, at = features(table.column("text"))
            yield pa.RecordBatch.from_arrays([
                table.column("doc_id").combine_chunks(), table.column("label").combine_chunks(),
                pa.array([found[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary()),
            ], ["doc_id", "label", "found"])

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("found", "ascending")])
        rows = [(np.frombuffer(f, np.int32), y)
                for f, y in zip(table.column("found").to_pylist(), table.column("label").to_pylist(), strict=True)]
        return pa.table({"weights": pa.array([train(rows).astype(np.float32).tobytes()], pa.binary())})

    fitted = (sample.mapInArrow(extract, "doc_id long, label int, found binary")
              .withColumn("all", F.lit(0)).groupBy("all").applyInArrow(fit, "weights binary").first())
    return np.frombuffer(fitted[0], np.float32) if fitted else np.zeros((1 << BITS) + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """All columns of ``docs`` with ``score`` (0 to 1, higher is better) and ``predicted``.

    ``predicted`` is 1 from ``threshold`` on.  A missing or empty text gets
    the score of the bias alone.  Columns named score or predicted are
    replaced.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for table in sliced(batches, SLICE_BYTES):
            found, at = features(table.column("text"))
            total = np.append(0, np.cumsum(own[found], dtype=np.float64))
            size = np.diff(at)
            value = 1 / (1 + np.exp(-np.clip(10 * np.diff(total[at]) / np.maximum(size, 1) + own[-1], -30, 30)))
            out = table.append_column("score", pa.array(value)).append_column(
                "predicted", pa.array((value >= threshold).astype(np.int32)))
            yield from out.combine_chunks().to_batches()

    schema = StructType([*docs.schema.fields]).add("score", DoubleType()).add("predicted", IntegerType())
    return docs.mapInArrow(score, schema)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model fitted on four fifths of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")
