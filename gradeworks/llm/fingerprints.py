"""Fingerprints of texts from their most improbable byte windows.

Byte pairs that are rare in the corpus carry much information, and a window's
rarity is the sum over its pairs.  Windows that are the rarest of many
neighbourhoods become features.  A fingerprint is a chain of Bloom filters
with a bounded number of features each, so its size follows the text's.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks.llm.arrays import keyed, mixed, sliced, text_bytes, text_size
from gradeworks.llm.repeats import minimiser_runs

WINDOW = 32
POPULAR = 8
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5
SLICE_BYTES = 2 << 20
BUCKET_BYTES = 16 << 20


def pair_information(docs: DataFrame) -> np.ndarray:
    """The information of each byte pair in the corpus, in 1/64 bit."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for table in sliced(batches, SLICE_BYTES):
            data, _ = text_bytes(table.column("text"))
            total += np.bincount(data[:-1].astype(np.uint16) << 8 | data[1:], minlength=1 << 16)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["pair", "n"])

    rows = (docs.select("text").mapInArrow(count, "pair int, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")).collect())  # at most 65,536 rows
    counts = np.ones(1 << 16)
    for pair, n in rows:
        counts[pair] += n
    return np.round(64 * np.log2(counts.sum() / counts)).astype(np.int64)


def _features(data: np.ndarray, at: np.ndarray, information: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the selected windows in order, and the text each belongs to."""
    padded = np.append(data, np.zeros(WINDOW + 8, np.uint8))
    pairs = information[padded[:-1].astype(np.uint16) << 8 | padded[1:]]
    total = np.append(0, np.cumsum(pairs))
    rarity = total[WINDOW - 1: WINDOW - 1 + len(data)] - total[: len(data)]
    common = np.uint64(0xFFFFFFFF) - rarity.astype(np.uint64)
    place = np.arange(len(data), dtype=np.uint64)
    _, popular, best = minimiser_runs(common << np.uint64(32) | place, at, 2 * WINDOW - 1, WINDOW)
    chosen = (best[popular >= POPULAR] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    code = np.zeros(len(chosen), np.uint64)
    for step in range(0, WINDOW, 8):
        code = mixed(code) + eights[chosen + step]
    text = np.searchsorted(at, chosen, "right") - 1
    # Texts too short for a neighbourhood give every 8-byte string, or themselves.
    bare = np.flatnonzero((np.bincount(text, minlength=len(at) - 1) == 0) & (np.diff(at) > 0))
    for i in bare:
        own = data[at[i]:at[i + 1]].tobytes()
        parts = sorted({own[j:j + 8] for j in range(max(1, len(own) - 7))})
        code = np.append(code, np.array([int.from_bytes(p, "little") for p in parts], np.uint64))
        text = np.append(text, np.full(len(parts), i))
    order = np.argsort(text, kind="stable")
    return mixed(mixed(code[order]) + np.uint64(1)), text[order]


def fingerprints(texts: pa.Array, information: np.ndarray) -> list[np.ndarray]:
    """For each text its filters, one row of 32 words of 64 bits each."""
    data, at = text_bytes(texts)
    code, text = _features(data, at, information)
    number = np.bincount(text, minlength=len(texts))
    filters = -(-number // FILTER_FEATURES)
    ordinal = np.arange(len(text)) - (np.cumsum(number) - number)[text]
    row = (np.cumsum(filters) - filters)[text] + ordinal // FILTER_FEATURES
    bits = np.zeros(int(filters.sum()) * FILTER_BITS, bool)
    for k in range(BITS_PER_FEATURE):
        bits[row * FILTER_BITS + (code >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    packed = np.packbits(bits).view(np.uint64).reshape(-1, FILTER_BITS // 64)
    return np.split(packed, np.cumsum(filters)[:-1]) if len(texts) else []


def likeness(one: np.ndarray, two: np.ndarray) -> float:
    """Mean best overlap of the smaller chain's filters, by their bits: 0 is chance, 1 contained."""
    if not len(one) or not len(two):
        return float(len(one) == len(two))
    if np.bitwise_count(one).sum() > np.bitwise_count(two).sum():
        one, two = two, one
    size = np.bitwise_count(two).sum(axis=1)
    total = weight = 0.0
    for own in one:
        mine = np.bitwise_count(own).sum()
        chance = mine * size / FILTER_BITS
        shared = np.bitwise_count(own & two).sum(axis=1)
        best = np.max((shared - chance) / np.maximum(mine - chance, 1e-9))
        total += mine * min(1.0, max(0.0, best))
        weight += mine
    return float(total / weight)


def encoded(filters: np.ndarray) -> str:
    return base64.b64encode(filters.tobytes()).decode()


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited text, and compare it with that and with the next text.

    The next document is the one with the next smaller doc_id; after the last
    comes the first again.  The edited text has its second half (of code
    points, rounded down) replaced by as much of the next document's start.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    A missing text counts as empty; empty texts have an empty fingerprint,
    which is like another empty one and unlike any other.  Documents with one
    doc_id follow each other in the order of a hash of the text, and a missing
    doc_id comes last.  A single document is its own next.  Other columns are
    ignored.
    """
    information = docs.sparkSession.sparkContext.broadcast(pair_information(docs))
    docs = keyed(docs)
    parts = max(1, text_size(docs) // BUCKET_BYTES)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 100_000)).first()[0]
    ranges = Bucketizer(splits=[-np.inf, *sorted(set(map(float, cuts or [0]))), np.inf],
                        inputCol="place", outputCol="part")
    placed = ranges.transform(docs.withColumn("place", F.col("doc_id").cast("double"))).drop("place")
    # The first document of each range is also the next one of the range before.
    first = (placed.groupBy("part").agg(F.max(F.struct("doc_id", "version")).alias("first"))
             .orderBy(F.desc("part")).collect())  # one row a range
    before = [(first[i - 1].part, *row.first) for i, row in enumerate(first)]
    heads = docs.sparkSession.createDataFrame(before, "part double, doc_id long, version long")
    extra = (docs.join(F.broadcast(heads), ["doc_id", "version"]).dropDuplicates(["part"])
             .select("doc_id", "version", "text", "part", F.lit(True).alias("guest")))
    dealt = (placed.withColumn("guest", F.lit(False)).unionByName(extra).repartition("part")
             .sortWithinPartitions("part", "guest", F.desc("doc_id"), F.desc("version")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for table in sliced(batches, SLICE_BYTES):
            table = pa.concat_tables([held, table]) if held else table
            held = table.slice(len(table) - 1)
            texts = table.column("text").to_pylist()
            guest = table.column("guest").to_pylist()
            own = [i for i in range(len(texts) - 1) if not guest[i]]
            edited = [texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2] for i in own]
            prints = fingerprints(table.column("text"), information.value)
            changed = fingerprints(pa.array(edited, pa.string()), information.value)
            yield pa.RecordBatch.from_arrays([
                table.column("doc_id").take(pa.array(own, pa.int64())).combine_chunks(),
                pa.array([len(texts[i]) for i in own], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array([encoded(prints[i]) for i in own], pa.string()),
                pa.array(map(encoded, changed), pa.string()),
                pa.array([likeness(prints[i], c) for i, c in zip(own, changed, strict=True)], pa.float64()),
                pa.array([likeness(prints[i], prints[i + 1]) for i in own], pa.float64()),
            ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    compared = dealt.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                         "edited_fingerprint string, near_edited double, near_next double")
    return compared.withColumn("doc_id", F.nullif("doc_id", F.lit(-2**63)))


def fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited text and with the next document."""
    return compare_neighbours(spark.read.parquet(f"{folder}/documents.parquet"))
