"""A bigram language model with deleted interpolation, counted over the whole corpus.

The probability of a word is a mixture of its share after the word before it
and its share in the corpus.  The weight of the mixture depends on how often
the word before was seen, and is learned by expectation-maximisation on
deleted counts: each word of the training texts is judged by counts that
leave it out.

Texts are stored once as blocks of word numbers.  A block asks for the counts
of its distinct words and word pairs only, in buckets by hash, so common words
and passages cost one question a block, and gets them back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks.llm.arrays import (hashes, mixed, pack, sliced, text_bytes, text_size, unpack, unpack_all,
                                   word_table, words_of)
from gradeworks.session import materialize

BLOCK_BYTES = 16 << 20
BUCKET_BYTES = 16 << 20
TABLE = word_table(lower=True)
END = np.uint64(0x9E3779B97F4A7C15)  # stands for the end of a text, and for what is before its start
RATIO_BINS = 1024
CLASSES = 48
KINDS = (np.int64, np.uint8, np.int64, np.uint64, np.int32)
BLOCKS = "block long, texts binary"


def _store_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of texts: doc_id, whether it trains, tokens of each text; distinct words; each token's word."""
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for table in sliced(batches, BLOCK_BYTES):
            words = words_of(*text_bytes(table.column("text")), TABLE)
            code, known = words.coded()
            # The most frequent words get the smallest numbers, which pack well; 0 is the end.
            order = np.argsort(-np.bincount(code, minlength=len(known)), kind="stable")
            number = np.empty(len(known), np.int32)
            number[order] = np.arange(1, len(known) + 1)
            tokens = np.insert(number[code] if len(code) else np.zeros(0, np.int32), words.first[1:], 0)
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([pack(
                table.column("doc_id").to_numpy(), table.column("trains").to_numpy(zero_copy_only=False).astype(np.uint8),
                np.diff(words.first) + 1, np.append(END, hashes(known)[order]), tokens, level=3)], pa.binary())],
                ["block", "texts"])
            block += 1

    return materialize(docs.mapInArrow(store, BLOCKS), "text-blocks")


class Block:
    """One block's tokens, with the distinct pairs of a word and the one before it."""

    def __init__(self, blob: bytes) -> None:
        self.doc, trains, self.size, self.words, self.token = unpack(blob, *KINDS)
        self.trains = trains.astype(bool)
        self.first = np.append(0, np.cumsum(self.size))
        self.before = np.append(np.int32(0), self.token[:-1])
        self.learns = np.repeat(self.trains, self.size)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the distinct pairs, and each token's pair."""
        key = self.before.astype(np.int64) << 32 | self.token
        known, which = np.unique(key, return_inverse=True)
        return mixed(self.words[known >> 32]) * np.uint64(3) + self.words[known & 0xFFFFFFFF], which


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time: each holds a whole block, and a batch may hold many."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _counts(blocks: DataFrame, pairs: bool, buckets: int) -> DataFrame:
    """For each block, the training counts of its distinct words or pairs, by bucket."""
    def questions(row: dict) -> pa.RecordBatch:
        block = Block(row["texts"])
        keys, which = block.pairs() if pairs else (block.words, block.token)
        count = np.bincount(which[block.learns], minlength=len(keys)).astype(np.int32)
        bucket = _bucket(keys, buckets)
        order = np.argsort(bucket, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        return pa.RecordBatch.from_arrays([
            pa.array([int(bucket[i[0]]) for i in parts], pa.int64()), pa.array([row["block"]] * len(parts), pa.int64()),
            pa.array([pack(keys[i], count[i]) for i in parts], pa.binary())], ["bucket", "block", "asked"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(questions, _rows(batches))  # a block's arrays are freed before the next one is read

    def answer(table: pa.Table) -> pa.Table:
        blobs = table.column("asked").to_pylist()
        keys, count = unpack_all(blobs, np.uint64, np.int32)
        known, which = np.unique(keys, return_inverse=True)
        total = np.bincount(which, weights=count, minlength=len(known)).astype(np.int64)
        size = [len(unpack(blob, np.uint64)[0]) for blob in blobs]
        parts = np.split(total[which], np.cumsum(size)[:-1])
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"),
                         "counts": pa.array([pack(p) for p in parts], pa.binary()),
                         "known": pa.array([int(np.count_nonzero(total))] + [0] * (len(parts) - 1), pa.int64()),
                         "total": pa.array([int(total.sum())] + [0] * (len(parts) - 1), pa.int64())})

    asked = blocks.mapInArrow(ask, "bucket long, block long, asked binary")
    return materialize(asked.groupBy("bucket").applyInArrow(
        answer, "block long, bucket long, counts binary, known long, total long"), "ngram-counts")


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mixed(keys) % np.uint64(buckets)).astype(np.int64)


def _answered(keys: np.ndarray, buckets: int, answers: list[tuple[int, bytes]]) -> np.ndarray:
    """The counts of a block's keys from the answers of all buckets."""
    order = np.argsort(_bucket(keys, buckets), kind="stable")
    out = np.empty(len(keys), np.int64)
    out[order] = np.concatenate([unpack(blob, np.int64)[0] for _, blob in sorted(answers)])
    return out


def learn_weights(ratios: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The weight of the word before, for each class, by expectation-maximisation.

    ``ratios`` counts held-out words by class and by how much likelier they
    are after the word before than in the corpus, in steps of 1/16 octave;
    column 0 holds those not seen after it.
    """
    ratio = np.append(0, np.exp2((np.arange(1, RATIO_BINS) - RATIO_BINS // 2) / 16))
    weight = np.full(len(ratios), 0.5)
    total = np.maximum(ratios.sum(axis=1), 1)
    for _ in range(rounds):
        own = weight[:, None] * ratio
        weight = (ratios * own / (own + 1 - weight[:, None])).sum(axis=1) / total
        weight = np.clip(weight, 1e-6, 1 - 1e-6)
    return np.where(ratios.sum(axis=1) > 0, weight, 1e-6)


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text by a model of the texts whose ``trains`` is true.

    ``docs`` has ``doc_id``, ``text`` and ``trains``.  Tokens are the words in
    lower case (A-Z) and one end for each text.  Returns ``doc_id``,
    ``trains``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and the log10 probability of the text by single words
    with half a count added (``base_score``) and by the model (``score``).

    A missing or empty text is one end.  Repeated rows and doc_ids are
    separate documents.  A missing ``trains`` counts as false.  With no
    training text both scores rest on the half counts alone.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("trains", F.lit(False)).alias("trains"))
    missing = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(-2**63)))
    buckets = max(1, text_size(docs) // BUCKET_BYTES)
    blocks = _store_blocks(missing)
    words, pairs = _counts(blocks, False, buckets), _counts(blocks, True, buckets)
    known, total = words.agg(F.sum("known"), F.sum("total")).first()
    known, total = known or 0, total or 0
    answers = (words.select("block", F.lit(0).alias("kind"), "bucket", "counts")
               .union(pairs.select("block", F.lit(1).alias("kind"), "bucket", "counts")))
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("kind", "bucket", "counts")).alias("answers"))
    asked = blocks.join(answers, "block")

    def judged(blob: bytes, answers: list[dict]) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray]:
        """A block with the counts of each token, of the token before, and of both together."""
        block = Block(blob)
        one, two = ([(a["bucket"], a["counts"]) for a in answers if a["kind"] == kind] for kind in (0, 1))
        word = _answered(block.words, buckets, one)
        keys, which = block.pairs()
        return block, word[block.token], word[block.before], _answered(keys, buckets, two)[which]

    def base(count: np.ndarray, less: int = 0) -> np.ndarray:
        return (count - less + 0.5) / (total - less + 0.5 * (known + 1))

    def group(count: np.ndarray) -> np.ndarray:
        return np.minimum(np.log2(count + 1).astype(np.int64), CLASSES - 1)

    def ratio_counts(row: dict) -> np.ndarray:
        block, own, before, both = judged(row["texts"], row["answers"])
        own, before, both = (x[block.learns] - 1 for x in (own, before, both))
        ratio = both / np.maximum(before, 1) / base(own + 1, 1)
        step = np.clip(np.round(16 * np.log2(np.maximum(ratio, 1e-30))) + RATIO_BINS // 2, 1, RATIO_BINS - 1)
        return np.bincount(group(before) * RATIO_BINS + np.where(both > 0, step, 0).astype(np.int64),
                           minlength=CLASSES * RATIO_BINS)

    def ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(CLASSES * RATIO_BINS, np.int64)
        for counts in map(ratio_counts, _rows(batches)):
            found += counts
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["bin", "n"])

    table = np.zeros(CLASSES * RATIO_BINS)
    for row in asked.mapInArrow(ratios, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect():
        table[row.bin] = row.n  # at most CLASSES * RATIO_BINS rows
    weight = learn_weights(table.reshape(CLASSES, RATIO_BINS))

    def scores(row: dict) -> pa.RecordBatch:
        block, own, before, both = judged(row["texts"], row["answers"])
        plain, mix = base(own), weight[group(before)]
        mixture = np.where(before > 0, mix * both / np.maximum(before, 1) + (1 - mix) * plain, plain)
        return pa.RecordBatch.from_arrays([
            pa.array(block.doc), pa.array(block.trains), pa.array(block.size),
            pa.array(np.add.reduceat(own > 0, block.first[:-1], dtype=np.int64)),
            pa.array(np.full(len(block.doc), total)),
            pa.array(np.add.reduceat(np.log10(plain), block.first[:-1])),
            pa.array(np.add.reduceat(np.log10(mixture), block.first[:-1]))],
            ["doc_id", "trains", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(scores, _rows(batches))

    scored = asked.mapInArrow(score, "doc_id long, trains boolean, n_tokens long, n_known long, train_tokens long, "
                                     "base_score double, score double")
    return scored.withColumn("doc_id", F.nullif("doc_id", F.lit(-2**63)))


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability by a model learned from four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    return score_texts(docs.withColumn("trains", ~held_out)).select(
        "doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
