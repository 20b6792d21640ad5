"""A positional inverted index over a corpus, and benchmark decontamination with it.

The index is split by document into shards.  A shard has one row for each of
its words with all the word's positions, and one row without a word that says
which documents it holds.  A search joins phrases to shards by the rarest word
of each phrase, so a shard only looks for phrases it may hold, and there
intersects the position lists, shifted by the word's place in the phrase,
from the shortest list on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks.llm.arrays import sliced, text_bytes, text_version, word_table, words_of
from gradeworks.session import materialize

SHARD_BYTES = 16 << 20
TABLE = word_table(lower=True, separators=bytes(b for b in range(128) if not chr(b).isalnum()))
INDEX = "shard long, word binary, n int, positions array<int>, doc_ids array<long>, versions array<long>"
MATCHES = "shard long, doc int, phrase string, start int, length int"


def words_column(text: Column) -> Column:
    """The words of a text: runs of digits, letters and characters beyond ASCII, A-Z in lower case."""
    upper, lower = (bytes(range(a, a + 26)).decode() for a in (65, 97))
    return F.filter(F.split(F.translate(text, upper, lower), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def build_index(docs: DataFrame) -> DataFrame:
    """Index all words of ``docs.text`` and store the index in the shared folder.

    Texts are never split over shards.  A missing text has no words.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        names = ["shard", "word", "n", "positions", "doc_ids", "versions"]
        for table in sliced(batches, SHARD_BYTES):
            words = words_of(*text_bytes(table.column("text")), TABLE)
            code, known = words.coded()
            n = np.bincount(code, minlength=len(known))
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(n)).astype(np.int32),
                                             np.argsort(code, kind="stable").astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), shard)), known.cast(pa.binary()), pa.array(n.astype(np.int32)), lists,
                 pa.nulls(len(n), pa.list_(pa.int64())), pa.nulls(len(n), pa.list_(pa.int64()))], names)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard]), pa.nulls(1, pa.binary()), pa.array([0], pa.int32()),
                 pa.array([words.first.astype(np.int32)], pa.list_(pa.int32())),
                 pa.array([table.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([table.column("version").to_pylist()], pa.list_(pa.int64()))], names)
            shard += 1

    texts = docs.select(F.col("doc_id").cast("long"), text_version(F.col("text")).alias("version"), "text")
    return materialize(texts.mapInArrow(index, INDEX), "phrase-index")


def indexed_documents(index: DataFrame) -> DataFrame:
    """Every indexed document as (shard, doc, doc_id, version, n_words)."""
    at = F.transform("doc_ids", lambda doc_id, i: F.struct(
        i.alias("doc"), doc_id.alias("doc_id"), F.get("versions", i).alias("version"),
        (F.get("positions", i + 1) - F.get("positions", i)).cast("long").alias("n_words")))
    return index.where("word is null").select("shard", F.inline(at))


def exact_places(lists: list[np.ndarray], offsets: list[int]) -> np.ndarray:
    """Where a phrase starts: the intersection of its words' positions, each less its offset."""
    order = np.argsort([len(x) for x in lists], kind="stable")
    start = lists[order[0]] - offsets[order[0]]
    for i in order[1:]:
        if not len(start):
            break
        found = np.searchsorted(lists[i], start + offsets[i])
        start = start[lists[i][np.minimum(found, len(lists[i]) - 1)] == start + offsets[i]]
    return start


def near_places(lists: list[np.ndarray], span: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of the tightest groups that have a word of each list within ``span`` words."""
    rare = min(lists, key=len)
    ends = np.unique(np.concatenate(lists))
    before = np.searchsorted(rare, ends, "right") - 1
    ends = ends[(before >= 0) & (ends - rare[before] < span)]
    starts = ends
    for own in lists:
        at = np.searchsorted(own, ends, "right") - 1
        starts = np.minimum(starts, np.where(at >= 0, own[at], -span))
    close = (ends - starts < span) & (starts >= 0)
    starts, at = np.unique(starts[close], return_index=True)
    return starts, ends[close][at]


def find_phrases(index: DataFrame, phrases: DataFrame, span: int | None = None) -> DataFrame:
    """All places of each phrase as (shard, doc, phrase, start, length), start in words of the document.

    ``phrases`` has a column ``phrase``: words as ``words_column`` gives them,
    joined by one blank.  Without ``span`` the words must follow each other.
    With it they may come in any order within ``span`` consecutive words, and
    each tightest such place is returned.  Missing and empty phrases match
    nothing; repeated ones count once.
    """
    phrases = phrases.select("phrase").where("phrase != ''").distinct()
    words = F.transform(F.array_distinct(F.split("phrase", " ")), lambda w: w.cast("binary"))
    used = phrases.select("phrase", F.explode(words).alias("word"))
    counts = index.where("word is not null").select("shard", "word", "n")
    frequency = (counts.join(used.select("word").distinct(), "word", "left_semi")
                 .groupBy("word").agg(F.sum("n").alias("n")))
    rarest = (used.join(frequency, "word", "left").groupBy("phrase")
              .agg(F.min_by("word", F.struct("n", "word")).alias("word"), F.count("n").alias("found"),
                   F.count("word").alias("wanted"))
              .where("found = wanted").select("phrase", "word"))
    asked = counts.join(rarest, "word").select(F.col("shard").alias("place"), "phrase")
    lists = (index.join(used.select("word").distinct(), "word", "left_semi").select("shard", "word", "positions")
             .union(index.where("word is null").select("shard", "word", "positions")))

    def search(postings: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple[str, np.ndarray, np.ndarray]] = []
        if wanted.num_rows:
            column = postings.column("positions").combine_chunks()
            at, flat = column.offsets.to_numpy(), column.values.to_numpy().astype(np.int64)
            own = {w: flat[a:b] for w, a, b in zip(postings.column("word").to_pylist(), at[:-1], at[1:], strict=True)}
            first = own.pop(None)
            for phrase in wanted.column("phrase").to_pylist():
                words = phrase.encode().split(b" ")
                if any(w not in own for w in words):
                    continue
                if span is None:
                    start = exact_places([own[w] for w in words], list(range(len(words))))
                    end = start + len(words) - 1
                else:
                    start, end = near_places([own[w] for w in set(words)], span)
                inside = (start >= 0) & (np.searchsorted(first, start, "right") == np.searchsorted(first, end, "right"))
                found.append((phrase, start[inside], end[inside]))
        size = [len(f[1]) for f in found]
        start, end = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (1, 2))
        doc = np.searchsorted(first, start, "right") - 1 if found else start
        name = pa.array([f[0] for f in found], pa.string()).take(pa.array(np.repeat(np.arange(len(found)), size)))
        shard = np.full(len(start), postings.column("shard")[0].as_py() if postings.num_rows else 0)
        return pa.table({"shard": shard, "doc": doc.astype(np.int32), "phrase": name,
                         "start": (start - (first[doc] if found else 0)).astype(np.int32),
                         "length": (end - start + 1).astype(np.int32)})

    return lists.groupBy("shard").cogroup(asked.groupBy("place")).applyInArrow(search, MATCHES)


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """How much of each document occurs in benchmark items.

    An item's windows are its ``width`` consecutive words, or all its words if
    it has fewer.  Returns ``doc_id``, ``version`` (a hash of the text),
    ``n_words``, ``n_hit`` (words inside a window's occurrence), ``n_items``,
    ``item_ids`` (as sorted strings) and ``hits`` (start and length in words)
    for each row of ``docs``.

    Missing and empty texts have no words, no windows and no hits.  A missing
    item_id reads as an empty string, and items with one id count once.
    Repeated rows and doc_ids are separate documents.  Other columns are
    ignored.
    """
    index = build_index(docs)
    words = F.col("words")
    windows = F.when(F.size(words) >= width, F.transform(
        F.sequence(F.lit(1), F.size(words) - width + 1), lambda i: F.array_join(F.slice(words, i, width), " ")))
    items = (benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                              words_column(F.col("text")).alias("words")).where(F.size("words") > 0)
             .select("item_id", F.explode(F.coalesce(windows, F.array(F.array_join(words, " ")))).alias("phrase"))
             .distinct())
    matches = materialize(find_phrases(index, items), "phrase-matches")
    hits = matches.groupBy("shard", "doc").agg(F.collect_set(F.struct("start", "length")).alias("hits"))
    named = (matches.select("shard", "doc", "phrase").distinct().join(items, "phrase")
             .groupBy("shard", "doc").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    places = F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))
    return (indexed_documents(index).join(hits.join(named, ["shard", "doc"]), ["shard", "doc"], "left")
            .select("doc_id", "version", "n_words",
                    F.coalesce(F.size(F.array_distinct(F.flatten(places))), F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), "hits"))


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
