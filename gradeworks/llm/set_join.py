"""Join documents whose sets of word shingles are alike, and group them.

The join is exact.  Each set's shingles are put in one order for the whole
corpus, rarest first; two sets that are alike enough then share a shingle near
their starts, so only those go into an index.  Places in the index carry the
set's size and the shingle's position, which bound the overlap of two sets: a
pair that cannot be alike is dropped before its texts are compared.

In each index list one set, the pivot, is compared with all others.  The rest
follows from these answers: sets that are in one group need no comparison, and
for two others the overlaps with their pivot bound their own overlap, as do short
signatures of the sets.  Only what the bounds leave open is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from gradeworks.llm.arrays import (hashes, keyed, mixed, pack, rolled, sliced, spans, text_bytes, text_size,
                                   unpack, unpack_all, word_table, words_of)
from gradeworks.llm.components import connected_components
from gradeworks.session import materialize

SLICE_BYTES = 2 << 20
HELD_PLACES = 1 << 20
BUCKET_BYTES = 16 << 20
SKETCH_BITS = 21
SEGMENTS = 64
PAIRS_PER_BUCKET = 1000
CHALLENGES = 2
CHALLENGERS = 16
SMALL_PAIRS = 100_000  # up to here the list of texts to compare is sent to all tasks, at most 8 MB
TABLE = word_table(lower=True)
LISTS = "list long, size int, id long, n int, at int, pivot long, pivot_n int, pivot_at int"


class Sets(NamedTuple):
    """Distinct shingles of several texts, by text: set d is ``shingles[first[d]:first[d + 1]]``."""

    shingles: np.ndarray
    first: np.ndarray

    def ids(self) -> np.ndarray:
        """One number for each set, equal for equal sets."""
        total = np.append(np.uint64(0), np.cumsum(mixed(self.shingles)))
        return mixed(np.diff(total[self.first])).view(np.int64)

    def signatures(self) -> pa.ListArray:
        """For each set, the parities of its shingles' hashes in a table of two to four bits a shingle.

        Two signatures differ in no more bits than the sets have unshared shingles.
        """
        size = np.diff(self.first)
        words = 1 << np.ceil(np.log2(np.maximum(size / 32, 1))).astype(np.int64)
        start = np.append(0, np.cumsum(words))
        bit = mixed(self.shingles).view(np.int64) & np.repeat(64 * words - 1, size)
        odd = np.bincount(bit + np.repeat(64 * start[:-1], size), minlength=64 * start[-1]) & 1
        table = np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)
        return pa.ListArray.from_arrays(pa.array(start, pa.int32()), pa.array(table))


def shingle_sets(texts: pa.Array, width: int) -> Sets:
    """The distinct ``width``-word shingles of each text, or all its words if it has fewer."""
    words = words_of(*text_bytes(texts), TABLE)
    code, known = words.coded()
    own = rolled(hashes(known)[code], width)
    number = np.diff(words.first)
    for i in np.flatnonzero((number > 0) & (number < width)):
        a, b = words.first[i:i + 2]
        own[a] = rolled(np.append(hashes(known.take(pa.array(code[a:b]))), np.uint64(b - a)), int(b - a) + 1)[0]
    count = np.where(number >= width, number - width + 1, np.minimum(number, 1))
    text = np.repeat(np.arange(len(number)), count)
    own = own[spans(words.first[:-1], count)]
    order = np.lexsort((own, text))
    own, text = own[order], text[order]
    new = np.append(True, (own[1:] != own[:-1]) | (text[1:] != text[:-1]))[: len(own)]
    return Sets(own[new], np.searchsorted(text[new], np.arange(len(number) + 1)))


def _describe(docs: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """Each document's set id and size, and how often shingles occur, counted by hash in a fixed table."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.uint32)
        names = ["doc_id", "version", "id", "n", "signature", "segment", "counts"]
        for table in sliced(batches, SLICE_BYTES):
            sets = shingle_sets(table.column("text"), width)
            counts += np.bincount((sets.shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64),
                                  minlength=len(counts)).astype(np.uint32)
            rows = len(table)
            yield pa.RecordBatch.from_arrays([
                table.column("doc_id").combine_chunks(), table.column("version").combine_chunks(),
                pa.array(sets.ids()), pa.array(np.diff(sets.first)), sets.signatures(), pa.nulls(rows, pa.int32()),
                pa.nulls(rows, pa.binary())], names)
        yield pa.RecordBatch.from_arrays([
            pa.nulls(SEGMENTS, pa.int64()), pa.nulls(SEGMENTS, pa.int64()), pa.nulls(SEGMENTS, pa.int64()),
            pa.nulls(SEGMENTS, pa.int64()), pa.nulls(SEGMENTS, pa.list_(pa.int64())),
            pa.array(range(SEGMENTS), pa.int32()),
            pa.array([pack(part) for part in np.split(counts, SEGMENTS)], pa.binary())], names)

    def add(table: pa.Table) -> pa.Table:
        total = sum(unpack(blob, np.uint32)[0] for blob in table.column("counts").to_pylist())
        return pa.table({"segment": table.column("segment")[:1], "counts": pa.array([pack(total)], pa.binary())})

    written = materialize(docs.mapInArrow(
        describe, "doc_id long, version long, id long, n long, signature array<long>, segment int, counts binary"), "shingle-sets")
    parts = {r.segment: unpack(r.counts, np.uint32)[0]
             for r in written.where("segment is not null").select("segment", "counts")
             .groupBy("segment").applyInArrow(add, "segment int, counts binary").collect()}
    counts = np.concatenate([parts[i] for i in range(SEGMENTS)]) if parts else np.zeros(1 << SKETCH_BITS, np.uint32)
    return written.where("segment is null").select("doc_id", "version", "id", "n", "signature"), counts


def _index(docs: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """Lists of the sets that share a shingle near their starts, each with its pivot."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    buckets = max(1, text_size(docs) // BUCKET_BYTES)
    kinds = (np.uint64, np.int64, np.int32, np.int32)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for table in sliced(batches, SLICE_BYTES):
            sets = shingle_sets(table.column("text"), width)
            size = np.diff(sets.first)
            ids = sets.ids()
            text = np.repeat(np.arange(len(size)), size)
            seen = shared.value[(sets.shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
            token = sets.shingles[np.lexsort((sets.shingles, seen, text))]
            fresh = np.zeros(len(size), bool)
            fresh[np.unique(ids, return_index=True)[1]] = True
            prefix = np.where(fresh & (size > 0), size - -(-percent * size // 100) + 1, 0)
            where = spans(sets.first[:-1], prefix)
            owner = text[where]
            held.append((token[where], ids[owner], size[owner].astype(np.int32),
                         (where - sets.first[owner]).astype(np.int32)))
            if sum(len(places[0]) for places in held) > HELD_PLACES:
                yield dealt(held)
                held = []
        if held:
            yield dealt(held)

    def dealt(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        """The places by bucket; those of equal sets go once."""
        token, ids, n, at = (np.concatenate(x) for x in zip(*held, strict=True))
        bucket = (mixed(token) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((ids, token, bucket))
        token, ids, n, at, bucket = (x[order] for x in (token, ids, n, at, bucket))
        new = np.flatnonzero(np.append(True, (token[1:] != token[:-1]) | (ids[1:] != ids[:-1]))[: len(token)])
        parts = np.split(new, np.flatnonzero(np.diff(bucket[new])) + 1) if len(new) else []
        return pa.RecordBatch.from_arrays([
            pa.array([int(bucket[i[0]]) for i in parts], pa.int64()),
            pa.array([pack(token[i], ids[i], n[i], at[i]) for i in parts], pa.binary())], ["bucket", "places"])

    def gather(table: pa.Table) -> pa.Table:
        token, ids, n, at = unpack_all(table.column("places").to_pylist(), *kinds)
        order = np.lexsort((ids, n, at, token))
        token, ids, n, at = (x[order] for x in (token, ids, n, at))
        new = np.append(True, (token[1:] != token[:-1]) | (ids[1:] != ids[:-1]))
        token, ids, n, at = (x[new] for x in (token, ids, n, at))
        head = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
        size = np.diff(np.append(head, len(token)))
        long = np.repeat(size > 1, size)
        which = np.repeat(np.arange(len(head)), size)[long]
        # The set with the fewest rarer shingles is the pivot: it has the least of its own and is most central.
        pivot = head[which]
        return pa.table({"list": table.column("bucket")[0].as_py() << 32 | which, "size": size[which].astype(np.int32),
                         "id": ids[long], "n": n[long], "at": at[long],
                         "pivot": ids[pivot], "pivot_n": n[pivot], "pivot_at": at[pivot]})

    lists = docs.mapInArrow(place, "bucket long, places binary").groupBy("bucket").applyInArrow(gather, LISTS)
    return materialize(lists, "shingle-lists")


def _alike(overlap: Column, n: Column, m: Column, percent: int) -> Column:
    return overlap * (100 + percent) >= (n.cast("long") + m) * percent


def _may_be_alike(n: Column, at: Column, m: Column, to: Column, percent: int) -> Column:
    """Whether sizes and positions allow enough overlap if this is the first shingle that two sets share.

    Sets that are alike pass this in the list of that first shingle, so other lists may skip them.
    """
    return _alike(F.least(n - at, m - to), n, m, percent)


def _block(size: Column) -> Column:
    """Sets with sizes within about 15 percent share a block."""
    return F.floor(F.log(size.cast("double")) / F.log(F.lit(1.155))).cast("int")


def _reached_blocks(n: Column, at: Column, percent: int) -> Column:
    """The blocks that may hold a partner of the same or greater size for a shingle at place ``at``.

    What is left of the set from there on bounds the overlap, and with it the
    partner's size: the later the place, the fewer blocks are visited.
    """
    most = F.floor((n - at) * F.lit((100 + percent) / percent) + 1e-6) - n
    return F.when(most >= n, F.sequence(_block(n), _block(most))).otherwise(F.array().cast("array<int>"))


def _unlike_bits(one: Column, two: Column) -> Column:
    """In how many bits two signatures differ; one may be twice as long as the other."""
    def halved(signature: Column) -> Column:
        half = (F.size(signature) / 2).cast("int")
        return F.zip_with(F.slice(signature, F.lit(1), half), F.slice(signature, half + 1, half),
                          lambda a, b: a.bitwiseXOR(b))

    one, two = (F.when(F.size(a) > F.size(b), halved(a)).otherwise(a) for a, b in ((one, two), (two, one)))
    return F.aggregate(F.zip_with(one, two, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)


def _with_like_signatures(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose signatures allow enough overlap.

    Signatures are wide, so they join the few pairs that other bounds leave, not
    the many places of the index.
    """
    used = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    signatures = (sets.join(used, "id", "left_semi").groupBy("id").agg(F.any_value("signature").alias("signature")))
    one, two = (signatures.select(F.col("id").alias(s), F.col("signature").alias(f"{s}_signature")) for s in "ab")
    shared = (F.col("a_n").cast("long") + F.col("b_n") - _unlike_bits(F.col("a_signature"), F.col("b_signature"))) / 2
    return (pairs.join(one, "a").join(two, "b").where(_alike(shared, F.col("a_n"), F.col("b_n"), percent))
            .select(*pairs.columns))


def _compare(docs: DataFrame, sets: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """``pairs`` (a, b) of set ids with the overlap of their sets.

    Pairs with one first set meet in one bucket, or in several if they are
    many, and each text goes once to each bucket that needs it.
    """
    number = pairs.count()
    if not number:
        return pairs.withColumn("overlap", F.lit(0).cast("long"))
    buckets = max(1, number // PAIRS_PER_BUCKET)
    crowd = pairs.groupBy("a").agg(F.ceil(F.count("*") / PAIRS_PER_BUCKET).alias("parts"))
    dealt = pairs.join(crowd, "a").withColumn("bucket", F.pmod(
        F.xxhash64("a", F.pmod(F.xxhash64("b"), "parts")), F.lit(buckets)))
    one = sets.groupBy("id").agg(F.min(F.struct("doc_id", "version")).alias("own")).select("id", "own.*")
    used = dealt.select("bucket", F.col("a").alias("id")).union(dealt.select("bucket", "b")).distinct().join(one, "id")
    texts = docs.join(F.broadcast(used) if number <= SMALL_PAIRS else used, ["doc_id", "version"])

    def overlaps(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        sets = shingle_sets(texts.column("text"), width)
        at = {id: i for i, id in enumerate(texts.column("id").to_pylist())}

        def own(id: int) -> np.ndarray:
            return sets.shingles[sets.first[at[id]]:sets.first[at[id] + 1]]

        counts = []
        for a, b in zip(pairs.column("a").to_pylist(), pairs.column("b").to_pylist(), strict=True):
            one, two = own(a), own(b)
            counts.append(np.count_nonzero(one[np.minimum(np.searchsorted(one, two), len(one) - 1)] == two))
        return pairs.drop_columns(["part"]).append_column("overlap", pa.array(counts, pa.int64()))

    schema = StructType([*pairs.schema.fields]).add("overlap", LongType())
    found = (texts.select("bucket", "id", "text").groupBy("bucket")
             .cogroup(dealt.select(F.col("bucket").alias("part"), *pairs.columns).groupBy("part"))
             .applyInArrow(overlaps, schema))
    return materialize(found, "set-overlaps")


def _links(compared: DataFrame, percent: int) -> DataFrame:
    return compared.where(_alike(F.col("overlap"), F.col("a_n"), F.col("b_n"), percent)).select("a", "b")


def _join_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after further links."""
    if links.isEmpty():
        return groups
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def _with_groups(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The places of lists that hold sets of several groups, with each set's group."""
    placed = (lists.join(groups.select(F.col("node").alias("id"), "component"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    several = (placed.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low != high").select("list"))
    return placed.join(several, "list")


def near_copies(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard likeness of ``percent`` or more.

    A document's set holds its distinct ``width``-word shingles in lower case
    (A-Z), or all its words as one if it has fewer.  Documents are in one
    group if a chain of likenesses connects them.  Returns ``doc_id``,
    ``version``, ``n_shingles``, ``component_id`` (the group's smallest
    doc_id) and ``group_id`` (which no two groups share; null without words)
    for each row.

    Missing and empty texts have no shingles and are alone.  Rows with one
    doc_id and different texts are different documents; repeated rows have
    equal sets.  A missing doc_id counts as the smallest and is returned as
    missing.  Other columns are ignored.
    """
    docs = keyed(docs)
    sets, counts = _describe(docs, width)
    lists = _index(docs, counts, width, percent)
    n, at, m, to = (F.col(c) for c in ("n", "at", "pivot_n", "pivot_at"))
    pairs = materialize(lists.where((F.col("id") != F.col("pivot")) & _may_be_alike(n, at, m, to, percent))
                        .select(F.col("pivot").alias("a"), F.col("id").alias("b"), F.col("pivot_n").alias("a_n"),
                                F.col("n").alias("b_n")).distinct(), "set-pairs")
    answers = _compare(docs, sets, pairs, width)
    groups = connected_components(_links(answers, percent))

    # Sets that are unlike the pivot may be like others of its group: compare a few of these with them first.
    long_lists = lists.where("size > 2")
    for turn in range(CHALLENGES):
        placed = _with_groups(long_lists, groups)
        if turn == 0:
            # Groups only grow, so lists that one group fills are settled for good.
            placed = materialize(placed.select("list", "id", "n", "at", "pivot", "component"), "open-lists")
            long_lists = placed.drop("component")
        main = groups.select(F.col("node").alias("pivot"), F.col("component").alias("main"))
        choice = F.struct(F.col("component") != F.coalesce("main", "pivot"),
                          F.xxhash64("id", F.col("list") % CHALLENGERS, F.lit(turn)))
        heads = (placed.join(main, "pivot", "left").groupBy("list")
                 .agg(F.min_by(F.struct(F.col("id").alias("a"), F.col("n").alias("a_n"), F.col("at").alias("a_at"),
                                        F.col("component").alias("a_component")), choice).alias("head"))
                 .select("list", "head.*"))
        tried = materialize(
            placed.join(heads, "list").where(
                (F.col("component") != F.col("a_component"))
                & _may_be_alike(F.col("n"), F.col("at"), F.col("a_n"), F.col("a_at"), percent))
            .select("a", F.col("id").alias("b"), "a_n", F.col("n").alias("b_n")).distinct(), "set-pairs")
        groups = _join_groups(groups, _links(_compare(docs, sets, tried, width), percent))

    # What the answers leave open: sets of one list that are in different groups.
    placed = (_with_groups(long_lists.where("id != pivot"), groups)
              .join(answers.select(F.col("a").alias("pivot"), F.col("b").alias("id"), "overlap"), ["pivot", "id"], "left")
              .select("list", "id", "n", "at", "overlap", "component"))
    placed = materialize(placed, "open-places")
    # Lists are cut into blocks by size, and a set visits only those that may hold a partner.
    x = placed.withColumn("reached", F.explode(_reached_blocks(n, at, percent))).alias("x")
    y = placed.withColumn("block", _block(n)).alias("y")
    known = [F.col(f"{s}.overlap") for s in "xy"]
    size = [F.col(f"{s}.n") for s in "xy"]
    most = F.least(*known) + F.least(size[0] - known[0], size[1] - known[1])
    after = F.struct(size[1], F.col("y.id")) > F.struct(size[0], F.col("x.id"))
    close = (x.join(y, (F.col("x.list") == F.col("y.list")) & (F.col("x.reached") == F.col("y.block"))
                    & after & (F.col("x.component") != F.col("y.component"))
                    & _may_be_alike(size[0], F.col("x.at"), size[1], F.col("y.at"), percent)
                    & F.coalesce(_alike(most, *size, percent), F.lit(True)))
             .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), size[0].alias("a_n"), size[1].alias("b_n"))
             .distinct())
    still = materialize(_with_like_signatures(materialize(close, "close-pairs"), sets, percent), "open-pairs")
    groups = _join_groups(groups, _links(_compare(docs, sets, still, width), percent))

    grouped = (sets.join(groups.select(F.col("node").alias("id"), "component"), "id", "left")
               .withColumn("component", F.when(F.col("n") > 0, F.coalesce("component", "id"))))
    least = grouped.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    missing = F.lit(-2**63)
    return grouped.join(least, "component", "left").select(
        F.nullif("doc_id", missing).alias("doc_id"), "version", F.col("n").alias("n_shingles"),
        F.nullif(F.coalesce("component_id", "doc_id"), missing).alias("component_id"),
        F.col("component").alias("group_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with only the first document (by doc_id, then text hash) of each group of near copies.

    Rows without words all stay; other rows repeated as a whole stay once.
    """
    place = F.struct(F.coalesce("doc_id", F.lit(-2**63)).alias("doc_id"), "version")
    first = (near_copies(docs, width, percent).where("n_shingles > 0")
             .groupBy("group_id").agg(F.min(place).alias("first")).select("first.*"))
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = (keyed(docs.where(has_words), rest=True).join(first, ["doc_id", "version"])
            .dropDuplicates(["doc_id", "version", "text"]).select("rest.*", "text").select(*docs.columns))
    return kept.union(docs.where(~has_words))


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "n_shingles", "component_id")
