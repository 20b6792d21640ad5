"""Find stretches of a text that repeat a group of words over and over.

A run of period q holds, within its first q words, a block that occurs again q
words later.  Blocks have lengths of powers of two and lie on a grid; each is
looked up in the window behind it that its length allows for.  Its occurrences
are a range of the suffix array, in which a wavelet tree finds those within the
window.  A block that repeats within itself belongs to a progression of
occurrences, which is one run and is skipped as a whole.  What is left gives
candidate periods, and every candidate is extended to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeworks.llm.arrays import hashes, mixed, rolled, sliced, spans, text_bytes, word_table, words_of
from gradeworks.llm.suffixes import WaveletTree, common_length, factor_ranks

SLICE_BYTES = 2 << 20
TABLE = word_table(lower=False)
LEAST = 12  # words in a run
FIRST_LEVEL = 2


def _grids(size: int) -> Iterator[tuple[int, int, int, int]]:
    """Level, distance of blocks, least and greatest period of each grid.

    Words i and i + q agree for at least max(LEAST - q, q) places of a run.  For
    every period of a grid, so many places hold a whole block of it.
    """
    yield FIRST_LEVEL, LEAST // 2 + 1 - (1 << FIRST_LEVEL), 1, (4 << FIRST_LEVEL) - 2
    level = FIRST_LEVEL + 1
    while (2 << level) - 1 <= size // 2:
        yield level, 1 << level, (2 << level) - 1, (4 << level) - 2
        level += 1


def find_runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, sorted by start and period.

    ``codes`` starts and ends with a code of its own, as does each part that no
    run may leave.
    """
    ranks = factor_ranks(codes)
    size = len(codes)
    suffixes = np.argsort(ranks[-1])
    tree = WaveletTree(suffixes)
    found = []
    for level, step, least, most in _grids(size):
        if level >= len(ranks):
            break  # no two blocks of this length are equal
        own = ranks[level]
        ends = np.cumsum(np.bincount(own))
        block = np.arange(0, size, step)
        high = ends[own[block]]
        low = np.append(0, ends)[own[block]]
        block, low, high = (x[high - low > 1] for x in (block, low, high))
        after = tree.successor(low, high, block + 1)
        block, low, high, after = (x[after >= 0] for x in (block, low, high, after))
        # Occurrences that overlap make a run of their own; all of the block's within it are skipped.
        inner = after - block <= (1 << level) // 2
        start = block + least
        end = after[inner] + common_length(ranks, block[inner], after[inner], True)
        found.append((block[inner], after[inner] - block[inner]))
        start[inner] = np.maximum(start[inner], end - (1 << level) + 1)
        query, place = tree.between(low, high, start, block + most)
        found.append((block[query], place - block[query]))
    place, period = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
    start = place - common_length(ranks, place, place + period, False)
    end = place + period + common_length(ranks, place, place + period, True)
    long = end - start >= np.maximum(LEAST, 2 * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # The same stretch with a multiple of its period is no other run.
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _may_repeat(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which texts hold some ``LEAST // 2`` consecutive words twice, as all with a run do."""
    width = LEAST // 2
    count = np.maximum(np.diff(first) - width + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    key = mixed(rolled(codes, width)[spans(first[:-1], count)] + mixed(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key)
    same = np.flatnonzero(key[order][1:] == key[order][:-1])
    return np.bincount(text[order[same]], minlength=len(count)) > 0


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find each text's runs and remove their repetitions.

    A run is a stretch of at least 12 words, and of at least two periods, in
    which words ``period`` apart are equal; ``period`` is the smallest such
    number and no neighbouring word extends the run.  Returns ``doc_id``,
    ``n_words``, ``runs`` (an array of start, length and period, in this order)
    and ``collapsed``, the words outside of runs and in each run's first period,
    joined by one blank.

    A missing text has no words.  Texts are judged one by one, so repeated rows and
    ids make no difference.  A text is worked on whole, with about 200 bytes
    of memory a word if it has repetitions.  Other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sliced(batches, SLICE_BYTES):
            words = words_of(*text_bytes(table.column("text")), TABLE)
            code, known = words.coded()
            chosen = np.flatnonzero(_may_repeat(hashes(known)[code], words.first))
            count = np.diff(words.first)[chosen]
            # The chosen texts in one sequence, with a code of its own before and after each.
            begin = np.cumsum(count + 1) - count
            joined = np.arange(int(count.sum()) + len(chosen) + 1) + len(known)
            joined[spans(begin, count)] = code[spans(words.first[chosen], count)]
            start, end, period = find_runs(joined) if len(chosen) else (np.zeros(0, np.int64),) * 3
            own = np.searchsorted(begin, start, "right") - 1
            shift = words.first[chosen][own] - begin[own] if len(chosen) else own
            text = chosen[own] if len(chosen) else own

            change = np.zeros(len(code) + 1, np.int64)
            np.add.at(change, start + period + shift, 1)
            np.add.at(change, end + shift, -1)
            gone = np.cumsum(change[:-1]) > 0
            spaced, at = words.spaced()
            left = spaced[np.repeat(~gone, np.diff(at))].tobytes()
            ends = np.append(0, np.cumsum(np.where(gone, 0, np.diff(at))))[words.first].tolist()
            runs = pa.StructArray.from_arrays(
                [pa.array(x.astype(np.int64)) for x in (start + shift - words.first[text], end - start, period)],
                ["start", "length", "period"])
            offsets = np.searchsorted(text, np.arange(len(table) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                table.column("doc_id").combine_chunks(), pa.array(np.diff(words.first)),
                pa.ListArray.from_arrays(pa.array(offsets), runs),
                pa.array([left[a:max(a, b - 1)].decode() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string()),
            ], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def summarised_runs(docs: DataFrame) -> DataFrame:
    """Each text's number of runs, its longest run, and hashes of all runs and of the collapsed text.

    Of several longest runs the first counts, then the one with the smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    best = periodic_runs(docs).withColumn("best", longest)
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.col2")).alias("start"), "best.length",
        (-F.col("best.col3")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.col3")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
