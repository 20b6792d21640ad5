"""Quality rules for texts, applied so that cheap and strict rules spare the others their work.

Each rule's cost and the share of texts that it rejects are measured on a sample.
Rules then run in the order of rejection per cost, each on the texts that all
rules before it passed.  The order changes only the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks.llm.arrays import Words, hashes, mixed, rolled, sliced, spans, text_bytes, word_table, words_of

SLICE_BYTES = 2 << 20
SAMPLE_TEXTS = 200  # of each partition
TABLE = word_table(lower=False)
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
BLANK = np.frombuffer(TABLE, np.uint8) == 0x20
LETTER = np.array([chr(b).isalpha() or b > 127 for b in range(256)])


class Rule(NamedTuple):
    """``rejects`` says for each text of a column whether the rule rejects it."""

    name: str
    rejects: Callable[[pa.Array], np.ndarray]


def per_text(marked: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    return np.diff(np.append(0, np.cumsum(marked))[at])


def _words(texts: pa.Array) -> Words:
    return words_of(*text_bytes(texts), TABLE)


def _repeated(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which codes occur again in their text, and which occurred before."""
    key = mixed(codes + mixed(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again, before = np.zeros(len(key), bool), np.zeros(len(key), bool)
    before[order[1:]] = same
    again[order] = np.append(same, False)[: len(key)] | before[order]
    return again, before


def repeated_words(words: Words, width: int = 5) -> np.ndarray:
    """For each text, the words in windows of ``width`` words that it holds more than once."""
    code, known = words.coded()
    count = np.maximum(np.diff(words.first) - width + 1, 0)
    starts = spans(words.first[:-1], count)
    again, _ = _repeated(rolled(hashes(known)[code], width)[starts], np.repeat(np.arange(len(count)), count))
    change = np.zeros(len(code) + 1, np.int64)
    change[starts[again]] += 1
    change[starts[again] + width] -= 1
    return per_text(np.cumsum(change[:-1]) > 0, words.first)


def repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its lines with a word, and how many of these equal an earlier one."""
    data, at = text_bytes(texts)
    breaks = data == 0x0A
    start = np.append(True, breaks)[: len(data)]
    start[at[:-1][at[:-1] < len(data)]] = True
    begin = np.flatnonzero(start)
    end = np.append(begin[1:], len(data))
    end -= breaks[end - 1]
    solid = np.append(0, np.cumsum(~BLANK[data]))
    full = solid[end] > solid[begin]
    begin, end = begin[full], end[full]
    text = np.searchsorted(at, begin, "right") - 1
    raw = data.tobytes()
    lines = pa.array([raw[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.large_binary())
    _, before = _repeated(hashes(lines), text)
    number = len(at) - 1
    return np.bincount(text, minlength=number), np.bincount(text[before], minlength=number)


def many_symbols(texts: pa.Array, percent: int = 10) -> np.ndarray:
    """More symbols than ``percent`` of 100 words."""
    data, at = text_bytes(texts)
    solid = ~BLANK[data]
    starts = solid & ~np.append(False, solid)[: len(data)]
    edges = at[:-1][at[:-1] < len(data)]
    starts[edges] = solid[edges]
    return 100 * per_text(SYMBOLS[data], at) > percent * per_text(starts, at)


def few_letters(texts: pa.Array, percent: int = 40) -> np.ndarray:
    """Letters make up less than ``percent`` of 100 bytes that are not blank."""
    data, at = text_bytes(texts)
    return 100 * per_text(LETTER[data], at) < percent * per_text(~BLANK[data], at)


def odd_word_length(texts: pa.Array, least: int = 2, most: int = 15) -> np.ndarray:
    """Words have fewer than ``least`` or more than ``most`` characters on average."""
    words = _words(texts)
    count = np.diff(words.first)
    chars = per_text((words.letters & 0xC0) != 0x80, words.at[words.first])
    return (chars < least * count) | (chars > most * count)


def few_distinct_words(texts: pa.Array, least: int = 8) -> np.ndarray:
    """A text of ten words or more uses fewer than ``least`` different ones."""
    words = _words(texts)
    code, _ = words.coded()
    count = np.diff(words.first)
    _, before = _repeated(code.astype(np.uint64), np.repeat(np.arange(len(count)), count))
    return (count >= 10) & (per_text(~before, words.first) < least)


def many_repeated_lines(texts: pa.Array, percent: int = 30) -> np.ndarray:
    """More than ``percent`` of 100 lines equal an earlier one."""
    lines, before = repeated_lines(texts)
    return 100 * before > percent * lines


RULES = (Rule("many symbols", many_symbols), Rule("few letters", few_letters),
         Rule("odd word length", odd_word_length), Rule("few distinct words", few_distinct_words),
         Rule("many repeated lines", many_repeated_lines))


def in_best_order(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_texts: int = SAMPLE_TEXTS) -> list[Rule]:
    """The rules by rejected texts per second, measured on the first ``sample_texts`` of each partition."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if b.num_rows), None)
        if batch is not None:
            texts = next(iter(sliced(iter([batch.slice(0, sample_texts)]), SLICE_BYTES))).column("text")
            rows = []
            for rule in rules:
                start = time.perf_counter()
                rejected = int(rule.rejects(texts).sum())
                rows.append((rule.name, time.perf_counter() - start, rejected))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["name", "seconds", "rejected"])

    figures = {r["name"]: r for r in docs.select("text").mapInArrow(measure, "name string, seconds double, rejected long")
               .groupBy("name").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()}
    return sorted(rules, key=lambda rule: -(figures[rule.name].rejected + 0.5) / figures[rule.name].seconds
                  if rule.name in figures else 0)


def passes(texts: pa.Array, rules: Sequence[Rule]) -> np.ndarray:
    """Which texts pass all rules; each rule sees only those that passed the ones before."""
    left = np.arange(len(texts))
    for rule in rules:
        if not len(left):
            break
        left = left[~rule.rejects(texts.take(pa.array(left)))]
    return np.isin(np.arange(len(texts)), left)


def check_texts(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Count each text's words and repetition, and say whether it is fit for training.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines that equal an earlier one),
    ``n_repeat_words`` (words in five-word windows that the text repeats),
    ``base_failed`` and ``kept`` for each row.  A text fails the base test with
    fewer than ten words or more than a fifth of them repeated; ``rules`` judge
    the others.

    A missing text has no words and fails.  Rows are judged one by one, so those
    with one doc_id or text make no difference to each other.  A text is worked
    on whole, however long.  Other columns are ignored.
    """
    rules = in_best_order(docs, rules)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sliced(batches, SLICE_BYTES):
            texts = table.column("text").combine_chunks()
            data, at = text_bytes(texts)
            words = words_of(data, at, TABLE)
            count, repeated = np.diff(words.first), repeated_words(words)
            failed = (count < 10) | (100 * repeated > 20 * count)
            kept = ~failed
            kept[kept] = passes(texts.filter(pa.array(~failed)), rules)
            yield pa.RecordBatch.from_arrays([
                table.column("doc_id").combine_chunks(), pa.array(count),
                pa.array(per_text((words.letters & 0xC0) != 0x80, words.at[words.first])),
                pa.array(per_text(SYMBOLS[data], at)), pa.array(repeated_lines(texts)[1]), pa.array(repeated),
                pa.array(failed), pa.array(kept),
            ], ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        check, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, kept boolean")


def rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word and repetition counts, and whether it passes the quality rules."""
    return check_texts(spark.read.parquet(f"{folder}/documents.parquet"))
