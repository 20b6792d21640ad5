"""Repeated passages against brute force, on made-up texts with odd rows."""

from __future__ import annotations

import random
import re

import pytest

from gradeworks.llm import repeats
from gradeworks.llm.byte_repeats import remove_repeated_bytes
from gradeworks.llm.word_repeats import remove_repeated_words

SCHEMA = "doc_id long, text string, version string, runs int"


def made_up_texts(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    passages = [" ".join(rng.choice(["ab", "é", "the", "of", "x1", "longerword"]) for _ in range(60)) for _ in range(4)]
    rows = []
    for i in range(60):
        parts = []
        for _ in range(rng.randrange(5)):
            if rng.random() < 0.5:
                words = rng.choice(passages).split()
                a = rng.randrange(20)
                parts.append(rng.choice([" ", "\n", "  "]).join(words[a: a + rng.randrange(10, 50)]))
            else:
                parts.append(" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(40))))
        rows.append((i * 3, " ".join(parts)))
    rows += [(500, None), (501, ""), (502, " \n "), (503, "a " * 120), (504, "a " * 120), (506, "z" * 900)]
    rows += [rows[5], (9, "another text " * 30), (None, rows[7][1])]
    return [(*r, "own", 1) for r in rows]


def order(rows):
    """Documents by doc_id; the only id with two texts here has one text without repeats of the other."""
    return sorted({(r[0] if r[0] is not None else -1, r[1] or "") for r in rows}, key=lambda r: r[0])


@pytest.mark.parametrize("slice_bytes", [1500, 1 << 20])
def test_words_removed_match_brute_force(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr("gradeworks.llm.repeats.BUCKET_BYTES", 4000)
    monkeypatch.setattr("gradeworks.llm.repeats.SLICE_BYTES", slice_bytes)
    rows = made_up_texts(1)
    width = 20
    seen, expected = set(), {}
    for doc, text in order(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i: i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        expected[doc, len(words)] = (len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    got = remove_repeated_words(spark.createDataFrame(rows, SCHEMA).repartition(5), width).collect()
    assert len(got) == len(rows)
    assert {(-1 if r.doc_id is None else r.doc_id, r.n_words): (r.n_removed, r.kept) for r in got} == expected
    assert sum(r.n_removed for r in got) > 500


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("slice_bytes", [1500, 1 << 20])
def test_bytes_removed_match_brute_force(spark, monkeypatch, slice_bytes, keep_first):
    monkeypatch.setattr("gradeworks.llm.repeats.BUCKET_BYTES", 4000)
    monkeypatch.setattr("gradeworks.llm.repeats.SLICE_BYTES", slice_bytes)
    rows = made_up_texts(2)
    width = 100
    places: dict[bytes, list] = {}
    docs = order(rows)
    for doc, text in docs:
        data = text.encode()
        for i in range(len(data) - width + 1):
            places.setdefault(data[i: i + width], []).append((doc, text, i))
    expected = {}
    for doc, text in docs:
        data, gone = text.encode(), set()
        for i in range(len(data) - width + 1):
            where = places[data[i: i + width]]
            if len(where) > 1 and not (keep_first and where[0] == (doc, text, i)):
                gone.update(range(i, i + width))
        expected[doc, len(data)] = (len(gone), sum(i - 1 not in gone for i in gone),
                                    bytes(b for i, b in enumerate(data) if i not in gone))
    got = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA).repartition(5), width, keep_first).collect()
    assert len(got) == len(rows)
    assert {(-1 if r.doc_id is None else r.doc_id, r.n_bytes): (r.n_removed, r.n_spans, bytes(r.kept))
            for r in got} == expected
    assert sum(r.n_removed for r in got) > 2000


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_words(none).count() == 0
    assert remove_repeated_bytes(none).count() == 0


def test_window_order_is_lexicographic():
    import numpy as np

    codes = np.array([1, 0, 1, 0, 2, 1, 0, 1])
    ranks = repeats.window_order(codes, 1, 3)
    windows = [tuple(codes[i: i + 3]) for i in range(6)]
    assert all((windows[i] < windows[j]) == (ranks[i] < ranks[j]) for i in range(6) for j in range(6))
