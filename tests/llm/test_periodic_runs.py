"""Runs of repeated words against a search over all periods, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from gradeworks.llm.periodic_runs import periodic_runs, summarised_runs
from gradeworks.llm.suffixes import WaveletTree


def all_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        begin = None
        for i, equal in enumerate(same):
            if equal and begin is None:
                begin = i
            if not equal and begin is not None:
                if i + q - begin >= max(12, 2 * q):
                    found.setdefault((begin, i + q - begin), q)
                begin = None
    return sorted((start, length, q) for (start, length), q in found.items())


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(seed):
    rng = random.Random(seed)
    texts = [None, "", " \n ", "one", "a " * 11, "a " * 12, "a " * 500, "a b " * 6, "a b c d e f " * 2, "a b c d e f g " * 2]
    for n in (5, 40, 300):
        for _ in range(60):
            letters = "ab" if rng.random() < 0.3 else "abcdefghij" if rng.random() < 0.5 else [f"w{i}" for i in range(99)]
            words = [rng.choice(letters) for _ in range(rng.randrange(n))]
            for _ in range(rng.randrange(4)):
                part = [rng.choice(letters) for _ in range(rng.choice([1, 2, 3, 5, 6, 7, 8, 14, 15, 16, 30, 31, 60]))]
                if rng.random() < 0.4:
                    part = part[:1] * rng.randrange(1, 40) + part
                at = rng.randrange(len(words) + 1)
                words[at:at] = (part * 9)[: rng.randrange(2 * len(part), 4 * len(part) + 9)]
            texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    texts.append(" ".join("a" * 50 + "b" + "a" * 200 + "b" + "a" * 50))
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_runs_match_brute_force(spark, seed):
    texts = made_up_texts(seed)
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "x y z " * 9, 2), (5, "a " * 12, 3), (5, "a " * 12, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    want = []
    for doc, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want.append((doc, len(words), all_runs(words), collapsed(words, all_runs(words))))
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    assert sum(len(r[2]) for r in got) > 200


def test_summary_names_the_first_longest_run(spark):
    text = "a b c " * 4 + "- " + "x y " * 6 + "+ q"
    rows = {r.doc_id: tuple(r)[1:] for r in summarised_runs(
        spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()}
    runs, left = "0,12,3\n13,12,2\n", "a b c - x y + q"
    assert rows[1] == (2, 0, 12, 3, 4000, *(hashlib.sha256(x.encode()).hexdigest() for x in (runs, left)))
    assert rows[2] == (0, None, None, None, None, *[hashlib.sha256(b"").hexdigest()] * 2)
    assert summarised_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_wavelet_tree_answers_like_a_scan():
    rng = np.random.default_rng(3)
    values = rng.permutation(300)
    tree = WaveletTree(values)
    low = rng.integers(0, 300, 500)
    high = np.minimum(low + rng.integers(0, 80, 500), 300)
    x = rng.integers(0, 520, 500)
    want = [min((v for v in values[a:b] if v >= y), default=-1) for a, b, y in zip(low, high, x, strict=True)]
    assert tree.successor(low, high, x).tolist() == want
    query, found = tree.between(low, high, x, x + 50)
    want = [(i, v) for i, (a, b, y) in enumerate(zip(low, high, x, strict=True)) for v in sorted(values[a:b]) if y <= v <= y + 50]
    assert list(zip(query.tolist(), found.tolist(), strict=True)) == want
