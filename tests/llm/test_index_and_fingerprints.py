"""Phrase search and contamination against brute force; fingerprints of edited texts."""

from __future__ import annotations

import hashlib
import random
import re

from gradeworks.llm.fingerprints import compare_neighbours
from gradeworks.llm.phrase_index import build_index, contamination, find_phrases

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("gradeworks.llm.phrase_index.SHARD_BYTES", 3000)
    rng = random.Random(5)
    items = [(i, " ".join(rng.choice(["The", "of", "é", "x1", "rare%d" % rng.randrange(9)])
                          for _ in range(rng.choice([0, 3, 9, 10, 14, 40])))) for i in range(30)]
    items += [(3, None), (None, "only me"), (31, items[4][1]), (32, "...")]
    docs = []
    for i in range(120):
        parts = [rng.choice([", ", " ", "\n"]).join(words(rng.choice(items)[1])[rng.randrange(3):]) for _ in range(rng.randrange(4))]
        docs.append((i, " -- ".join([*parts, "filler %d" % i])))
    docs += [(200, None), (201, ""), docs[3], (5, "the of"), (None, docs[9][1])]
    windows: dict[tuple, set] = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9)):
            if own:
                windows.setdefault(tuple(own[i: i + 10]), set()).add("" if item is None else str(item))
    expected = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i: i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        expected.append((doc, len(own), len(hit), len(found), sorted(found)))
    got = contamination(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, words int").repartition(3),
                        spark.createDataFrame(items, "item_id long, text string")).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r.n_items, r.item_ids) for r in got], key=key) == sorted(expected, key=key)
    assert sum(e[2] > 0 for e in expected) > 50


def test_near_words(spark):
    docs = spark.createDataFrame([(1, "a x b y c"), (2, "c a b"), (3, "a b"), (4, "c"), (5, "b z z z a c a")],
                                 "doc_id long, text string").coalesce(1)
    index = build_index(docs)
    asked = spark.createDataFrame([("a b c",), ("",), (None,)], "phrase string")
    found = find_phrases(index, asked, span=4).collect()
    assert {(r.doc, r.start, r.length) for r in found} == {(1, 0, 3)}
    assert {(r.doc, r.start, r.length) for r in find_phrases(index, asked, span=6).collect()} == {
        (0, 0, 5), (1, 0, 3), (4, 0, 6)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination(docs, items).count() == 0
    assert contamination(spark.createDataFrame([(1, "a b")], docs.schema), items).first().n_hit == 0
    assert compare_neighbours(docs).count() == 0


def test_fingerprints_follow_the_edits(spark, monkeypatch):
    monkeypatch.setattr("gradeworks.llm.fingerprints.BUCKET_BYTES", 20_000)
    monkeypatch.setattr("gradeworks.llm.fingerprints.SLICE_BYTES", 5000)
    rng = random.Random(7)
    texts = {i: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randrange(1, 9)))
                         for _ in range(rng.randrange(200, 900))) for i in range(40)}
    texts |= {50: None, 51: "", 52: "ab", 53: "short text of a few words", 54: texts[2]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    rows = {r.doc_id: r for r in compare_neighbours(docs).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(rows) == sorted(texts)
    for i, doc in enumerate(order):
        own, after = texts[doc] or "", texts[order[(i + 1) % len(order)]] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + after[:half]
        assert rows[doc].n_chars == len(own)
        assert rows[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if doc < 40:
            assert rows[doc].near_edited > 0.25 and (rows[doc].near_next < 0.1 or doc == 0)
    assert rows[54].fingerprint == rows[2].fingerprint != rows[3].fingerprint


def test_a_single_document_is_its_own_next(spark):
    row = compare_neighbours(spark.createDataFrame([(1, "some words " * 40)], "doc_id long, text string")).first()
    assert row.near_next == 1.0
