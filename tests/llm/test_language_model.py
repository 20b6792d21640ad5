"""Counts and base scores against plain Python; the mixture against the base on held-out texts."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from gradeworks.llm.language_model import _rows, score_texts, text_scores_job


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_scores_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr("gradeworks.llm.language_model.BLOCK_BYTES", 2000)
    monkeypatch.setattr("gradeworks.llm.language_model.BUCKET_BYTES", 4000)
    rng = random.Random(4)
    rows = []
    for i in range(200):
        word, text = 0, []
        for _ in range(rng.randrange(40)):
            word = (word * 7 + rng.randrange(3)) % 50
            text.append(f"{'W' if rng.random() < 0.2 else 'w'}{word}")
        rows.append((i, " ".join(text), i % 5 != 1))
    rows += [(300, None, True), (301, "", False), (302, "never seen", None), (None, "w1 w2", False), rows[3]]
    counts = Counter(t for _, text, trains in rows if trains for t in tokens(text))
    total, known = sum(counts.values()), len(counts)
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string, trains boolean").repartition(3)).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + .5) / (total + .5 * (known + 1))) for t in own))
    held = [r for r in got if not r.trains]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert all(r.score < 0 for r in got)


def test_mixture_beats_single_words_on_held_out_texts(spark, data_root):
    rows = text_scores_job(spark, os.path.join(data_root, "sf0.01")).where("held_out").collect()
    assert len(rows) > 100 and sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_empty_and_untrained(spark):
    schema = "doc_id long, text string, trains boolean"
    assert score_texts(spark.createDataFrame([], schema)).count() == 0
    row = score_texts(spark.createDataFrame([(1, "a b", False)], schema)).first()
    assert row.score == row.base_score == 0


def test_blocks_are_read_one_at_a_time():
    batch = pa.RecordBatch.from_pydict({"texts": [bytes(1 << 20)] * 16})
    tracemalloc.start()
    sizes = list(map(lambda row: len(row["texts"]), _rows(iter([batch]))))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [1 << 20] * 16 and peak < 4 << 20
