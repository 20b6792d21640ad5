"""Repeated lines against brute force; held-out accuracy of the quality classifier."""

from __future__ import annotations

import os
import random

from gradeworks.llm.line_repeats import remove_repeated_lines
from gradeworks.llm.quality import fit_quality, quality_job, score_quality


def test_lines_removed_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choice(["a", "b", "c d", "", " "]) + str(rng.randrange(3)) * (rng.random() < 0.9)
                          for _ in range(rng.randrange(12)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "\n\n\n\n"), (103, "one\ntwo"), rows[4], (None, "x\ny\nz"), (104, "x\ny\nz\nq"),
             (105, "one\n \ntwo"), (106, "one"), (107, "one\ntwo\nthree"), (108, "\none")]
    seen, expected = set(), {}
    for doc, text in sorted(set(rows), key=lambda r: -1 if r[0] is None else r[0]):
        lines = (text or "").split("\n")
        full = [i for i, line in enumerate(lines) if line.strip(" ")]
        gone = set()
        for i in range(max(len(full) - 2, min(len(full), 1))):
            window = tuple(lines[j] for j in full[i: i + 3])
            if window in seen:
                gone.update(full[i: i + 3])
            seen.add(window)
        expected[doc] = (len(full), len(gone), "\n".join(x for i, x in enumerate(lines) if i not in gone))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, rest int").repartition(4)
    got = remove_repeated_lines(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in got} == expected
    assert [expected[doc][1] for doc in (103, 105, 106, 107, 108)] == [0, 2, 0, 0, 1]


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = quality_job(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    for label in (0, 1):
        own = [r.predicted == label for r in rows if r.quality == label]
        assert len(own) > 50 and sum(own) / len(own) > 0.95


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (1, "", None), (None, "a b", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 0)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in score_quality(docs, fit_quality(docs, labels)).collect())
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}
