"""Texts with the middle last against a plain version, and back again, on made-up texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from gradeworks.llm.boundary_set import ArrayContainer, BitmapContainer, BoundarySet, RunContainer
from gradeworks.llm.fill_in_middle import fill_in_middle, restored_text


def rearranged(doc, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    code = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(code[i: i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    p, m, s = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc, len(tokens), "plain", None, None, text
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"
    return doc, len(tokens), form, len(p), len(m), output


def test_outputs_match_brute_force_and_give_the_text_back(spark):
    texts = [None, "", "a", " ", "<", "ab<S", "a <M> b", "word, another!\n", "éa日本𝔘b\x00c", "x" * 70_000,
             "日" * 70_000, "it is <P so>" * 9_000, "<<S<M" * 3]
    rows = [(i, texts[i % len(texts)], "x") for i in range(400)] + [(None, "no id here", "x"), (3, "a b", "x"), (3, "a b", "x")]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3))
    got = made.withColumn("back", restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, (tuple(r)[:-1] for r in got))) == sorted(repr(rearranged(d, t)) for d, t, _ in rows)
    assert sorted(r.back for r in got) == sorted(t or "" for _, t, _ in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_each_container_selects_its_members():
    rng = np.random.default_rng(1)
    sparse = np.flatnonzero(rng.random(1 << 16) < 0.01)
    dense = np.flatnonzero(rng.random(1 << 16) < 0.4) + (1 << 16)
    whole = np.arange(50_000) + (5 << 16)
    positions = np.concatenate([sparse, dense, whole])
    members = BoundarySet(positions)
    assert [type(c) for c in members.containers] == [ArrayContainer, BitmapContainer, RunContainer]
    asked = rng.permutation(len(positions))
    assert (members.select(asked) == positions[asked]).all()
    assert len(BoundarySet(positions[:0]).select(asked[:0])) == 0
