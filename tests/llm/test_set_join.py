"""Groups of near copies against all pairs compared one by one, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from gradeworks.llm.components import connected_components
from gradeworks.llm.set_join import keep_one_of_each, near_copies
from gradeworks.session import materialize


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                group[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), doc), doc)
    return sorted((doc, len(sets[i]), least[root(i)]) for i, (doc, _) in enumerate(rows))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr("gradeworks.llm.set_join.SLICE_BYTES", 20_000)
    monkeypatch.setattr("gradeworks.llm.set_join.BUCKET_BYTES", 40_000)
    rng = random.Random(seed)
    rows = []
    for base in range(6):
        words = [f"W{rng.randrange(400)}" for _ in range(rng.choice([6, 40, 150]))]
        for _ in range(40):
            words = list(words) if rng.random() < 0.7 else words
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
            rows.append((len(rows) * 2, " ".join(words)))
    rows += [(901, None), (902, ""), (903, "a b"), (904, "A  b"), (905, "a b c d e"), rows[0], (2, rows[70][1])]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, id int").repartition(4)
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_copies(docs).collect())
    assert got == brute_force(rows)
    assert 6 < len({r[2] for r in got}) < len(rows) - 20


def test_signatures_stay_out_of_the_join_of_places(spark, monkeypatch):
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return materialize(df, name)

    monkeypatch.setattr("gradeworks.llm.set_join.materialize", noted)
    near_copies(spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e g")], "doc_id long, text string"))
    joins = [plan for plan in plans if "reached" in plan]
    assert joins and not any("signature" in plan for plan in joins)


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_of_each_group_stays_whatever_its_doc_id(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(40)) for name in "pqrs")
    rows = [(None, one), (None, two), (None, two + " end"), (7, three), (7, four), (7, four), (8, three), (9, one + " end"),
            (None, None), (None, ""), (7, " \n"), (7, " \n")]
    docs = spark.createDataFrame([(text, doc, 1) for doc, text in rows], "text string, doc_id long, more int").repartition(3)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    got = [(r.doc_id, r.text) for r in kept.collect()]
    assert sum(r in got for r in rows[1:3]) == 1
    assert sorted(map(str, (r for r in got if r not in rows[1:3]))) == sorted(map(str, [rows[0], *rows[3:5], *rows[8:]]))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 30)] + [(7, 7), (200, 190), (300, 300)]
    random.Random(1).shuffle(edges)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 30)}, 190: 190, 200: 190}
