"""Tool calls linked to results; the calls are made up for the test."""

from __future__ import annotations

import json
import random

from gradeworks.llm.tool_calls import call_depths, link_tool_calls

CALLS = "conv_id long, position long, call_id string, after string, tool string, arguments string"
RESULTS = "conv_id long, position long, call_id string, content string"
SCHEMAS = "tool string, name string, type string, required boolean"


def all_rows(spark, calls, results):
    schemas = spark.createDataFrame([("add", "x", "number", True), ("add", "note", "string", False)], SCHEMAS)
    return link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), schemas).collect()


def linked(spark, calls, results):
    rows = [r for r in all_rows(spark, calls, results) if not {"not linked", "no identifier"} & set(r.errors)]
    assert len({(r.conv_id, r.call_id) for r in rows}) == len(rows)
    return {r.call_id: r for r in rows}


def test_calls_are_linked_validated_and_canonical(spark):
    calls = [(1, 5, "a", "b", "add", '{"x": 1,  "note": "é"}'), (1, 6, "b", None, "add", '{"note": 3, "z": {"q": 1, "b": [2, null]}}'),
             (1, 7, "c", "gone", "add", "{x"), (1, 8, "d", None, "sub", "{}"), (1, 9, "e", None, "add", "[1]"),
             (1, 9, "e", None, "add", "[2]"), (1, 10, "f", "f", "add", '{"x": 2.5}'), (1, 11, None, None, "add", "{}"),
             (1, 12, "g", None, None, None)]
    results = [(1, 8, "a", "one"), (1, 9, "a", "two"), (1, 1, "d", None), (1, 3, "z", "lost"), (2, 3, "b", "other"), (None, 1, "a", "x")]
    got = linked(spark, calls, results[:4])
    assert {k: r.errors for k, r in got.items()} == {
        "a": ["repeated result"], "b": ["no result", "missing x", "unknown z", "wrong type note"],
        "c": ["no result", "arguments are not JSON"], "d": ["result before call", "unknown tool"],
        "e": ["no result", "repeated call", "arguments are not an object"], "f": ["no result", "ring of calls"],
        "g": ["no result", "arguments are not JSON"], "z": ["no call"]}
    assert got["b"].arguments == '{"note":3,"z":{"b":[2,null],"q":1}}'
    assert got["a"].result == "one" and (got["a"].depth, got["b"].depth, got["f"].depth) == (1, 0, None)
    assert json.loads(got["a"].message) == {"arguments": {"note": "é", "x": 1}, "id": "a", "name": "add", "result": "one"}


def test_rows_that_cannot_be_linked_keep_their_content(spark):
    calls = [(1, 1, "a", None, "add", '{"x":1}'), (1, 3, "a", None, "add", '{"x":2}'), (1, 3, "a", None, "add", '{"x":2}'),
             (1, 5, "b", None, "add", '{"x":3}'), (1, 5, "b", None, "add", '{"x":3}'),
             (1, 7, None, "a", "add", '{"x":"4"}'), (None, 7, "a", None, "add", '{"x":5}')]
    results = [(1, 2, "a", "one"), (1, 4, "a", "two"), (1, 9, None, "three"), (None, None, None, None)]
    got = [(r.conv_id, r.call_id, r.position, r.arguments, r.result, r.errors) for r in all_rows(spark, calls, results)]
    again, alone = ["repeated call", "not linked"], ["no identifier"]
    assert sorted(got, key=str) == sorted([
        (1, "a", 1, '{"x":1}', "one", ["repeated call", "repeated result"]), (1, "a", 3, '{"x":2}', None, again),
        (1, "a", 3, '{"x":2}', None, again), (1, "a", 4, None, "two", ["repeated result", "not linked"]),
        (1, "b", 5, '{"x":3}', None, ["no result", "repeated call"]), (1, "b", 5, '{"x":3}', None, again),
        (1, None, 7, '{"x":"4"}', None, [*alone, "wrong type x"]), (None, "a", 7, '{"x":5}', None, alone),
        (1, None, 9, None, "three", alone), (None, None, None, None, None, alone)], key=str)


def test_long_chains(spark):
    calls = [(1, 100 - i, str(i), str(i - 1), "add", "{}") for i in range(40)]
    depths = {r.call_id: r.depth for r in call_depths(spark.createDataFrame(calls, CALLS)).collect()}
    assert depths == {str(i): i for i in range(40)}


def longest_chains(edges, names):
    """Depth by repeated passes over all edges; null for rings and what builds on them."""
    depths = {}
    for _ in names:
        for name in names:
            back = edges[name] & set(names)
            if name not in depths and back <= depths.keys():
                depths[name] = 1 + max(depths[b] for b in back) if back else 0
    return {name: depths.get(name) for name in names}


def test_calls_that_build_on_several_others(spark):
    pick = random.Random(2)
    names = [str(i) for i in range(40)]
    edges = {name: {str(pick.randrange(int(name))) for _ in range(pick.choice([0, 1, 1, 1, 2, 3]))} if name != "0" else set()
             for name in names}
    edges["7"].add("gone")
    edges["20"].add("30")
    edges["30"].add("20")
    calls = [(1, 0, name, min(edges[name], default=None), "add", "{}") for name in names] + [(2, 0, "0", None, "add", "{}")]
    uses = [(1, name, after) for name in names for after in edges[name]] + [(1, "gone", "1"), (2, "0", "1"), (None, "3", None)]
    got = call_depths(spark.createDataFrame(calls, CALLS), spark.createDataFrame(uses, "conv_id long, call_id string, after string"))
    want = {(1, name): depth for name, depth in longest_chains(edges, names).items()} | {(2, "0"): 0}
    assert {(r.conv_id, r.call_id): r.depth for r in got.collect()} == want
    assert None in want.values() and max(d for d in want.values() if d) > 3


def test_empty_tables(spark):
    assert linked(spark, [], []) == {}
