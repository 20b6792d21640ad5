"""Counts and verdicts of the quality rules against plain versions, on made-up texts."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa

from gradeworks.llm.rules import RULES, Rule, check_texts, in_best_order, passes

WORD = r"[^\x20\x09-\x0D]+"


def counted(doc, text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = len({i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(5)})
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            repeated, len(words) < 10 or 100 * repeated > 20 * len(words))


def accepted(text):
    words = re.findall(WORD, text)
    solid = "".join(words).encode()
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (100 * len(re.findall(r"[#*$%&|<>]", text)) <= 10 * len(words)
            and 100 * sum(b > 127 or chr(b).isalpha() for b in solid) >= 40 * len(solid)
            and 2 <= sum(map(len, words)) / len(words) <= 15
            and len(set(words)) >= 8 and 100 * (len(lines) - len(set(lines))) <= 30 * len(lines))


def made_up_texts():
    rng = random.Random(5)
    pool = ["of", "the", "Wörter", "日本語", "plain", "text", "x", "1234", "#", "|", "<b>", "a" * 40]
    blanks = [" ", "\n", "\r\n", "  ", "\n\n", "\t"]
    texts = [None, "", " \n", "one", "\n\na\n a\na\r\na\n", "word " * 4, "word " * 5, "word " * 30, "one two three four five " * 40_000]
    for _ in range(300):
        some = rng.sample(pool, rng.randrange(1, len(pool) + 1)) + [f"w{i}" for i in range(rng.randrange(40))]
        texts.append("".join(rng.choice(some) + rng.choice(blanks) for _ in range(rng.randrange(80))))
    texts += [f"{t}\n{t}" for t in texts[20:60]]
    return texts


def test_counts_and_verdicts_match_brute_force(spark):
    rows = [(i, t, True) for i, t in enumerate(made_up_texts())] + [(None, "a b", None), (7, "twice", None), (7, "twice", None)]
    got = check_texts(spark.createDataFrame(rows, "doc_id long, text string, kept boolean").repartition(4)).collect()
    want = [counted(d, t) for d, t, _ in rows]
    want = [(*w, not w[-1] and accepted(t)) for w, (_, t, _) in zip(want, rows, strict=True)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert sum(r.kept for r in got) > 20 and sum(not r.kept and not r.base_failed for r in got) > 20
    assert check_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_order_changes_no_verdict_and_prefers_strict_rules(spark):
    texts = pa.array([t or "" for t in made_up_texts()])
    want = ~np.any([rule.rejects(texts) for rule in RULES], axis=0)
    assert (passes(texts, RULES) == want).all() and (passes(texts, RULES[::-1]) == want).all()

    def lenient(texts):
        time.sleep(0.05)
        return np.zeros(len(texts), bool)

    symbols = spark.createDataFrame([("# $ % word",)] * 50, "text string")
    assert [rule.name for rule in in_best_order(symbols, (Rule("lenient", lenient), RULES[0]))] == ["many symbols", "lenient"]
