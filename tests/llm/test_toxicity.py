"""Passages against a plain search, and the accuracy on documents kept out of the learning.

All texts are made up for the test.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomrate.llm import toxicity


def plain_segments(scores, start=0):
    """The best run of positive sum, then those to its left and right."""
    runs = [(sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not runs or max(runs)[0] <= 0:
        return []
    total, _, a, b = max(runs)
    return (plain_segments(scores[:a], start) + [(start + a, start + b - 1, total)]
            + plain_segments(scores[b:], start + b))


@pytest.mark.parametrize("seed", range(30))
def test_segments_equal_plain_search(seed):
    scores = np.random.default_rng(seed).normal(-0.3, 1, 40)
    got = toxicity.segments(scores, 0.0)
    expected = plain_segments(scores.tolist())
    assert [x[:2] for x in got] == [x[:2] for x in expected]
    assert np.allclose([x[2] for x in got], [x[2] for x in expected])
    assert [x[:2] for x in toxicity.segments(scores, 1.0)] == [x[:2] for x in expected if x[2] >= 1]


def test_words_are_located():
    buckets, first, starts, ends = toxicity.words("Éa, b1 éA")
    assert starts.tolist() == [0, 4, 7] and ends.tolist() == [2, 5, 9]
    assert buckets[:2].tolist() == buckets[3:].tolist() and first.tolist() == [0, 2, 3]
    assert len(toxicity.words(None)[0]) == len(toxicity.words("12 !")[0]) == 0


def corpus(n: int = 1500):
    draw = random.Random(2)
    usual = ["".join(draw.choices("abcdefghij", k=draw.randrange(2, 7))) for _ in range(300)]
    rows = []
    for k in range(n):
        words, toxic = draw.choices(usual, k=draw.randrange(20, 200)), int(draw.random() < 0.2)
        if toxic:
            at = draw.randrange(len(words))
            words[at:at] = draw.choices(["zounds", "zany", "knave"], k=5)
        rows.append((k, " ".join(words), toxic))
    return rows


def test_held_out_accuracy_and_passages(spark):
    rows = corpus()
    odd = [(None, "zany knave " * 10, 7), (5000, None, 7), (5001, "", 7), (5002, rows[3][1], 7),
           (5003, "knave zany zounds knave " * 30_000, 7)]
    docs = spark.createDataFrame([(i, t, x) for i, t, x in rows + odd], "doc_id long, text string, role int")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(5001, None), (None, 1)], "doc_id long, toxic int")
    got = toxicity.find_toxicity(docs, labels, F.expr("coalesce(doc_id % 5 = 0, false)")).collect()
    assert len(got) == len(rows) + len(odd)
    by_id = {r["doc_id"]: r for r in got}
    held = [(by_id[i]["predicted"], x) for i, _, x in rows if i % 5 == 0]
    assert sum(p == x for p, x in held) >= 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in got)
    assert [by_id[i]["predicted"] for i in (None, 5000, 5001, 5003)] == [1, 0, 0, 1]
    assert by_id[5002]["score"] == by_id[3]["score"]
    text = {i: t for i, t, _ in rows}
    for i, _, x in rows:
        if x and by_id[i]["predicted"]:
            best = max(by_id[i]["passages"], key=lambda p: p["score"])
            assert any(w in text[i][best["start"]:best["end"]] for w in ("zounds", "zany", "knave"))


def test_labels_of_one_kind_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, toxic int")
    never = F.lit(False)
    assert {r["predicted"] for r in toxicity.find_toxicity(docs, labels, never).collect()} == {0}
    assert toxicity.find_toxicity(docs.limit(0), labels, never).count() == 0
    assert toxicity.find_toxicity(docs, labels.limit(0), never).count() == 2
