"""Resampling and its sort against plain Python versions."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest

from roomrate.llm import importance, radix_sort

LONG = 1 << 62


def test_places_follow_the_keys(spark, monkeypatch):
    monkeypatch.setattr(radix_sort, "BLOCK_ROWS", 100)
    draw = random.Random(3)
    rows = [(draw.choice([-5, 0, 3]), draw.choice([-LONG, LONG, draw.randrange(-9, 9), draw.randrange(10 ** 6)]))
            for _ in range(1500)] + [(0, 7)] * 500
    got = radix_sort.with_places(spark.createDataFrame(rows, "a long, b long").repartition(7), ["a", "b"])
    got = sorted(got.collect(), key=lambda r: r["place"])
    assert [r["place"] for r in got] == list(range(len(rows)))
    assert [(r["a"], r["b"]) for r in got] == sorted(rows)


def test_no_rows_have_no_places(spark):
    assert radix_sort.with_places(spark.createDataFrame([], "a long"), ["a"]).count() == 0


def plain(docs, target, longest, percent, min_words, seed):
    def words(text):
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        return "".join(c if c.isdigit() and c.isascii() or "a" <= c <= "z" or c > "\x7f" else " "
                       for c in text).split(" ")

    def runs(text):
        w = [x for x in words(text) if x]
        return len(w), [zlib.crc32(" ".join(w[k:k + n]).encode()) % 10_000 for n in range(1, longest + 1)
                        for k in range(len(w) - n + 1)]

    found = [(i, *runs(t)) for i, t in docs]
    s, t = Counter(b for *_, x in found for b in x), Counter(b for x in target for b in runs(x)[1])
    rows = []
    for i, n, x in found:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / (
            (s[b] + 1) * (t.total() + 10_000)))) for b in x]
        weight = sum(gains) // len(x) if x else 0
        rows.append([i, n, len(x), weight, weight + importance.noise(seed, i), None])
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    for place, r in enumerate(able[:percent * len(able) // 100]):
        r[5] = place + 1
    return rows


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_plain_version(spark, longest):
    draw = random.Random(5)
    vocabulary = ["Alpha", "béta", "x1", "STRASSE", "ß", "γ", "--", "d.e", " z"]
    docs = [(i, " ".join(draw.choices(vocabulary, k=draw.randrange(60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (None, "alpha " * 40), (5, docs[5][1]), (302, "béta " * 50_000)]
    target = ["alpha x1 alpha", None, "ß x1"]
    got = importance.resample(spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, rank int"),
                              spark.createDataFrame([(x,) for x in target], "text string"), longest, 30, 20, 9)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, plain(docs, target, longest, 30, 20, 9)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert importance.resample(none, some).count() == 0
    assert [r["rank"] for r in importance.resample(some, none, percent=100, min_words=1).collect()] == [1]
    assert [r["rank"] for r in importance.resample(some, none, percent=10, min_words=1).collect()] == [None]
