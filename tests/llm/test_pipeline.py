"""Each stage of the corpus pipeline against a plain version, on rows made up for the test."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline as P

#: Column names that the stages use themselves.
CLASHES = "_id int, _key int, _rows int, copies int, rows int, times int, doc string, text_key string, kept string"
SCHEMA = f"doc_id long, text string, lang string, source string, {CLASHES}"
SPACE = re.compile(r"[ \t\n\x0b\f\r]+")


def made_up_rows():
    draw, rows = random.Random(8), []
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(4000)]
    for k in range(60):
        text = " ".join(draw.choices(words, k=draw.randrange(5, 120)))
        rows.append((k, text))
        if k % 4 == 0:
            rows.append((100 + k, text.replace(" ", "\n", 3) + "  "))
        if k % 5 == 0:
            rows.append((200 + k, text + " " + draw.choice(words)))
    rows += [(300, None), (301, ""), (302, "one two three four " * 30), (None, "no id " + " ".join(words[:40])), rows[3]]
    return [(i, t, "en", f"s{k % 3}" if k % 7 else None, 1, 2, 3, 4, 5, 6, "doc", "key", "kept")
            for k, (i, t) in enumerate(rows)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    root = f"file://{tmp_path_factory.mktemp('corpus')}"
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(made_up_rows(), SCHEMA).write.parquet(f"{root}/documents.parquet")
    return root


def words(row):
    return [w for w in SPACE.split(row[1] or "") if w]


def good(row):
    w = words(row)
    windows = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
    repeated = {k + j for k in range(len(w) - 4) if windows[tuple(w[k:k + 5])] > 1 for j in range(5)}
    return len(w) >= 10 and 100 * len(repeated) <= 20 * len(w)


def by_id(row):
    return (row[0] is not None, row[0] or 0)


def without_copies(rows):
    best = {}
    for r in rows:
        key = SPACE.sub("", r[1] or "")
        if key not in best or (-len(r[1]), by_id(r)) < (-len(best[key][1]), by_id(best[key])):
            best[key] = r
    return list(best.values())


def without_near_copies(rows):
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(words, rows)]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    return [min((r for r, h in zip(rows, group) if h == g), key=by_id) for g in set(group)]


def test_stages_equal_plain_versions(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    plain, stages = [tuple(r) for r in docs.collect()], dict(P.STAGES)
    for name, expected in (("quality rules", lambda rows: [r for r in rows if good(r)]),
                           ("exact duplicates", without_copies), ("near duplicates", without_near_copies)):
        docs, plain = P.saved(stages[name](spark, docs, corpus), keep=True), expected(plain)
        assert docs.columns == [x.split()[0] for x in SCHEMA.split(", ")]
        assert Counter(tuple(r) for r in docs.collect()) == Counter(plain), name
    mixed = P.saved(stages["source mix"](spark, docs, corpus), keep=True)
    times = Counter(tuple(r) for r in mixed.collect())
    assert set(times) <= set(plain) and max(times.values()) <= 3
    # Three sources and null weigh 1, 2, 3 and 1, and none gives more than three times its words.
    size = Counter()
    for r in plain:
        size[r[3]] += len(words(r))
    taken = Counter()
    for r, n in times.items():
        taken[r[3]] += n * len(words(r))
    assert sum(taken.values()) == pytest.approx(sum(size.values()), rel=0.1)
    assert taken["s1"] / taken["s0"] == pytest.approx(2, rel=0.3)

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = Counter((r["doc_id"], tuple(r["ids"])) for r in stages["token ids"](spark, mixed, corpus).collect())
    assert got == Counter({(r[0], tuple(tokenizer.encode(r[1], add_special_tokens=False).ids)): n
                           for r, n in times.items()})


def test_stages_take_an_empty_table(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in P.STAGES:
        docs = P.saved(stage(spark, docs, corpus), keep=True)
        assert docs.count() == 0
