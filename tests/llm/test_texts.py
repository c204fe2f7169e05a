"""Each text job against a plain computation, on small rows made up for the tests."""

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roomrate.llm import (exact_duplicates, language, mixing, near_duplicates, quality, sharding,
                          token_files, word_pieces)

WORD = re.compile(r"[^ \t-\r]+")
TEXTS = [None, "", " \n\t", "a", "A  a\x0ba", "aaa", "It's 2024, n'est-ce pas? <|endoftext|> ÉTÉ ok",
         "one two three four five six seven eight nine ten eleven", "x" * 9000, "x" * 9000 + " ", "x" * 9001,
         "1 | 2 | 3 # $ %\nsame line\nsame line\n" * 3, "ab ab ab ab ab ab ab ab ab ab ab ab", "日本語 😀 ﬁ é"]
SCHEMA = "doc_id long, text string, lang string, source string, kept string, name string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en" if k % 2 else None, None if k % 5 == 0 else f"s{k % 3}", "?", "clash")
            for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7], (None, "no id", "en", "s1", "?", "clash")], SCHEMA)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def expected(docs, make):
    return sorted(((r.doc_id, *make(r.text or "")) for r in docs.collect()), key=repr)


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_word_pieces_equal_the_tokenizer(docs):
    plain = tokenizer("word_bpe_49k.json")

    def make(text):
        ids = plain.encode(text, add_special_tokens=False).ids
        decoded = plain.decode(ids, skip_special_tokens=False)
        return (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                hashlib.sha256(decoded.encode()).hexdigest())

    found = word_pieces.encoding_digests(docs, word_pieces.definition_of())
    assert rows(found, *found.columns) == expected(docs, make)


def test_remembering_encoder_equals_the_tokenizer(monkeypatch):
    plain = tokenizer("byte_bpe_50k.json")
    encoder = token_files.RememberingEncoder(token_files.definition_of())
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\u3000", "a", "'s", "1", "é", "<|endoftext|>", "<|endof"]
    texts = ["", *map("".join, itertools.product(parts, repeat=3))]
    monkeypatch.setattr(token_files, "REMEMBERED_CHARACTERS", 100)
    for _ in range(2):  # the second time after forgetting the first
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert np.frombuffer(ids, "<i4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_words_are_encoded_as_by_the_tokenizer():
    """A column in the middle of its buffers, with nulls and with words that only their endings tell apart."""
    plain = tokenizer("byte_bpe_50k.json")
    texts = ["left out", "It's the ONE's we'll, don't  stop ", None, " Über-groß: 1a2 été×3÷ ǀ ɏɐ", "", " ",
             "naïve “quotes” ªº", "a  <|endoftext|> b <b> \r\n\n x",
             "日本 語　文 Ωμέγα", "left out"]
    encoder = token_files.RememberingEncoder(token_files.definition_of())
    ids, ends = encoder.encode_column(pa.array(texts)[1:-1])
    for text, (start, end) in zip(texts[1:-1], itertools.pairwise(ends), strict=True):
        assert ids[start:end].tolist() == plain.encode(text or "", add_special_tokens=False).ids, text
    assert ends[-1] == len(ids) and len(ends) == len(texts) - 1
    assert b" the" in encoder.known and b" stop" in encoder.known


def test_token_files_hold_documents_in_order(spark, docs, tmp_path):
    plain, path = tokenizer("byte_bpe_50k.json"), f"file://{tmp_path}/tokens"
    token_files.write_tokens(docs, token_files.definition_of(), 2, path)
    index = sorted(token_files.token_index(token_files.read_tokens(spark, path)).collect(),
                   key=lambda r: r.start)
    ids = [r.doc_id for r in index]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    assert [r.start for r in index] == np.cumsum([0, *(r.n_tokens for r in index)])[:-1].tolist()

    def make(text):
        ids = [*plain.encode(text, add_special_tokens=False).ids, 2]
        return len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())

    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in index), key=repr) == expected(docs, make)
    assert token_files.read_tokens(spark, path, [7]).count() == 2


@pytest.mark.parametrize("clash", [False, True])
def test_exact_duplicates(docs, clash):
    """clash: every block gets the same fingerprint, and only the blocks tell them apart."""
    groups = {}
    for r in docs.collect():
        groups.setdefault("".join(WORD.findall(r.text or "")), []).append((-len(r.text or ""), r.doc_id))
    want = [(i, min(g, key=lambda x: (x[0], x[1] is not None, x[1]))[1], len(g))
            for g in groups.values() for _, i in g]
    fingerprint = (lambda b: F.lit(1).cast("bigint")) if clash else exact_duplicates._fingerprint
    found = exact_duplicates.keep_longest(docs, fingerprint)
    assert rows(found, "doc_id", "keep_id", "group_size") == sorted(want, key=repr)


def test_near_duplicates(spark):
    base = [f"w{k}" for k in range(60)]
    texts = [" ".join(base), " ".join([*base, "more"]).upper(), " ".join(base[::-1]), "two words", "two  WORDS",
             None, "", " ".join(base[30:])]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs, 4, 85, 100)
    assert rows(found, "doc_id", "n_shingles", "component_id") == [
        (0, 57, 0), (1, 58, 0), (2, 57, 2), (3, 1, 3), (4, 1, 3), (5, 0, 5), (6, 0, 6), (7, 27, 7)]


def test_exact_duplicates_without_ids(spark):
    docs = spark.createDataFrame([(None, "a b  c"), (1, "abc"), (2, "a bc"), (None, "a  b c"), (3, "x")],
                                 "doc_id long, text string")
    found = exact_duplicates.keep_longest(docs)
    assert found.filter("kept").count() == 2
    assert rows(found, "doc_id", "keep_id", "group_size") == sorted(
        [(None, None, 4), (None, None, 4), (1, None, 4), (2, None, 4), (3, 3, 1)], key=repr)


def test_near_duplicates_without_or_with_repeated_ids(spark):
    """The text without an id links its neighbours; two texts under one id are told apart."""
    words = [f"w{k}" for k in range(70)]
    middle, other = " ".join(words[4:64]), " ".join(f"v{k}" for k in range(60))
    docs = spark.createDataFrame(
        [(1, " ".join(words[:60])), (None, middle), (None, middle), (2, " ".join(words[8:68])),
         (5, "a b c d e f"), (5, other), (6, other + " more")], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs, 4, 85, 100)
    assert rows(found, "doc_id", "component_id") == sorted(
        [(1, 1), (None, 1), (None, 1), (2, 1), (5, 5), (5, 5), (6, 5)], key=repr)


def test_mix_meets_targets(spark):
    docs = spark.createDataFrame([(k, "w " * (1 + k % 7), "abc"[min(k % 10, 2)]) for k in range(600)],
                                 "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, mixing.rotating_weights(docs)).join(docs, "doc_id")
    sums = found.groupBy("source").agg(F.sum("size"), F.first("source_size"), F.first("target"), F.sum("taken"))
    total = 0
    for source, size, source_size, target, taken in sums.collect():
        assert size == source_size and abs(taken - target) <= 7, source
        total += target
    assert abs(total - found.agg(F.sum("size")).first()[0]) < 1e-6
    assert found.filter("taken > 3 * size").isEmpty()


def test_mix_passes_over_long_documents(spark):
    """No source misses as much of its target as a document that it leaves out has words."""
    docs = spark.createDataFrame([(k, "w " * (3 if k % 4 else 400), f"s{k // 4 % 6}") for k in range(1200)],
                                 "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, mixing.rotating_weights(docs)).join(docs, "doc_id")
    open_size = F.min(F.when(F.expr("copies <= floor(target / source_size)"), F.col("size")))
    sums = found.groupBy("source").agg(F.first("target"), F.sum("taken"), open_size).collect()
    assert len(sums) == 6 and all(0 <= target - taken < least for _, target, taken, least in sums), sums


def test_mix_odd_rows(docs):
    found = mixing.mix_sources(docs, mixing.rotating_weights(docs))
    assert rows(found, "doc_id", "size") == expected(docs, lambda t: (len(WORD.findall(t)),))


def test_shards_move_only_into_the_new_one(docs):
    found = sharding.place(docs, sharding.even_tree(24))
    assert rows(found, "doc_id", "size", "text_crc32") == expected(
        docs, lambda t: (len(t.encode()) + 8, zlib.crc32(t.encode())))
    assert found.filter("grown_shard not in (shard, 24)").isEmpty()
    slots = found.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    assert all(r.slots == list(range(len(r.slots))) for r in slots)


def test_shards_follow_weights_and_stay_in_their_region(spark):
    keys = spark.range(20000).withColumnRenamed("id", "doc_id")
    tree = [("a", "r", 0, 1.0), ("a", "r", 1, 3.0), ("b", "r", 2, 4.0), ("b", "s", 3, 0.0)]
    swapped = [("a", "r", 0, 3.0), ("a", "r", 1, 1.0), *tree[2:]]
    both = keys.select(sharding.shard_of(F.col("doc_id"), tree).alias("x"),
                       sharding.shard_of(F.col("doc_id"), swapped).alias("y"))
    counts = {r.x: r["count"] for r in both.groupBy("x").count().collect()}
    assert set(counts) == {0, 1, 2}
    assert all(abs(counts[k] / 20000 - w) < 0.02 for k, w in ((0, 1 / 8), (1, 3 / 8), (2, 1 / 2)))
    assert both.filter("x = 2 and y != 2 or x != 2 and y = 2").isEmpty()


def test_quality_counts(spark, docs):
    def make(text):
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
                len(lines) - len(set(lines)), len(inside), len(words) < 10 or 100 * len(inside) > 20 * len(words))

    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = quality.rate(docs, labels)
    assert rows(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                "n_repeat_words", "base_failed") == expected(docs, make)
    assert found.filter("kept = base_failed").isEmpty()


def test_quality_limits_need_evidence(spark):
    """Capitals mark bad texts; only the language with enough labelled good ones may reject."""
    good, bad = " ".join(f"word{k}" for k in range(20)), " ".join(f"WORDS{k}" for k in range(20))
    docs = spark.createDataFrame(
        [(k, bad if k % 5 == 0 else good, "xx" if k < 400 else "yy") for k in range(420)],
        "doc_id long, text string, lang string")
    labels = docs.select("doc_id", F.expr("int(doc_id % 5 != 0)").alias("quality"))
    out = quality.rate(docs, labels).filter("not kept").agg(F.count("*"), F.max("doc_id")).first()
    assert tuple(out) == (80, 395)


def test_language_on_held_out_texts(spark):
    """Two invented languages with their own syllables."""
    rng = np.random.default_rng(1)
    syllables = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ön", "ver", "un"]}
    texts = [(k, " ".join("".join(rng.choice(syllables[x], 3)) for _ in range(6)), x)
             for k, x in enumerate(["aa", "bb"] * 200)]
    odd = [(1000, None, "aa"), (1001, "12 !", "bb"), (None, "katomi", None)]
    docs = spark.createDataFrame([*texts, *odd], "doc_id long, text string, lang string")
    found = language.identify(docs, F.expr("coalesce(doc_id % 5 = 1, false)")).join(
        docs.select("doc_id", "lang").distinct(), "doc_id")
    held = found.filter("doc_id < 1000 and held_out")
    assert held.count() == 80 and held.filter("lang_pred = lang").count() >= 76
    assert {tuple(r) for r in found.filter("doc_id >= 1000").select("lang_pred", "score").collect()} == {("und", 0.0)}


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    for found in (mixing.mix_sources(none, mixing.rotating_weights(none)), quality.rate(none, labels),
                  sharding.place(none, sharding.even_tree(24)), exact_duplicates.keep_longest(none),
                  near_duplicates.near_duplicate_groups(none), language.identify(none, F.lit(False)),
                  word_pieces.encoding_digests(none, word_pieces.definition_of())):
        assert found.isEmpty()


def test_repeated_texts_teach_a_language_once(spark, monkeypatch):
    """One text 60,000 times and a language that has only copies; the texts are made up."""
    rows = spark.range(60_000).select(F.lit("en").alias("lang"), F.lit("the same words again " * 50).alias("text"))
    rows = rows.union(spark.range(3000).select(F.lit("xx"), F.concat(F.lit("zzyx qqo wwu kkj "), (F.col("id") % 3).cast("string"))))
    rows = rows.union(spark.range(500).select(F.lit("en"), F.concat(F.lit("here is what they said of "), F.col("id").cast("string"))))
    seen, train = [], language.train
    monkeypatch.setattr(language, "train", lambda counts, labels: seen.extend(labels) or train(counts, labels))
    docs = rows.withColumn("doc_id", F.monotonically_increasing_id())
    found = language.identify(docs, F.lit(False), 200)
    assert seen.count("xx") == 3 and 50 < seen.count("en") < 160
    last = found.join(docs.filter("lang = 'xx'").select("doc_id"), "doc_id").select("lang_pred").distinct().collect()
    assert [r[0] for r in last] == ["xx"]
