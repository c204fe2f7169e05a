"""Toxic passages by maximum-scoring segments.

Labelled documents show which beginnings of words are more frequent in toxic texts. Their
log-odds, held back by a Dirichlet prior with the frequencies of the whole corpus, score every word;
each word also costs a little. A passage is a run of words whose scores add up to more
than any shorter or longer run around it. How strong the passages of clean documents are
shows how many one of its length would have by chance. What goes beyond that is a document's
evidence, which labelled documents kept out of the learning turn into a probability.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.llm.tables import narrow_join, read_table, saved, slices
from roomrate.llm.words import mix, prefix_hashes

BUCKET_BITS = 20
#: Times that one document counts for a beginning of a word at most.
REPEATS = 2
#: The prior counts as so many words. Log-odds within ERRORS standard errors of MARGIN score nothing.
PRIOR_WORDS, ERRORS, MARGIN = 10_000, 2.0, 1.0
WORD_COST = 0.02
#: Least score of a passage.
LEAST = 1.0
#: Evidence beyond this adds nothing.
MOST_EVIDENCE = 100
UNUSED, CLEAN, TOXIC, HELD = -1, 0, 1, 2
PASSAGES = "array<struct<start:int,end:int,score:double>>"


@functools.cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point whether it is a letter, and its lower-case form."""
    chars = [chr(c) for c in range(0x110000)]
    lower = [ord(low) if len(low := x.lower()) == 1 else ord(x) for x in chars]
    return np.array([x.isalpha() for x in chars]), np.array(lower, np.uint32)


def words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all beginnings of the words; per word its first bucket, and its start and end in the text."""
    letter, lower = _characters()
    chars = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    is_letter = letter[chars]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], is_letter, [False]))))
    starts, ends = edges[::2], edges[1::2]
    first = np.cumsum(ends - starts) - (ends - starts)
    hashes = prefix_hashes(lower[chars[is_letter]], first)
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), first, starts, ends


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((3, 1 << BUCKET_BITS), np.int64)  # clean, toxic, all
    for batch in slices(batches, 100):
        for text, role in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            found, times = np.unique(words(text)[0], return_counts=True)
            times = np.minimum(times, REPEATS)
            total[2, found] += times
            if role in (CLEAN, TOXIC):
                total[role, found] += times
    seen = np.flatnonzero(total[2])
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, *total[:, seen])],
                                     ["bucket", "clean", "toxic", "everywhere"])


def word_scores(counts: DataFrame) -> DataFrame:
    """bucket and score: how far its log-odds surely lie above MARGIN, for those that do.

    counts has bucket, clean, toxic and everywhere. Without counts of both kinds nothing scores.
    """
    n_clean, n_toxic, n = counts.agg(*(F.sum(x) for x in ("clean", "toxic", "everywhere"))).first()
    if not n_clean or not n_toxic:
        return counts.select("bucket", F.lit(0.0).alias("score")).limit(0)
    prior = PRIOR_WORDS * (F.col("everywhere") + 1) / (n + (1 << BUCKET_BITS))
    toxic, clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(toxic / (n_toxic + PRIOR_WORDS)) - F.log(clean / (n_clean + PRIOR_WORDS))
    return counts.select("bucket", (odds - ERRORS * F.sqrt(1 / toxic + 1 / clean) - MARGIN).alias("score")).filter(
        "score > 0")


def segments(scores: np.ndarray, least: float) -> list[tuple[int, int, float]]:
    """First and last position and sum of every maximal segment with a sum of at least `least`.

    One pass from left to right. A positive score opens a candidate, which takes in earlier ones as long as that
    makes it stronger; each candidate remembers the last one before it that began lower.
    """
    total = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int, float, float, int]] = []
    for k in np.flatnonzero(scores > 0).tolist():
        start, low, high = k, total[k], total[k + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
        found.append((start, k, low, high, j))
    return [(start, end, float(high - low)) for start, end, low, high, _ in found if high - low >= least]


def _search(scores: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 100):
            counts, passages = [], []
            for text in batch.column(2).to_pylist():
                buckets, first, starts, ends = words(text)
                counts.append(len(first))
                each = np.maximum.reduceat(scores[buckets], first) - WORD_COST if len(first) else np.zeros(0)
                passages.append([{"start": int(starts[a]), "end": int(ends[b]), "score": x}
                                 for a, b, x in segments(each.astype(np.float64), LEAST)])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(counts, pa.int64()), pa.array(passages, kind), batch.column(3)],
                ["doc_id", "held_out", "n_words", "passages", "role"])
    return run


def _roles(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Documents to learn from, one per different text: doc_id, text_key and role.

    Two thirds teach the words; HELD + label marks the rest, for the calibration.
    """
    labels = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.filter(~held_out & F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("text_key"))
    texts = narrow_join(texts, saved(labels), "doc_id").groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
    return saved(texts.select("doc_id", "text_key", F.expr(
        f"toxic + if(pmod(text_key, 3) = 0, {HELD}, 0)").alias("role")))


def _evidence(clean: DataFrame) -> Column:
    """Evidence of a row with n_words and passages, given those of clean documents.

    Beyond its median the strength of passages falls off exponentially: E = rate * n_words *
    exp(-slope * (score - middle)) passages this strong are expected by chance. Each one adds -ln E, if
    that is positive.
    """
    scores = clean.select(F.explode("passages.score").alias("score"))
    middle = scores.agg(F.percentile_approx("score", 0.5, 1000)).first()[0] or LEAST
    excess = F.col("score") - middle
    n, total = scores.filter(excess > 0).agg(F.count("*"), F.coalesce(F.sum(excess), F.lit(0.0))).first()
    n_words = clean.agg(F.sum("n_words")).first()[0] or 0
    slope, rate = (n + 1) / (total + 1), (n + 1) / (n_words + 1)
    chance = F.log(F.lit(rate) * F.greatest("n_words", F.lit(1)))
    surprise = F.aggregate("passages.score", F.lit(0.0), lambda t, x: t + F.greatest(
        F.lit(0.0), slope * (x - middle) - chance))
    return F.least(surprise, F.lit(float(MOST_EVIDENCE)))


def logistic(counts: pd.DataFrame) -> tuple[float, float]:
    """Intercept and slope from rows of evidence, toxic (share) and n; a weak prior keeps them finite."""
    x = np.column_stack([np.ones(len(counts)), counts["evidence"]])
    y, n, fit = counts["toxic"].to_numpy(float), counts["n"].to_numpy(float), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (n * (y - p)) - 0.01 * fit
        fit += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return float(fit[0]), float(fit[1])


def find_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Per row of docs: doc_id, held_out, score, predicted, n_words and passages.

    score is the probability of the label 1, predicted whether it is at least a half; passages lists
    the start, end and strength of what speaks for it, in code points of the text. Labels (doc_id,
    toxic) of rows that are held out are not used, nor null ones; of repeated labels the highest
    counts, and equal texts are learned from once. A null or empty text has no passages. If the labels
    left lack one of both values, nothing is toxic.
    """
    roles = _roles(docs, labels, held_out)
    rows = docs.select("doc_id", held_out.alias("held_out"), "text", F.xxhash64("text").alias("text_key"))
    rows = narrow_join(rows, roles, ["doc_id", "text_key"], "left").select(
        "doc_id", "held_out", "text", F.coalesce("role", F.lit(UNUSED)).alias("role"))
    counts = saved(rows.select("text", "role").mapInArrow(
        _count, "bucket long, clean long, toxic long, everywhere long").groupBy("bucket").agg(
            *(F.sum(x).alias(x) for x in ("clean", "toxic", "everywhere"))))
    telling = word_scores(counts).toPandas()  # 2 ** BUCKET_BITS rows at most, and mostly few
    scores = np.zeros(1 << BUCKET_BITS, np.float32)
    scores[telling["bucket"].to_numpy(np.int64)] = telling["score"]
    found = saved(rows.select("doc_id", "held_out", "text", "role").mapInArrow(
        _search(scores),
        f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, n_words long, passages {PASSAGES}, role int"))

    known = found.filter(F.col("role") >= HELD)
    evidence = _evidence(known.filter(F.col("role") == HELD + CLEAN))
    steps = known.groupBy(F.round(evidence, 1).alias("evidence")).agg(
        F.avg(F.col("role") - HELD).alias("toxic"), F.count("*").alias("n")).toPandas()  # 1,001 rows at most
    if len(steps) and 0 < (steps["toxic"] * steps["n"]).sum() < steps["n"].sum():
        base, slope = logistic(steps)
        score = 1 / (1 + F.exp(-(base + slope * evidence)))
    else:
        score = F.lit(0.0)
    return found.select("doc_id", "held_out", score.alias("score"), "n_words", "passages").select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_words", "passages")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    return find_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"), F.expr(
        "coalesce(crc32(cast(doc_id as string)) % 5 = 0, false)"))
