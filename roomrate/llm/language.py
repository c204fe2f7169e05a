"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its letter sequences of length one to three,
hashed into a fixed number of buckets; a linear softmax on top gives the language. Both are
trained together by stochastic gradient descent. Scores are then calibrated on labelled
documents kept out of the training, which also give the score below which a prediction
should not be relied on.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.llm.tables import narrow_join, read_table, saved, slices

BUCKET_BITS = 13
DIMENSIONS = 16
#: Labelled texts that a fit uses at most on average, in equal parts per language.
SAMPLE_DOCS = 2000
EPOCHS, BATCH, RATE = 30, 16, 20.0
#: Share of right answers that accepted predictions should have.
PRECISION = 0.98


@functools.cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket's subwords occur; between words stands one blank."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[chars]
    if not letter.any():
        return np.zeros(1 << BUCKET_BITS, np.int64)
    chars = np.where(letter, chars, np.uint32(0))
    chars = np.concatenate(([0], chars[letter | np.append(False, letter[:-1])], [0])).astype(np.uint32)
    total, key = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(len(chars), np.uint32)
    for size in range(3):
        key = (key[:len(chars) - size] + chars[size:] + np.uint32(1)) * np.uint32(0x9E3779B1)
        key ^= key >> np.uint32(15)
        total += np.bincount(key >> np.uint32(32 - BUCKET_BITS), minlength=1 << BUCKET_BITS)
    return total


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray       # per bucket and language: embedding times softmax layer
    bias: np.ndarray
    sharpness: float          # inverse temperature of the calibrated softmax
    accept: float             # least score of a prediction to rely on

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Calibrated probabilities for rows of subword counts."""
        average = counts / np.maximum(counts.sum(1, keepdims=True), 1)
        return _softmax(self.sharpness * (average @ self.weights + self.bias))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(counts: np.ndarray, labels: list[str], seed: int = 0) -> LanguageModel:
    """Fit on four fifths of the rows (at least one), calibrate on the rest."""
    rng = np.random.default_rng(seed)
    languages, y = np.unique(labels, return_inverse=True)
    x = (counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)
    order = rng.permutation(len(x))
    held, used = order[:len(x) // 5], order[len(x) // 5:]
    embed = rng.uniform(-1, 1, (x.shape[1], DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(EPOCHS):
        rate = np.float32(RATE * (1 - epoch / EPOCHS))
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // BATCH)):
            hidden = x[rows] @ embed
            error = _softmax(hidden @ layer + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            seen = np.flatnonzero(x[rows].any(0))
            step = x[rows][:, seen].T @ (error @ layer.T)
            layer -= rate / 10 * (hidden.T @ error)
            bias -= rate / 100 * error.sum(0)
            embed[seen] -= rate * step
    weights = embed @ layer
    sharpness, accept = 1.0, 0.0
    if len(held):
        logits = x[held] @ weights + bias
        sharpness = min(2.0 ** np.arange(-4, 5, 0.5), key=lambda s: -np.log(
            _softmax(s * logits)[np.arange(len(held)), y[held]] + 1e-9).sum())
        best = _softmax(sharpness * logits)
        order = np.argsort(-best.max(1))
        right = np.cumsum((best.argmax(1) == y[held])[order]) / np.arange(1, len(held) + 1)
        good = np.flatnonzero(right >= PRECISION)
        accept = float(best.max(1)[order][good[-1]]) if len(good) else 1.0
    return LanguageModel(languages.tolist(), weights, bias, float(sharpness), accept)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 100):
        counts = [subword_counts(x).astype(np.uint32).tobytes() for x in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.binary())],
                                         ["lang", "counts"])


def fit(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel | None:
    """A model from the columns text and lang; None if no row has both.

    It uses about sample_docs different texts, chosen by their hash, whole: in equal parts per
    language, or all that a language has. However often a text is repeated, it counts once.
    """
    docs = docs.filter("lang is not null and text is not null").select(
        "lang", "text", F.xxhash64("text").alias("text_key"))
    totals = saved(docs.select("lang", "text_key").distinct().groupBy("lang").count())
    share = sample_docs / max(totals.count(), 1) / F.col("count")
    chosen = narrow_join(docs, totals, "lang").filter(F.pmod("text_key", F.lit(2 ** 30)) / 2 ** 30 < share)
    chosen = chosen.groupBy("lang", "text_key").agg(F.first("text").alias("text"))
    rows = chosen.select("lang", "text").mapInArrow(_count, "lang string, counts binary").toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["lang", "counts"])
    counts = np.stack([np.frombuffer(x, np.uint32) for x in rows["counts"]])
    full = counts.any(1)
    return train(counts[full], rows["lang"][full].tolist()) if full.any() else None


def _predict(model: LanguageModel | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 100):
            counts = np.stack([subword_counts(x or "") for x in batch.column(2).to_pylist()])
            known = counts.any(1) & (model is not None)
            names, best = np.full(len(counts), "und", object), np.zeros(len(counts))
            if known.any():
                scores = model.scores(counts[known])
                names[known], best[known] = np.array(model.languages, object)[scores.argmax(1)], scores.max(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(names, pa.string()), pa.array(best),
                 pa.array(known & (best >= (model.accept if model else 1)))],
                ["doc_id", "held_out", "lang_pred", "score", "accepted"])
    return run


def identify(docs: DataFrame, held_out: Column, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Per row of docs: doc_id, held_out, lang_pred, score and accepted.

    The model learns from the rows that are not held out. lang_pred is und, with score 0,
    for a text that is null or has no letter, and for all if no row has a language; accepted
    tells predictions to rely on. Rows that repeat are predicted one by one.
    """
    model = fit(docs.filter(~held_out), sample_docs)
    return docs.select("doc_id", held_out.alias("held_out"), "text").mapInArrow(
        _predict(model), f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, lang_pred string, "
        "score double, accepted boolean")


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    return identify(read_table(spark, root, "documents"), F.expr(
        "coalesce(crc32(cast(doc_id as string)) % 4 = 2, false)"))
