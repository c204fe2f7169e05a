"""Resampling documents so that they resemble a target collection.

Runs of words are hashed into buckets. How much more frequent a bucket is in the target than
in the documents is its gain, and a document weighs the mean gain of its runs. Adding random noise
of the right form to the weights and taking the highest sums draws documents without
replacement with probabilities that follow the weights.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrate.llm.radix_sort import SIGN, with_places
from roomrate.llm.tables import read_table, saved, slices

BUCKETS = 10_000
#: ASCII letters and digits and all other characters beyond ASCII, in UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def features(data: bytes | None, longest: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to `longest` words."""
    words = WORD.findall((data or b"").lower())
    runs = [words] + [[b" ".join(words[k:k + n]) for k in range(len(words) - n + 1)]
                      for n in range(2, longest + 1)]
    hashes = [np.fromiter(map(zlib.crc32, x), np.int64, len(x)) for x in runs]
    return len(words), np.concatenate(hashes) % BUCKETS


def _count(longest: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches, 100):
            for x in batch.column(0):
                total += np.bincount(features(x.as_py(), longest)[1], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])
    return run


def bucket_counts(texts: DataFrame, longest: int) -> np.ndarray:
    """How many runs of words fall into each bucket, over all rows of the column text."""
    counts = texts.select(F.col("text").cast("binary")).mapInArrow(_count(longest), "bucket long, n long")
    counts = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()  # BUCKETS rows at most
    total = np.zeros(BUCKETS, np.int64)
    total[counts["bucket"].to_numpy(np.int64)] = counts["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed frequencies, rounded down."""
    in_source, in_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * in_source / ((s + 1) * in_target)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def noise(seed: int, doc_id: int | None) -> int:
    """A document's own draw from a Gumbel distribution, in thousandths."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))


def _score(gains: np.ndarray, longest: int, seed: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 100):
            rows = []
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                n_words, found = features(data.as_py(), longest)
                weight = int(gains[found].sum()) // max(len(found), 1)
                rows.append((doc_id, n_words, len(found), weight, weight + noise(seed, doc_id)))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])
    return run


def resample(docs: DataFrame, target: DataFrame, longest: int = 2, percent: int = 10, min_words: int = 20,
             seed: int = 0) -> DataFrame:
    """Per row of docs: doc_id, n_words, n_features, weight, score and rank.

    Of the N documents with min_words or more, the floor(percent * N / 100) with the highest scores are
    drawn and ranked from 1; the others have no rank. Equal scores go by doc_id (an integer), null
    first. A null text has no words, weight 0 and is not drawn unless min_words is 0. Rows that repeat a
    doc_id count one by one and share their noise. An empty table gives an empty result; an empty
    target makes rare words weigh more.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    rows = saved(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        _score(gains, longest, seed), "doc_id long, n_words long, n_features long, weight long, score long"))
    able = rows.filter(F.col("n_words") >= min_words)
    wanted = percent * able.count() // 100
    by_score = able.groupBy("score").agg(F.count("*").alias("rows"))
    reached = by_score.withColumn("rows", F.sum("rows").over(Window.orderBy(F.desc("score"))))
    least = reached.filter(F.col("rows") >= wanted).agg(F.max("score")).first()[0] if wanted else None
    near = (F.col("n_words") >= min_words) & (F.col("score") >= F.lit(least).cast("bigint"))
    near = F.coalesce(near, F.lit(False))
    keyed = rows.filter(near).withColumns({"first": -F.col("score"), "then": F.coalesce("doc_id", F.lit(SIGN))})
    ranked = with_places(keyed, ["first", "then"]).withColumn(
        "rank", F.when(F.col("place") < wanted, F.col("place") + 1)).drop("first", "then", "place")
    return ranked.unionByName(rows.filter(~near).withColumn("rank", F.lit(None).cast("bigint")))


def resample_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their single words resemble the benchmark's."""
    drawn = resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), longest=1,
                     seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
