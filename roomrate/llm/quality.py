"""Quality rules whose cutoffs are certified on labelled documents.

Every text is measured: symbols, capitals and repeated lines as shares of its words and
lines. A document is rejected if one share is above its limit. The limits come as levels
from loose to strict, fixed in advance. In each stratum (language), a level may only be
used if the labelled good documents prove that it rejects few of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.functions.distributions import regularized_beta
from roomrate.llm.tables import narrow_join, read_table, saved, slices
from roomrate.llm.words import window_hashes, word_hashes

#: Share that each rule allows at the loosest level; level k of LEVELS allows 1 - k / LEVELS of it.
RULES = {"symbols": 0.2, "capitals": 0.9, "dup_lines": 0.9}
LEVELS = 10
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]


def text_counts(data: bytes) -> list[int]:
    """The values of COUNTS for one text in UTF-8.

    Words are runs of anything but ASCII white space; word_chars counts their code points.
    n_dup_lines counts lines with a word that equal an earlier line, n_repeat_words the
    words inside five-word windows that the text has more than once.
    """
    raw = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = word_hashes(data)
    lines = [x for x in data.split(b"\n") if x.strip(b" \t\n\x0b\f\r")]
    _, window, times = np.unique(window_hashes(words, REPEAT_WINDOW), return_inverse=True,
                                 return_counts=True)
    starts = np.flatnonzero(times[window] > 1) if len(window) else np.zeros(0, int)
    change = np.zeros(len(words) + 1, int)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + REPEAT_WINDOW, -1)
    chars = raw.sum() - raw[128:192].sum() - raw[9:14].sum() - raw[32]
    return [len(words), chars, raw[list(SYMBOLS)].sum(), len(lines) - len(set(lines)),
            np.count_nonzero(np.cumsum(change)), raw[65:91].sum(), len(lines)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts = np.array([text_counts(x or b"") for x in batch.column(3).to_pylist()], np.int64)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], *(pa.array(x) for x in counts.reshape(-1, len(COUNTS)).T)],
            ["doc_id", "text_key", "stratum", *COUNTS])


def _shares() -> dict[str, Column]:
    return {"symbols": F.expr("n_symbols / greatest(word_chars, 1)"),
            "capitals": F.expr("n_capitals / greatest(word_chars, 1)"),
            "dup_lines": F.expr("n_dup_lines / greatest(n_lines, 1)")}


def _rejected(level: Column) -> Column:
    """Whether one share is above what the level allows."""
    return F.greatest(*(share / RULES[rule] for rule, share in _shares().items())) > 1 - level / LEVELS


def certified_levels(rated: DataFrame, max_false: float, error: float, price: float) -> DataFrame:
    """Columns stratum and level: the level to use, for strata that have a certified one.

    With k of n good documents rejected, a level is certified if so few would be seen
    with a probability below `error` (shared among all strata and levels) in case the
    true share were above max_false: an exact binomial bound, which therefore holds for all
    certified levels at once. Of these the level that rejects the most bad documents is
    used, a good one counting against it as `price` bad ones; of equals, the loosest.
    """
    levels = F.explode(F.array(*map(F.lit, range(LEVELS))))
    counts = rated.withColumn("level", levels).withColumn("out", _rejected(F.col("level")).cast("int"))
    counts = saved(counts.groupBy("stratum", "level").agg(
        F.sum("quality").alias("good"), F.sum(F.expr("quality * out")).alias("good_out"),
        F.sum(F.expr("(1 - quality) * out")).alias("bad_out")))
    tests = max(counts.count(), 1)
    tail = regularized_beta(F.lit(1.0 - max_false), F.col("good") - F.col("good_out"), F.col("good_out") + 1)
    certified = counts.filter("good > good_out").filter(tail <= error / tests)
    gain = F.col("bad_out") - price * F.col("good_out")
    return certified.groupBy("stratum").agg(F.max(F.struct(gain.alias("gain"), (-F.col("level")).alias(
        "loose"))).alias("best")).select("stratum", (-F.col("best.loose")).alias("level"))


def rate(docs: DataFrame, labels: DataFrame, max_false: float = 0.05, error: float = 0.05,
         price: float = 10.0) -> DataFrame:
    """Per row of docs: doc_id, n_words and the other counts, base_failed, kept, level.

    base_failed: under ten words, or over a fifth of the words in repeated windows. Other
    documents go if a share is above the limit of their stratum's level; level is null,
    and only the base rules count, where the labels prove nothing. labels has doc_id and
    quality (1: good, 0: bad); repeated labels count once, the worst, and null ones not.
    A null text is empty and fails; a null language is a stratum of its own.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                       F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("stratum"),
                       F.col("text").cast("binary"))
    rows = saved(rows.mapInArrow(_count, ", ".join(
        [f"doc_id {dict(docs.dtypes)['doc_id']}, text_key long, stratum string", *(f"{c} long" for c in COUNTS)]))
        .withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")))
    labels = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    levels = saved(certified_levels(rows.filter("not base_failed").join(labels, "doc_id"),
                                    max_false, error, price))
    return narrow_join(rows, levels, "stratum", "left").select(
        "doc_id", *COUNTS[:5], "base_failed",
        (~F.col("base_failed") & ~F.coalesce(_rejected(F.col("level")), F.lit(False))).alias("kept"),
        "level", "text_key")


def rate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return rate(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
