"""Mixing sources to target weights by hash thresholds.

Every document has a fixed pseudo-random position in its source. A source whose
target is r times its size takes all of its documents floor(r) times, and those
below a position threshold once more. The threshold is found from histograms: sum
the words by position bucket, find the bucket in which the budget ends, and split
only that one further. The document at the threshold is passed over, and the search
goes on behind it until no document fits the rest of the budget. Nothing is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrate.llm.tables import narrow_join, read_table, saved

#: Bits of the position that each histogram resolves, and how many histograms there are.
BUCKET_BITS, LEVELS = 16, 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _bucket(level: int) -> Column:
    """The position's leading bits, as many as `level` histograms resolve."""
    return F.shiftrightunsigned("position", BUCKET_BITS * (LEVELS - level))


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Words to take per source: source, source_size, target.

    Targets share the size of all sources by weight, but none is above max_repeats
    times its source; what that cuts off goes to the others by weight. With the
    sources in order of the share at which they reach their limit, the share of the
    open ones follows from running sums. Both inputs have one row per source.
    """
    limit = F.col("source_size") * max_repeats
    joined = sizes.join(weights, sizes.source.eqNullSafe(weights.source)).select(
        sizes.source, "source_size", "weight")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    opened = joined.withColumn("share", share).withColumn(
        "share", F.when(F.col("share") * F.col("weight") <= limit, F.col("share")))
    return opened.select("source", "source_size", F.least(
        limit.cast("double"),
        F.coalesce(F.first("share", True).over(order.rowsBetween(Window.unboundedPreceding,
                                                                 Window.unboundedFollowing))
                   * F.col("weight"), limit.cast("double"))).alias("target"))


def _thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source: the position before which all docs fit its budget, and the budget they leave."""
    edge = budgets.select("source", "budget", F.lit(0).cast("bigint").alias("bucket"))
    keys = ["source", "bucket"]
    for level in range(1, LEVELS + 1):
        inside = narrow_join(docs.withColumn("bucket", _bucket(level - 1)), edge.select(*keys), keys)
        sums = inside.groupBy("source", _bucket(level).alias("part")).agg(F.sum("size").alias("words"))
        running = Window.partitionBy("source").orderBy("part")
        below = F.sum("words").over(running) - F.col("words")
        sums = sums.withColumn("below", below).join(
            edge.select("source", "budget"), "source").filter("below <= budget")
        edge = saved(sums.groupBy("source").agg(
            F.max(F.struct("part", "below", "words", "budget")).alias("last")).select(
                "source", (F.col("last.budget") - F.col("last.below")).alias("budget"),
                F.col("last.part").alias("bucket"), F.col("last.words").alias("words")))
    fits = F.col("words") <= F.col("budget")  # only if nothing lies behind it
    return edge.select("source", F.when(fits, F.col("budget") - F.col("words")).otherwise(
        F.col("budget")).alias("budget"), (F.col("bucket") + fits.cast("int")).alias("threshold"))


def _fillers(sizes: DataFrame, edge: DataFrame) -> DataFrame:
    """Positions behind the threshold whose documents fill the rest of each source's budget."""
    left = narrow_join(sizes, edge, "source").filter("position >= threshold").groupBy(
        "source", "position").agg(F.sum("size").alias("size"))
    taken = sizes.select("source", "position").limit(0)
    while True:
        left = saved(narrow_join(left, edge, "source").filter(
            "position >= threshold and size > 0 and size <= budget").select("source", "position", "size"))
        if left.isEmpty():
            return saved(taken)
        edge = _thresholds(left, edge)
        taken = taken.union(narrow_join(left, edge, "source").filter("position < threshold").select(
            "source", "position"))


def mix_sources(docs: DataFrame, weights: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Per row of docs: doc_id, size, source_size, target, taken, copies and text_key.

    copies is how often the mix takes the document, taken is that times its size in
    words. What a source misses of its target is less than any document that it could
    still take. A null text has no words; null is a source of its own. Rows that repeat
    a doc_id share their position and are taken together. text_key is the text's hash.
    Empty tables give an empty result.
    """
    position = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - BUCKET_BITS * LEVELS)
    sizes = saved(docs.select("doc_id", F.struct(F.col("source").alias("name")).alias("source"),
                              word_count(F.col("text")).alias("size"),
                              position.alias("position"), F.xxhash64("text").alias("text_key")))
    weights = weights.select(F.struct(F.col("source").alias("name")).alias("source"), "weight")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = saved(source_targets(totals, weights, max_repeats).withColumn("passes", whole).withColumn(
        "budget", F.col("target") - F.col("passes") * F.col("source_size")))
    edge = _thresholds(sizes, targets)
    fillers = _fillers(sizes, edge).withColumn("filler", F.lit(True))
    mixed = narrow_join(sizes, saved(targets.drop("budget").join(edge.drop("budget"), "source")), "source")
    extra = (F.col("position") < F.col("threshold")) | F.coalesce("filler", F.lit(False))
    return narrow_join(mixed, fillers, ["source", "position"], "left").withColumn(
        "copies", F.col("passes") + extra.cast("int")).select(
            "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
            "copies", "text_key")


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, for the sources in code-point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().select("source", ((rank - 1) % 3 + 1).alias("weight"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix with rotating source weights takes from each document."""
    docs = read_table(spark, root, "documents")
    return mix_sources(docs, rotating_weights(docs))
