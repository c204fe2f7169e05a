"""How far the values of each column moved between two snapshots.

Rows are first reduced to counts per snapshot, column and value, so a common value costs
no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomrate.operators.joins import lookup_join

#: Equal ranges into which a column's numbers are divided to add up their shares in parallel.
RANGES = 1000


def _value_counts(rows: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """snapshot_id, column_name, number or text, and n: the rows that hold this value."""
    none = F.lit(None)
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("number"),
                      none.cast("string").alias("text")) for c in numbers]
    cells += [F.struct(F.lit(c).alias("column_name"), none.cast("double").alias("number"),
                       F.col(c).alias("text")) for c in texts]
    return rows.select("snapshot_id", F.inline(F.array(*cells))).filter(
        "number is not null or text is not null").groupBy("snapshot_id", "column_name", "number", "text").agg(
            F.count("*").alias("n"))


def _largest_gap(shares: DataFrame) -> DataFrame:
    """Per snapshot and column the largest difference between the shares of values up to any number.

    shares has snapshot_id, column_name, number and gap, the difference at this number. Ranges of
    numbers are summed first, so that each can go on from the sum before it on its own.
    """
    key = ["snapshot_id", "column_name"]
    ends = shares.groupBy("column_name").agg(F.min("number").alias("low"), F.max("number").alias("high"))
    place = F.when(F.col("high") > F.col("low"), F.floor(
        (F.col("number") - F.col("low")) / (F.col("high") - F.col("low")) * RANGES)).otherwise(0)
    placed = lookup_join(shares, ends, "column_name").withColumn("range", place)
    sums = placed.groupBy(*key, "range").agg(F.sum("gap").alias("total"))
    before = sums.select(*key, "range", (F.sum("total").over(
        Window.partitionBy(*key).orderBy("range")) - F.col("total")).alias("before"))
    running = F.sum("gap").over(Window.partitionBy(*key, "range").orderBy("number"))
    return placed.withColumn("running", running).join(before, [*key, "range"]).groupBy(*key).agg(
        F.max(F.abs(F.col("before") + F.col("running"))).alias("shift"))


def column_drift(rows: DataFrame, pairs: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """snapshot_id, column_name and shift, from 0 (same distribution) to 1 (nothing in common).

    pairs has snapshot_id and previous_snapshot_id. For numbers shift is the Kolmogorov-Smirnov
    distance, for texts the total variation distance. Nulls don't count, and a column without
    values on either side has no row.
    """
    counts = _value_counts(rows, numbers, texts)
    totals = counts.groupBy("snapshot_id", "column_name").agg(F.sum("n").alias("total"))
    shares = lookup_join(counts, totals, ["snapshot_id", "column_name"]).select(
        F.col("snapshot_id").alias("side"), "column_name", "number", "text", (F.col("n") / F.col("total")).alias("share"))
    sides = pairs.select("snapshot_id", F.col("snapshot_id").alias("side"), F.lit(1).alias("sign")).union(
        pairs.select("snapshot_id", "previous_snapshot_id", F.lit(-1)))
    gaps = lookup_join(shares, sides, "side", "inner").groupBy("snapshot_id", "column_name", "number", "text").agg(
        F.sum(F.col("sign") * F.col("share")).alias("gap"))
    moved = _largest_gap(gaps.filter("number is not null")).union(
        gaps.filter("text is not null").groupBy("snapshot_id", "column_name").agg(F.sum(F.abs("gap")) / 2))
    both = lookup_join(totals.withColumnRenamed("snapshot_id", "side"), sides, "side", "inner").groupBy(
        "snapshot_id", "column_name").agg(F.count("*").alias("sides")).filter("sides = 2").drop("sides")
    return moved.join(both, ["snapshot_id", "column_name"]).withColumn("shift", F.round("shift", 6))


def null_shares(rows: DataFrame, columns: list[str]) -> DataFrame:
    """snapshot_id, column_name and null_share."""
    return rows.groupBy("snapshot_id").agg(*[F.avg(F.col(c).isNull().cast("int")).alias(c) for c in columns]).unpivot(
        "snapshot_id", columns, "column_name", "null_share")
