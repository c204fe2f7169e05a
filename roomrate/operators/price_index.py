"""How the prices of the same listings move from snapshot to snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomrate.operators.joins import lookup_join


def matched_index(rows: DataFrame, snapshots: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per snapshot its prices, and an index that compares each listing with itself.

    rows has snapshot_id, id, price (null if not usable) and src_order, by which the first of several
    rows of a listing counts. snapshots has snapshot_id, city and snapshot_date; equal dates go by id.
    bounds has city, lower and upper; prices outside don't count. A city without bounds has no price
    that counts. The index starts at 100 and stays where no listing can be compared.
    """
    by_date = Window.partitionBy("city").orderBy("snapshot_date", "snapshot_id")  # one row per snapshot file
    places = snapshots.select("snapshot_id", "city", "snapshot_date", F.row_number().over(by_date).alias("place"))
    limits = lookup_join(places, bounds.select("city", "lower", "upper"), "city").drop("snapshot_date")
    first = rows.groupBy("snapshot_id", "id").agg(F.min(F.struct("src_order", "price")).getField("price").alias("price"))
    priced = lookup_join(first, limits, "snapshot_id", "inner").filter(F.col("price").between(F.col("lower"), F.col("upper")))

    history = Window.partitionBy("city", "id").orderBy("place")  # at most one row per snapshot of the city
    old = F.when(F.lag("place").over(history) == F.col("place") - 1, F.lag("price").over(history))
    moves = priced.withColumn("old", old).groupBy("snapshot_id").agg(
        F.count("*").alias("priced"), F.median("price").alias("median_price"), F.count("old").alias("matched"),
        F.count_if(F.col("price") > F.col("old")).alias("raised"),
        F.count_if(F.col("price") < F.col("old")).alias("lowered"),
        F.avg(F.log(F.col("price") / F.col("old"))).alias("log_ratio"))
    counts = ["priced", "matched", "raised", "lowered"]
    return places.join(moves, "snapshot_id", "left").fillna(0, counts).select(
        "snapshot_id", "city", "snapshot_date", "priced", "median_price", "matched", "raised", "lowered",
        F.exp("log_ratio").alias("price_ratio"),
        (100 * F.exp(F.sum(F.coalesce("log_ratio", F.lit(0.0))).over(by_date))).alias("price_index"))
