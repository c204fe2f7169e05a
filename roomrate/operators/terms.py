"""Which terms go with higher or lower prices than similar listings ask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomrate.operators.joins import lookup_join

#: What makes listings similar.
SIMILAR = ["city", "neighbourhood_cleansed", "room_type", "accommodates"]


def words(text: str) -> Column:
    """The lower-cased runs of letters in a text column; markup separates them. A null text has none."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), "<[^>]*>", " ")
    return F.transform(F.regexp_extract_all(plain, F.lit(r"(\p{L}+)"), F.lit(1)), F.lower)


def price_residuals(listings: DataFrame) -> DataFrame:
    """listings with residual: log_price less the mean of the other similar listings.

    Listings without another similar one are left out. Null counts as a value of its own.
    """
    rows = listings.withColumn("similar", F.struct(*SIMILAR))  # structs with nulls in the same places are equal
    groups = rows.groupBy("similar").agg(F.count("*").alias("n"), F.sum("log_price").alias("total")).filter("n > 1")
    others = (F.col("total") - F.col("log_price")) / (F.col("n") - 1)
    return lookup_join(rows, groups, "similar", "inner").withColumn("residual", F.col("log_price") - others).drop(
        "similar", "n", "total")


def term_premiums(listings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per kind and term the number of listings that hold it, and the ratio of their prices to the rest's.

    listings has residual and terms, an array of (kind, term). Terms of less than min_share of the
    listings are left out. The ratio is null if every listing holds the term.
    """
    every = listings.agg(F.count("*").alias("all_n"), F.sum("residual").alias("all_sum"))  # one row
    held = listings.select("residual", F.inline(F.array_distinct("terms"))).groupBy("kind", "term").agg(
        F.count("*").alias("listings"), F.sum("residual").alias("held_sum"))
    rest = F.col("all_n") - F.col("listings")
    ratio = F.exp(F.col("held_sum") / F.col("listings") - (F.col("all_sum") - F.col("held_sum")) / rest)
    return held.crossJoin(F.broadcast(every)).filter(F.col("listings") / F.col("all_n") >= min_share).select(
        "kind", "term", "listings", F.when(rest > 0, ratio).alias("price_ratio"))
