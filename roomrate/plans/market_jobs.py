"""Jobs that watch the market and its snapshots: price index, column drift, and what terms are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate import config
from roomrate.functions import parsing as P
from roomrate.operators import cleaning as C
from roomrate.operators.changes import consecutive
from roomrate.operators.drift import column_drift, null_shares
from roomrate.operators.joins import lookup_join
from roomrate.operators.price_index import matched_index
from roomrate.operators.terms import SIMILAR, price_residuals, term_premiums, words
from roomrate.plans.stages import clean_listings as clean_stage
from roomrate.sources.tables import nan_as_null, read_table

#: Columns whose values are new in every snapshot or say nothing about its format.
NO_DRIFT = ["id", "name", "description", "host_id", "host_since"]


def _landed(spark: SparkSession, root: str) -> DataFrame:
    """The snapshots that have listings."""
    ids = read_table(spark, root, "listings_raw", ["snapshot_id"]).distinct()
    return lookup_join(read_table(spark, root, "snapshots"), ids, "snapshot_id", "left_semi")


def matched_price_index(spark: SparkSession, root: str) -> DataFrame:
    """How nightly prices moved in each city, comparing each listing with itself."""
    raw = C.with_price(read_table(spark, root, "listings_raw", ["snapshot_id", "id", "city", "src_order", "price"]))
    rows = raw.withColumn("price", F.when(P.usable_price("price_usd"), F.col("price_usd")))
    return matched_index(rows, _landed(spark, root), C.outlier_bounds(C.filter_valid_price(raw)))


def snapshot_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and column how far its values moved from the city's previous snapshot.

    Prices are compared in dollars and amenity lists by their length.
    """
    raw = nan_as_null(read_table(spark, root, "listings_raw", ["snapshot_id", *config.KEPT_COLUMNS])).withColumns({
        "price": P.parse_money("price"),
        "amenities": F.when(F.col("amenities").isNotNull(), F.size(P.item_list("amenities")))})
    compared = [c for c in config.KEPT_COLUMNS if c not in NO_DRIFT]
    texts = [c for c in compared if dict(raw.dtypes)[c] == "string"]
    landed = _landed(spark, root)
    pairs = consecutive(landed).drop("city")
    shifts = column_drift(raw, pairs, [c for c in compared if c not in texts], texts)
    nulls = null_shares(raw, config.KEPT_COLUMNS)
    earlier = nulls.select(F.col("snapshot_id").alias("previous_snapshot_id"), "column_name",
                           F.col("null_share").alias("previous_null_share"))
    return nulls.join(landed.select("snapshot_id", "city"), "snapshot_id").join(pairs, "snapshot_id", "left").join(
        earlier, ["previous_snapshot_id", "column_name"], "left").join(
            shifts, ["snapshot_id", "column_name"], "left").select(
                "snapshot_id", "column_name", "city", "previous_snapshot_id", "null_share", "previous_null_share", "shift")


def listing_term_premiums(spark: SparkSession, root: str) -> DataFrame:
    """Amenities and words of titles and descriptions, with the price ratio of listings that have them."""
    clean = price_residuals(clean_stage(spark, root).table.select("src_order", "log_price", *SIMILAR))
    texts = read_table(spark, root, "listings_raw", ["src_order", "name", "description", "amenities"])
    rows = clean.select("src_order", "residual").join(texts, "src_order").dropDuplicates(["src_order"])

    def terms(kind: str, items) -> F.Column:
        return F.transform(items, lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("term")))

    items = F.filter(P.item_list("amenities"), lambda x: x != "")
    return term_premiums(rows.select("residual", F.concat(
        terms("amenity", items), terms("word", words("name")), terms("word", words("description"))).alias("terms")))
