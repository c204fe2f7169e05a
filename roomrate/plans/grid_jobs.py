"""Jobs around the walkability score cache: cells, enrichment, fetch planning
and merging landed score responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrate import config
from roomrate import session as S
from roomrate.operators import grid as G
from roomrate.plans.stages import clean_listings as clean_stage
from roomrate.plans.stages import enriched_listings
from roomrate.sources.tables import read_table, table_path


def _clean_cells(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_stage(spark, root).table.select("id", "city", "latitude", "longitude")
    return G.distinct_cells(G.with_cells(clean))


def listing_cells(spark: SparkSession, root: str) -> DataFrame:
    """Distinct grid cells of clean listings with centres and listing counts."""
    cells = G.cell_centres(_clean_cells(spark, root))
    return cells.select("lat_cell", "lon_cell", "snapped_lat", "snapped_lon",
                        F.col("listings").cast("bigint"))


def enrich_with_scores(spark: SparkSession, root: str) -> DataFrame:
    df = enriched_listings(spark, root, keep_cells=True)
    return df.select("id", "city", "lat_cell", "lon_cell", *config.SCORE_COLUMNS)


def estimate_missing_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all cells with listings, estimated from nearby cells where none was fetched.

    The cache stays as it is, so these cells are still fetched later.
    """
    return G.estimate_scores(_clean_cells(spark, root), read_table(spark, root, "score_cache"))


def score_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per city and overall: listings, score matches, null counts, usable flag."""
    df = enriched_listings(spark, root)
    agg = df.rollup("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("walkscore").alias("matched"),
        F.count_if(F.col("walkscore").isNull()).alias("walk_nulls"),
        F.count_if(F.col("transit_score").isNull()).alias("transit_nulls"),
        F.count_if(F.col("bike_score").isNull()).alias("bike_nulls"),
        F.grouping("city").alias("_g"),
    )
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("city")).alias("city"),
        F.col("listings").cast("bigint"), F.col("matched").cast("bigint"),
        (F.col("matched") / F.col("listings")).alias("match_share"),
        F.col("walk_nulls").cast("bigint"), F.col("transit_nulls").cast("bigint"),
        F.col("bike_nulls").cast("bigint"), (F.col("matched") > 100).alias("usable"))


def pending_score_cells(spark: SparkSession, root: str) -> DataFrame:
    cache = read_table(spark, root, "score_cache")
    return G.pending_cells(_clean_cells(spark, root), cache).select(
        "lat_cell", "lon_cell", F.col("listings").cast("bigint"))


def parse_score_responses(spark: SparkSession, root: str) -> DataFrame:
    return G.parse_responses(read_table(spark, root, "score_responses"))


def score_fetch_dry_run(spark: SparkSession, root: str,
                        daily_limit: int = config.DAILY_FETCH_LIMIT) -> DataFrame:
    """What the next fetch run would do: listings, cells, cached, pending, batch size."""
    cells = _clean_cells(spark, root)
    cache_cells = G.cached_cells(read_table(spark, root, "score_cache")) \
        .withColumn("_cached", F.lit(1))
    j = cells.join(cache_cells, G.CELL, "left")
    out = j.agg(F.sum("listings").alias("listings"), F.count(F.lit(1)).alias("cells"),
                F.count("_cached").alias("cached"))
    return out.select(
        F.coalesce(F.col("listings"), F.lit(0)).cast("bigint").alias("listings"),
        F.col("cells").cast("bigint"), F.col("cached").cast("bigint"),
        (F.col("cells") - F.col("cached")).cast("bigint").alias("pending"),
        F.least(F.col("cells") - F.col("cached"), F.lit(daily_limit)).cast("bigint")
        .alias("batch"))


def plan_fetch_batch(pending: DataFrame, daily_limit: int = config.DAILY_FETCH_LIMIT
                     ) -> DataFrame:
    """The first daily_limit pending cells by (lat_cell, lon_cell), numbered 1.."""
    top = pending.orderBy("lat_cell", "lon_cell").limit(daily_limit)
    w = Window.orderBy("lat_cell", "lon_cell")
    return G.cell_centres(top).select(
        F.row_number().over(w).cast("int").alias("batch_rank"), "lat_cell", "lon_cell",
        "snapped_lat", "snapped_lon", F.col("listings").cast("bigint"))


def plan_score_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Next quota-sized batch of pending cells, written for the fetcher.

    The plan is derived from the cache each run, so a cell planned but not yet
    answered is simply planned again.
    """
    cache = read_table(spark, root, "score_cache")
    batch = plan_fetch_batch(G.pending_cells(_clean_cells(spark, root), cache))
    fp = S.fingerprint(spark, [table_path(root, "listings_raw"), table_path(root, "score_cache")],
                       stage="fetch_batch")
    return S.materialize(batch, S.work_path(spark, "fetch_batch", fp))


def merge_into_cache(cache_path: str, cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Append winning responses of new cells to the cache table at cache_path.

    Only cells absent from the stored cache are appended, so a rerun or a
    restart after a partial run appends nothing twice.
    """
    spark = cache.sparkSession
    if not S.path_exists(spark, cache_path + "/_SUCCESS"):
        cache.select(*G.CACHE_COLUMNS).write.mode("errorifexists").parquet(cache_path)
    stored = spark.read.parquet(cache_path)
    staged = S.materialize(G.new_cache_rows(stored, responses),
                           f"{cache_path}_pending/{S.fingerprint(spark, [cache_path])}")
    if staged.count() > 0:
        fresh = staged.join(G.cached_cells(spark.read.parquet(cache_path)), G.CELL, "left_anti")
        fresh.write.mode("append").parquet(cache_path)
    return spark.read.parquet(cache_path)


def merge_score_responses(spark: SparkSession, root: str) -> DataFrame:
    """The score cache after appending cells answered by landed responses."""
    cache = read_table(spark, root, "score_cache")
    responses = read_table(spark, root, "score_responses")
    fp = S.fingerprint(spark, [table_path(root, "score_cache"),
                               table_path(root, "score_responses")], stage="merge")
    path = S.work_path(spark, "score_cache", fp)
    return merge_into_cache(path, cache, responses).select(*G.CACHE_COLUMNS)


def rejected_score_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses that cannot update the cache, with the reason."""
    parsed = G.parse_responses(read_table(spark, root, "score_responses"))
    return G.response_reason(parsed).filter(F.col("reason").isNotNull())


def cache_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per city and fetch status: cached cells, the clean listings in them, and how old they are."""
    clean = clean_stage(spark, root).table.select("city", "latitude", "longitude")
    return G.status_summary(read_table(spark, root, "score_cache"), G.with_cells(clean))
