"""Exploration jobs over clean (and score-enriched) listings: summaries,
price distributions, neighbourhood rankings, samples and sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrate import config
from roomrate.functions.hashing import key_hash
from roomrate.operators import grid as G
from roomrate.operators import profile as A
from roomrate.operators.joins import lookup_join
from roomrate.plans.stages import clean_listings as clean_stage
from roomrate.plans.stages import enriched_listings
from roomrate.sources.tables import nan_as_null, read_table, with_absent

DESCRIBE_COLUMNS = [
    "price_usd", "log_price", "accommodates", "bedrooms", "beds", "bathrooms", "minimum_nights",
    "maximum_nights", "number_of_reviews", "review_scores_rating", "reviews_per_month",
    "availability_365", "years_as_host", "amenity_count", "walkscore", "transit_score",
    "bike_score",
]
SCALE_COLUMNS = [
    "accommodates", "bedrooms", "bathrooms", "amenity_count", "years_as_host",
    "number_of_reviews", "availability_365", "minimum_nights", "review_scores_rating",
    "walkscore", "transit_score", "bike_score",
]
HIST_BINS = 60
KDE_POINTS = 200
KDE_BANDWIDTH = 0.08
EXTREMES_K = 15
EXTREMES_MIN_LISTINGS = 10
SCORE_BANDWIDTH = 3.0
SCORE_MIN_LISTINGS = 10
SAMPLE_N = 5000
MAP_SAMPLE_N = 2000
SAMPLE_SEED = 42


def _clean(spark, root) -> DataFrame:
    return clean_stage(spark, root).table


def describe_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    df = enriched_listings(spark, root)
    absent = {c: F.lit(None).cast("double") for c in DESCRIBE_COLUMNS if c not in df.columns}
    return A.describe(df.withColumns(absent), DESCRIBE_COLUMNS)


def city_price_stats(spark: SparkSession, root: str) -> DataFrame:
    return A.group_price_stats(_clean(spark, root), "city", "price_usd")


def superhost_price_pivot(spark: SparkSession, root: str) -> DataFrame:
    df = _clean(spark, root)
    sh = F.col("host_is_superhost")
    out = df.groupBy("city").agg(
        F.avg(F.when(sh == 1, F.col("price_usd"))).alias("s"),
        F.avg(F.when(sh == 0, F.col("price_usd"))).alias("o"),
        F.avg("amenity_count").alias("mean_amenity_count"),
        F.count(F.lit(1)).alias("listings"))
    return out.select("city", F.coalesce("s", F.lit(0.0)).alias("mean_price_superhost"),
                      F.coalesce("o", F.lit(0.0)).alias("mean_price_other"),
                      "mean_amenity_count", F.col("listings").cast("bigint"))


def bedroom_median_prices(spark: SparkSession, root: str) -> DataFrame:
    df = _clean(spark, root).filter(F.col("bedrooms").between(0, 6))
    df = df.withColumn("bedrooms", F.floor("bedrooms").cast("int"))
    out = A.median_by_group(df, ["city", "bedrooms"])
    return out.select("city", "bedrooms", F.col("listings").cast("bigint"), "median_price")


def price_skewness(spark: SparkSession, root: str) -> DataFrame:
    df = _clean(spark, root)
    return df.agg(A.population_skewness("price_usd").alias("price_skew"),
                  A.population_skewness("log_price").alias("log_price_skew"))


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    return A.histogram(_clean(spark, root), "price_usd", "city", HIST_BINS)


def log_price_density(spark: SparkSession, root: str) -> DataFrame:
    return A.gaussian_kde(_clean(spark, root), "log_price", "city", KDE_POINTS, KDE_BANDWIDTH)


def box_plot_stats(spark: SparkSession, root: str) -> DataFrame:
    return A.box_stats(_clean(spark, root), "price_usd", ["city", "room_type"])


def city_score_densities(spark: SparkSession, root: str) -> DataFrame:
    """Density of each score from 0 to 100 per city with enough fully scored listings."""
    scored = enriched_listings(spark, root).select("city", *config.SCORE_COLUMNS).dropna()
    long = scored.select("city", *[F.col(c).cast("double") for c in config.SCORE_COLUMNS]).unpivot(
        "city", config.SCORE_COLUMNS, "score", "value")
    counts = long.groupBy("city", "score", "value").agg(F.count(F.lit(1)).alias("k"))
    points = counts.withColumn("x", F.explode(F.sequence(F.lit(0), F.lit(100))))
    z = (F.col("x") - F.col("value")) / SCORE_BANDWIDTH
    out = points.groupBy("city", "score", "x").agg(
        F.sum("k").alias("n"), F.sum(F.col("k") * F.exp(-z * z / 2)).alias("s"))
    return out.filter(F.col("n") >= SCORE_MIN_LISTINGS).select(
        "city", "score", "x", "n",
        (F.col("s") / (F.col("n") * SCORE_BANDWIDTH * math.sqrt(2 * math.pi))).alias("density"))


def feature_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures of each numeric feature over the listings that have them all."""
    full = enriched_listings(spark, root)
    full = nan_as_null(with_absent(full, SCALE_COLUMNS).select(*SCALE_COLUMNS)).dropna()
    long = full.select(*[F.col(c).cast("double") for c in SCALE_COLUMNS]).unpivot(
        [], SCALE_COLUMNS, "column_name", "value")
    ends = long.groupBy("column_name").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    stats = A.box_stats(long, "value", ["column_name"]).join(ends, "column_name")
    names = spark.createDataFrame([(c,) for c in SCALE_COLUMNS], "column_name string")
    return names.join(F.broadcast(stats), "column_name", "left").select(
        "column_name", F.coalesce("listings", F.lit(0)).cast("bigint").alias("rows"), "min", "lower_whisker",
        "q1", "median", "q3", "upper_whisker", "max",
        F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))


def enriched_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the scored clean listings that still have gaps, most incomplete first."""
    df = nan_as_null(enriched_listings(spark, root))
    names = [c for c in df.columns if not c.startswith(config.AMENITY_PREFIX)]
    counts = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in names])
    long = counts.unpivot("_n", names, "column_name", "nulls").filter("nulls > 0")
    order = Window.orderBy(F.col("nulls").desc(), F.col("column_name"))
    return long.select("column_name", F.col("nulls").cast("bigint"), (F.col("nulls") / F.col("_n")).alias("share"),
                       F.row_number().over(order).cast("int").alias("rank"))


def price_tier_rows(spark: SparkSession, root: str) -> DataFrame:
    """Scored listings labelled Low / Mid / High by nearest-rank log-price tertiles."""
    df = enriched_listings(spark, root).filter(
        F.col("log_price").isNotNull() & F.col("walkscore").isNotNull())
    df = df.select("id", "city", "log_price", "walkscore")
    n = df.count()
    c1 = A.nearest_rank_cut(df, "log_price", 1 / 3, n)
    c2 = A.nearest_rank_cut(df, "log_price", 2 / 3, n)
    lp = F.col("log_price")
    tier = F.when(lp <= F.lit(c1), "Low").when(lp <= F.lit(c2), "Mid").otherwise("High")
    return df.select("id", "city", "log_price", "walkscore", tier.alias("tier"),
                     F.lit(c1).cast("double").alias("cut_low"),
                     F.lit(c2).cast("double").alias("cut_high"))


def price_tiers(spark: SparkSession, root: str) -> DataFrame:
    return price_tier_rows(spark, root)


def score_quartile_bedroom_pivot(spark: SparkSession, root: str) -> DataFrame:
    df = enriched_listings(spark, root).filter(
        F.col("bedrooms").isNotNull() & F.col("walkscore").isNotNull()
        & F.col("price_usd").isNotNull() & F.col("bedrooms").between(1, 4))
    df = df.withColumn("bedrooms", F.floor("bedrooms").cast("int"))
    cuts = df.agg(F.percentile("walkscore", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))))\
        .first()[0]
    ws = F.col("walkscore")
    if cuts is None:
        quart = F.lit(None).cast("string")
    else:
        quart = (F.when(ws <= cuts[0], "Q1").when(ws <= cuts[1], "Q2")
                 .when(ws <= cuts[2], "Q3").otherwise("Q4"))
    piv = df.withColumn("quartile", quart).groupBy("quartile").pivot(
        "bedrooms", [1, 2, 3, 4]).agg(F.median("price_usd"))
    labels = df.sparkSession.createDataFrame([(q,) for q in ("Q1", "Q2", "Q3", "Q4")],
                                             "quartile string")
    out = labels.join(piv, "quartile", "left")
    return out.select("quartile", *[F.col(str(k)).cast("double").alias(f"bedrooms_{k}")
                                    for k in (1, 2, 3, 4)])


def spatial_price_density(spark: SparkSession, root: str) -> DataFrame:
    df = G.with_cells(_clean(spark, root)).filter(F.col("lat_cell").isNotNull())
    out = df.groupBy("city", "lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("price_usd").alias("price_sum"),
        F.avg("price_usd").alias("mean_price"), F.median("price_usd").alias("median_price"))
    return out.select("city", "lat_cell", "lon_cell", F.col("listings").cast("bigint"),
                      "price_sum", "mean_price", "median_price")


def binary_indicator_audit(spark: SparkSession, root: str) -> DataFrame:
    res = clean_stage(spark, root)
    df = res.table
    cols = [c for c in ["host_is_superhost", "host_identity_verified", "instant_bookable",
                        "bathroom_shared"] + res.indicator_names if c in df.columns]
    exprs = []
    for c in cols:
        x = F.col(f"`{c}`")
        bad = x.isNull() | ~x.isin(0, 1)
        exprs += [
            F.count_if(bad).alias(f"{c}__rows"),
            F.array_sort(F.collect_set(F.when(bad, F.coalesce(x.cast("string"), F.lit("null")))))
            .alias(f"{c}__vals"),
        ]
    row = df.agg(*exprs)
    structs = [F.struct(F.lit(c).alias("column_name"),
                        F.size(F.col(f"`{c}__vals`")).cast("bigint").alias("bad_distinct"),
                        F.col(f"`{c}__vals`").alias("bad_values"),
                        F.col(f"`{c}__rows`").cast("bigint").alias("bad_rows")) for c in cols]
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def amenity_frequency_top(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    res = clean_stage(spark, root)
    df = res.table
    cols = res.indicator_names
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.sum(F.col(f"`{c}`")).alias(c) for c in cols])
    if not cols:
        return spark.createDataFrame([], "rank int, column_name string, listings bigint, "
                                         "pct double")
    long = row.unpivot("_n", cols, "column_name", "listings")
    w = Window.orderBy(F.col("listings").desc(), F.col("column_name").asc())
    out = long.select("column_name", F.col("listings").cast("bigint"),
                      (100.0 * F.col("listings") / F.col("_n")).alias("pct"),
                      F.row_number().over(w).cast("int").alias("rank"))
    return out.filter(F.col("rank") <= top).select("rank", "column_name", "listings", "pct")


def scale_report(spark: SparkSession, root: str) -> DataFrame:
    """Per numeric feature its spread before and after standardization, over the listings that have them all."""
    df = with_absent(enriched_listings(spark, root), SCALE_COLUMNS).select(*SCALE_COLUMNS).dropna()
    stats = df.agg(F.count(F.lit(1)).alias("_n"),
                   *[F.avg(c).alias(f"{c}__m") for c in SCALE_COLUMNS],
                   *[F.stddev_pop(c).alias(f"{c}__sp") for c in SCALE_COLUMNS],
                   *[F.stddev_samp(c).alias(f"{c}__ss") for c in SCALE_COLUMNS]).first()
    scaled = []
    for c in SCALE_COLUMNS:
        m, sp = stats[f"{c}__m"], stats[f"{c}__sp"]
        div = sp if sp not in (None, 0.0) else 1.0
        scaled.append(F.stddev_pop((F.col(c) - F.lit(m)) / F.lit(div)).alias(c))
    srow = df.agg(*scaled).first()
    rows = [(c, int(stats["_n"]), stats[f"{c}__ss"], srow[c]) for c in SCALE_COLUMNS]
    return spark.createDataFrame(rows, "column_name string, rows bigint, raw_std double, "
                                       "scaled_std double")


def _neighbourhood_groups(spark, root) -> DataFrame:
    df = _clean(spark, root).withColumnRenamed("neighbourhood_cleansed", "neighbourhood")
    return A.median_by_group(df, ["city", "neighbourhood"])


def neighbourhood_price_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per city, the 15 most and 15 least expensive neighbourhoods (10+ listings)."""
    g = _neighbourhood_groups(spark, root).filter(F.col("listings") >= EXTREMES_MIN_LISTINGS)
    top = A.top_groups(g, "city", "neighbourhood", "median_price", EXTREMES_K, True) \
        .withColumn("tier", F.lit("top"))
    bottom = A.top_groups(g, "city", "neighbourhood", "median_price", EXTREMES_K, False) \
        .withColumn("tier", F.lit("bottom"))
    return top.unionByName(bottom).select(
        "city", "tier", "rank", "neighbourhood", "median_price",
        F.col("listings").cast("bigint"))


def top_neighbourhoods_per_city(spark: SparkSession, root: str) -> DataFrame:
    g = _neighbourhood_groups(spark, root)
    return A.top_groups(g, "city", "neighbourhood", "median_price", EXTREMES_K, True).select(
        "city", "rank", "neighbourhood", "median_price", F.col("listings").cast("bigint"))


def sample_listings(spark: SparkSession, root: str, n: int = SAMPLE_N,
                    seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, rows) listings: the n smallest keyed hashes (a seeded uniform draw)."""
    df = _clean(spark, root).withColumn("_h", key_hash(f"sample:{seed}:", "id", "city"))
    return df.orderBy("_h", "id", "city").limit(n).select(
        "id", "city", "latitude", "longitude", "price_usd", "log_price", "accommodates")


def map_sample_per_city(spark: SparkSession, root: str, n: int = MAP_SAMPLE_N,
                        seed: int = SAMPLE_SEED) -> DataFrame:
    """Up to n listings per city by smallest keyed hash; the limit runs before the shuffle."""
    df = _clean(spark, root).withColumn("_h", key_hash(f"map:{seed}:", "id", "city"))
    w = Window.partitionBy("city").orderBy("_h", "id")
    out = df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    return out.select("city", "id", "latitude", "longitude", "price_usd", "room_type")


def approx_neighbourhood_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    df = _clean(spark, root)
    q = F.percentile_approx("price_usd", [0.25, 0.5, 0.75, 0.9], 10000)
    out = df.groupBy("city", F.col("neighbourhood_cleansed").alias("neighbourhood")).agg(
        F.count(F.lit(1)).alias("listings"), q.alias("_q"))
    return out.select("city", "neighbourhood", F.col("listings").cast("bigint"),
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75",
                                                                       "p90"))])


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    raw = nan_as_null(read_table(spark, root, "listings_raw",
                                 ["city", "id", "host_id", "latitude", "longitude"]))
    df = G.with_cells(raw)
    cell_key = F.when(F.col("lat_cell").isNotNull(), F.xxhash64("lat_cell", "lon_cell"))
    out = df.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", 0.01).alias("listings"),
        F.approx_count_distinct("host_id", 0.01).alias("hosts"),
        F.approx_count_distinct(cell_key, 0.01).alias("cells"))
    return out.select("city", *[F.col(c).cast("bigint") for c in ("rows", "listings", "hosts",
                                                                   "cells")])


def city_market_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per city: size, median price, superhost premium, score coverage, best score."""
    from roomrate.plans import stats_jobs
    clean = _clean(spark, root)
    base = clean.groupBy("city").agg(F.count(F.lit(1)).alias("listings"),
                                     F.median("price_usd").alias("median_price"))
    names = read_table(spark, root, "city_names").withColumnRenamed("city_code", "city")
    welch = stats_jobs.superhost_welch_test(spark, root).filter(F.col("scope") != "all") \
        .select(F.col("scope").alias("city"), F.col("mean_diff").alias("superhost_diff"))
    from roomrate.plans.grid_jobs import score_match_rate
    match = score_match_rate(spark, root).select("city", "match_share")
    best = stats_jobs.best_score_correlate(spark, root).select(
        "city", "best_score", F.col("r").alias("best_r"))
    out = lookup_join(base, names, "city", "left")
    out = out.join(welch, "city", "left").join(match, "city", "left").join(best, "city", "left")
    return out.select("city", F.coalesce("display_name", "city").alias("display_name"),
                      F.col("listings").cast("bigint"), "median_price", "superhost_diff",
                      "match_share", "best_score", "best_r")
