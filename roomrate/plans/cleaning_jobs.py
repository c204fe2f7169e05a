"""Jobs over the raw and cleaned listing tables: parsing checks, fitted
cleaning statistics, deduplication and the headline data profile.

Every job takes (spark, root), where root is the folder holding the
`<table>.parquet` inputs, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrate import config
from roomrate.functions import parsing as P
from roomrate.operators import cleaning as C
from roomrate.operators.joins import lookup_join
from roomrate.plans.stages import clean_listings as clean_stage
from roomrate.sources.tables import nan_as_null, read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return nan_as_null(read_table(spark, root, "listings_raw"))


def parse_listing_prices(spark: SparkSession, root: str) -> DataFrame:
    """Dollar price of every raw row and whether it is usable (non-null and > 0)."""
    raw = read_table(spark, root, "listings_raw", ["src_order", "city", "price"])
    df = C.with_price(raw)
    return df.select("src_order", "city", "price_usd",
                     P.usable_price("price_usd").alias("usable"))


def price_outlier_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per city: quartiles, IQR, keep bounds, and how many usable rows fall inside/outside."""
    raw = read_table(spark, root, "listings_raw", ["city", "price"])
    usable = C.filter_valid_price(C.with_price(raw))
    bounds = C.outlier_bounds(usable)
    b = bounds.select("city", F.col("lower").alias("_lo"), F.col("upper").alias("_hi"))
    counts = lookup_join(usable, b, on="city", how="inner").groupBy("city").agg(
        F.count_if(F.col("price_usd").between(F.col("_lo"), F.col("_hi"))).alias("kept"))
    out = bounds.join(counts, "city", "left")
    return out.select("city", "rows", "q1", "q3", "iqr", "lower", "upper",
                      F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
                      (F.col("rows") - F.coalesce("kept", F.lit(0))).cast("bigint")
                      .alias("dropped"))


def impute_room_type_medians(spark: SparkSession, root: str) -> DataFrame:
    """Bedrooms and beds with gaps filled by room-type median, else the overall median."""
    raw = _raw(spark, root).select("src_order", "room_type", "bedrooms", "beds")
    return C.impute_group_median(raw, ["bedrooms", "beds"], by="room_type")


def parse_bathroom_text(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "listings_raw", ["src_order", "bathrooms_text"])
    return C.parse_bathrooms(raw).select("src_order", "bathrooms", "bathroom_shared")


def normalize_host_flags(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "listings_raw", ["src_order"] + config.FLAG_COLUMNS)
    return C.parse_flags(raw).select("src_order", *config.FLAG_COLUMNS)


def host_tenure_years(spark: SparkSession, root: str) -> DataFrame:
    """Hosting years at the fixed as-of date; unreadable dates take the median."""
    raw = read_table(spark, root, "listings_raw", ["src_order", "host_since"])
    df = C.with_tenure(raw).withColumn("valid_date", P.iso_date("host_since").isNotNull())
    df = C.impute_median(df, ["years_as_host"])
    return df.select("src_order", "years_as_host", "valid_date")


def parse_amenity_lists(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "listings_raw", ["src_order", "amenities"])
    df = C.with_items(raw)
    return df.select("src_order", "amenity_items",
                     F.size("amenity_items").cast("int").alias("amenity_count"))


def amenity_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Frequent items of the rows cleaning keeps before dedup, in first-seen order."""
    res = clean_stage(spark, root)
    n = res.funnel[2]["rows_after"]
    return C.item_vocabulary(res.filtered, total_rows=n)


def amenity_indicators(spark: SparkSession, root: str) -> DataFrame:
    """(src_order, column_name) for each 1 of the indicator matrix, before dedup."""
    res = clean_stage(spark, root)
    return C.indicator_pairs(res.filtered, res.indicators)


def lump_property_types(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "listings_raw", ["property_type"])
    counts = C.category_counts(raw, "property_type")
    keep = C.top_k_values(counts, "property_type", config.PROPERTY_TOP_K)
    j = counts.join(F.broadcast(keep), "property_type", "left")
    return j.select(
        "property_type", F.col("rows").cast("bigint").alias("rows"),
        F.when(F.col("_keep"), F.col("property_type")).otherwise(F.lit(config.OTHER))
        .alias("lumped"))


def dedup_listings_keep_first(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "listings_raw")
    return C.dedup_keep_first(raw.select(*config.RAW_COLUMNS), ["id", "city"], "src_order")


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    res = clean_stage(spark, root)
    return spark.createDataFrame(
        res.funnel,
        "stage_order int, stage string, rows_before bigint, dropped bigint, rows_after bigint",
    ).orderBy("stage_order")


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned listing table: one row per (id, city)."""
    return clean_stage(spark, root).table


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "listings_raw", ["city"])
    clean = clean_stage(spark, root).table
    width = len(clean.columns)
    c = clean.agg(F.count(F.lit(1)).alias("clean_rows"),
                  F.count_distinct("city").alias("cities"))
    r = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    return r.crossJoin(c).select(
        F.col("raw_rows").cast("bigint"), F.col("clean_rows").cast("bigint"),
        F.lit(width).cast("bigint").alias("clean_columns"), F.col("cities").cast("bigint"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count and share of every raw column, most incomplete first."""
    raw = _raw(spark, root)
    cols = raw.columns
    counts = raw.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot("_n", cols, "column_name", "nulls")
    w = Window.orderBy(F.col("nulls").desc(), F.col("column_name").asc())
    return long.select(
        "column_name", F.col("nulls").cast("bigint"),
        (F.col("nulls") / F.col("_n")).alias("share"),
        F.row_number().over(w).cast("int").alias("rank"))


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_stage(spark, root).table
    parts = []
    for col in ("room_type", "property_type"):
        parts.append(clean.groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).alias("rows")).withColumn("column_name", F.lit(col)))
    df = parts[0].unionByName(parts[1])
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    return df.select("column_name", "value", F.col("rows").cast("bigint"),
                     F.row_number().over(w).cast("int").alias("rank"))


def relabel_city_names(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "listings_raw", ["city"])
    names = read_table(spark, root, "city_names")
    counts = raw.groupBy("city").agg(F.count(F.lit(1)).alias("listings"))
    j = lookup_join(counts, names.withColumnRenamed("city_code", "city"), on="city", how="left")
    return j.select("city", F.coalesce("display_name", "city").alias("display_name"),
                    F.col("listings").cast("bigint"))


def neighbourhoods_by_city(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_stage(spark, root).table
    d = clean.select("city", "neighbourhood_cleansed").filter(
        F.col("neighbourhood_cleansed").isNotNull()).distinct()
    out = d.groupBy("city").agg(
        F.array_sort(F.collect_list("neighbourhood_cleansed")).alias("neighbourhoods"))
    return out.select("city", "neighbourhoods", F.size("neighbourhoods").cast("int")
                      .alias("count"))


def upsert_listing_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every listing, merged snapshot by snapshot in date order.

    Merging resumes from the store's manifest, so a stopped run continues with
    the next snapshot and a finished run merges nothing again.
    """
    from roomrate import session as S
    from roomrate.operators.versions import VersionStore
    from roomrate.sources.tables import table_path

    raw = read_table(spark, root, "listings_raw").select(*config.RAW_COLUMNS)
    snaps = read_table(spark, root, "snapshots").select("snapshot_id", "snapshot_date")
    ids = raw.select("snapshot_id").distinct().join(snaps, "snapshot_id", "left")
    order = [r["snapshot_id"] for r in ids.orderBy(
        F.col("snapshot_date").asc_nulls_last(), "snapshot_id").collect()]
    fp = S.fingerprint(spark, [table_path(root, "listings_raw"), table_path(root, "snapshots")],
                       stage="versions", folders="by city")
    store = VersionStore(spark, S.work_path(spark, "versions", fp))
    for sid in order:
        store.merge(sid, raw.filter(F.col("snapshot_id") == sid))
    return store.table()


def track_listing_changes(spark: SparkSession, root: str) -> DataFrame:
    """The log of listings that appeared, vanished or changed their price between snapshots of a city."""
    from roomrate import session as S
    from roomrate.operators.changes import ChangeLog
    from roomrate.sources.tables import table_path

    raw = C.with_price(read_table(spark, root, "listings_raw", ["snapshot_id", "id", "src_order", "price"]))
    rows = raw.select("snapshot_id", "id", "src_order",
                      F.when(P.usable_price("price_usd"), F.col("price_usd")).alias("price"))
    landed = lookup_join(read_table(spark, root, "snapshots"), raw.select("snapshot_id").distinct(),
                         "snapshot_id", "left_semi")
    fp = S.fingerprint(spark, [table_path(root, "listings_raw"), table_path(root, "snapshots")], stage="changes")
    log = ChangeLog(spark, S.work_path(spark, "changes", fp))
    log.update(rows, landed)
    return log.table()
