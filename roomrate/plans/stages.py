"""The cleaning stage: raw snapshot rows to the cleaned listing table.

The chain runs in a fixed order because each statistic sees only the rows
left by the steps before it. Its output, the fitted statistics and the row
funnel are written once per input version to the shared work folder, so
every later job starts from those files.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate import config
from roomrate import session as S
from roomrate.operators import cleaning as C
from roomrate.sources.tables import nan_as_null, read_table, table_path

# Column order of the cleaned table; amenity indicators follow, in vocabulary order.
CLEAN_COLUMNS = [
    "id", "city", "neighbourhood_cleansed", "neighbourhood_group_cleansed", "latitude",
    "longitude", "room_type", "property_type", "accommodates", "bedrooms", "beds",
    "minimum_nights", "maximum_nights", "number_of_reviews", "review_scores_rating",
    "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
    "review_scores_communication", "review_scores_location", "review_scores_value", "host_id",
    "host_is_superhost", "host_listings_count", "host_identity_verified", "instant_bookable",
    "availability_365", "calculated_host_listings_count", "reviews_per_month", "snapshot_id",
    "scraped_at", "src_order", "price_usd", "log_price", "bathrooms", "bathroom_shared",
    "years_as_host", "amenity_count",
]

FUNNEL_STAGES = ["price", "outliers", "capacity", "duplicates"]


@dataclass
class CleanResult:
    table: DataFrame
    filtered: DataFrame
    bounds: list[dict]
    medians: dict
    property_top: list[str]
    vocabulary: list[dict]
    indicators: list[tuple[str, str]]
    funnel: list[dict]
    dropped_columns: list[str] = field(default_factory=list)

    @property
    def indicator_names(self) -> list[str]:
        return [n for n, _ in self.indicators if n in self.table.columns]


def prepare_filtered(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Price, outlier and capacity filters, plus per-row text parsing.

    Returns (rows kept after the capacity filter, bounds table, usable rows per city and price).
    Texts that are parsed or that no later step reads are left out of the rows.
    """
    raw = nan_as_null(raw)
    usable = C.filter_valid_price(C.with_price(raw))
    prices = S.saved(usable.groupBy("city", "price_usd").agg(F.count(F.lit(1)).alias("listings")))
    bounds = C.outlier_bounds(prices, times="listings")
    kept = C.with_log_target(C.within_bounds(usable, bounds))
    cap = C.filter_valid_capacity(kept)
    cap = C.with_items(C.with_tenure(C.parse_bathrooms(cap)))
    cap = cap.withColumn("amenity_count", F.size("amenity_items").cast("int"))
    return cap.select(*(c for c in cap.columns if c in CLEAN_COLUMNS), "amenity_items"), bounds, prices


def finish_clean(filtered: DataFrame, min_freq: float = config.AMENITY_MIN_FREQ) -> dict:
    """Fit the fill statistics and vocabulary on the filtered rows and apply them.

    Returns a dict with the deduplicated (unpruned) table and the fitted state.
    """
    df = filtered
    n_rows = df.count()
    medians = C.global_medians(df, [c for c in ("bedrooms", "beds", "bathrooms", "years_as_host")
                                    if c in df.columns])
    df = C.impute_group_median(df, ["bedrooms", "beds"], by="room_type", stats_from=filtered)
    df = C.clip_upper(df, "minimum_nights", config.MIN_NIGHTS_CAP)
    df = C.fill_constants(df)
    df = C.impute_median(df, ["bathrooms"], medians)
    df = C.whitelist_category(df, "room_type")
    top = C.top_k_values(C.category_counts(filtered, "property_type"), "property_type",
                         config.PROPERTY_TOP_K)
    property_top = [r["property_type"] for r in top.collect()]
    df = C.lump_top_k(df, "property_type", stats_from=filtered)
    df = C.parse_flags(df)
    if "years_as_host" in df.columns:
        df = C.impute_median(df, ["years_as_host"], medians)
    vocab = C.item_vocabulary(filtered, min_freq=min_freq, total_rows=n_rows)
    vocab_rows = [r.asDict() for r in vocab.orderBy("first_seen").collect()]
    indicators = C.indicator_columns(vocab_rows)
    df = C.multi_hot(df, indicators)
    cols = [c for c in CLEAN_COLUMNS if c in df.columns] + [n for n, _ in indicators]
    table = C.dedup_keep_first(df.select(*cols), keys=["id", "city"], order="src_order")
    return {"table": table, "medians": medians, "property_top": property_top,
            "vocabulary": vocab_rows, "indicators": indicators, "filtered_rows": n_rows}


def _funnel(raw_rows: int, usable_rows: int, kept_rows: int, cap_rows: int,
            final_rows: int) -> list[dict]:
    counts = [raw_rows, usable_rows, kept_rows, cap_rows, final_rows]
    return [
        {"stage_order": i + 1, "stage": name, "rows_before": counts[i],
         "dropped": counts[i] - counts[i + 1], "rows_after": counts[i + 1]}
        for i, name in enumerate(FUNNEL_STAGES)
    ]


_MEMO: dict[str, CleanResult] = {}


def clean_listings(spark: SparkSession, root: str) -> CleanResult:
    """Clean `<root>/listings_raw.parquet`, reusing a stored result for the same input."""
    fp = S.fingerprint(spark, [table_path(root, "listings_raw")], stage="clean",
                       min_freq=config.AMENITY_MIN_FREQ)
    base = S.work_path(spark, "clean", fp)
    memo_key = spark.sparkContext.applicationId + base
    if memo_key in _MEMO:
        return _MEMO[memo_key]
    stats_text = S.read_text(spark, base + "/stats.json")
    if stats_text is None:
        raw = read_table(spark, root, "listings_raw")
        filtered, bounds, prices = prepare_filtered(raw)
        filtered = S.materialize(filtered, base + "/filtered")
        bounds_rows = [r.asDict() for r in bounds.orderBy("city").collect()]
        kept_rows = C.within_bounds(prices, bounds).agg(F.sum("listings")).first()[0] or 0
        fin = finish_clean(filtered)
        table = S.materialize(fin["table"], base + "/table")
        keep = C.non_null_columns(table)
        stats = {
            "bounds": bounds_rows, "medians": fin["medians"],
            "property_top": fin["property_top"], "vocabulary": fin["vocabulary"],
            "indicators": fin["indicators"],
            "funnel": _funnel(raw.count(), sum(b["rows"] for b in bounds_rows), kept_rows,
                              fin["filtered_rows"], table.count()),
            "dropped_columns": [c for c in table.columns if c not in keep],
        }
        S.write_text(spark, base + "/stats.json", json.dumps(stats, default=str))
    else:
        stats = json.loads(stats_text)
        filtered = spark.read.parquet(base + "/filtered/" + S.read_text(
            spark, base + "/filtered/_CURRENT").strip())
        table = spark.read.parquet(base + "/table/" + S.read_text(
            spark, base + "/table/_CURRENT").strip())
    keep = [c for c in table.columns if c not in stats["dropped_columns"]]
    result = CleanResult(
        table=table.select(*keep), filtered=filtered, bounds=stats["bounds"],
        medians=stats["medians"], property_top=stats["property_top"],
        vocabulary=stats["vocabulary"],
        indicators=[tuple(x) for x in stats["indicators"]], funnel=stats["funnel"],
        dropped_columns=stats["dropped_columns"])
    _MEMO[memo_key] = result
    return result


def enriched_listings(spark: SparkSession, root: str, keep_cells: bool = False) -> DataFrame:
    """Clean listings with walkscore, transit_score and bike_score from the cell cache."""
    from roomrate.operators.grid import grid_enrich
    clean = clean_listings(spark, root).table
    cache = read_table(spark, root, "score_cache")
    fp = S.fingerprint(spark, [table_path(root, "listings_raw"), table_path(root, "score_cache")],
                       stage="enriched")
    df = S.materialize(grid_enrich(clean, cache, keep_cells=True),
                       S.work_path(spark, "enriched", fp))
    return df if keep_cells else df.drop("lat_cell", "lon_cell")


FEATURE_TAIL = config.SCORE_COLUMNS + [n for n, _, _ in config.INTERACTIONS] + ["split"]


@dataclass
class FeatureResult:
    table: DataFrame
    components: object
    indicator_names: list[str]
    component_names: list[str]


_FEATURE_MEMO: dict[str, FeatureResult] = {}


def featurized_listings(spark: SparkSession, root: str) -> FeatureResult:
    """Clean listings + cell scores + interactions + split + amenity components.

    Components are fitted on training rows only; the row count must equal the
    clean table's.
    """
    from roomrate.ml.features import (AmenityComponents, fit_amenity_components,
                                      interactions, with_split)
    clean = clean_listings(spark, root)
    fp = S.fingerprint(spark, [table_path(root, "listings_raw"), table_path(root, "score_cache")],
                       stage="featured")
    base = S.work_path(spark, "featured", fp)
    memo_key = spark.sparkContext.applicationId + base
    if memo_key in _FEATURE_MEMO:
        return _FEATURE_MEMO[memo_key]
    ind = clean.indicator_names
    text = S.read_text(spark, base + "/components.json")
    if text is None:
        df = with_split(interactions(enriched_listings(spark, root)))
        comps = fit_amenity_components(df.filter(F.col("split") == "train"), ind)
        S.write_text(spark, base + "/components.json", json.dumps(comps.__dict__))
    else:
        comps = AmenityComponents(**json.loads(text))
        df = with_split(interactions(enriched_listings(spark, root)))
    names = [f"{config.PCA_COMPONENT_PREFIX}{j}" for j in range(comps.k)]
    projected = comps.project(df, comps.k, out="_pcs")
    head = [c for c in CLEAN_COLUMNS if c in df.columns]
    cols = head + FEATURE_TAIL + ind
    table = projected.select(*[F.col(f"`{c}`") for c in cols],
                             *[F.col("_pcs")[j].alias(n) for j, n in enumerate(names)])
    table = S.materialize(table, base + "/table")
    if text is None and table.count() != clean.table.count():
        raise RuntimeError("featured row count differs from the clean table")
    result = FeatureResult(table, comps, ind, names)
    _FEATURE_MEMO[memo_key] = result
    return result
