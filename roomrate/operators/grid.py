"""Walkability grid: cells, the score cache, landed score responses.

A cell is the pair of bigint keys rint(lat / 0.001), rint(lon / 0.001); the
cache holds one or more rows per cell and only status-1 rows carry scores.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrate import config
from roomrate.functions import parsing as P
from roomrate.operators.nearest import EARTH_RADIUS_M, distance_m

CELL = ["lat_cell", "lon_cell"]
CACHE_COLUMNS = ["snapped_lat", "snapped_lon", "walkscore", "transit_score", "bike_score",
                 "status", "lat_cell", "lon_cell", "fetched_at"]
CACHE_SCHEMA = ("snapped_lat double, snapped_lon double, walkscore bigint, "
                "transit_score double, bike_score double, status bigint, lat_cell bigint, "
                "lon_cell bigint, fetched_at timestamp_ntz")
RESPONSE_BODY_SCHEMA = ("status bigint, walkscore bigint, transit struct<score: double>, "
                        "bike struct<score: double>")


def with_cells(df: DataFrame, lat: str = "latitude", lon: str = "longitude",
               grid: float = config.GRID_DEG) -> DataFrame:
    """Add lat_cell / lon_cell; a row lacking either coordinate gets no cell."""
    both = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    return df.withColumns({
        "lat_cell": F.when(both, P.cell(lat, grid)),
        "lon_cell": F.when(both, P.cell(lon, grid)),
    })


def cell_centres(df: DataFrame, grid: float = config.GRID_DEG) -> DataFrame:
    return df.withColumns({
        "snapped_lat": F.col("lat_cell") * F.lit(grid),
        "snapped_lon": F.col("lon_cell") * F.lit(grid),
    })


def distinct_cells(df: DataFrame) -> DataFrame:
    """Cells holding rows, with their row counts (a partial aggregate, so hot cells are fine)."""
    return (df.filter(F.col("lat_cell").isNotNull())
            .groupBy(*CELL).agg(F.count(F.lit(1)).alias("listings")))


def best_scores(cache: DataFrame) -> DataFrame:
    """One row per cell from status-1 rows: the latest fetch, then the greatest scores."""
    ok = cache.filter(F.col("status") == config.SCORE_OK)
    best = ok.groupBy(*CELL).agg(F.max(F.struct(
        "fetched_at", "walkscore", "transit_score", "bike_score")).alias("_b"))
    return best.select(*CELL, F.col("_b.walkscore").alias("walkscore"),
                       F.col("_b.transit_score").alias("transit_score"),
                       F.col("_b.bike_score").alias("bike_score"))


def grid_enrich(df: DataFrame, cache: DataFrame, keep_cells: bool = False) -> DataFrame:
    """Left join rows to their cell's scores; the row count is unchanged.

    The score side holds one row per cell, so the join never multiplies rows.
    """
    src = df if "lat_cell" in df.columns else with_cells(df)
    out = src.join(best_scores(cache), CELL, "left")
    cols = [c for c in src.columns] + config.SCORE_COLUMNS
    out = out.select(*cols)
    return out if keep_cells else out.drop(*CELL)


def estimate_scores(cells: DataFrame, cache: DataFrame, within_m: int = 1000, grid: float = config.GRID_DEG,
                    block: int = 10) -> DataFrame:
    """Per cell and score: fetched (its own), donors, estimate from the donors, and value, the first that there is.

    Donors are the other cached cells within within_m whole metres that have this score. Nearer ones weigh more.
    Cells meet in blocks of block x block cells, so no cell is compared with more than those around it.
    """
    around = round(360 / grid)  # cells around the globe; a block beyond the last is the first again
    best = best_scores(cache)
    up = math.ceil(math.degrees((within_m + 1) / EARTH_RADIUS_M) / grid)
    highest = F.least(F.abs("lat_cell") + up, F.lit(round(89.9 / grid))) * grid
    along = F.ceil(up / F.cos(F.radians(highest)))
    asked = cells.select(*CELL, along.alias("along")).distinct().select(
        *CELL, F.explode(F.expr(f"sequence(floor((lat_cell - {up}) / {block}), floor((lat_cell + {up}) / {block}))")).alias("by"),
        F.expr(f"sequence(floor((lon_cell - along) / {block}), floor((lon_cell + along) / {block}))").alias("bx")).select(
            *CELL, "by", F.explode(F.expr(f"array_distinct(transform(bx, b -> pmod(b, {around // block})))")).alias("bx"))
    donors = best.select(F.col("lat_cell").alias("lat"), F.col("lon_cell").alias("lon"), *config.SCORE_COLUMNS,
                         F.floor(F.col("lat_cell") / block).alias("by"),
                         F.expr(f"pmod(floor(lon_cell / {block}), {around // block})").alias("bx"))
    metres = F.round(distance_m(F.col("lat_cell") * grid, F.col("lon_cell") * grid, F.col("lat") * grid, F.col("lon") * grid))
    near = asked.join(donors, ["by", "bx"]).filter("lat != lat_cell or lon != lon_cell").withColumn(
        "metres", metres).filter(F.col("metres") <= within_m).withColumn("weight", 1 / F.greatest("metres", F.lit(1.0)))

    def summary(c: str):
        mean = F.sum(F.col(c) * F.col("weight")) / F.sum(F.when(F.col(c).isNotNull(), F.col("weight")))
        inside = F.least(F.greatest(mean, F.min(c)), F.max(c))  # whatever the rounding
        return F.struct(F.count(c).alias("donors"), F.when(F.count(c) > 0, inside).alias("estimate")).alias(f"near_{c}")

    found = near.groupBy(*CELL).agg(*map(summary, config.SCORE_COLUMNS))
    each = F.array(*[F.struct(
        F.lit(c).alias("score"), F.col(c).cast("double").alias("fetched"),
        F.coalesce(F.col(f"near_{c}.donors"), F.lit(0).cast("bigint")).alias("donors"),
        F.col(f"near_{c}.estimate").alias("estimate")) for c in config.SCORE_COLUMNS])
    return cells.select(*CELL).distinct().join(best, CELL, "left").join(found, CELL, "left").select(
        *CELL, F.inline(each)).withColumn("value", F.coalesce("fetched", "estimate"))


def cell_status(cache: DataFrame) -> DataFrame:
    """Per cached cell its status and the latest fetch with it.

    One success settles a cell; otherwise its latest row counts, of equally late ones the smallest status.
    """
    best = cache.groupBy(*CELL).agg(F.max(F.struct(
        (F.col("status") == config.SCORE_OK).alias("ok"), "fetched_at", (-F.col("status")).alias("s"))).alias("b"))
    return best.select(*CELL, (-F.col("b.s")).alias("status"), F.col("b.fetched_at").alias("fetched_at"))


def status_summary(cache: DataFrame, listings: DataFrame) -> DataFrame:
    """Cells, listings and ages per city and status; cells without listings belong to city NONE.

    listings has city and its cell. Ages count from the latest fetch of the whole cache.
    """
    held = listings.filter(F.col("lat_cell").isNotNull()).groupBy("city", *CELL).agg(
        F.count(F.lit(1)).alias("listings"))
    newest = cache.agg(F.max("fetched_at").alias("now"))  # one row
    cells = cell_status(cache).join(held, CELL, "left").crossJoin(F.broadcast(newest))
    micros = F.expr("timestampdiff(MICROSECOND, fetched_at, now)")
    label = F.lit("other")
    for status, name in config.SCORE_STATUS.items():
        label = F.when(F.col("status") == status, name).otherwise(label)
    return cells.groupBy(F.coalesce("city", F.lit("NONE")).alias("city"), "status").agg(
        F.count(F.lit(1)).alias("cells"), F.coalesce(F.sum("listings"), F.lit(0)).alias("listings"),
        F.min("fetched_at").alias("oldest"), F.max("fetched_at").alias("newest"),
        F.median(micros / 86_400_000_000).alias("median_age_days")).select(
            "city", "status", label.alias("label"), "cells", "listings", "oldest", "newest", "median_age_days")


def cached_cells(cache: DataFrame) -> DataFrame:
    return cache.select(*CELL).distinct()


def pending_cells(listing_cells: DataFrame, cache: DataFrame) -> DataFrame:
    """Cells with no cache row of any status (a cached failure is not pending)."""
    return listing_cells.join(cached_cells(cache), CELL, "left_anti")


def parse_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id with parse_ok, status and the three scores.

    parse_ok is true only when the body is a JSON object; absent parts are null.
    """
    r = responses.dropDuplicates(["response_id"])
    body = F.from_json("body", RESPONSE_BODY_SCHEMA)
    alone = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<string>")  # no text after it
    ok = F.json_object_keys("body").isNotNull() & F.coalesce(F.size(alone) == 1, F.lit(False))
    return r.withColumn("_b", body).select(
        "response_id", "lat_cell", "lon_cell", "requested_at", "http_status",
        ok.alias("parse_ok"),
        F.when(ok, F.col("_b.status")).alias("status"),
        F.when(ok, F.col("_b.walkscore")).alias("walkscore"),
        F.when(ok, F.col("_b.transit.score")).alias("transit_score"),
        F.when(ok, F.col("_b.bike.score")).alias("bike_score"),
    )


def response_reason(parsed: DataFrame) -> DataFrame:
    """Each parsed response with why it cannot update the cache (null when usable)."""
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(~F.col("parse_ok"), F.lit("unreadable_body"))
              .when(F.col("status").isNull(), F.lit("no_status")))
    return parsed.withColumn("reason", reason)


def winning_responses(parsed: DataFrame) -> DataFrame:
    """Per cell, the usable response with the latest requested_at (ties: larger id)."""
    usable = response_reason(parsed).filter(F.col("reason").isNull())
    best = usable.groupBy(*CELL).agg(F.max(F.struct(
        "requested_at", "response_id", "status", "walkscore", "transit_score", "bike_score"
    )).alias("_w"))
    return best.select(*CELL, *[F.col(f"_w.{c}").alias(c) for c in (
        "requested_at", "response_id", "status", "walkscore", "transit_score", "bike_score")])


def as_cache_rows(winners: DataFrame) -> DataFrame:
    """Cache-shaped rows for winning responses."""
    return cell_centres(winners).select(
        "snapped_lat", "snapped_lon", "walkscore", "transit_score", "bike_score", "status",
        "lat_cell", "lon_cell", F.col("requested_at").alias("fetched_at"))


def new_cache_rows(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Rows to append: winning responses of cells the cache has never recorded."""
    winners = winning_responses(parse_responses(responses))
    return as_cache_rows(winners.join(cached_cells(cache), CELL, "left_anti"))
