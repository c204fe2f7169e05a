"""Jobs on the smallest tables: each runs whole and keeps its stated laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from roomrate.plans import cleaning_jobs as CJ
from roomrate.plans import grid_jobs as GJ
from roomrate.plans import profile_jobs as PJ
from roomrate.plans import quote_jobs as QJ
from roomrate.plans import stats_jobs as SJ
from roomrate.plans.stages import clean_listings


def test_funnel_matches_tables(spark, sf0001):
    res = clean_listings(spark, sf0001)
    f = res.funnel
    raw = spark.read.parquet(f"{sf0001}/listings_raw.parquet").count()
    assert f[0]["rows_before"] == raw
    assert f[-1]["rows_after"] == res.table.count()
    assert all(f[i]["rows_after"] == f[i + 1]["rows_before"] for i in range(3))
    keys = res.table.groupBy("id", "city").count().filter("count > 1").count()
    assert keys == 0


def test_dedup_is_first_row(spark, sf0001):
    out = CJ.dedup_listings_keep_first(spark, sf0001)
    raw = spark.read.parquet(f"{sf0001}/listings_raw.parquet")
    first = raw.groupBy("id", "city").agg(F.min("src_order").alias("src_order"))
    assert out.join(first, ["id", "city", "src_order"], "left_anti").count() == 0
    assert out.count() == first.count()


def test_cells_and_match_rate(spark, sf0001):
    cells = GJ.listing_cells(spark, sf0001)
    clean = clean_listings(spark, sf0001).table
    with_xy = clean.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    assert cells.agg(F.sum("listings")).first()[0] == with_xy.count()
    rate = {r["city"]: r for r in GJ.score_match_rate(spark, sf0001).collect()}
    assert rate["ALL"]["listings"] == clean.count()
    dry = GJ.score_fetch_dry_run(spark, sf0001).first()
    assert dry["pending"] == GJ.pending_score_cells(spark, sf0001).count()


def test_histogram_sums(spark, sf0001):
    h = PJ.price_histogram(spark, sf0001)
    per = {r["city"]: r["s"] for r in h.groupBy("city").agg(F.sum("rows").alias("s")).collect()}
    cities = {r["city"]: r["count"] for r in
              clean_listings(spark, sf0001).table.groupBy("city").count().collect()}
    assert per == cities
    assert h.count() == 60 * len(cities)


def test_merge_is_idempotent(spark, sf0001):
    a = GJ.merge_score_responses(spark, sf0001).count()
    b = GJ.merge_score_responses(spark, sf0001).count()
    assert a == b


def test_tiers_share_equal_prices(spark, sf0001):
    t = PJ.price_tiers(spark, sf0001)
    assert t.groupBy("log_price").agg(F.count_distinct("tier").alias("n")) \
        .filter("n > 1").count() == 0


def test_quote_completion(spark, sf0001):
    done = QJ.complete_quote_requests(spark, sf0001)
    assert done.filter(~F.col("city").isin("nyc", "la", "chi")).count() == 0
    assert done.groupBy("request_id").count().filter("count > 1").count() == 0
    row = done.first()
    assert row["beds"] == row["bedrooms"] + 1


def test_statistics_run(spark, sf0001):
    assert SJ.price_anova(spark, sf0001).count() == 2
    p = SJ.pearson_correlation_test(spark, sf0001).collect()
    assert len(p) == 2
