"""Edge cases of the text parsing and cleaning rules, on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from roomrate.functions import parsing as P
from roomrate.operators import cleaning as C
from roomrate.operators import grid as G


def test_money(spark):
    df = spark.createDataFrame([("$1,250.00",), (" $85 ",), ("call us",), (None,), ("$0.00",),
                                ("nan",), ("12d",), ("",)], "p string")
    got = [r[0] for r in df.select(P.parse_money("p")).collect()]
    assert got == [1250.0, 85.0, None, None, 0.0, None, None, None]


def test_bathrooms(spark):
    df = spark.createDataFrame([("1.5 shared baths",), ("Shared half-bath",), ("0 baths",),
                                ("bath",), (None,)], "t string")
    got = [(r[0], r[1]) for r in df.select(P.bath_count("t"), P.bath_shared("t")).collect()]
    assert got == [(1.5, 1), (0.5, 1), (0.0, 0), (None, 0), (None, 0)]


def test_flags(spark):
    df = spark.createDataFrame([("t",), ("TRUE",), ("f",), ("1",), ("yes",), (None,), (" t",),
                                ("True",)], "f string")
    assert [r[0] for r in df.select(P.flag("f")).collect()] == [1, 1, 0, 0, 0, 0, 0, 1]


def test_tenure(spark):
    df = spark.createDataFrame([("2020-12-31",), ("2025-06-01",), ("unknown",),
                                ("2026-13-45",), (None,)], "d string")
    got = [r[0] for r in df.select(P.tenure_years("d")).collect()]
    assert got[:2] == [4.0, 0.0] and got[2:] == [None, None, None]


def test_item_list(spark):
    # Made-up amenity texts covering the accepted and rejected shapes.
    df = spark.createDataFrame([('["Wifi", " TV ", "WIFI"]',), ("['Pool']",), ('{"a":1}',),
                                ("junk",), (None,)], "a string")
    got = [r[0] for r in df.select(P.item_list("a")).collect()]
    assert got == [["wifi", "tv", "wifi"], ["pool"], [], [], []]


def test_cell_half_even(spark):
    df = spark.createDataFrame([(40.7128, -74.0060), (None, 1.0)], "latitude double, "
                                                                   "longitude double")
    got = G.with_cells(df).select("lat_cell", "lon_cell").collect()
    assert (got[0][0], got[0][1]) == (40713, -74006)
    assert got[1][0] is None and got[1][1] is None


def test_iqr_bounds(spark):
    df = spark.createDataFrame([("a", float(x)) for x in (10, 20, 30, 40, 1000)],
                               "city string, price_usd double")
    b = C.outlier_bounds(df).first()
    assert (b["q1"], b["q3"], b["lower"], b["upper"]) == (20.0, 40.0, 5.0, 100.0)
    assert C.within_bounds(df, C.outlier_bounds(df)).count() == 4
    df2 = spark.createDataFrame([("a", float(x)) for x in (10, 10, 10, 10, 45)],
                                "city string, price_usd double")
    b2 = C.outlier_bounds(df2).first()
    assert (b2["lower"], b2["upper"]) == (10.0, 50.0)


def test_group_median_fill(spark):
    df = spark.createDataFrame([(1, "A", 1.0), (2, "A", 2.0), (3, "A", None), (4, "B", None),
                                (5, None, 9.0), (6, None, None)],
                               "k int, room_type string, bedrooms double")
    out = {r["k"]: r["bedrooms"] for r in
           C.impute_group_median(df, ["bedrooms"], "room_type").collect()}
    assert (out[3], out[4], out[6]) == (1.5, 2.0, 2.0)


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(999,), (30,), (None,)], "minimum_nights bigint")
    got = [r[0] for r in C.clip_upper(df, "minimum_nights", 365).collect()]
    assert got == [365, 30, None]


def test_whitelist(spark):
    df = spark.createDataFrame([("Tent",), (None,), ("private room",), ("Private room",)],
                               "room_type string")
    got = [r[0] for r in C.whitelist_category(df).collect()]
    assert got == ["Other", "Other", "Other", "Private room"]


def test_vocabulary_threshold_and_clash(spark):
    rows = []
    for i in range(250):
        items = ["self check-in"] if i in (0, 3) else (["self check in"] if i in (1, 4)
                                                       else ["x"])
        if i == 2:
            items = ["twice", "twice"]
        rows.append((i, items))
    df = spark.createDataFrame(rows, "src_order bigint, amenity_items array<string>")
    vocab = {r["item"]: r for r in C.item_vocabulary(df).collect()}
    assert "twice" in vocab and vocab["twice"]["occurrences"] == 2
    assert vocab["self check-in"]["first_seen"] == 1
    assert vocab["self check-in"]["column_name"] == "amenity_self_check_in"
    assert not vocab["self check-in"]["active"] and vocab["self check in"]["active"]
    ind = C.indicator_columns(list(vocab.values()))
    assert ("amenity_self_check_in", "self check in") in ind


def test_dedup_keep_first(spark):
    df = spark.createDataFrame([(1, "a", 5, "late"), (1, "a", 2, "first"), (2, "a", 3, "only"),
                                (1, "b", 9, "other city")],
                               "id bigint, city string, src_order bigint, v string")
    got = sorted((r["id"], r["city"], r["v"]) for r in
                 C.dedup_keep_first(df, ["id", "city"], "src_order").collect())
    assert got == [(1, "a", "first"), (1, "b", "other city"), (2, "a", "only")]


def test_parse_response_bodies(spark):
    # Made-up service responses: a full body, a truncated one, an error object, none.
    rows = [(1, 1, 1, 200, '{"status":1,"walkscore":88,"bike":{"score":70}}'),
            (2, 1, 2, 200, '{"status":1,"walkscore":'),
            (3, 1, 3, 503, '{"error":"busy"}'), (4, 1, 4, 200, None), (4, 1, 4, 200, None)]
    df = spark.createDataFrame(rows, "response_id bigint, lat_cell bigint, lon_cell bigint, "
                                     "http_status bigint, body string") \
        .withColumn("requested_at", F.lit(None).cast("timestamp_ntz"))
    got = {r["response_id"]: r for r in G.parse_responses(df).collect()}
    assert len(got) == 4
    r = got[1]
    assert (r["status"], r["walkscore"], r["transit_score"], r["bike_score"], r["parse_ok"]) \
        == (1, 88, None, 70.0, True)
    assert not got[2]["parse_ok"] and got[3]["parse_ok"] and not got[4]["parse_ok"]


def test_bounds_from_counted_prices(spark):
    rows = [("la", float(p)) for p in (50, 50, 50, 80, 90, 400, 400)] + [("sf", 70.0)]
    df = spark.createDataFrame(rows, "city string, price_usd double")
    counted = df.groupBy("city", "price_usd").agg(F.count("*").alias("n"))
    assert sorted(C.outlier_bounds(counted, times="n").collect()) == sorted(C.outlier_bounds(df).collect())


def test_item_text_is_parsed_once(spark, capsys):
    spark.createDataFrame([("[]",)], "a string").select(P.item_list("a").alias("items")).explain()
    plan = capsys.readouterr().out.split("\n")
    assert max(line.count("from_json") for line in plan) == 1
