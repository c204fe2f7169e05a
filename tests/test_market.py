"""Price index, column drift, term premiums and estimated scores against plain computations on small made-up rows."""

from __future__ import annotations

import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from roomrate.operators import drift, grid, price_index, terms
from roomrate.operators.changes import consecutive


def test_price_index(spark):
    snapshots = [(1, "la", date(2026, 1, 1)), (3, "la", date(2026, 4, 1)), (2, "la", date(2026, 4, 1)),
                 (4, "la", date(2026, 7, 1)), (9, "nyc", date(2026, 1, 1))]
    rows = [(1, 10, 1, 100.0), (1, 10, 2, 7.0), (1, 11, 3, 50.0), (1, 12, 4, 60.0), (1, 13, 5, 9999.0),
            (2, 10, 6, 121.0), (2, 11, 7, 50.0), (2, 13, 8, 200.0), (2, 14, 9, None),
            (3, 12, 10, 90.0), (4, 12, 11, 45.0), (9, 10, 12, 100.0)]
    bounds = spark.createDataFrame([("la", 45.0, 200.0)], "city string, lower double, upper double")
    found = price_index.matched_index(
        spark.createDataFrame(rows, "snapshot_id long, id long, src_order long, price double"),
        spark.createDataFrame(snapshots, "snapshot_id long, city string, snapshot_date date"), bounds).drop("snapshot_date")
    assert {r[0]: tuple(r)[1:7] for r in found.collect()} == {
        1: ("la", 3, 60.0, 0, 0, 0), 2: ("la", 3, 121.0, 2, 1, 0), 3: ("la", 1, 90.0, 0, 0, 0),
        4: ("la", 1, 45.0, 1, 0, 1), 9: ("nyc", 0, None, 0, 0, 0)}
    ratios = {r.snapshot_id: (r.price_ratio, r.price_index) for r in found.collect()}
    assert ratios[1] == ratios[9] == (None, 100.0) and ratios[3][0] is None
    assert ratios[2] == pytest.approx((1.1, 110)) and ratios[3][1] == pytest.approx(110)
    assert ratios[4] == pytest.approx((0.5, 55))


def test_column_drift(spark):
    rng = random.Random(5)
    rows = [(s, rng.choice([None, 0.0, -3.5, 1e9, rng.gauss(s, 2)]), rng.choice([None, "a", "A", "b " * s]), None, 1.0,
             "t" if s == 1 else "True", 4 if s < 3 else None) for s in (1, 2, 3) for _ in range(60 * s)]
    table = spark.createDataFrame(rows, "snapshot_id long, x double, word string, none double, same double, flag string, gone int")
    snapshots = spark.createDataFrame([(s, "la", date(2026, s, 1)) for s in (1, 2, 3)], "snapshot_id long, city string, snapshot_date date")
    found = {(r.snapshot_id, r.column_name): r.shift for r in drift.column_drift(
        table, consecutive(snapshots), ["x", "none", "same", "gone"], ["word", "flag"]).collect()}

    def shares(s, column, holds):
        values = [r[column] for r in rows if r[0] == s and r[column] is not None]
        return sum(map(holds, values)) / len(values)

    expected = {(2, "same"): 0, (3, "same"): 0, (2, "flag"): 1, (3, "flag"): 0, (2, "gone"): 0}
    for s in (2, 3):
        expected[s, "x"] = max(abs(shares(s, 1, lambda v: v <= x) - shares(s - 1, 1, lambda v: v <= x))
                               for x in {r[1] for r in rows if r[1] is not None})
        expected[s, "word"] = sum(abs(shares(s, 2, lambda v: v == w) - shares(s - 1, 2, lambda v: v == w))
                                  for w in {r[2] for r in rows if r[2]}) / 2
    assert found == pytest.approx(expected, abs=1e-6)
    nulls = {(r[0], r[1]): r[2] for r in drift.null_shares(table, ["none", "gone"]).collect()}
    assert nulls == {(s, c): float(c == "none" or s == 3) for s in (1, 2, 3) for c in ("none", "gone")}


def test_words(spark):
    texts = ["Cosy <br />LOFT, l'été 2 beds", "a < b", "x<i\n>y<", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in df.select(terms.words("text")).collect()] == [
        ["cosy", "loft", "l", "été", "beds"], ["a", "b"], ["x", "y"], [], []]


def test_term_premiums(spark):
    rows = [("la", None, "r", 2, 4.0, ["a", "a", "all"]), ("la", None, "r", 2, 5.0, ["all"]), ("la", None, "r", 2, 6.0, ["b", "all"]),
            ("la", "n", "r", 2, 1.0, ["a", "all"]), ("la", "n", "r", 2, 2.0, ["all"]), ("la", "n", "r", 3, 9.0, ["alone"])]
    df = spark.createDataFrame(rows, "city string, neighbourhood_cleansed string, room_type string, accommodates long, "
                                     "log_price double, names array<string>")
    left = terms.price_residuals(df)
    assert sorted(r.residual for r in left.collect()) == [-1.5, -1.0, 0.0, 1.0, 1.5]
    named = left.withColumn("terms", F.transform("names", lambda x: F.struct(F.lit("k").alias("kind"), x.alias("term"))))
    found = {r.term: (r.listings, r.price_ratio) for r in terms.term_premiums(named, 0.2).collect()}
    assert found.pop("all") == (5, None)
    assert found == {"a": (2, pytest.approx(math.exp(-1.25 - 2.5 / 3))), "b": (1, pytest.approx(math.exp(1.5 + 1.5 / 4)))}
    assert {r.term for r in terms.term_premiums(named, 0.4).collect()} == {"a", "all"}


def test_estimated_scores(spark):
    rng = random.Random(2)
    corners = [(40700, -74000), (-5, 3), (10, 179995), (70000, 5)]
    cells = sorted({(a + rng.randint(-14, 14), (b + rng.randint(-25, 25) + 180000) % 360000 - 180000)
                    for a, b in corners for _ in range(60)})
    cache = [(*c, rng.choice([1, 1, 1, 2]), rng.randint(0, 100), rng.choice([None, 50.0, 70.0]), None, datetime(2026, 1, 1))
             for c in cells[::2]]
    schema = "lat_cell long, lon_cell long, status long, walkscore long, transit_score double, bike_score double, fetched_at timestamp_ntz"
    found = grid.estimate_scores(spark.createDataFrame(cells, "lat_cell long, lon_cell long"),
                                 spark.createDataFrame(cache + cache[:9], schema)).collect()
    assert len(found) == 3 * len(cells)
    scores = {c[:2]: dict(zip(("walkscore", "transit_score", "bike_score"), c[3:6])) for c in cache if c[2] == 1}

    def metres(p, q):
        (a, b), (c, d) = ([math.radians(x * 0.001) for x in z] for z in (p, q))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return round(2 * 6371008.8 * math.asin(math.sqrt(h)))

    for r in found:
        cell = (r.lat_cell, r.lon_cell)
        near = [(s[r.score], 1 / max(metres(cell, c), 1)) for c, s in scores.items()
                if c != cell and s[r.score] is not None and metres(cell, c) <= 1000]
        own = scores.get(cell, {}).get(r.score)
        mean = sum(v * w for v, w in near) / sum(w for _, w in near) if near else None
        assert (r.fetched, r.donors) == (own, len(near))
        assert r.estimate == (pytest.approx(mean) if near else None)
        assert r.value == (r.fetched if own is not None else r.estimate)
    assert sum(r.donors > 3 for r in found) > 100
