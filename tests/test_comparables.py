"""Positions and comparable listings on small rows."""

from __future__ import annotations

import random

from roomrate.operators.positions import with_positions

LISTING = "id long, city string, latitude double, longitude double, price_usd double, room_type string"


def test_positions_follow_the_order(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["a", "b", None]), draw.choice([None, *range(40)]), k) for k in range(3000)]
    got = with_positions(spark.createDataFrame(rows, "g string, v int, k int").repartition(9), "g", ["v", "k"]).collect()
    for g in ("a", "b", None):
        mine = sorted((r for r in got if r.g == g), key=lambda r: r.place)
        assert [r.place for r in mine] == list(range(len(mine)))
        assert {r.total for r in mine} == {len(mine)}
        keys = [(r.v is not None, r.v, r.k) if r.v is not None else (False, 0, r.k) for r in mine]
        assert keys == sorted(keys)
