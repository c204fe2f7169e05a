"""The change log and the cache summary on small rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from roomrate.operators import grid
from roomrate.operators.changes import ChangeLog, changes, consecutive

SNAPSHOTS = [(1, "la", date(2026, 1, 1)), (3, "la", date(2026, 4, 1)), (2, "la", date(2026, 4, 1)), (9, "nyc", date(2026, 1, 1))]
ROWS = [  # snapshot, id, src_order, price
    (1, 10, 1, 100.0), (1, 10, 2, 999.0), (1, 11, 3, 50.0), (1, 12, 4, None), (1, 13, 5, 70.0),
    (2, 10, 6, 150.0), (2, 12, 7, 80.0), (2, 13, 8, 70.0), (2, 14, 9, 20.0),
    (3, 11, 10, 55.0), (3, 10, 11, 150.0), (9, 10, 12, 1.0), (3, 10, 13, 1.0),
]


@pytest.fixture
def tables(spark):
    return (spark.createDataFrame(ROWS, "snapshot_id long, id long, src_order long, price double"),
            spark.createDataFrame(SNAPSHOTS, "snapshot_id long, city string, snapshot_date date"))


EXPECTED = {(2, 10, "repriced", 1, 100.0, 150.0, 50.0), (2, 11, "removed", 1, 50.0, None, None),
            (2, 14, "added", 1, None, 20.0, None), (3, 11, "added", 2, None, 55.0, None),
            (3, 12, "removed", 2, 80.0, None, None), (3, 13, "removed", 2, 70.0, None, None),
            (3, 14, "removed", 2, 20.0, None, None)}


def as_set(df):
    rows = [(r.snapshot_id, r.id, r.change, r.previous_snapshot_id, r.old_price, r.new_price, r.change_pct)
            for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_changes_between_snapshots(tables):
    rows, snapshots = tables
    assert as_set(changes(rows, consecutive(snapshots))) == EXPECTED


def test_log_repeats_nothing_and_takes_late_snapshots(spark, tables, tmp_path):
    rows, snapshots = tables
    log = ChangeLog(spark, f"file://{tmp_path}/log")
    assert log.table().count() == 0
    assert log.update(rows, snapshots.filter("snapshot_id != 2")) == [3]
    assert {r.previous_snapshot_id for r in log.table().collect()} == {1}
    assert log.update(rows, snapshots) == [2, 3]
    assert log.update(rows, snapshots) == []
    assert as_set(log.table()) == EXPECTED


def test_cache_summary(spark):
    def at(day):
        return datetime(2026, 1, day)
    cache = spark.createDataFrame(
        [(1, 1, 1, at(1)), (1, 1, 2, at(9)), (1, 1, 1, at(1)), (2, 2, 41, at(3)), (2, 2, 2, at(3)), (3, 3, 7, at(5)),
         (4, 4, 2, at(6)), (4, 4, 41, at(7))], "lat_cell long, lon_cell long, status long, fetched_at timestamp_ntz")
    listings = spark.createDataFrame([("la", 1, 1), ("la", 1, 1), ("nyc", 1, 1), ("la", 2, 2), ("la", None, None),
                                      ("la", 8, 8)], "city string, lat_cell long, lon_cell long")
    got = {tuple(r) for r in grid.status_summary(cache, listings).collect()}
    assert got == {("la", 1, "ok", 1, 2, at(1), at(1), 8.0), ("nyc", 1, "ok", 1, 1, at(1), at(1), 8.0),
                   ("la", 2, "not yet calculated", 1, 1, at(3), at(3), 6.0), ("NONE", 7, "other", 1, 0, at(5), at(5), 4.0),
                   ("NONE", 41, "quota exceeded", 1, 0, at(7), at(7), 2.0)}
