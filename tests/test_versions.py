"""Listing versions merged snapshot by snapshot, from rows made up for the test."""

from datetime import datetime

from pyspark.sql import functions as F

from roomrate import config
from roomrate.operators.versions import VersionStore

#: snapshot, id, city, day, landing order; listing 1 comes twice in snapshot 1 and stale in snapshot 3.
ROWS = [(1, 1, "nyc", 5, 0), (1, 1, "nyc", 5, 1), (1, 2, "nyc", 5, 2), (2, 1, "la", 6, 3), (3, 1, "nyc", 4, 4),
        (3, 2, "nyc", 9, 5), (4, 3, None, 9, 6)]


def test_merge_rewrites_only_the_cities_of_the_snapshot(spark, tmp_path):
    known = spark.createDataFrame([(s, i, c, datetime(2026, 1, d), o) for s, i, c, d, o in ROWS],
                                  "snapshot_id long, id long, city string, scraped_at timestamp_ntz, src_order long")
    rows = known.select(*(F.col(c) if c in known.columns else F.lit(None).cast(t).alias(c)
                          for c, t in config.RAW_TYPES.items()))
    store = VersionStore(spark, f"file://{tmp_path}/versions")
    folders = []
    for snapshot in (1, 2, 3, 4):
        assert store.merge(snapshot, rows.filter(F.col("snapshot_id") == snapshot))
        folders.append({p.name for p in (tmp_path / "versions").iterdir() if p.is_dir()} & set(store.manifest()["parts"]))
    assert not store.merge(3, rows)
    la = folders[1] - folders[0]
    assert la < folders[2] < folders[3] and len(folders[3]) == 3 and not folders[0] & folders[2]
    found = store.table().select("id", "city", "src_order", F.dayofmonth("first_scraped_at"), "versions", "snapshots_seen")
    assert {tuple(r) for r in found.collect()} == {
        (1, "nyc", 1, 4, 3, 2), (2, "nyc", 5, 5, 2, 2), (1, "la", 3, 6, 1, 1), (3, None, 6, 9, 1, 1)}
    assert found.count() == 4
