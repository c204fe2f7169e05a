"""Snapshot ingest by batch and by stream, from CSV files made up for the tests."""

from threading import Barrier

import pytest

from roomrate.sources import snapshots as SN
from roomrate.sources.snapshots import SnapshotStore, ingest_landed
from roomrate.streaming.jobs import stream_snapshot_files

SNAPSHOTS = [(1, "nyc", "s3://x/nyc/2026-01-02/listings.csv", "2026-01-03"),
             (2, "la", "s3://x/la/2026-01-02/listings.csv", "2026-01-04")]


def land(folder, name, *ids):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("id,name\n" + "".join(f"{i},n{i}\n" for i in ids))


def test_plain_files_and_late_parts(spark, tmp_path):
    snapshots = spark.createDataFrame(SNAPSHOTS, "snapshot_id long, city string, source_uri string, published_at string")
    landing, out = tmp_path / "landing", f"file://{tmp_path}/out"
    land(landing / "nyc/2026-01-02", "listings.csv", 1, 2)
    land(landing / "la/2026-01-02/listings.csv", "part-0.csv", 3)

    def run():
        table = stream_snapshot_files(spark, f"file://{landing}", snapshots, out, f"file://{tmp_path}/log")
        return sorted(tuple(r) for r in table.select("id", "city").collect())

    assert run() == [(1, "nyc"), (2, "nyc"), (3, "la")]
    land(landing / "la/2026-01-02/listings.csv", "part-1.csv", 4)
    assert run() == run() == [(1, "nyc"), (2, "nyc"), (3, "la"), (4, "la")]
    batch = ingest_landed(spark, f"file://{landing}", snapshots, f"file://{tmp_path}/batch")
    assert batch.count() == 4
    report = SnapshotStore(spark, f"file://{tmp_path}/batch").missing_report(snapshots).collect()
    assert {r.snapshot_id for r in report} == {1, 2}
    assert all(r.missing == len(r.missing_columns) == 32 and "price" in r.missing_columns for r in report)


@pytest.mark.parametrize("streamed", [False, True])
def test_files_are_read_side_by_side(spark, tmp_path, monkeypatch, streamed):
    snapshots = spark.createDataFrame(SNAPSHOTS, "snapshot_id long, city string, source_uri string, published_at string")
    landing, out, read, both = f"file://{tmp_path}/landing", f"file://{tmp_path}/out", SN.read_snapshot, Barrier(2, timeout=60)
    land(tmp_path / "landing/nyc/2026-01-02", "listings.csv", 1, 2)
    land(tmp_path / "landing/la/2026-01-02", "listings.csv", 3)

    def meet(*args):
        both.wait()  # fails unless the other file is being read as well
        return read(*args)

    monkeypatch.setattr(SN, "read_snapshot", meet)
    table = stream_snapshot_files(spark, landing, snapshots, out, f"file://{tmp_path}/log") if streamed \
        else ingest_landed(spark, landing, snapshots, out)
    assert sorted(tuple(r) for r in table.select("id", "city").collect()) == [(1, "nyc"), (2, "nyc"), (3, "la")]
    assert len(SnapshotStore(spark, out).manifest()["files"]) == 2
