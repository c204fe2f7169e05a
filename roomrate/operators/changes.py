"""Changes between consecutive snapshots, kept in a log that grows with them.

A snapshot is compared with the one before it. The log's manifest names, for every logged
snapshot, the one that it was compared with and the folder that holds its changes. It is
rewritten only after a folder is complete, so a stopped run leaves nothing half done, and
logging the same snapshots again adds nothing. A snapshot that lands late gets its
successor compared anew.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrate import session as S
from roomrate.operators.joins import lookup_join

COLUMNS = ("snapshot_id bigint, id bigint, city string, previous_snapshot_id bigint, change string, "
           "old_price double, new_price double, change_pct double")


def consecutive(snapshots: DataFrame) -> DataFrame:
    """snapshot_id, city and previous_snapshot_id for all but the first snapshot of each city.

    snapshots has snapshot_id, city and snapshot_date; equal dates go by id.
    """
    order = Window.partitionBy("city").orderBy("snapshot_date", "snapshot_id")
    return snapshots.select("snapshot_id", "city", F.lag("snapshot_id").over(order).alias(
        "previous_snapshot_id")).filter("previous_snapshot_id is not null")


def changes(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """What each snapshot in pairs changed: listings added, removed or repriced.

    rows has snapshot_id, id, price (null if not usable) and src_order, by which the first of
    several rows of a listing counts. One aggregate over (snapshot, listing) sees both sides.
    """
    later = pairs.select("*", F.col("snapshot_id").alias("side"), F.lit(True).alias("is_new"))
    earlier = pairs.select("*", F.col("previous_snapshot_id").alias("side"), F.lit(False).alias("is_new"))
    rows = rows.select(F.col("snapshot_id").alias("side"), "id", F.struct("src_order", "price").alias("row"))
    both = lookup_join(rows, later.union(earlier), "side", "inner").groupBy(
        "snapshot_id", "id", "city", "previous_snapshot_id").agg(
            F.min(F.when(~F.col("is_new"), F.col("row"))).alias("old"),
            F.min(F.when(F.col("is_new"), F.col("row"))).alias("new"))
    old, new = F.col("old.price"), F.col("new.price")
    kind = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
            .when(old != new, "repriced"))
    return both.select("snapshot_id", "id", "city", "previous_snapshot_id", kind.alias("change"),
                       old.alias("old_price"), new.alias("new_price"),
                       F.when(kind == "repriced", 100 * (new - old) / old).alias("change_pct")).filter(
                           "change is not null")


class ChangeLog:
    """The change log under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def manifest(self) -> dict[str, dict]:
        return json.loads(S.read_text(self.spark, self.path + "/manifest.json") or "{}")

    def update(self, rows: DataFrame, snapshots: DataFrame) -> list[int]:
        """Log the snapshots that are new or have another predecessor than before; returns their ids."""
        done = self.manifest()
        pairs = [r for r in consecutive(snapshots).collect()  # one row per snapshot file
                 if done.get(str(r["snapshot_id"]), {}).get("previous") != r["previous_snapshot_id"]]
        if not pairs:
            return []
        frame = self.spark.createDataFrame(pairs, "snapshot_id bigint, city string, previous_snapshot_id bigint")
        folder = "log-" + uuid.uuid4().hex[:12]
        changes(rows, frame).write.mode("errorifexists").parquet(f"{self.path}/{folder}")
        done |= {str(r["snapshot_id"]): {"previous": r["previous_snapshot_id"], "folder": folder} for r in pairs}
        S.write_text(self.spark, self.path + "/manifest.json", json.dumps(done))
        return sorted(r["snapshot_id"] for r in pairs)

    def table(self) -> DataFrame:
        """All logged changes."""
        folders: dict[str, list[int]] = {}
        for snapshot_id, entry in self.manifest().items():
            folders.setdefault(entry["folder"], []).append(int(snapshot_id))
        out = self.spark.createDataFrame([], COLUMNS)
        for folder, ids in folders.items():
            log = self.spark.read.schema(COLUMNS).parquet(f"{self.path}/{folder}")
            out = out.union(log.filter(F.col("snapshot_id").isin(ids)))
        return out
