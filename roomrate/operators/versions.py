"""Current-version table of listings, kept by merging snapshots one at a time.

Each merge is an upsert on (id, city): the row with the latest scraped_at
(ties: larger src_order) wins, so a stale row never replaces a newer one even
when its snapshot lands later. The merge is a partial aggregate (max over a
struct), so a key with many versions is combined map-side.

Progress lives in a manifest naming the current table's folders and the merged
snapshot ids; it is rewritten only after a new folder is complete, so
a stopped run resumes from the last merged snapshot and re-merging a
snapshot changes nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrate import config
from roomrate import session as S

KEY = ["id", "city"]
EXTRA = ["first_scraped_at", "versions", "snapshots_seen"]


def _latest(cols: list[str]):
    order = F.struct(F.col("scraped_at"), F.col("src_order"))
    return F.max_by(F.struct(*[F.col(c) for c in cols]), order)


def merge_versions(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Upsert one snapshot's raw rows into the current table, an earlier result of this function.

    Both go through one aggregate, so the snapshot's rows are shuffled once.
    """
    cols = config.RAW_COLUMNS
    both = rows.select(*cols, F.col("scraped_at").alias("first_scraped_at"), F.lit(1).cast("bigint").alias("versions"),
                       F.lit(None).cast("bigint").alias("snapshots_seen"))
    if current is not None:
        both = both.unionByName(current)
    landed = F.max(F.col("snapshots_seen").isNull().cast("bigint"))
    agg = both.groupBy(*KEY).agg(
        _latest(cols).alias("_r"),
        F.min("first_scraped_at").alias("first_scraped_at"),
        F.sum("versions").alias("versions"),
        (F.coalesce(F.sum("snapshots_seen"), F.lit(0)) + landed).alias("snapshots_seen"),
    )
    return agg.select(*[F.col("_r")[c].alias(c) for c in cols], *EXTRA)


class VersionStore:
    """The current-listings table under `path`, advanced one snapshot at a time."""

    def __init__(self, spark, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.manifest_path = self.path + "/manifest.json"

    def manifest(self) -> dict:
        """The merged snapshot ids, and the table's folders with the cities that each one holds."""
        text = S.read_text(self.spark, self.manifest_path)
        return json.loads(text) if text else {"parts": {}, "merged": []}

    def _read(self, names: list[str]) -> DataFrame | None:
        return self.spark.read.parquet(*(f"{self.path}/{name}" for name in names)) if names else None

    def table(self) -> DataFrame | None:
        return self._read(list(self.manifest()["parts"]))

    def merge(self, snapshot_id: int, rows: DataFrame) -> bool:
        """Merge one snapshot's rows; False when it was merged before.

        Only folders with the snapshot's cities are written anew; the others stay as they are.
        """
        m = self.manifest()
        if snapshot_id in m["merged"]:
            return False
        cities = {r["city"] for r in rows.select("city").distinct().collect()}
        old = {name: held for name, held in m["parts"].items() if cities & set(held)}
        name = "v-" + uuid.uuid4().hex[:12]
        merge_versions(self._read(list(old)), rows).write.mode("errorifexists").parquet(f"{self.path}/{name}")
        parts = {k: held for k, held in m["parts"].items() if k not in old}
        parts[name] = list(cities.union(*old.values()))
        S.write_text(self.spark, self.manifest_path, json.dumps({"parts": parts, "merged": m["merged"] + [snapshot_id]}))
        return True
