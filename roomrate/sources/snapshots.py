"""Landed listing snapshot files (plain or gzip CSV with a header) to the
combined raw table.

A snapshot file may lack some kept columns. Its header decides which
declared types apply, absent kept columns are added as nulls, and city and
snapshot_id come from the snapshots table. Each file's rows are written to
a folder of their own under the city partition and recorded in a manifest
only afterwards, so a restart skips finished files and never doubles rows.
"""

from __future__ import annotations

import csv
import io
import json
import posixpath
import re
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate import config
from roomrate import session as S

CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "escape": '"', "quote": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]", "mode": "FAILFAST",
    "nullValue": "", "emptyValue": "\u0001",
}
# A quoted empty field ("") is empty text; an unquoted empty field is null. The
# reader marks the former with EMPTY_MARK, which conform() turns back into ''.
EMPTY_MARK = "\u0001"
#: Files ingested side by side. A gzip or multi-line file is read by one task, so a single one leaves most cores idle.
FILES_AT_ONCE = 16
# A snapshot is identified by the <city>/<snapshot date> folders of its file path.
SNAPSHOT_KEY_PATTERN = re.compile(r"([a-z]+)/(\d{4}-\d{2}-\d{2})/listings\.csv(\.gz)?")


def snapshot_key(path: str) -> str | None:
    m = SNAPSHOT_KEY_PATTERN.search(path)
    return f"{m.group(1)}/{m.group(2)}" if m else None


def snapshot_keys(snapshots: DataFrame) -> DataFrame:
    """snapshots with the key its landed file path carries."""
    return snapshots.withColumn(
        "key", F.regexp_extract("source_uri", r"([a-z]+/\d{4}-\d{2}-\d{2})/listings\.csv", 1))


def header_columns(spark: SparkSession, path: str) -> list[str]:
    first = spark.read.text(path).first()
    if first is None:
        return []
    return next(csv.reader(io.StringIO(first[0])))


def read_snapshot(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, list[str]]:
    """One landed file, or parts of it with the same header, with declared types; returns the rows and the kept columns it lacks."""
    cols = header_columns(spark, path)
    schema = ", ".join(f"`{c}` {config.RAW_TYPES.get(c, 'string')}" for c in cols)
    reader = spark.read.schema(schema)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    missing = [c for c in config.KEPT_COLUMNS if c not in cols]
    return df, missing


def conform(df: DataFrame, city: str, snapshot_id: int) -> DataFrame:
    """All raw columns in order with declared types; absent ones are null."""
    out = []
    for c in config.RAW_COLUMNS:
        if c == "city":
            out.append(F.lit(city).alias(c))
        elif c == "snapshot_id":
            out.append(F.lit(snapshot_id).cast("bigint").alias(c))
        elif c in df.columns and config.RAW_TYPES[c] == "string":
            x = F.col(f"`{c}`")
            out.append(F.when(x == EMPTY_MARK, F.lit("")).otherwise(x).alias(c))
        elif c in df.columns:
            out.append(F.col(f"`{c}`").cast(config.RAW_TYPES[c]).alias(c))
        else:
            out.append(F.lit(None).cast(config.RAW_TYPES[c]).alias(c))
    return df.select(*out)


class SnapshotStore:
    """The combined raw table under `path`, one folder per ingested file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.manifest_path = self.path + "/manifest.json"
        self._recording = threading.Lock()

    def manifest(self) -> dict:
        text = S.read_text(self.spark, self.manifest_path)
        return json.loads(text) if text else {"files": {}}

    def ingest(self, file_path: str, snapshots: DataFrame) -> dict | None:
        """Ingest one landed file, or those parts of it that are new.

        Returns its report (missing columns), or None if nothing is new.
        """
        m = self.manifest()
        key = snapshot_key(file_path)
        known = m["files"].get(key, {"parts": [], "folders": []})
        parts = [p for p, _, _ in S.list_files(self.spark, file_path)]
        parts = [p for p in parts if posixpath.basename(p) not in known["parts"]]
        if key is None or not parts:
            return None
        row = snapshot_keys(snapshots).filter(F.col("key") == key).select(
            "snapshot_id", "city").first()
        if row is None:
            return None
        df, missing = read_snapshot(self.spark, parts)
        rows = conform(df, row["city"], int(row["snapshot_id"])).drop("city")
        folder = f"{self.path}/city={row['city']}/file={key.replace('/', '_')}-" \
                 f"{uuid.uuid4().hex[:8]}"
        rows.write.mode("errorifexists").parquet(folder)
        report = {"folders": [*known["folders"], folder], "snapshot_id": int(row["snapshot_id"]),
                  "parts": [*known["parts"], *map(posixpath.basename, parts)], "missing_columns": missing}
        with self._recording:
            m = self.manifest()
            m["files"][key] = report
            S.write_text(self.spark, self.manifest_path, json.dumps(m))
        return report

    def ingest_all(self, file_paths: list[str], snapshots: DataFrame) -> None:
        """Ingest landed files side by side; those of one snapshot follow each other."""
        by_key: dict[str | None, list[str]] = {}
        for path in file_paths:
            by_key.setdefault(snapshot_key(path), []).append(path)
        with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
            list(pool.map(lambda paths: [self.ingest(p, snapshots) for p in paths], by_key.values()))

    def table(self) -> DataFrame:
        folders = [f for v in self.manifest()["files"].values() for f in v["folders"]]
        if not folders:
            schema = ", ".join(f"{c} {config.RAW_TYPES[c]}" for c in config.RAW_COLUMNS)
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.option("basePath", self.path).parquet(*folders)
        return df.select(*config.RAW_COLUMNS)

    def missing_report(self, snapshots: DataFrame) -> DataFrame:
        """Per ingested file the kept columns that its header lacks."""
        rows = [(v["snapshot_id"], sorted(v["missing_columns"])) for v in self.manifest()["files"].values()]
        report = self.spark.createDataFrame(rows, "snapshot_id bigint, missing_columns array<string>")
        return report.join(snapshots, "snapshot_id").select(
            "snapshot_id", "city", "source_uri", F.size("missing_columns").alias("missing"), "missing_columns")


def landed_files(spark: SparkSession, landing: str) -> list[str]:
    """Landed snapshot paths (a file, or a folder of CSV parts) under a landing folder."""
    out = set()
    for p, _, _ in S.list_files(spark, landing):
        m = SNAPSHOT_KEY_PATTERN.search(p)
        if m:
            out.add(p[:m.end()])
    return sorted(out)


def ingest_landed(spark: SparkSession, landing: str, snapshots: DataFrame, out: str
                  ) -> DataFrame:
    """Ingest every landed file (starting in published order) into the store at `out`."""
    store = SnapshotStore(spark, out)
    order = {r["key"]: r["published_at"] for r in
             snapshot_keys(snapshots).select("key", "published_at").collect()}
    files = sorted(landed_files(spark, landing),
                   key=lambda p: (str(order.get(snapshot_key(p), "")), p))
    store.ingest_all(files, snapshots)
    return store.table()
