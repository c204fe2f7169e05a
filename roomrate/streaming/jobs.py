"""Structured Streaming jobs: landed snapshot files, score responses and
quote requests, each processed as it arrives and safe to restart.

Progress lives in the stream's checkpoint (which files or offsets were
read) and in the sink tables' manifests (which micro-batches were applied),
so a replayed batch after a restart changes nothing.
"""

from __future__ import annotations

import json
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate import session as S
from roomrate.operators import grid as G
from roomrate.sources import snapshots as SN


class VersionedTable:
    """A table replaced version by version; the manifest names the current one
    and the last applied micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.manifest_path = self.path + "/manifest.json"

    def manifest(self) -> dict:
        text = S.read_text(self.spark, self.manifest_path)
        return json.loads(text) if text else {"table": None, "epoch": -1}

    def table(self) -> DataFrame:
        m = self.manifest()
        if m["table"] is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(f"{self.path}/{m['table']}")

    def replace(self, df: DataFrame, epoch: int, rejected: DataFrame) -> None:
        """Make df the table and add the batch's rejected rows.

        Both count from the moment the manifest names them, so a batch that was stopped halfway and runs again
        repeats nothing.
        """
        name, aside = ("v-" + uuid.uuid4().hex[:12] for _ in range(2))
        df.write.mode("errorifexists").parquet(f"{self.path}/{name}")
        rejected.withColumn("epoch", F.lit(epoch)).write.parquet(f"{self.path}/rejected/{aside}")
        S.write_text(self.spark, self.manifest_path, json.dumps(
            {"table": name, "epoch": epoch, "rejected": [*self.manifest().get("rejected", []), aside]}))

    def rejected(self) -> DataFrame | None:
        """Rows set aside so far, with their reason and batch; None before the first batch."""
        paths = [f"{self.path}/rejected/{x}" for x in self.manifest().get("rejected", [])]
        return self.spark.read.parquet(*paths) if paths else None


def table_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """A Parquet table (a file or a folder of files) read as a stream in landing order."""
    schema = spark.read.parquet(path).schema
    parent, name = posixpath.split(path.rstrip("/"))
    if S.is_dir(spark, path):
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch) \
            .parquet(path)
    return (spark.readStream.schema(schema).option("pathGlobFilter", name)
            .option("maxFilesPerTrigger", files_per_batch).parquet(parent))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ snapshot files

def stream_snapshot_files(spark: SparkSession, landing: str, snapshots: DataFrame, out: str,
                          checkpoint: str) -> DataFrame:
    """Ingest snapshot files as they land under `landing` into the store at `out`.

    The file stream lists new files, plain or parts of a folder; each micro-batch
    ingests what is new of the snapshots it names. A file landing again under the same name is
    skipped by the stream's file log and by the store's manifest.
    """
    store = SN.SnapshotStore(spark, out)
    files = (spark.readStream.format("binaryFile")
             .schema("path string, modificationTime timestamp, length bigint, content binary")
             .option("recursiveFileLookup", "true").load(landing).select("path"))

    def apply(batch: DataFrame, epoch: int) -> None:
        paths = sorted({p[:SN.SNAPSHOT_KEY_PATTERN.search(p).end()]
                        for p in (r["path"] for r in batch.collect())
                        if SN.SNAPSHOT_KEY_PATTERN.search(p)})
        store.ingest_all(paths, snapshots)

    q = (files.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _run(q)
    return store.table()


# ------------------------------------------------------------------ score responses

def stream_score_responses(spark: SparkSession, responses_path: str, cache: DataFrame,
                           out: str, checkpoint: str) -> DataFrame:
    """Apply landed score responses to the cell cache as they arrive.

    Cells already in the starting cache are never touched: they are left out
    once, at the end, not batch by batch. For other cells the usable response
    with the latest requested_at (ties: larger response_id) wins; each micro-batch's winners are merged with the winners so far by the
    same rule, so late and redelivered responses end in the same state as a
    single batch merge. Unusable responses are set aside with their reason.
    """
    stream = table_stream(spark, responses_path)
    state_schema = ("lat_cell bigint, lon_cell bigint, requested_at timestamp_ntz, "
                    "response_id bigint, status bigint, walkscore bigint, "
                    "transit_score double, bike_score double")
    added = VersionedTable(spark, out + "/added", state_schema)

    def apply(batch: DataFrame, epoch: int) -> None:
        if epoch <= added.manifest()["epoch"]:
            return
        parsed = G.response_reason(G.parse_responses(batch))
        winners = G.winning_responses(parsed.drop("reason"))
        merged = G.winning_responses(
            added.table().withColumn("parse_ok", F.lit(True)).withColumn(
                "http_status", F.lit(200).cast("bigint")).unionByName(
                winners.withColumn("parse_ok", F.lit(True)).withColumn(
                    "http_status", F.lit(200).cast("bigint"))))
        added.replace(merged, epoch, parsed.filter(F.col("reason").isNotNull()))

    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _run(q)
    new = added.table().join(G.cached_cells(cache), G.CELL, "left_anti")
    return cache.select(*G.CACHE_COLUMNS).unionByName(G.as_cache_rows(new))


# ------------------------------------------------------------------ quote requests

def stream_quote_requests(spark: SparkSession, requests_path: str, price, out: str,
                          checkpoint: str) -> DataFrame:
    """Quote requests as they arrive, once per request_id despite retries and restarts.

    `price(batch)` turns a DataFrame of requests into quotes. Each micro-batch
    drops request ids already quoted before pricing; rejected requests are
    appended with their reason.
    """
    from roomrate.operators import quotes as Q
    stream = table_stream(spark, requests_path)
    quote_schema = ("request_id bigint, city string, neighbourhood string, "
                    "price_boosted double, price_ridge double, price_forest double, "
                    "low double, high double")
    quotes = VersionedTable(spark, out + "/quotes", quote_schema)

    def apply(batch: DataFrame, epoch: int) -> None:
        if epoch <= quotes.manifest()["epoch"]:
            return
        current = quotes.table()
        fresh = Q.normalize_requests(batch).join(current.select("request_id"), "request_id",
                                                 "left_anti")
        priced = price(fresh)
        quotes.replace(current.unionByName(priced.select(*current.columns)), epoch, Q.rejected_requests(batch))

    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _run(q)
    return quotes.table()
