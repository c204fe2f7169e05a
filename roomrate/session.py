"""Spark session settings and the shared work folder.

Stages hand tables to each other through Parquet in a work folder under the
cluster's checkpoint directory (`spark.checkpoint.dir`), which must be on
shared storage so that a lost executor never loses a stage's output.
"""

from __future__ import annotations

import hashlib
import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

APP_NAME = "roomrate"
CODE_VERSION = "1"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(APP_NAME)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that `spark.checkpoint.dir` names.

    It stays the same in every application, so a later one finds what an earlier
    one finished. A session on a single machine may leave it unset and then gets
    a temporary folder; on a cluster that is an error, because executors could
    not read each other's files.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        path = "file://" + tempfile.mkdtemp(prefix="roomrate-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, size, modification time) of the data files under a path, recursively."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def fingerprint(spark: SparkSession, paths: list[str], **params) -> str:
    """Digest of input files and parameters, naming a stage's output uniquely."""
    listing = [list_files(spark, p) for p in paths]
    blob = json.dumps({"v": CODE_VERSION, "files": listing, "params": params}, sort_keys=True,
                      default=str)
    return hashlib.sha1(blob.encode()).hexdigest()[:16]


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([checkpoint_dir(spark), APP_NAME, *parts])


#: Tables that `saved` wrote in this process and nothing removed yet.
_SAVED: list[str] = []


def saved(df: DataFrame, keep: bool = False) -> DataFrame:
    """Write df as Parquet in the shared work folder and return a scan of it.

    Later steps start from these files, so a lost executor costs them nothing,
    and values that a recomputation could change (row numbers) stay fixed.
    keep: the table outlives a surrounding `temporary_tables`.
    """
    path = work_path(df.sparkSession, "steps", uuid.uuid4().hex)
    if not keep:
        _SAVED.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that `saved` writes inside the block when it ends, and the shuffles that made them.

    Nothing that is used after the block may still read them.
    """
    start = len(_SAVED)
    try:
        yield
    finally:
        for path in _SAVED[start:]:
            fs, p = _fs(spark, path)
            fs.delete(p, True)
        del _SAVED[start:]
        spark.sparkContext._jvm.System.gc()  # Spark drops the shuffle files of collected frames


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write df once under path (Parquet) and return a scan of it.

    A complete earlier copy is reused. Each attempt writes to a new folder and
    is named in `_CURRENT` only after it succeeds, so nothing is ever deleted
    and a crashed attempt is simply ignored. Writing cuts the lineage: later
    stages restart from these files, not from the raw scan, when an executor
    is lost.
    """
    spark = df.sparkSession
    current = read_text(spark, path + "/_CURRENT")
    if current and path_exists(spark, f"{path}/{current.strip()}/_SUCCESS"):
        return spark.read.parquet(f"{path}/{current.strip()}")
    attempt = "attempt-" + uuid.uuid4().hex[:12]
    df.write.mode("errorifexists").parquet(f"{path}/{attempt}")
    write_text(spark, path + "/_CURRENT", attempt)
    return spark.read.parquet(f"{path}/{attempt}")
