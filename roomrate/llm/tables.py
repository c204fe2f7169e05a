"""Reading the corpus tables, and keeping intermediate tables in shared storage."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.session import saved

#: Largest table, in rows of a few numbers each, that a join may send whole to every task.
BROADCAST_ROWS = 1_000_000
#: Rows that Python code handles at once, which bounds its memory.
SLICE_ROWS = 500


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def narrow_join(rows: DataFrame, lookup: DataFrame, on: str | list[str] | Column,
                how: str = "inner") -> DataFrame:
    """Join a saved table of a few numbers a row, sent to every task only if it is small.

    Beyond BROADCAST_ROWS it is a shuffle join, whose skewed keys adaptive execution splits.
    """
    small = lookup.count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(lookup) if small else lookup, on, how)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def pick_rows(docs: DataFrame, chosen: DataFrame, times: str | None = None, once: bool = False) -> DataFrame:
    """Rows of docs whose doc_id and text_key (the text's hash) are in chosen, with all their columns.

    times names a column of chosen that says how often a row is repeated. once: of rows that
    repeat both id and text, one stays. Columns of docs may have any names.
    """
    keys = saved(chosen.groupBy("doc_id", "text_key").agg(
        F.count("*").alias("rows"), F.first(times or F.lit(1)).alias("times")), keep=True)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    on = F.col("doc.doc_id").eqNullSafe(keys["doc_id"]) & (F.xxhash64("doc.text") == keys["text_key"])
    if once and not keys.filter("rows > 1").isEmpty():
        single, repeated = keys.filter("rows = 1"), keys.filter("rows > 1")
        rows = rows.join(single, on, "left_semi").union(rows.join(repeated, on, "left_semi").groupBy(
            "doc.doc_id", "doc.text").agg(F.first("doc").alias("doc")).select("doc"))
    else:
        rows = rows.join(keys, on)
        if times:
            rows = rows.select("doc", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    return rows.select("doc.*")
