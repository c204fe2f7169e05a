"""Positions of rows in the sort order of their group, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomrate.operators.joins import lookup_join
from roomrate.session import saved


def with_positions(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """rows with place, from 0 in ascending order (null first), and total, the rows of the group.

    Rows are sorted over all tasks by ranges. Numbers within a task become positions by adding what the
    group has in earlier tasks, so neither a group nor the whole table meets in one task. Rows that are equal
    in group and order get adjacent places.
    """
    keys = [group, *order]
    rows = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.struct(group).alias("_group"), F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row")))
    parts = rows.groupBy("_group", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    within = Window.partitionBy("_group")
    before = F.sum("_rows").over(within.orderBy("_part")) - F.col("_rows")
    parts = saved(parts.select("_group", "_part", (before - F.col("_first")).alias("_shift"),
                               F.sum("_rows").over(within).alias("total")))
    return lookup_join(rows, parts, ["_group", "_part"], "inner").withColumn(
        "place", F.col("_row") + F.col("_shift")).drop("_group", "_part", "_row", "_shift")
