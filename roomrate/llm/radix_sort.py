"""Global positions of rows by a distributed radix sort.

The keys are cut into digits. Each pass is a stable counting sort by one digit, from the
least significant one on: count the digits per block of rows, turn the counts into the place
where each block's rows with a digit begin, and send every row to its place. After
the last pass the places follow the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomrate.llm.tables import narrow_join, saved

DIGIT_BITS = 12
BLOCK_ROWS = 1 << 18
SIGN = -1 << 63


def _digits(rows: DataFrame, keys: list[str]) -> list[Column]:
    """The digits that differ among the rows, least significant first."""
    ends = rows.agg(*(f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max))).first()
    digits = []
    for key in reversed(keys):
        low, high = ends[f"min_{key}"] or 0, ends[f"max_{key}"] or 0
        bits = ((low - SIGN) ^ (high - SIGN)).bit_length()
        passes = -(-bits // DIGIT_BITS)
        width = -(-bits // max(passes, 1))
        value = F.col(key).bitwiseXOR(F.lit(SIGN))  # ascends as an unsigned number
        digits += [F.shiftrightunsigned(value, k * width).bitwiseAND(F.lit((1 << width) - 1))
                   for k in range(passes)]
    return digits


def with_places(rows: DataFrame, keys: list[str]) -> DataFrame:
    """rows with place, their position from 0 in ascending order of the keys.

    keys name columns of bigints without nulls, the most significant first. Rows with equal keys
    get adjacent places in any order.
    """
    rows = saved(rows.withColumn("place", F.monotonically_increasing_id()).withColumn(
        "block", F.shiftright("place", 33)))
    digits = _digits(rows, keys) or [F.lit(0).cast("bigint")]
    for digit in digits:
        rows = rows.withColumn("digit", digit)
        counts = saved(rows.groupBy("digit", "block").agg(F.count("*").alias("rows")))
        totals = counts.groupBy("digit").agg(F.sum("rows").alias("total"))
        smaller = totals.select("digit", (F.sum("total").over(Window.orderBy("digit")) - F.col("total")).alias(
            "smaller"))
        earlier = F.sum("rows").over(Window.partitionBy("digit").orderBy("block")) - F.col("rows")
        starts = saved(counts.withColumn("earlier", earlier).join(F.broadcast(smaller), "digit").select(
            "digit", "block", (F.col("smaller") + F.col("earlier")).alias("start")))
        order = Window.partitionBy("digit", "block").orderBy("place")
        rows = narrow_join(rows, starts, ["digit", "block"]).withColumn(
            "place", F.col("start") + F.row_number().over(order) - 1)
        rows = saved(rows.withColumn("block", F.floor(F.col("place") / BLOCK_ROWS)).drop("digit", "start"))
    return rows.drop("block")
