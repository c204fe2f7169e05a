"""Profiling operators: grouped statistics and the tables behind charts.

Wide summaries use one global aggregate (partial per task, one merge) rather
than one pass per column. Group-level statistics are joined back to rows
through a size-checked broadcast, never a per-group collect.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomrate.operators.joins import lookup_join


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, nulls, mean, sample std, min, linear quartiles and max per column."""
    exprs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        x = F.col(c).cast("double")
        exprs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{c}__q"),
        ]
    row = df.agg(*exprs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__count").cast("bigint").alias("count"),
            (F.col("_n") - F.col(f"{c}__count")).cast("bigint").alias("nulls"),
            F.col(f"{c}__mean").alias("mean"),
            F.when(F.col(f"{c}__count") >= 2, F.col(f"{c}__std")).alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].alias("q25"), F.col(f"{c}__q")[1].alias("q50"),
            F.col(f"{c}__q")[2].alias("q75"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def group_price_stats(df: DataFrame, by: str = "city", value: str = "price_usd") -> DataFrame:
    """Per group: count, mean, median and sample std rounded to 2, ranked by mean."""
    agg = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("listings"),
        F.round(F.avg(value), 2).alias("mean_price"),
        F.round(F.median(value), 2).alias("median_price"),
        F.round(F.stddev_samp(value), 2).alias("std_price"),
    )
    w = Window.orderBy(F.col("mean_price").desc(), F.col(by).asc())
    return agg.select(by, F.col("listings").cast("bigint"), "mean_price", "median_price",
                      "std_price", F.row_number().over(w).cast("int").alias("rank"))


def population_skewness(c: str) -> Column:
    """m3 / m2^1.5 over all rows; null when m2 = 0."""
    return F.when(F.var_pop(c) > 0, F.skewness(c))


def histogram(df: DataFrame, value: str, by: str, bins: int) -> DataFrame:
    """Equal-width bins between each group's min and max; empty bins give 0 rows."""
    rng = df.groupBy(by).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    rng = rng.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(bins))
    j = lookup_join(df.select(by, value), rng, on=by, how="inner")
    b = F.when(F.col("width") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col(value) - F.col("lo")) / F.col("width")).cast("int") + 1,
                F.lit(bins)))
    counts = j.groupBy(by, b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = rng.select(by, "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [by, "bin"], "left")
    return out.select(
        by, F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def gaussian_kde(df: DataFrame, value: str, by: str, points: int, bandwidth: float
                 ) -> DataFrame:
    """Kernel density per group on a shared grid over the whole value range.

    Rows are first counted by distinct value, so each distinct value (not each
    row) is expanded over the grid; the density sums are exact.
    """
    lo, hi = df.agg(F.min(value), F.max(value)).first()
    per_value = df.groupBy(by, value).agg(F.count(F.lit(1)).alias("k"))
    n = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"))
    step = (hi - lo) / (points - 1) if lo is not None else 0.0
    pv = per_value.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    pv = pv.withColumn("x", F.lit(lo).cast("double") + F.col("point") * F.lit(step))
    z = (F.col("x") - F.col(value)) / F.lit(bandwidth)
    sums = pv.groupBy(by, "point", "x").agg(F.sum(F.col("k") * F.exp(-z * z / 2)).alias("s"))
    out = sums.join(F.broadcast(n), by)
    norm = F.col("n") * F.lit(bandwidth * math.sqrt(2 * math.pi))
    return out.select(by, F.col("point").cast("int"), "x", (F.col("s") / norm).alias("density"))


def box_stats(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Quartiles, whiskers at the furthest points within 1.5 IQR, outlier counts."""
    q = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select(*by, "listings", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    q = q.withColumns({"_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                       "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    j = lookup_join(df.select(*by, value), q.select(*by, "_lo", "_hi"), on=by, how="inner")
    v = F.col(value)
    w = j.groupBy(*by).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"))
    out = q.join(w, by)
    j2 = lookup_join(df.select(*by, value),
                     out.select(*by, "lower_whisker", "upper_whisker"), on=by, how="inner")
    o = j2.groupBy(*by).agg(F.count_if(
        (v < F.col("lower_whisker")) | (v > F.col("upper_whisker"))).alias("outliers"))
    return out.join(o, by).select(
        *by, F.col("listings").cast("bigint"), "q1", "median", "q3", "lower_whisker",
        "upper_whisker", F.col("outliers").cast("bigint"))


def nearest_rank_cut(df: DataFrame, value: str, q: float, n: int):
    """The value at 0-based position round(q * (n - 1)) in ascending order.

    Rows are counted per distinct value and a running count finds the position,
    so the sort covers distinct values only.
    """
    if n == 0:
        return None
    k = int(round(q * (n - 1)))
    vc = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    vc = vc.withColumn("_cum", F.sum("_c").over(w))
    return vc.filter(F.col("_cum") > k).agg(F.min(value)).first()[0]


def top_groups(groups: DataFrame, by: str, item: str, value: str, k: int,
               descending: bool = True) -> DataFrame:
    """Rank groups within `by` by value (ties: item ascending) and keep k."""
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(by).orderBy(order, F.col(item).asc())
    return groups.withColumn("rank", F.row_number().over(w).cast("int")) \
        .filter(F.col("rank") <= k)


def median_by_group(df: DataFrame, keys: list[str], value: str = "price_usd") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings"),
                                 F.median(value).alias("median_price"))
