"""Cleaning operators: each takes and returns a DataFrame and names its columns.

Statistics (bounds, medians, top categories, the item vocabulary) are
computed with distributed aggregates; only their small results are joined
back (broadcast behind a size check) or collected as scalars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomrate import config
from roomrate.functions import parsing as P
from roomrate.operators.joins import lookup_join


# ---------------------------------------------------------------- price

def with_price(df: DataFrame, price_col: str = "price", out: str = "price_usd") -> DataFrame:
    """Parse money text into dollars; a table that already has dollars is left as is."""
    if out in df.columns:
        return df
    return df.withColumn(out, P.parse_money(price_col))


def filter_valid_price(df: DataFrame, col: str = "price_usd") -> DataFrame:
    return df.filter(P.usable_price(col))


def filter_valid_capacity(df: DataFrame, col: str = "accommodates") -> DataFrame:
    return df.filter(F.col(col).isNotNull() & (F.col(col) >= 1))


def outlier_bounds(df: DataFrame, value: str = "price_usd", by: str = "city",
                   k: float = config.IQR_K, floor: float = config.IQR_FLOOR,
                   min_cap: float = config.IQR_MIN_CAP, times: str | None = None) -> DataFrame:
    """Per group: rows, linear quartiles, IQR and the keep bounds.

    lower = max(q1 - k*iqr, floor), upper = max(q3 + k*iqr, min_cap).
    `times` names a column that says how many rows a row stands for.
    """
    n = F.col(times) if times else F.lit(1)
    q = F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.75)), n)
    stats = df.groupBy(by).agg(F.sum(n).alias("rows"), q.alias("_q"))
    stats = stats.select(
        by, "rows",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    return stats.withColumns({
        "lower": F.greatest(F.col("q1") - k * F.col("iqr"), F.lit(floor)),
        "upper": F.greatest(F.col("q3") + k * F.col("iqr"), F.lit(min_cap)),
    })


def within_bounds(df: DataFrame, bounds: DataFrame, value: str = "price_usd",
                  by: str = "city") -> DataFrame:
    """Rows inside their group's [lower, upper] (dropped, not capped)."""
    b = bounds.select(by, F.col("lower").alias("_lo"), F.col("upper").alias("_hi"))
    j = lookup_join(df, b, on=by, how="inner")
    return j.filter(F.col(value).between(F.col("_lo"), F.col("_hi"))).drop("_lo", "_hi")


def with_log_target(df: DataFrame, col: str = "price_usd", out: str = "log_price") -> DataFrame:
    return df.withColumn(out, F.log1p(F.col(col)))


# ---------------------------------------------------------------- numeric fills

def group_medians(df: DataFrame, cols: list[str], by: str) -> DataFrame:
    return df.filter(F.col(by).isNotNull()).groupBy(by).agg(
        *[F.median(c).alias(f"_gm_{c}") for c in cols])


def global_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Whole-table medians of non-null values, as scalars."""
    if not cols:
        return {}
    row = df.agg(*[F.median(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_group_median(df: DataFrame, cols: list[str], by: str = "room_type",
                        stats_from: DataFrame | None = None) -> DataFrame:
    """Fill nulls with the group's median, then with the column's overall median.

    A null group, or a group without values, takes the overall median.
    `stats_from` computes the medians on other rows (default: df itself).
    """
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return df
    src = stats_from if stats_from is not None else df
    gm = group_medians(src, cols, by)
    overall = global_medians(src, cols)
    j = lookup_join(df, gm, on=by, how="left")
    filled = {
        c: F.coalesce(F.col(c), F.col(f"_gm_{c}"), F.lit(overall[c]).cast("double"))
        for c in cols
    }
    return j.withColumns(filled).select(*df.columns)


def impute_median(df: DataFrame, cols: list[str], medians: dict | None = None) -> DataFrame:
    """Fill nulls with the whole-table median of each column."""
    cols = [c for c in cols if c in df.columns]
    med = medians if medians is not None else global_medians(df, cols)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(med[c]).cast("double")) for c in cols})


def clip_upper(df: DataFrame, col: str, upper) -> DataFrame:
    """Cap at upper; null stays null."""
    if col not in df.columns:
        return df
    c = F.col(col)
    return df.withColumn(col, F.when(c > upper, F.lit(upper).cast(df.schema[col].dataType))
                         .otherwise(c))


def fill_constants(df: DataFrame) -> DataFrame:
    """0 for review scores, review counts and availability; 'Unknown' for the neighbourhood."""
    zero = {c: 0 for c in config.ZERO_FILL_COLUMNS if c in df.columns}
    out = df.fillna(zero)
    if "neighbourhood_cleansed" in df.columns:
        out = out.fillna({"neighbourhood_cleansed": config.UNKNOWN})
    return out


# ---------------------------------------------------------------- text parsing

def parse_bathrooms(df: DataFrame, col: str = "bathrooms_text") -> DataFrame:
    """bathrooms (count, null when unreadable) and bathroom_shared (0/1)."""
    if col not in df.columns:
        return df.withColumns({"bathrooms": F.lit(1.0), "bathroom_shared": F.lit(0)})
    return df.withColumns({"bathrooms": P.bath_count(col), "bathroom_shared": P.bath_shared(col)})


def whitelist_category(df: DataFrame, col: str = "room_type",
                       allowed: list[str] = config.ROOM_TYPES,
                       other: str = config.OTHER) -> DataFrame:
    """Exact matches of allowed values stay; everything else, null included, becomes other."""
    c = F.col(col)
    return df.withColumn(col, F.when(c.isin(*allowed), c).otherwise(F.lit(other)))


def category_counts(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def top_k_values(counts: DataFrame, col: str, k: int) -> DataFrame:
    """The k most frequent non-null values; ties by value ascending."""
    return (counts.filter(F.col(col).isNotNull())
            .orderBy(F.col("rows").desc(), F.col(col).asc()).limit(k)
            .select(col, F.lit(True).alias("_keep")))


def lump_top_k(df: DataFrame, col: str = "property_type", k: int = config.PROPERTY_TOP_K,
               other: str = config.OTHER, stats_from: DataFrame | None = None) -> DataFrame:
    """Keep the k most frequent values; the rest and nulls become other."""
    if col not in df.columns:
        return df
    src = stats_from if stats_from is not None else df
    keep = top_k_values(category_counts(src, col), col, k)
    j = lookup_join(df, keep, on=col, how="left")
    return j.withColumn(col, F.when(F.col("_keep"), F.col(col)).otherwise(F.lit(other))) \
        .select(*df.columns)


def parse_flags(df: DataFrame, cols: list[str] = config.FLAG_COLUMNS) -> DataFrame:
    return df.withColumns({c: P.flag(c) for c in cols if c in df.columns})


def with_tenure(df: DataFrame, col: str = "host_since", out: str = "years_as_host") -> DataFrame:
    if col not in df.columns:
        return df
    return df.withColumn(out, P.tenure_years(col))


def with_items(df: DataFrame, col: str = "amenities", out: str = "amenity_items") -> DataFrame:
    if col not in df.columns:
        return df.withColumn(out, F.array().cast("array<string>"))
    return df.withColumn(out, P.item_list(col))


# ---------------------------------------------------------------- vocabulary

def item_vocabulary(df: DataFrame, items: str = "amenity_items",
                    order: str = "src_order", min_freq: float = config.AMENITY_MIN_FREQ,
                    total_rows: int | None = None) -> DataFrame:
    """Items whose occurrence count reaches floor(min_freq * rows), in first-seen order.

    Columns: item, occurrences, first_seen (1..), column_name, active. An item
    is inactive when a later-ranked item has the same column name. Counting is
    a partial aggregate, so a very common item never lands whole in one task.
    It counts per place in the list first: a smallest number needs no sort of
    all items, as a smallest (row, place) pair does.
    """
    n = total_rows if total_rows is not None else df.count()
    threshold = int(min_freq * n)
    exploded = df.select(order, F.posexplode(items).alias("_pos", "item"))
    placed = exploded.groupBy("item", "_pos", F.col(order).isNull()).agg(
        F.count(F.lit(1)).alias("_n"), F.min(order).alias("_o"))
    counts = placed.groupBy("item").agg(
        F.sum("_n").alias("occurrences"),
        F.min(F.struct(F.col("_o").alias("o"), F.col("_pos").alias("p"))).alias("_first"),
    ).filter(F.col("occurrences") >= threshold)
    ranked = counts.withColumn(
        "first_seen",
        F.row_number().over(Window.orderBy(F.col("_first.o"), F.col("_first.p"))).cast("int"))
    ranked = ranked.withColumn("column_name", P.column_slug("item"))
    later = Window.partitionBy("column_name")
    ranked = ranked.withColumn(
        "active", F.col("first_seen") == F.max("first_seen").over(later))
    return ranked.select("item", "occurrences", "first_seen", "column_name", "active")


def indicator_columns(vocab_rows: list) -> list[tuple[str, str]]:
    """(column_name, active item) pairs, ordered by the first item that took each name."""
    first: dict[str, int] = {}
    active: dict[str, str] = {}
    for r in sorted(vocab_rows, key=lambda r: r["first_seen"]):
        first.setdefault(r["column_name"], r["first_seen"])
        if r["active"]:
            active[r["column_name"]] = r["item"]
    return [(name, active[name]) for name in sorted(first, key=first.get) if name in active]


def multi_hot(df: DataFrame, indicators: list[tuple[str, str]],
              items: str = "amenity_items") -> DataFrame:
    """One 0/1 int column per (column_name, item): does the row's list hold the item."""
    return df.withColumns({
        name: F.array_contains(F.col(items), F.lit(item)).cast("int")
        for name, item in indicators
    })


def indicator_pairs(df: DataFrame, indicators: list[tuple[str, str]],
                    key: str = "src_order", items: str = "amenity_items") -> DataFrame:
    """Long form of the indicator matrix: (key, column_name) for each 1."""
    spark = df.sparkSession
    vocab = spark.createDataFrame(indicators, "column_name string, item string")
    exploded = df.select(key, F.explode(F.array_distinct(items)).alias("item"))
    j = lookup_join(exploded, vocab, on="item", how="inner")
    return j.select(key, "column_name").distinct()


# ---------------------------------------------------------------- dedup and pruning

def dedup_keep_first(df: DataFrame, keys: list[str] = ("id", "city"),
                     order: str = "src_order") -> DataFrame:
    """The row with the smallest `order` per key, copied unchanged.

    min_by over a struct of the row is a partial aggregate: each map task
    keeps one candidate per key, so a key holding many rows never reaches a
    single task whole, and the result ignores partitioning and file order.
    """
    keys = list(keys)
    cols = df.columns
    best = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_row"))
    return best.select(*[F.col("_row")[c].alias(c) for c in cols])


def non_null_columns(df: DataFrame) -> list[str]:
    """Columns with at least one non-null value, from one aggregate pass."""
    row = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns]).first()
    return [c for c in df.columns if row[c] > 0]
