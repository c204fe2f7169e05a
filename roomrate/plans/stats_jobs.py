"""Correlation and hypothesis-test jobs over enriched listings.

Each statistic is a distributed aggregate (co-moments, group moments); only
the final rows of statistics reach a distribution function.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate import config
from roomrate.functions import distributions as D
from roomrate.plans.stages import clean_listings as clean_stage
from roomrate.plans.stages import enriched_listings
from roomrate.sources.tables import with_absent

CORR_MATRIX_COLUMNS = ["accommodates", "bedrooms", "bathrooms", "amenity_count",
                       "review_scores_rating", "walkscore", "transit_score", "bike_score",
                       "log_price"]
MIN_CITY_CORR_N = 11
MIN_TREND_CITY_N = 10


def pearson(x: str, y: str) -> tuple[Column, Column]:
    """(n, r) over rows where both are non-null; r null when a variance is 0."""
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    n = F.regr_count(yc, xc)
    r = F.try_divide(F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)))
    return n, F.when(n >= 2, r)


def pearson_correlation_test(spark: SparkSession, root: str) -> DataFrame:
    df = enriched_listings(spark, root)
    pairs = [("accommodates", "log_price"), ("walkscore", "log_price")]
    exprs = []
    for x, y in pairs:
        n, r = pearson(x, y)
        exprs += [n.alias(f"{x}__n"), r.alias(f"{x}__r")]
    row = df.agg(*exprs)
    parts = []
    for x, y in pairs:
        n, r = F.col(f"{x}__n").cast("bigint"), F.col(f"{x}__r")
        dof = (n - 2).cast("double")
        t = r * F.sqrt(F.try_divide(dof, 1 - r * r))
        p = (F.when(r.isNull() | (n < 3), F.lit(None).cast("double"))
             .when(F.abs(r) >= 1, F.lit(0.0))
             .otherwise(D.t_two_sided(t, dof)))
        parts.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), n.alias("n"),
                              r.alias("r"), F.when(F.abs(r) < 1, t).alias("t"), p.alias("p")))
    return row.select(F.explode(F.array(*parts)).alias("s")).select("s.*")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    cols = CORR_MATRIX_COLUMNS
    df = with_absent(enriched_listings(spark, root), cols).select(*cols).dropna()
    exprs = [F.count(F.lit(1)).alias("_n")]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            exprs.append(pearson(a, b)[1].alias(f"{a}__{b}"))
    row = df.agg(*exprs)
    parts = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"{a}__{b}" if i <= j else f"{b}__{a}"
            r = F.col(key)
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            parts.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  F.col("_n").cast("bigint").alias("n"), r.alias("r")))
    return row.select(F.explode(F.array(*parts)).alias("s")).select("s.*")


def city_score_correlations(spark: SparkSession, root: str) -> DataFrame:
    df = enriched_listings(spark, root).dropna(subset=config.SCORE_COLUMNS)
    exprs = [F.count(F.lit(1)).alias("_n")]
    for s in config.SCORE_COLUMNS:
        exprs.append(pearson(s, "log_price")[1].alias(s))
    agg = df.groupBy("city").agg(*exprs)
    parts = [F.struct(F.lit(s).alias("score"), F.col(s).alias("r")) for s in config.SCORE_COLUMNS]
    long = agg.select("city", "_n", F.explode(F.array(*parts)).alias("p"))
    return long.select("city", F.col("p.score").alias("score"),
                       F.col("_n").cast("bigint").alias("n"),
                       F.when(F.col("_n") >= MIN_CITY_CORR_N, F.col("p.r")).alias("r"))


def best_score_correlate(spark: SparkSession, root: str) -> DataFrame:
    """Per city, the score with the largest |r| (null as 0; first score wins ties)."""
    c = city_score_correlations(spark, root)
    order = {s: i for i, s in enumerate(config.SCORE_COLUMNS)}
    pos = F.create_map(*[x for s, i in order.items() for x in (F.lit(s), F.lit(i))])
    c = c.withColumn("_r0", F.coalesce("r", F.lit(0.0)))
    key = F.struct(F.abs("_r0").alias("a"), (-pos[F.col("score")]).alias("p"))
    best = c.groupBy("city").agg(F.max_by(F.struct("score", "_r0"), key).alias("b"))
    return best.select("city", F.col("b.score").alias("best_score"), F.col("b._r0").alias("r"))


def price_trend_lines(spark: SparkSession, root: str) -> DataFrame:
    df = enriched_listings(spark, root).filter(
        F.col("walkscore").isNotNull() & F.col("log_price").isNotNull())
    kinds = F.array(
        F.struct(F.lit("all").alias("k"), F.lit("all").alias("v")),
        F.struct(F.lit("city").alias("k"), F.col("city").alias("v")),
        F.struct(F.lit("superhost").alias("k"),
                 F.col("host_is_superhost").cast("string").alias("v")))
    x, y = F.col("walkscore").cast("double"), F.col("log_price")
    g = df.select(F.explode(kinds).alias("g"), x.alias("x"), y.alias("y"))
    agg = g.groupBy(F.col("g.k").alias("group_kind"), F.col("g.v").alias("group_value")).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_sxy("y", "x").alias("sxy"),
        F.regr_syy("y", "x").alias("syy"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.min("x").alias("x_min"), F.max("x").alias("x_max"))
    agg = agg.filter((F.col("group_kind") != "city") | (F.col("n") >= MIN_TREND_CITY_N))
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    return agg.select("group_kind", "group_value", F.col("n").cast("bigint"),
                      slope.alias("slope"),
                      (F.col("my") - slope * F.col("mx")).alias("intercept"),
                      F.when(F.col("sxx") > 0, r).alias("r"), "x_min", "x_max")


def welch_from_moments(n1, m1, v1, n2, m2, v2) -> dict[str, Column]:
    """Welch t, its degrees of freedom, the upper-tail p and Cohen's d."""
    e1, e2 = F.try_divide(v1, n1), F.try_divide(v2, n2)
    se2 = e1 + e2
    diff = m1 - m2
    t = F.try_divide(diff, F.sqrt(se2))
    dof = F.try_divide(se2 * se2, F.try_divide(e1 * e1, n1 - 1) + F.try_divide(e2 * e2, n2 - 1))
    pooled = F.sqrt(F.try_divide((n1 - 1) * v1 + (n2 - 1) * v2, n1 + n2 - 2))
    ok = (n1 >= 2) & (n2 >= 2)
    p = D.t_upper(t, dof)
    return {
        "mean_diff": F.when(ok, diff),
        "t": F.when(ok, t),
        "df": F.when(ok, dof),
        "p_upper": F.when(ok, p),
        "significant": F.when(ok, p < 0.05),
        "cohens_d": F.when(ok, F.when(pooled == 0, F.lit(0.0)).otherwise(F.try_divide(diff, pooled))),
    }


def welch_test(df: DataFrame, value: str, flag: str, by: str) -> DataFrame:
    """Rows with flag 1 against flag 0, overall (scope 'all') and per group."""
    v, f = F.col(value), F.col(flag)
    agg = df.rollup(by).agg(
        F.count_if(f == 1).alias("n1"), F.count_if(f == 0).alias("n2"),
        F.avg(F.when(f == 1, v)).alias("m1"), F.avg(F.when(f == 0, v)).alias("m2"),
        F.var_samp(F.when(f == 1, v)).alias("v1"), F.var_samp(F.when(f == 0, v)).alias("v2"),
        F.grouping(by).alias("_g"))
    stats = welch_from_moments(*[F.col(c) for c in ("n1", "m1", "v1", "n2", "m2", "v2")])
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col(by)).alias("scope"),
        F.col("n1").cast("bigint").alias("n_super"), F.col("n2").cast("bigint").alias("n_other"),
        *[e.alias(k) for k, e in stats.items()])


def superhost_welch_test(spark: SparkSession, root: str) -> DataFrame:
    df = clean_stage(spark, root).table
    return welch_test(df, "log_price", "host_is_superhost", "city")


def group_moments(df: DataFrame, value: str, group: str) -> DataFrame:
    return df.filter(F.col(value).isNotNull() & F.col(group).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"),
        (F.var_pop(value) * F.count(F.lit(1))).alias("ss"))


def anova(df: DataFrame, value: str, group: str, test: str) -> DataFrame:
    """One-way ANOVA from per-group moments: F, p, eta squared and group means."""
    g = group_moments(df, value, group)
    tot = g.agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"),
        F.map_from_entries(F.collect_list(F.struct(F.col(group).cast("string"), "mean")))
        .alias("group_means"),
        F.sum("ss").alias("ssw"),
        F.collect_list(F.struct("n", "mean")).alias("_g"))
    ssb = F.aggregate("_g", F.lit(0.0), lambda acc, s: acc + s["n"] * (s["mean"] - F.col(
        "grand")) * (s["mean"] - F.col("grand")))
    tot = tot.withColumn("ssb", ssb)
    d1 = (F.col("k") - 1).cast("double")
    d2 = (F.col("n") - F.col("k")).cast("double")
    fstat = F.try_divide(F.try_divide("ssb", d1), F.try_divide("ssw", d2))
    return tot.select(
        F.lit(test).alias("test"), F.col("n").cast("bigint"), F.col("k").cast("int"),
        fstat.alias("f"), D.f_upper(fstat, d1, d2).alias("p"),
        F.try_divide(F.col("ssb"), F.col("ssb") + F.col("ssw")).alias("eta_sq"),
        "group_means", "ssw")


def _anova_inputs(spark, root):
    from roomrate.plans.profile_jobs import price_tier_rows
    tiers = price_tier_rows(spark, root)
    homes = clean_stage(spark, root).table.filter(F.col("room_type") == "Entire home/apt")
    return [("score_by_tier", tiers, "walkscore", "tier"),
            ("price_by_city", homes, "log_price", "city")]


def price_anova(spark: SparkSession, root: str) -> DataFrame:
    parts = [anova(df, v, g, name) for name, df, v, g in _anova_inputs(spark, root)]
    return parts[0].unionByName(parts[1]).drop("ssw")


def _tukey_tail(q: pd.Series, k: pd.Series, dof: pd.Series) -> pd.DataFrame:
    """Adjusted p and the 0.95 critical value of the studentized range, per pair row."""
    p, crit = [], []
    cache: dict = {}
    for qi, ki, di in zip(q, k, dof):
        key = (int(ki), float(di))
        if key not in cache:
            cache[key] = D.studentized_range_quantile(0.95, key[0], key[1])
        p.append(D.studentized_range_sf(float(qi), key[0], key[1]))
        crit.append(cache[key])
    return pd.DataFrame({"p_adj": p, "q95": crit})


def tukey_hsd(df: DataFrame, value: str, group: str, test: str) -> DataFrame:
    """All group pairs g1 < g2: mean difference, adjusted p, 95% interval, reject flag."""
    g = group_moments(df, value, group).withColumn(group, F.col(group).cast("string"))
    a = anova(df, value, group, test).select(
        "k", "n", F.try_divide("ssw", F.col("n") - F.col("k")).alias("msw")).first()
    left = g.select(F.col(group).alias("group1"), F.col("n").alias("n1"),
                    F.col("mean").alias("m1"))
    right = g.select(F.col(group).alias("group2"), F.col("n").alias("n2"),
                     F.col("mean").alias("m2"))
    pairs = left.join(F.broadcast(right), F.col("group1") < F.col("group2"))
    pairs = pairs.withColumns({"k": F.lit(a["k"]), "n": F.lit(a["n"]),
                               "msw": F.lit(a["msw"]).cast("double")})
    se = F.sqrt(F.col("msw") / 2 * (1 / F.col("n1") + 1 / F.col("n2")))
    pairs = pairs.withColumns({"meandiff": F.col("m2") - F.col("m1"), "se": se})
    tukey = F.pandas_udf(_tukey_tail, "struct<p_adj: double, q95: double>")
    pairs = pairs.withColumn("_t", tukey(F.try_divide(F.abs("meandiff"), "se"), F.col("k"),
                                              (F.col("n") - F.col("k")).cast("double")))
    return pairs.select(
        F.lit(test).alias("test"), "group1", "group2", "meandiff",
        F.col("_t.p_adj").alias("p_adj"),
        (F.col("meandiff") - F.col("_t.q95") * F.col("se")).alias("lower"),
        (F.col("meandiff") + F.col("_t.q95") * F.col("se")).alias("upper"),
        (F.col("_t.p_adj") < 0.05).alias("reject"))


def tukey_pairwise(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for name, df, v, g in _anova_inputs(spark, root):
        part = tukey_hsd(df, v, g, name)
        if name == "price_by_city":
            p = anova(df, v, g, name).first()["p"]
            if p is None or p >= 0.05:
                continue
        out = part if out is None else out.unionByName(part)
    return out
