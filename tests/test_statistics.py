"""Test statistics and tail probabilities against closed forms and published values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from roomrate.functions import distributions as D
from roomrate.plans import stats_jobs as T


def test_welch_and_cohens_d(spark):
    rows = [(1, float(v), "x") for v in (2, 4, 6)] + [(0, float(v), "x") for v in (1, 2, 3)]
    df = spark.createDataFrame(rows, "f int, v double, g string")
    r = T.welch_test(df, "v", "f", "g").filter(F.col("scope") == "all").first()
    assert math.isclose(r["t"], 1.549193, rel_tol=1e-6)
    assert math.isclose(r["df"], 2.941176, rel_tol=1e-6)
    assert math.isclose(r["cohens_d"], 1.264911, rel_tol=1e-6)
    assert 0 < r["p_upper"] < 0.5


def test_anova_example(spark):
    rows = [(g, float(v)) for g, vs in (("a", (1, 2, 3)), ("b", (2, 3, 4)), ("c", (6, 7, 8)))
            for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    r = T.anova(df, "v", "g", "t").first()
    assert math.isclose(r["f"], 21.0, rel_tol=1e-9)
    assert math.isclose(r["eta_sq"], 0.875, rel_tol=1e-9)
    assert math.isclose(r["p"], 0.001953125, rel_tol=1e-6)
    assert r["group_means"] == {"a": 2.0, "b": 3.0, "c": 7.0}


def test_t_tail_matches_closed_form(spark):
    # With 1 degree of freedom T is Cauchy: P(|T| > t) = 1 - 2 atan(t) / pi.
    df = spark.createDataFrame([(2.0,)], "t double")
    p = df.select(D.t_two_sided(F.col("t"), F.lit(1.0))).first()[0]
    assert math.isclose(p, 1 - 2 * math.atan(2.0) / math.pi, rel_tol=1e-9)


def test_studentized_range_quantiles():
    assert abs(D.studentized_range_quantile(0.95, 3, 10) - 3.877) < 2e-3
    assert abs(D.studentized_range_quantile(0.95, 4, 20) - 3.958) < 2e-3


def test_pearson_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "x double, y double")
    n, r = T.pearson("x", "y")
    row = df.agg(n.alias("n"), r.alias("r")).first()
    assert row["n"] == 3 and row["r"] is None
