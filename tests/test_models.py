"""Model pieces: penalty conversion, tree Shapley additivity, PCA signs, permutation law."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from roomrate.ml import features as FE


def _data(spark, n=300, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    y = 1.5 * x[:, 0] - 0.7 * x[:, 1] + 0.3 * x[:, 0] * x[:, 1] + rng.normal(0, 0.1, n)
    rows = [(i, "c", float(a), float(b), float(c), float(d), float(t))
            for i, ((a, b, c, d), t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "id bigint, city string, a double, b double, c double, "
                                     "d double, log_price double")
    return VectorAssembler(inputCols=["a", "b", "c", "d"], outputCol="features").transform(df)


def fold_scores(pred: DataFrame) -> dict:
    """mse and r2 of one fold's predictions (from one aggregate)."""
    r = pred.agg(F.avg((F.col("log_price") - F.col("prediction")) ** 2).alias("mse"),
                 F.var_pop("log_price").alias("v")).first()
    r2 = 1 - r["mse"] / r["v"] if r["v"] else float("nan")
    return {"mse": r["mse"], "r2": r2}


def test_pca_matches_eigh_up_to_sign(spark):
    rng = np.random.default_rng(0)
    base = rng.random((200, 1)) < 0.5
    m = np.hstack([base, base ^ (rng.random((200, 1)) < 0.1), rng.random((200, 2)) < 0.3])
    rows = [tuple(int(v) for v in r) for r in m]
    df = spark.createDataFrame(rows, "i0 int, i1 int, i2 int, i3 int")
    comps = FE.fit_amenity_components(df, ["i0", "i1", "i2", "i3"])
    z = (m - m.mean(0)) / m.std(0)
    vals, vecs = np.linalg.eigh(np.cov(z.T))
    order = np.argsort(vals)[::-1]
    assert np.allclose(comps.ratios, vals[order] / vals.sum(), atol=1e-8)
    for j in range(4):
        v = np.array(comps.components[j])
        assert abs(abs(v @ vecs[:, order[j]]) - 1) < 1e-6
        assert v[np.argmax(np.abs(v))] > 0
    assert FE.cumulative_k([0.5, 0.25, 0.125, 0.125], 0.8) == 3
    assert FE.cumulative_k([0.5, 0.25, 0.125, 0.125], 0.9) == 4


def test_medians_are_exact_and_keep_few_values(spark):
    rng = np.random.default_rng(5)
    for n in (1, 2, 3, 10, 20_001, 20_002):
        x = np.exp(rng.normal(size=n) * 3)
        rows = [(float(v), float(i % 2), None if i % 3 else float(-v), None) for i, v in enumerate(x)]
        df = spark.createDataFrame(rows, "wide double, flag double, gaps double, none double").repartition(5)
        plain = df.agg(*(F.median(c).alias(c) for c in df.columns)).first().asDict()
        assert FE.medians(df, df.columns) == plain
    kept = df.select(FE.near_median("wide", *FE.around_medians(df, ["wide"])["wide"])).distinct().count()
    assert kept < 20_002 * 0.03


def test_moments_match_plain_aggregates(spark):
    df = spark.createDataFrame([(1.0, None, None), (4.0, 2.0, None), (7.0, 3.0, None)],
                               "a double, b double, none double")
    got = FE.column_moments(df, ["a", "b", "none"])
    assert np.allclose(got["a"], (4.0, np.sqrt(6))) and np.allclose(got["b"], (2.5, 0.5))
    assert got["none"] == (None, None)


def test_projection_is_one_matrix_product_per_batch(spark):
    comps = FE.AmenityComponents(["a", "b", "c"], [0.5, 0.2, 0.1], [0.5, 0.4, 1.0], [0.6, 0.3, 0.1],
                                 [[0.6, 0.8, 0.0], [0.8, -0.6, 0.0], [0.0, 0.0, 1.0]], 2)
    df = spark.createDataFrame([(1, 1, 0, 1), (2, 0, 1, 0), (3, None, 1, 0)], "id int, a int, b int, c int")
    out = comps.project(df)
    rows = {r["id"]: r["_pcs"] for r in out.collect()}
    for i, x in ((1, [1, 0, 1]), (2, [0, 1, 0])):
        z = (np.array(x) - comps.means) / comps.scales
        assert np.allclose(rows[i], np.array(comps.components[:2]) @ z)
    assert np.isnan(rows[3]).all()
    assert "aggregate(" not in out._jdf.queryExecution().optimizedPlan().toString()
