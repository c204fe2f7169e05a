"""Feature engineering: interactions, the shared split, the linear scaler
and principal components of the amenity indicators.

Everything learned is fitted on training rows only and kept as small driver
state (means, scales, medians, the component matrix) that is saved with the
featured table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomrate import config
from roomrate.functions.hashing import split_label
from roomrate.sources.tables import with_absent

#: Columns whose medians one aggregate finds; more of them take further aggregates, so a task's memory stays bounded.
MEDIANS_AT_ONCE = 50
#: A sketch finds a rank up to this share of the rows; the exact median is looked for within five times as much.
RANK_ERROR = 0.001


def interactions(df: DataFrame, pairs=config.INTERACTIONS) -> DataFrame:
    """Null-propagating products; a factor column that is absent gives all nulls."""
    out = {}
    for name, a, b in pairs:
        if a in df.columns and b in df.columns:
            out[name] = (F.col(a).cast("double") * F.col(b).cast("double"))
        else:
            out[name] = F.lit(None).cast("double")
    return df.withColumns(out)


def with_split(df: DataFrame, seed: int = config.SPLIT_SEED,
               test_per_mille: int = config.TEST_SHARE_PER_MILLE) -> DataFrame:
    return df.withColumn("split", split_label("id", "city", seed, test_per_mille))


def around_medians(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Per numeric column two of its values that enclose the median, from sketches of bounded size."""
    shares = F.array(F.lit(0.5 - 5 * RANK_ERROR), F.lit(0.5 + 5 * RANK_ERROR))
    row = df.agg(*(F.percentile_approx(F.col(f"`{c}`").cast("double"), shares, int(1 / RANK_ERROR)) for c in cols))
    return {c: tuple(pair or (None, None)) for c, pair in zip(cols, row.first())}


def near_median(col: str, low: float | None, high: float | None) -> Column:
    """The column with all values outside low to high moved to the nearer of the two; its median stays."""
    x = F.col(f"`{col}`").cast("double")
    return x if low is None else F.when(x < low, low).when(x > high, high).otherwise(x)


def medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """The exact median of each numeric column, null for one without values.

    An exact median keeps every distinct value in memory, so it looks only at the few around it.
    """
    out = {}
    for start in range(0, len(cols), MEDIANS_AT_ONCE):
        around = around_medians(df, cols[start:start + MEDIANS_AT_ONCE])
        out |= zip(around, df.agg(*(F.median(near_median(c, *ends)) for c, ends in around.items())).first())
    return out


def column_moments(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """(mean, population std) per column from one aggregate.

    The columns become rows first: Spark compiles no aggregate of hundreds of columns.
    """
    if not cols:
        return {}
    values = df.select(F.posexplode(F.array(*(F.col(f"`{c}`").cast("double") for c in cols))).alias("i", "x"))
    found = {r["i"]: (r["m"], r["s"]) for r in values.groupBy("i").agg(
        F.avg("x").alias("m"), F.stddev_pop("x").alias("s")).collect()}
    return {c: found.get(i, (None, None)) for i, c in enumerate(cols)}


def safe_scale(std) -> float:
    return 1.0 if std is None or std == 0 else float(std)


@dataclass
class LinearScaler:
    """log1p, training-median fill and standardization for numeric columns."""
    columns: list[str]
    logged: list[str]
    medians: dict
    means: dict
    stds: dict

    def scale(self, c: str) -> float:
        return safe_scale(self.stds[c])

    def expr(self, c: str):
        x = F.col(f"`{c}`").cast("double")
        if c in self.logged:
            x = F.log1p(x)
        med = self.medians[c]
        x = F.coalesce(x, F.lit(med if med is not None else 0.0).cast("double"))
        mean = self.means[c] if self.means[c] is not None else 0.0
        return (x - F.lit(mean)) / F.lit(self.scale(c))

    def rows(self) -> list[tuple]:
        return [(c, c in self.logged, self.medians[c], self.means[c], self.stds[c],
                 self.scale(c)) for c in self.columns]


def fit_linear_scaler(train: DataFrame, cols: list[str],
                      logged: list[str] = config.LOG_COLUMNS) -> LinearScaler:
    transformed = with_absent(train, cols).select(*[
        (F.log1p(F.col(f"`{c}`").cast("double")) if c in logged
         else F.col(f"`{c}`").cast("double")).alias(c) for c in cols])
    middle = medians(transformed, cols)
    filled = transformed.select(*[
        F.coalesce(F.col(f"`{c}`"), F.lit(middle[c]).cast("double")).alias(c) for c in cols])
    mom = column_moments(filled, cols)
    return LinearScaler(cols, [c for c in logged if c in cols], middle,
                        {c: mom[c][0] for c in cols}, {c: mom[c][1] for c in cols})


@dataclass
class AmenityComponents:
    """Standardization and unit eigenvectors of the indicator covariance."""
    columns: list[str]
    means: list[float]
    scales: list[float]
    ratios: list[float]
    components: list[list[float]]   # one eigenvector (len = columns) per component
    k: int

    def standardized(self, df: DataFrame) -> DataFrame:
        exprs = [((F.col(f"`{c}`").cast("double") - F.lit(m)) / F.lit(s)).alias(f"_z{i}")
                 for i, (c, m, s) in enumerate(zip(self.columns, self.means, self.scales))]
        return df.select("*", *exprs)

    def project(self, df: DataFrame, k: int | None = None, out: str = "_pcs") -> DataFrame:
        """Append an array column of the first k component scores."""
        k = self.k if k is None else k
        if k == 0 or not self.columns:
            return df.withColumn(out, F.array().cast("array<double>"))
        means, scales = np.array(self.means), np.array(self.scales)
        weights = np.array(self.components[:k]).T

        @F.arrow_udf("array<double>")
        def scores(rows: pa.Array) -> pa.Array:
            z = (rows.flatten().to_numpy().reshape(-1, len(means)) - means) / scales
            ends = pa.array(np.arange(len(z) + 1, dtype=np.int32) * k)
            return pa.ListArray.from_arrays(ends, (z @ weights).ravel())

        values = (F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(float("nan"))) for c in self.columns)
        return df.withColumn(out, scores(F.array(*values)))


def cumulative_k(ratios: list[float], target: float) -> int:
    """Smallest number of leading components whose cumulative ratio reaches target."""
    total = 0.0
    for i, r in enumerate(ratios):
        total += r
        if total >= target - 1e-12:
            return i + 1
    return len(ratios)


def fit_amenity_components(train: DataFrame, cols: list[str],
                           target: float = config.PCA_VARIANCE_TARGET) -> AmenityComponents:
    """PCA of the standardized indicators on training rows (MLlib's distributed covariance).

    Each eigenvector's sign makes its largest-magnitude loading positive (the
    first column in vocabulary order on ties).
    """
    if not cols:
        return AmenityComponents([], [], [], [], [], 0)
    mom = column_moments(train, cols)
    means = [mom[c][0] or 0.0 for c in cols]
    scales = [safe_scale(mom[c][1]) for c in cols]
    z = AmenityComponents(cols, means, scales, [], [], 0).standardized(train)
    vec = VectorAssembler(inputCols=[f"_z{i}" for i in range(len(cols))], outputCol="_zv",
                          handleInvalid="keep").transform(z).select("_zv")
    d = len(cols)
    model = PCA(k=d, inputCol="_zv", outputCol="_pc").fit(vec)
    ratios = [float(x) for x in model.explainedVariance.toArray()]
    pc = model.pc.toArray()          # d x d, columns are eigenvectors
    comps = []
    for j in range(pc.shape[1]):
        v = pc[:, j].copy()
        mags = np.abs(v)
        top = int(np.flatnonzero(mags >= mags.max() - 1e-12)[0])
        if v[top] < 0:
            v = -v
        comps.append([float(x) for x in v])
    return AmenityComponents(cols, means, scales, ratios, comps, cumulative_k(ratios, target))
