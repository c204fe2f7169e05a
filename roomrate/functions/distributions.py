"""Tail probabilities for the tests.

Student's t and F tails use the regularized incomplete beta function of the
commons-math library that ships with Spark, called through `reflect`, so the
p-values are computed inside the query plan. Tukey's studentized range has no
such function; `studentized_range_sf` integrates it numerically for the few
group-pair rows a test produces.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); null when any input is null or outside the domain."""
    ok = x.isNotNull() & a.isNotNull() & b.isNotNull() & (a > 0) & (b > 0) \
        & (x >= 0) & (x <= 1)
    call = F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x.cast("double"),
                     a.cast("double"), b.cast("double"))
    return F.when(ok, call.cast("double"))


def t_two_sided(t: Column, df: Column) -> Column:
    """P(|T_df| > |t|)."""
    return regularized_beta(df / (df + t * t), df / 2, F.lit(0.5))


def t_upper(t: Column, df: Column) -> Column:
    """P(T_df > t)."""
    half = regularized_beta(df / (df + t * t), df / 2, F.lit(0.5)) / 2
    return F.when(t >= 0, half).otherwise(1 - half)


def f_upper(f: Column, d1: Column, d2: Column) -> Column:
    """P(F_{d1,d2} > f)."""
    return regularized_beta(d2 / (d2 + d1 * f), d2 / 2, d1 / 2)


# ------------------------------------------------------------ studentized range

_Z_NODES, _Z_WEIGHTS = np.polynomial.legendre.leggauss(160)
_S_NODES, _S_WEIGHTS = np.polynomial.legendre.leggauss(160)
_erf = np.vectorize(math.erf)


def _norm_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + _erf(x / math.sqrt(2.0)))


def _range_cdf_known_sigma(w: np.ndarray, k: int) -> np.ndarray:
    """P(range of k standard normals <= w), for each w."""
    lo, hi = -8.5, 8.5
    z = 0.5 * (hi - lo) * _Z_NODES + 0.5 * (hi + lo)
    wz = 0.5 * (hi - lo) * _Z_WEIGHTS
    phi = np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    cz = _norm_cdf(z)
    w = np.atleast_1d(w)
    inner = np.clip(cz[None, :] - _norm_cdf(z[None, :] - w[:, None]), 0.0, 1.0)
    return np.clip(k * (inner ** (k - 1) * phi[None, :]) @ wz, 0.0, 1.0)


def studentized_range_cdf(q: float, k: int, df: float) -> float:
    """P(Q_{k,df} <= q) by integrating over the scale chi distribution."""
    if q is None or k is None or df is None or not (q == q) or k < 2 or df <= 0:
        return float("nan")
    if q <= 0:
        return 0.0
    sd = 1.0 / math.sqrt(2.0 * df)
    lo, hi = (max(1e-12, 1 - 14 * sd), 1 + 14 * sd) if df >= 20 else (1e-12, 9.0)
    s = 0.5 * (hi - lo) * _S_NODES + 0.5 * (hi + lo)
    ws = 0.5 * (hi - lo) * _S_WEIGHTS
    log_g = (df - 1) * np.log(s) - df * (s - 1) * (s + 1) / 2
    g = ws * np.exp(log_g)
    return float(np.clip(np.sum(g / g.sum() * _range_cdf_known_sigma(q * s, k)), 0.0, 1.0))


def studentized_range_sf(q: float, k: int, df: float) -> float:
    return 1.0 - studentized_range_cdf(q, k, df)


def studentized_range_quantile(p: float, k: int, df: float) -> float:
    """q with P(Q_{k,df} <= q) = p, by bisection."""
    lo, hi = 0.0, 1.0
    while studentized_range_cdf(hi, k, df) < p and hi < 1e3:
        hi *= 2
    for _ in range(60):
        mid = 0.5 * (lo + hi)
        if studentized_range_cdf(mid, k, df) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)
