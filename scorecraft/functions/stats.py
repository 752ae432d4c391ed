"""Correlation tests and least-squares lines as grouped aggregates.

The moments (pair count, sums of squares and cross products) are ordinary Spark aggregates, so a
test over any number of panels is one partial-and-final aggregation. Student's t distribution has
no Spark function; its tail probability and quantile run in a small vectorised pandas UDF on the
already aggregated rows (one row per panel).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Z_975 = 1.959964  # two-sided 95% normal quantile used in Fisher's interval


#: Gauss-Legendre points and weights on 0 to 1.
_POINTS, _WEIGHTS = ((x + 1) / 2 if i == 0 else x / 2 for i, x in enumerate(np.polynomial.legendre.leggauss(80)))


def t_two_sided_p(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Two-sided tail probability of Student's t, P(|T| >= |t|).

    With t = sqrt(df) * tan(a) the density becomes a power of cos(a), which is smooth for any degrees of
    freedom. It is integrated from a on, as far as it matters, relative to its first value, so that very
    small probabilities keep their digits.
    """
    t, df = np.abs(np.asarray(t, dtype=float)), np.asarray(df, dtype=float)
    out = np.full(np.broadcast(t, df).shape, np.nan)
    known = np.isfinite(df) & (df > 0) & ~np.isnan(t)
    n, angle = df[known], np.arctan2(t[known], np.sqrt(df[known]))
    power, rest = n - 1, np.arctan2(np.sqrt(n), t[known])  # the rest of the way to a right angle
    with np.errstate(divide="ignore", invalid="ignore"):
        # beyond this width the density has fallen below exp(-42) of its first value
        width = np.fmin(rest, np.fmin(np.sqrt(84 / power), 42 / (power * np.tan(angle))))
        steps = width[:, None] * _POINTS
        fall = np.log(np.sin(rest[:, None] - steps) / np.sin(rest)[:, None])
        share = width * (np.exp(np.where(power[:, None] > 0, power[:, None] * fall, 0.0)) @ _WEIGHTS)
        scale = np.array([math.lgamma((k + 1) / 2) - math.lgamma(k / 2) for k in n]) - 0.5 * math.log(math.pi)
        out[known] = np.where(np.isinf(t[known]), 0.0, np.minimum(2 * share * np.exp(scale + np.where(power > 0, power * np.log(np.sin(rest)), 0.0)), 1.0))
    return out


def t_quantile(prob: float, df: np.ndarray) -> np.ndarray:
    """Quantile of Student's t for a probability above 0.5, by bisection on the tail probability."""
    df = np.asarray(df, dtype=float)
    target = 2.0 * (1.0 - prob)
    lo = np.zeros_like(df)
    hi = np.full_like(df, 1e3)
    for _ in range(200):
        mid = (lo + hi) / 2.0
        p = t_two_sided_p(mid, df)
        above = p > target
        lo = np.where(above, mid, lo)
        hi = np.where(above, hi, mid)
    out = (lo + hi) / 2.0
    out[~np.isfinite(df) | (df <= 0)] = np.nan
    return out


@F.pandas_udf(T.DoubleType())
def t_test_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided p-value of a t statistic (NULL in, NULL out)."""
    tv = t.to_numpy(dtype=float, na_value=np.nan)
    dv = df.to_numpy(dtype=float, na_value=np.nan)
    out = np.full(tv.shape, np.nan)
    ok = np.isfinite(dv) & (dv > 0) & ~np.isnan(tv)
    if ok.any():
        out[ok] = t_two_sided_p(tv[ok], dv[ok])
    return pd.Series(out).where(~np.isnan(out), None)


@F.pandas_udf(T.DoubleType())
def t_quantile_975_udf(df: pd.Series) -> pd.Series:
    """97.5% quantile of Student's t with the given degrees of freedom."""
    dv = df.to_numpy(dtype=float, na_value=np.nan)
    out = np.full(dv.shape, np.nan)
    ok = np.isfinite(dv) & (dv > 0)
    if ok.any():
        out[ok] = t_quantile(0.975, dv[ok])
    return pd.Series(out).where(~np.isnan(out), None)


def pair_moments(y: str, x: str) -> list[Column]:
    """Aggregates over rows where both values are present: n, means, Sxx, Syy, Sxy."""
    return [
        F.regr_count(F.col(y), F.col(x)).alias("n"),
        F.regr_avgx(F.col(y), F.col(x)).alias("_mean_x"),
        F.regr_avgy(F.col(y), F.col(x)).alias("_mean_y"),
        F.regr_sxx(F.col(y), F.col(x)).alias("_sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias("_syy"),
        F.regr_sxy(F.col(y), F.col(x)).alias("_sxy"),
    ]


def correlation_table(df: DataFrame, y: str, x: str, groups: Sequence[str] = (), min_n: int = 3,
                      with_interval: bool = False, interval_min_n: int = 4) -> DataFrame:
    """Pearson correlation test and least-squares line of ``y`` on ``x`` per group.

    Columns: groups, n, r, t, p_value, slope, intercept (and ci_low, ci_high). r, t, p, slope and
    intercept are NULL when n < ``min_n`` or a side is constant; p is 0 when |r| = 1.
    """
    agg = df.groupBy(*groups).agg(*pair_moments(y, x))
    n = F.col("n")
    valid = (n >= min_n) & (F.col("_sxx") > 0) & (F.col("_syy") > 0)
    r_raw = F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))
    r = F.when(valid, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r_raw)))
    out = agg.withColumn("r", r)
    t = F.when(F.abs(F.col("r")) < 1.0,
               F.col("r") * F.sqrt((n - 2) / (F.lit(1.0) - F.col("r") * F.col("r"))))
    t = t.when(F.col("r") >= 1.0, F.lit(float("inf"))).when(F.col("r") <= -1.0, F.lit(float("-inf")))
    out = out.withColumn("t", t)
    out = out.withColumn(
        "p_value",
        F.when(F.col("r").isNull(), F.lit(None).cast("double"))
        .when(F.abs(F.col("r")) >= 1.0, F.lit(0.0))
        .otherwise(t_test_p_udf(F.col("t"), (n - 2).cast("double"))),
    )
    # An infinite t only stands for |r| = 1; report it as NULL rather than as a number.
    out = out.withColumn("t", F.when(F.abs(F.col("r")) < 1.0, F.col("t")))
    slope_ok = (n >= min_n) & (F.col("_sxx") > 0) & (F.col("_syy") > 0)
    out = out.withColumn("slope", F.when(slope_ok, F.col("_sxy") / F.col("_sxx")))
    out = out.withColumn("intercept", F.when(slope_ok, F.col("_mean_y") - F.col("slope") * F.col("_mean_x")))
    cols = [*groups, "n", "r", "t", "p_value", "slope", "intercept"]
    if with_interval:
        z = F.atanh(F.col("r"))
        half = F.lit(Z_975) / F.sqrt((n - 3).cast("double"))
        ci_ok = n >= interval_min_n  # at r = 1 or -1 the interval is that one point
        out = out.withColumn("ci_low", F.when(ci_ok, F.tanh(z - half)))
        out = out.withColumn("ci_high", F.when(ci_ok, F.tanh(z + half)))
        cols += ["ci_low", "ci_high"]
    return out.select(*cols)


def trend_band(df: DataFrame, y: str, x: str, points: int = 80, min_n: int = 3, groups: Sequence[str] = ()) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` with its 95% confidence band at evenly spaced x.

    One row per group and point 1..``points`` from the smallest to the largest x among its complete
    pairs; no rows where n < ``min_n`` or x is constant.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = pairs.groupBy(*groups).agg(*pair_moments(y, x), F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    agg = agg.where((F.col("n") >= min_n) & (F.col("_sxx") > 0))
    slope = F.col("_sxy") / F.col("_sxx")
    agg = agg.withColumn("_slope", slope).withColumn("_icpt", F.col("_mean_y") - slope * F.col("_mean_x"))
    rss = F.greatest(F.lit(0.0), F.col("_syy") - slope * F.col("_sxy"))
    agg = agg.withColumn("_s", F.sqrt(rss / (F.col("n") - 2)))
    agg = agg.withColumn("_tq", t_quantile_975_udf((F.col("n") - 2).cast("double")))
    grid = agg.select("*", F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_i", "_k"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(points - 1)
    xv = F.when(F.col("_k") == points - 1, F.col("_hi")).otherwise(F.col("_lo") + F.col("_k") * step)
    grid = grid.withColumn("x", xv)
    fit = F.col("_icpt") + F.col("_slope") * F.col("x")
    se = F.col("_s") * F.sqrt(F.lit(1.0) / F.col("n") + F.pow(F.col("x") - F.col("_mean_x"), 2) / F.col("_sxx"))
    return grid.select(
        *groups,
        (F.col("_k") + 1).cast("int").alias("point"),
        F.col("x"),
        fit.alias("fit"),
        se.alias("se"),
        (fit - F.col("_tq") * se).alias("lower"),
        (fit + F.col("_tq") * se).alias("upper"),
    )
