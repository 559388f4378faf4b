"""Background correction: fit each sample's noise model, then replace intensities.

The model is observed = exponential(alpha) signal + normal(mu, sigma) noise.
Per sample:

* m0 = mode of all values; mu = mode of values below m0;
* sigma = sqrt(2) * sqrt(sum over x < mu of (x - mu)^2 / (count - 1));
* alpha = 1 / mode of (x - mu) over x > mu.

A mode is the highest point of an Epanechnikov kernel density estimate with
bandwidth 0.9 min(sd, IQR / 1.34) n^(-1/5) on a grid of 16384 points over
[min - 3 bw, max + 3 bw], smoothed by FFT.

No sample's values are gathered in one place.  One Spark aggregation (with
map-side combine) reduces every sample to a value summary: per bin of about 12
significant bits, the count, sum and sum of squares.  Its size per sample is
bounded by the value range, not by the number of values, and the bin sums keep
the moments exact.  One grouped Arrow task per sample then computes the three
modes and sigma from that summary.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.normal import signal_from
from ..plans.joins import lookup_join
from ..schema import INTENSITY, SAMPLE

GRID = 16384
CUT = 3.0
MANTISSA_BITS = 12


def _quantize(x):
    """Bin key keeping about 12 significant bits of ``x`` (relative width 2^-12).

    The number of distinct keys per sample is bounded by the value range's
    binary exponents times 2^13, whatever the number of values.
    """
    ax = F.abs(x)
    e = F.floor(F.log2(ax))
    m = F.floor(ax / F.pow(F.lit(2.0), e) * (1 << MANTISSA_BITS))
    key = (e + 1100) * (1 << (MANTISSA_BITS + 1)) + m
    return F.when(x == 0, F.lit(0)).otherwise(F.signum(x) * key).cast("long")


def value_summary(df: DataFrame, value: str = INTENSITY) -> DataFrame:
    """Per sample and value bin: count, sum and sum of squares (one map-side combined aggregation)."""
    x = F.col(value).cast("double")
    return df.where(x.isNotNull()).groupBy(SAMPLE, _quantize(x).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("s"), F.sum(x * x).alias("ss"))


def _bandwidth(v: np.ndarray, w: np.ndarray) -> float:
    """0.9 min(sd, IQR / 1.34) n^(-1/5) from weighted bin means."""
    n = w.sum()
    mean = (v * w).sum() / n
    sd = np.sqrt(max(((v - mean) ** 2 * w).sum() / max(n - 1, 1), 0.0))
    order = np.argsort(v)
    cv, cw = v[order], np.cumsum(w[order])
    q1, q3 = (cv[min(np.searchsorted(cw, p * (n - 1) + 1), len(cv) - 1)] for p in (0.25, 0.75))
    iqr = (q3 - q1) / 1.34
    lo = min(sd, iqr) if sd > 0 and iqr > 0 else (sd if sd > 0 else (iqr if iqr > 0 else (abs(cv[0]) or 1.0)))
    return 0.9 * lo * n ** -0.2


def kde_mode(v: np.ndarray, w: np.ndarray) -> float:
    """Mode of an Epanechnikov density estimate of values ``v`` with weights ``w`` on a 16384-point grid."""
    keep = w > 0
    v, w = v[keep], w[keep]
    if v.size == 0:
        return float("nan")
    bw = _bandwidth(v, w)
    g0, g1 = v.min() - CUT * bw, v.max() + CUT * bw
    step = (g1 - g0) / (GRID - 1)
    if not step > 0:
        return float(v[0])
    pos = (v - g0) / step
    j = np.clip(np.floor(pos).astype(np.int64), 0, GRID - 2)
    f = np.clip(pos - j, 0.0, 1.0)
    grid = np.zeros(GRID)
    np.add.at(grid, j, w * (1 - f))
    np.add.at(grid, j + 1, w * f)
    a = bw * np.sqrt(5.0)                       # kernel half-width for standard deviation bw
    offsets = np.arange(-(GRID - 1), GRID) * step
    k = np.where(np.abs(offsets) < a, 0.75 * (1.0 - (offsets / a) ** 2) / a, 0.0)
    size = 1 << int(np.ceil(np.log2(2 * GRID - 1 + GRID)))
    dens = np.fft.irfft(np.fft.rfft(grid, size) * np.fft.rfft(k, size), size)[GRID - 1:2 * GRID - 1]
    return float(g0 + step * int(np.argmax(dens)))


def fit_summary(v: np.ndarray, n: np.ndarray, ss: np.ndarray) -> tuple[float, float, float]:
    """(mu, sigma, alpha) from one sample's bin means ``v``, counts ``n`` and sums of squares ``ss``."""
    w = n.astype(np.float64)
    m0 = kde_mode(v, w)
    below = v < m0
    mu = kde_mode(v[below], w[below])
    lo = v < mu
    cnt = w[lo].sum()
    # sum over x < mu of (x - mu)^2 = sum x^2 - 2 mu sum x + mu^2 count, from exact bin sums
    sq = ss[lo].sum() - 2 * mu * (v[lo] * w[lo]).sum() + mu * mu * cnt
    sigma = float(np.sqrt(2.0) * np.sqrt(max(sq, 0.0) / (cnt - 1))) if cnt > 1 else float("nan")
    hi = v > mu
    d = kde_mode(v[hi] - mu, w[hi])
    alpha = 1.0 / d if d and np.isfinite(d) and d != 0 else float("nan")
    return mu, sigma, alpha


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    n = pdf["n"].to_numpy(dtype=np.float64)
    v = pdf["s"].to_numpy(dtype=np.float64) / n
    mu, sigma, alpha = fit_summary(v, n, pdf["ss"].to_numpy(dtype=np.float64))
    return pd.DataFrame({SAMPLE: [pdf[SAMPLE].iloc[0]], "mu": [mu], "sigma": [sigma], "alpha": [alpha]})


def background_params(df: DataFrame, value: str = INTENSITY) -> DataFrame:
    """Fit (mu, sigma, alpha) per sample from its rows of ``value``; copies count once each.

    One aggregation reduces each sample to a bounded value summary; one
    grouped Arrow task per sample then finds the three density modes.
    """
    summary = value_summary(df, value)
    return summary.groupBy(SAMPLE).applyInPandas(
        _fit_group, f"{SAMPLE} string, mu double, sigma double, alpha double")


def background_correct(df: DataFrame, params: DataFrame, value: str = INTENSITY,
                       max_broadcast_rows: int | None = None) -> DataFrame:
    """Replace ``value`` by its expected true signal under the sample's parameters.

    ``params`` has one row per sample (sample, mu, sigma, alpha); it is joined
    through a size-checked broadcast, and the formula is a JVM expression.
    """
    kw = {} if max_broadcast_rows is None else {"max_broadcast_rows": max_broadcast_rows}
    cols = df.columns
    joined = lookup_join(df, params.select(SAMPLE, "mu", "sigma", "alpha"), SAMPLE, **kw)
    return _apply(joined, value, cols, F.col("mu"), F.col("sigma"), F.col("alpha"))


def _apply(df: DataFrame, value: str, cols: list[str], mu, sigma, alpha) -> DataFrame:
    """Correct ``value`` with a and z computed once, then the formula over plain column references."""
    a = F.col(value).cast("double") - mu - alpha * sigma * sigma
    staged = df.withColumn("_a", a).withColumn("_sigma", sigma.cast("double")) \
        .withColumn("_z", F.col("_a") / F.col("_sigma"))
    corrected = signal_from(F.col("_a"), F.col("_sigma"), F.col("_z"))
    return staged.select(*[corrected.alias(c) if c == value else F.col(c) for c in cols])


def correct_with(df: DataFrame, mu: float, sigma: float, alpha: float, value: str = INTENSITY) -> DataFrame:
    """Apply the correction formula with constant parameters (no join needed)."""
    return _apply(df, value, df.columns, F.lit(float(mu)), F.lit(float(sigma)), F.lit(float(alpha)))
