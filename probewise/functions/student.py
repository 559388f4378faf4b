"""Tail probability of Student's t distribution, on arrays."""

from __future__ import annotations

import math

import numpy as np

_log_gamma = np.frompyfunc(math.lgamma, 1, 1)


def _fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The continued fraction of the incomplete beta function, evaluated by its convergents' ratios."""
    tiny = 1e-300
    step_d = 1 - (a + b) * x / (a + 1)
    d = 1 / np.where(np.abs(step_d) < tiny, tiny, step_d)
    c, total, m = np.ones_like(x), d.copy(), 0
    change = np.full_like(x, 2.0)
    while np.any(np.abs(change - 1) > 1e-14) and m < 100_000:
        m += 1
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        change = np.ones_like(x)
        for term in (even, odd):
            d = 1 + term * d
            d = 1 / np.where(np.abs(d) < tiny, tiny, d)
            c = 1 + term / c
            c = np.where(np.abs(c) < tiny, tiny, c)
            change = change * c * d
            total = total * c * d
    return total


def two_sided_p(t, df) -> np.ndarray:
    """P(|T| >= |t|) for ``df`` degrees of freedom, which need not be whole; ``nan`` where either is."""
    t, df = np.asarray(t, dtype=float), np.asarray(df, dtype=float)
    out = np.full(t.shape, np.nan)
    known = np.isfinite(df) & (df > 0) & ~np.isnan(t)
    out[known & np.isinf(t)] = 0.0
    known &= np.isfinite(t)
    square, n = t[known] ** 2, df[known]
    x, y = n / (n + square), square / (n + square)       # x + y = 1, each without cancellation
    a, b = n / 2, np.full_like(n, 0.5)
    flip = x > (a + 1) / (a + b + 2)                      # the fraction converges fast on one side only
    a, b, x, y = np.where(flip, b, a), np.where(flip, a, b), np.where(flip, y, x), np.where(flip, x, y)
    with np.errstate(divide="ignore"):
        log_front = (_log_gamma(a + b) - _log_gamma(a) - _log_gamma(b)).astype(float) + a * np.log(x) + b * np.log(y)
    part = np.exp(log_front) * _fraction(a, b, x) / a
    out[known] = np.clip(np.where(flip, 1 - part, part), 0, 1)
    return out
