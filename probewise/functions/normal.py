"""Standard normal density ratios as Spark Column expressions (no Python in the hot path).

Spark SQL has no ``erf``; these expressions compute phi(z) / Phi(z) with a
Taylor series for Phi near the centre and Laplace's continued fraction for the
Mills ratio in the tails.  In the left tail the background-corrected signal
``a + sigma * phi(a/sigma) / Phi(a/sigma)`` is computed directly from the
continued fraction, which avoids cancelling two large numbers and keeps the
result finite and positive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT_2PI = math.sqrt(2.0 * math.pi)
TAIL = 3.0          # |z| beyond this uses the continued fraction
# Enough terms for double precision on either side of TAIL.
SERIES_TERMS = 30
FRACTION_TERMS = 40


def pdf(z: Column) -> Column:
    """Standard normal density."""
    return F.exp(-0.5 * z * z) / SQRT_2PI


def _tail_fraction(t: Column, terms: int = FRACTION_TERMS) -> Column:
    """1/(t + 2/(t + 3/(t + ...))), so that 1/Mills(t) = t + this, for t >= TAIL."""
    v = F.lit(0.0)
    for k in range(terms, 0, -1):
        v = F.lit(float(k)) / (t + v)
    return v


def _series(z: Column, terms: int = SERIES_TERMS) -> Column:
    """z + z^3/3 + z^5/(3*5) + ...: Phi(z) = 1/2 + pdf(z) * series(z)."""
    z2 = z * z
    v = F.lit(1.0)
    for k in range(terms, 0, -1):
        v = F.lit(1.0) + z2 / float(2 * k + 1) * v
    return z * v


def cdf(z: Column) -> Column:
    """Standard normal distribution function."""
    upper = F.lit(1.0) - pdf(z) / (z + _tail_fraction(z))
    lower = pdf(z) / (-z + _tail_fraction(-z))
    return F.when(z >= TAIL, upper).when(z <= -TAIL, lower).otherwise(F.lit(0.5) + pdf(z) * _series(z))


def expected_signal(x: Column, mu: Column, sigma: Column, alpha: Column) -> Column:
    """E[signal | observed x] under exponential(alpha) signal plus normal(mu, sigma) noise.

    a = x - mu - alpha sigma^2; result = a + sigma phi(a/sigma) / Phi(a/sigma).
    Far in the left tail this is sigma * fraction(-a/sigma), tending to
    sigma^2 / (mu + alpha sigma^2 - x).
    """
    a = x - mu - alpha * sigma * sigma
    return signal_from(a, sigma, a / sigma)


def signal_from(a: Column, sigma: Column, z: Column) -> Column:
    """The corrected signal from a = x - mu - alpha sigma^2 and z = a / sigma.

    Passing ``a`` and ``z`` as plain column references (computed once in an
    earlier projection) keeps the expression small enough for whole-stage code
    generation, since every series and fraction term refers to ``z``.
    """
    centre = a + sigma * pdf(z) / (F.lit(0.5) + pdf(z) * _series(z))
    right = a + sigma * pdf(z) / (F.lit(1.0) - pdf(z) / (z + _tail_fraction(z)))
    left = sigma * _tail_fraction(-z)
    return F.when(z <= -TAIL, left).when(z >= TAIL, right).otherwise(centre)
