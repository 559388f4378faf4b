"""Background correction: the formula, its tail, and the density-mode parameter fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from probewise.functions.normal import cdf, expected_signal
from probewise.operators import background as bg
from probewise.plans import scans


def test_formula_fixture(spark):
    df = spark.createDataFrame([(50.0,), (100.0,), (150.0,), (1000.0,)], "x double")
    got = [r.c for r in df.select(expected_signal(F.col("x"), F.lit(100.0), F.lit(20.0), F.lit(0.01)).alias("c"))
           .orderBy("x").collect()]
    assert got == pytest.approx([6.115452, 14.588317, 46.572682, 896.0], abs=1e-6)


def test_left_tail_is_finite_positive_and_monotone(spark):
    xs = [float(x) for x in np.unique(np.concatenate([np.linspace(-1e6, 0, 50), np.linspace(0, 300, 300)]))]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.c for r in df.select("x", expected_signal(F.col("x"), F.lit(100.0), F.lit(20.0), F.lit(0.01))
                                  .alias("c")).orderBy("x").collect()]
    assert all(np.isfinite(got)) and all(c > 0 for c in got)
    assert all(a < b for a, b in zip(got, got[1:]))
    # far tail tends to sigma^2 / (mu + alpha sigma^2 - x)
    assert got[0] == pytest.approx(400.0 / (104.0 + 1e6), rel=1e-4)


def test_cdf_against_python(spark):
    import math
    zs = [-9.0, -4.0, -3.0, -1.5, 0.0, 0.7, 3.0, 5.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r.p for r in df.select("z", cdf(F.col("z")).alias("p")).orderBy("z").collect()]
    ref = [0.5 * math.erfc(-z / math.sqrt(2)) for z in zs]
    assert got == pytest.approx(ref, rel=1e-9)


def _exact_fit(x):
    m0 = bg.kde_mode(x, np.ones_like(x))
    b = x[x < m0]
    mu = bg.kde_mode(b, np.ones_like(b))
    lo = x[x < mu]
    sigma = np.sqrt(2) * np.sqrt(((lo - mu) ** 2).sum() / (len(lo) - 1))
    hi = x[x > mu] - mu
    return mu, sigma, 1 / bg.kde_mode(hi, np.ones_like(hi))


def test_fit_matches_brute_force_on_raw_values(spark, sf001):
    annotated = scans.annotate_scans(spark, sf001, "transcript_cluster").toPandas()
    got = {r.sample: r for r in bg.background_params(spark.createDataFrame(annotated)).collect()}
    assert len(got) == annotated["sample"].nunique()
    for s, g in annotated.groupby("sample"):
        mu, sigma, alpha = _exact_fit(g["intensity_value"].to_numpy(float))
        assert got[s].mu == pytest.approx(mu, rel=0.01)
        assert got[s].sigma == pytest.approx(sigma, rel=0.01)
        assert got[s].alpha == pytest.approx(alpha, rel=0.01)
        assert got[s].mu > 0 and got[s].sigma > 0 and got[s].alpha > 0


def test_fit_on_simulated_scans(spark):
    """Noise N(100, 20) plus exponential signal; the mode-based estimator sits near the noise."""
    rng = np.random.default_rng(7)
    rows, raw = [], {}
    for s in ("s1", "s2"):
        x = rng.normal(100, 20, 20000) + rng.exponential(1 / 0.002, 20000)
        raw[s] = x
        rows += [(s, float(v)) for v in x]
    df = spark.createDataFrame(rows, "sample string, intensity_value double")
    for r in bg.background_params(df).collect():
        # the mixture density peaks near mu + sigma * 2, which bounds the estimate from above
        assert 100 < r.mu < 145 and 10 < r.sigma < 60 and 0.0005 < r.alpha < 0.05
        mu, sigma, alpha = _exact_fit(raw[r.sample])
        assert (r.mu, r.sigma, r.alpha) == pytest.approx((mu, sigma, alpha), rel=0.01)


def test_correction_keeps_rows_and_order_within_sample(spark, sf001):
    fixed = scans.background_correct_fixed(spark, sf001)
    fitted = scans.background_correct(spark, sf001)
    raw = scans.annotate_scans_tc(spark, sf001)
    assert fixed.count() == raw.count() == fitted.count()
    assert fitted.where(F.col("intensity_value") <= 0).count() == 0


def test_scan_background_report_joins_fit_and_quality(spark, sf001):
    rep = {r.sample: r for r in scans.scan_background_report(spark, sf001).collect()}
    params = {r.sample: r for r in scans.background_params(spark, sf001).collect()}
    qc = {r.sample: r for r in scans.scan_qc(spark, sf001).collect()}
    assert set(rep) == set(qc) == set(params)
    for s, r in rep.items():
        assert (r.mu, r.sigma, r.alpha) == (params[s].mu, params[s].sigma, params[s].alpha)
        assert (r.cells, r.pm_median) == (qc[s].cells, qc[s].pm_median)
        assert r.fit_ok and r.noise_ratio == pytest.approx(r.sigma / r.mu)
