"""The probe-level model against a plain fit with the whole design matrix."""

from __future__ import annotations

import numpy as np
import pytest

from probewise.functions import probe_model as model
from probewise.operators.probe_model import probe_level_model


def plain_fit(rows):
    """Effect and error of each sample: reweighted least squares on all effects at once."""
    samples, probes = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = np.zeros((len(rows) + 1, len(samples) + len(probes)))
    for i, (s, p, _) in enumerate(rows):
        x[i, samples.index(s)] = x[i, len(samples) + probes.index(p)] = 1
    x[-1, len(samples):] = 1  # probe effects sum to zero
    y = np.array([r[2] for r in rows] + [0.0])
    w, scale = np.ones(len(y)), None
    for _ in range(2000):
        root = np.sqrt(w)
        b = np.linalg.lstsq(x * root[:, None], y * root, rcond=None)[0]
        r = (y - x @ b)[:-1]
        scale = scale or np.median(np.abs(r)) / 0.6745
        if scale < 1e-9:
            return dict(zip(samples, b)), dict.fromkeys(samples)
        w = np.append(1 / (1 + np.abs(r) / (1.3998 * scale)), 1)
    spare = len(rows) - x.shape[1] + 1
    if not spare:
        return dict(zip(samples, b)), dict.fromkeys(samples)
    n = x.shape[1]
    normal = np.zeros((n + 1, n + 1))
    normal[:n, :n] = (x[:-1] * w[:-1, None]).T @ x[:-1]
    normal[n, :n] = normal[:n, n] = x[-1]
    spread = np.diag(np.linalg.inv(normal))[:len(samples)]
    return dict(zip(samples, b)), dict(zip(samples, np.sqrt((w[:-1] @ r ** 2) / spare * spread)))


@pytest.mark.parametrize("hot_cells", [None, 20])
def test_model_equals_plain_fit(spark, hot_cells):
    rng = np.random.default_rng(5)
    rows = {"A": [], "B": [("s1", 4, 2.0), ("s2", 4, 3.0)], "C": []}
    for name, probes in (("A", 7), ("C", 4)):
        for s in range(6):
            for p in [*range(probes), 0]:  # the first probe has two copies
                if rng.random() > 0.15:
                    noise = rng.normal() * (8 if rng.random() < 0.1 else 0.3)
                    rows[name].append((f"s{s}", p * 10, 6 + s / 3 + p / 2 + noise))
    flat = [(t, s, p, float(2.0 ** y)) for t, part in rows.items() for s, p, y in part]
    flat += [("A", "s1", 0, 0.0), ("A", "s1", 0, None), (None, "s1", 0, 5.0)]
    df = spark.createDataFrame(flat, "t string, sample string, probe long, x double")
    found = {(r.t, r.sample): r for r in probe_level_model(df, "t", "x", hot_cells).collect()}
    assert len(found) == sum(len({s for s, _, _ in part}) for part in rows.values())
    for name, part in rows.items():
        value, error = plain_fit(part)
        for s in value:
            row = found[name, s]
            assert row.value == pytest.approx(value[s], abs=1e-7)
            assert row.standard_error == (None if error[s] is None else pytest.approx(error[s], rel=1e-6))
            if error[s] is not None:
                assert row.relative_error == pytest.approx(error[s] / np.median(list(error.values())), rel=1e-6)


def test_many_probes_of_few_samples_need_no_square_matrix(monkeypatch):
    sizes = []

    def noted(slope, curvature, step=model.probe_step):
        sizes.append(curvature.size)
        return step(slope, curvature)
    monkeypatch.setattr(model, "probe_step", noted)
    rng = np.random.default_rng(3)
    sample, probe = np.repeat(np.arange(4), 500), np.tile(np.arange(500), 4)
    effect, error = model.fit(sample, probe, sample / 3 + rng.normal(size=500)[probe] + rng.normal(size=2000) / 10)
    assert max(sizes) == 16 and np.ptp(effect - np.arange(4) / 3) < 0.05 and (error < 0.01).all()


def test_groups_of_samples_without_common_probes():
    """Samples in groups get errors; where the fit is exact there are none, and both ways to solve it give the same effects."""
    rng = np.random.default_rng(4)
    sample = np.concatenate([np.repeat([0, 1, 2], 9), np.repeat([3, 4], 6)])
    probe = np.concatenate([np.tile(np.arange(9), 3), np.tile(np.arange(9, 15), 2)])
    for noise in (0.3, 0.0):
        y = sample + probe / 7 + noise * rng.normal(size=len(sample))
        effect, error = model.fit(sample, probe, y)
        many = np.arange(20)  # samples of a group of their own, so that probes are fewer
        other = model.fit(np.append(sample, 5 + many), np.append(probe, np.full(20, 15)), np.append(y, many + 0.0))
        if noise:
            assert np.isfinite(error).all()
        else:
            assert effect == pytest.approx(other[0][:5]) and np.isnan(error).all() and np.isnan(other[1]).all()
