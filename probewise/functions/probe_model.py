"""Robust two-way fit of log2 intensities: a sample effect plus a probe effect, with standard errors.

The fit minimises the sum of u - ln(1 + u), u = |residual| / (TUNING * scale).
For given probe effects each sample's effect follows from its own rows alone, so
only the probe effects are solved for: rows of any set of samples add a slope
and a curvature to them, and those of several sets can be summed.  Probe effects
sum to zero; where groups of samples share no probe, they do in each group.

The matrix of the unknowns grows with their square.  A target with fewer samples
than probes is therefore solved the other way round: each probe's effect follows
from its rows, and sample effects are solved for (``spread_and_means``, ``sample_results``).
"""

from __future__ import annotations

import numpy as np

TUNING = 1.3998
TOLERANCE = 1e-10
MAX_STEPS = 200


def _weights(residuals: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the residuals, and curvatures large enough that no step can overshoot."""
    w = 1 / (1 + np.abs(residuals) / (TUNING * scale))
    return w, np.maximum(w * w, w / 1.9)


def sample_effects(sample: np.ndarray, rest: np.ndarray, scale: float) -> np.ndarray:
    """The best effect of each sample (numbered from 0) for values ``rest`` without their probe effects."""
    effect = np.bincount(sample, rest) / np.bincount(sample)
    for _ in range(MAX_STEPS if np.isfinite(scale) else 0):
        r = rest - effect[sample]
        w, curve = _weights(r, scale)
        step = np.bincount(sample, w * r) / np.bincount(sample, curve)
        effect += step
        if np.abs(step).max() < TOLERANCE / 10:
            break
    return effect


def residuals(sample: np.ndarray, probe: np.ndarray, y: np.ndarray, probes: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    rest = y - probes[probe]
    effect = sample_effects(sample, rest, scale)
    return effect, rest - effect[sample]


def _reduced(sample: np.ndarray, probe: np.ndarray, weights: np.ndarray, n_probes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normal matrix of the probe effects once sample effects are solved for, each sample's weight and its probes' shares."""
    table = np.bincount(sample * n_probes + probe, weights, (sample.max() + 1) * n_probes).reshape(-1, n_probes)
    total = table.sum(axis=1)
    shares = table / total[:, None]
    matrix = -(table.T @ shares)
    matrix[np.diag_indices(n_probes)] += table.sum(axis=0)
    return matrix, total, shares


def slope_and_curvature(sample: np.ndarray, probe: np.ndarray, y: np.ndarray, probes: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """What the rows of some samples add to the step of the probe effects."""
    _, r = residuals(sample, probe, y, probes, scale)
    w, curve = _weights(r, scale)
    return np.bincount(probe, w * r, len(probes)), _reduced(sample, probe, curve, len(probes))[0]


def spread_and_matrix(sample: np.ndarray, probe: np.ndarray, y: np.ndarray, probes: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """What the rows of some samples add to the errors: weighted squares, rows and samples; and the weighted normal matrix."""
    _, r = residuals(sample, probe, y, probes, scale)
    w = _weights(r, scale)[0]
    return np.array([w @ (r * r), len(r), sample.max() + 1]), _reduced(sample, probe, w, len(probes))[0]


def _parts(matrix: np.ndarray) -> tuple[np.ndarray, int]:
    """Averages over probes that samples connect, as a matrix, and the number of such groups."""
    label, linked = np.arange(len(matrix)), matrix != 0
    np.fill_diagonal(linked, True)
    while True:
        least = np.where(linked, label[None, :], len(matrix)).min(axis=1)
        if np.array_equal(least, label):
            break
        label = least
    same = label[:, None] == label[None, :]
    return same / same.sum(axis=1), len(np.unique(label))


def probe_step(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    means, _ = _parts(curvature)
    size = np.trace(curvature) / len(slope) or 1.0
    step = np.linalg.solve(curvature + size * means, slope)
    return step - means @ step


def inverse(matrix: np.ndarray) -> tuple[np.ndarray, int]:
    """Inverse of the normal matrix where probe effects sum to zero, and the number of free probe effects."""
    means, groups = _parts(matrix)
    size = np.trace(matrix) / len(matrix) or 1.0
    return np.linalg.inv(matrix + size * means) - means / size, len(matrix) - groups


def sample_errors(sample: np.ndarray, probe: np.ndarray, y: np.ndarray, probes: np.ndarray, scale: float,
                  variance: float, inverted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Effect and standard error of each sample."""
    effect, r = residuals(sample, probe, y, probes, scale)
    _, total, shares = _reduced(sample, probe, _weights(r, scale)[0], len(probes))
    return effect, np.sqrt(variance * (1 / total + ((shares @ inverted) * shares).sum(axis=1)))


def spread_and_means(probe: np.ndarray, sample: np.ndarray, y: np.ndarray, samples: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """What the rows of some probes add to the results of a fit that was solved for sample effects.

    Sums over probes are kept by each probe's first sample, so that they can be told apart by groups later.
    """
    effect, r = residuals(probe, sample, y, samples, scale)
    w, n = _weights(r, scale)[0], len(samples)
    matrix, total, shares = _reduced(probe, sample, w, n)
    first = np.full(len(total), n)
    np.minimum.at(first, probe, sample)
    means = np.zeros((n, n))
    np.add.at(means, first, shares)
    sums = [np.bincount(first, x, n) for x in (effect, np.ones(len(total)), 1 / total)]
    return np.concatenate([[w @ (r * r), len(r), len(total)], *sums]), np.concatenate([matrix, means])


def sample_results(sums: np.ndarray, matrices: np.ndarray, samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Effect and standard error of each sample, from what ``spread_and_means`` returns for all probes."""
    (squares, rows, probes), (effects, count, spread) = sums[:3], sums[3:].reshape(3, -1)
    matrix, means = np.split(matrices, 2)
    same, (inverted, free) = _parts(matrix)[0] > 0, inverse(matrix)
    # Probe effects sum to zero, so their mean belongs to the sample effects, and adds to their errors.
    count = same @ count
    apart = np.eye(len(samples)) - same @ means / count[:, None]
    variance = ((apart @ inverted) * apart).sum(axis=1) + same @ spread / count ** 2
    spare = rows - probes - free
    return samples + same @ effects / count, np.sqrt((squares / spare if spare > 0 else np.nan) * variance)


def fit(sample: np.ndarray, probe: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Effect and standard error of each sample of one target; errors are NaN where the fit is exact."""
    few_samples = sample.max() < probe.max()
    own, solved = (probe, sample) if few_samples else (sample, probe)
    effects = probe_step(*slope_and_curvature(own, solved, y, np.zeros(solved.max() + 1), np.inf))
    effect, r = residuals(own, solved, y, effects, np.inf)
    scale = np.median(np.abs(r)) / 0.6745
    exact = scale < 1e-9
    for _ in range(0 if exact else MAX_STEPS):
        step = probe_step(*slope_and_curvature(own, solved, y, effects, scale))
        effects += step
        if np.abs(step).max() < TOLERANCE:
            break
    if few_samples:
        effect, error = sample_results(*spread_and_means(own, solved, y, effects, np.inf if exact else scale), effects)
        return effect, error * np.nan if exact else error
    none = np.full(len(effect), np.nan)
    if exact:
        return effect, none
    (squares, rows, samples), matrix = spread_and_matrix(sample, probe, y, effects, scale)
    inverted, free = inverse(matrix)
    if rows <= samples + free:
        return residuals(sample, probe, y, effects, scale)[0], none
    return sample_errors(sample, probe, y, effects, scale, squares / (rows - samples - free), inverted)
