"""Tukey's median polish on one dense matrix (NumPy), used inside grouped Arrow tasks.

Rows are samples, columns are probe slots, NaN marks a missing cell.  Each
iteration sweeps columns first, then rows; each target stops on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def nanmedian(a: np.ndarray, axis=None):
    """Median skipping NaN, averaging the two middle values; NaN when nothing is left.

    One sort (NaN sorts last) and a gather: much cheaper than ``np.nanmedian``
    on the small matrices most targets have.
    """
    if axis is None:
        a = a.reshape(-1)
        axis = 0
    srt = np.sort(a, axis=axis)
    n = np.count_nonzero(~np.isnan(srt), axis=axis)
    lo = np.expand_dims(np.maximum((n - 1) // 2, 0), axis)
    hi = np.expand_dims(np.maximum(n // 2, 0), axis)
    with np.errstate(invalid="ignore"):
        med = (np.take_along_axis(srt, lo, axis) + np.take_along_axis(srt, hi, axis)) / 2.0
    med = np.squeeze(med, axis=axis)
    return np.where(n > 0, med, np.nan)


def layout(samples: np.ndarray, probes: np.ndarray, values: np.ndarray, align: str = "position",
           n_samples: int | None = None):
    """Place one target's rows into a samples x slots matrix.

    ``samples`` holds labels, or integer codes 0..n_samples-1 when
    ``n_samples`` is given (then the matrix row of a sample is its code).
    ``align="position"``: within each sample, rows are numbered 0, 1, ... by
    probe, then value (missing last); the number is the column, so a sample
    lacking a probe shifts its later probes left.  ``align="probe"``: the column
    is (probe, copy), copy numbering a sample's rows of one probe by value.
    Returns (sample labels or codes, matrix, row index per input row, column
    index per input row, column keys).
    """
    if n_samples is None:
        labels, s_idx = np.unique(samples, return_inverse=True)
        s_idx = s_idx.reshape(-1)
    else:
        labels, s_idx = np.arange(n_samples), np.asarray(samples, dtype=np.int64)
    value_key = np.where(np.isnan(values), np.inf, values)
    nan_last = np.isnan(values)
    # sample, then probe, then value with missing values last
    order = np.lexsort((value_key, nan_last, probes, s_idx))
    n = len(values)
    pos = np.empty(n, dtype=np.int64)
    ss = s_idx[order]
    # position of each sorted row within its sample's run
    starts = np.r_[0, np.flatnonzero(ss[1:] != ss[:-1]) + 1]
    run_start = np.repeat(starts, np.diff(np.r_[starts, n]))
    pos[order] = np.arange(n) - run_start
    if align == "position":
        col = pos
        n_cols = int(col.max()) + 1 if n else 0
        keys = np.arange(n_cols, dtype=np.int64)
    elif align == "probe":
        pp = probes[order]
        grp = np.r_[True, (ss[1:] != ss[:-1]) | (pp[1:] != pp[:-1])]
        gstarts = np.flatnonzero(grp)
        copy_sorted = np.arange(n) - np.repeat(gstarts, np.diff(np.r_[gstarts, n]))
        copy = np.empty(n, dtype=np.int64)
        copy[order] = copy_sorted
        pair = np.stack([probes.astype(np.int64), copy], axis=1)
        uniq, col = np.unique(pair, axis=0, return_inverse=True)
        col = col.reshape(-1)
        n_cols = len(uniq)
        keys = np.arange(n_cols, dtype=np.int64)
    else:
        raise ValueError(f"align must be 'position' or 'probe', got {align!r}")
    mat = np.full((len(labels), n_cols), np.nan)
    mat[s_idx, col] = values
    return labels, mat, s_idx, col, keys


@dataclass
class StackFit:
    residuals: np.ndarray      # groups x samples x slots
    row_effects: np.ndarray    # groups x samples
    col_effects: np.ndarray    # groups x slots
    overall: np.ndarray        # per group
    iterations: np.ndarray     # per group
    converged: np.ndarray      # per group
    abs_residual: np.ndarray   # per group


def median_polish_stack(stack: np.ndarray, max_iterations: int = 10, eps: float = 0.01) -> StackFit:
    """Fit value = overall + row effect + column effect + residual to many matrices at once (groups x samples x slots).

    Columns and rows are swept by their medians in turn, and the median of the
    effects moves into the overall effect.  A fit stops when the sum of absolute
    residuals is 0 or changed by at most ``eps`` of itself.  Medians skip missing
    cells; an all-missing median is missing.

    Each matrix keeps its own stopping iteration: its state is frozen when its
    stop test first holds.  Padding a matrix with all-missing rows or columns
    does not change its fit, so matrices of different sizes can share a stack.
    """
    if not isinstance(max_iterations, (int, np.integer)) or isinstance(max_iterations, bool) or max_iterations < 1:
        raise ValueError("max_iterations must be an integer of at least 1")
    r = np.array(stack, dtype=np.float64, copy=True)
    g, n_rows, n_cols = r.shape
    row_eff, col_eff = np.zeros((g, n_rows)), np.zeros((g, n_cols))
    overall, previous = np.zeros(g), np.zeros(g)
    done = np.zeros(g, dtype=bool)
    out = StackFit(np.empty_like(r), np.empty_like(row_eff), np.empty_like(col_eff), np.zeros(g),
                   np.full(g, max_iterations, dtype=np.int64), np.zeros(g, dtype=bool), np.zeros(g))
    with np.errstate(invalid="ignore"):
        for it in range(1, max_iterations + 1):
            cm = nanmedian(r, axis=1) if n_rows else np.full((g, n_cols), np.nan)
            r -= cm[:, np.newaxis, :]
            col_eff = col_eff + cm
            d = nanmedian(row_eff, axis=1) if n_rows else np.full(g, np.nan)
            row_eff = row_eff - d[:, np.newaxis]
            overall = overall + d
            rm = nanmedian(r, axis=2) if n_cols else np.full((g, n_rows), np.nan)
            r -= rm[:, :, np.newaxis]
            row_eff = row_eff + rm
            d = nanmedian(col_eff, axis=1) if n_cols else np.full(g, np.nan)
            col_eff = col_eff - d[:, np.newaxis]
            overall = overall + d
            s = np.nansum(np.abs(r), axis=(1, 2))
            stop = ((s == 0) | (np.abs(s - previous) <= eps * s)) & ~done
            last = it == max_iterations
            take = stop | (~done & last)
            if take.any():
                out.residuals[take] = r[take]
                out.row_effects[take] = row_eff[take]
                out.col_effects[take] = col_eff[take]
                out.overall[take] = overall[take]
                out.iterations[take] = it
                out.converged[stop] = True
                out.abs_residual[take] = s[take]
            done |= stop
            previous = s
            if done.all():
                break
    return out
