"""Word hashes and windows of words, computed in bulk with NumPy inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words; ``bytes.split`` cuts at exactly the six separators."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    column = np.empty(len(words), dtype=object)
    column[:] = words
    return pd.util.hash_array(column, categorize=False)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every window of ``size`` consecutive words, in order."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:n].copy()
    for k in range(1, size):
        total *= MULTIPLIER
        total += words[k:k + n]
    return mixed(total)


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct window hashes; a text of fewer words is one shingle, an empty one has none."""
    words = word_hashes(text)
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words
