"""The standard normal distribution and even normal samples on NumPy arrays."""

from __future__ import annotations

from functools import lru_cache
from statistics import NormalDist

import numpy as np

from lossweave.functions.numeric import ERFC_COEFFS

STRATA = 1 << 14


def upper_tail(z: np.ndarray) -> np.ndarray:
    """1 - Phi(z), with a relative error below 1.2e-7 in either tail."""
    x = np.abs(z) * np.sqrt(0.5)
    t = 1.0 / (1.0 + 0.5 * x)
    poly = np.full_like(t, ERFC_COEFFS[-1])
    for coeff in reversed(ERFC_COEFFS[:-1]):
        poly *= t
        poly += coeff
    tail = 0.5 * t * np.exp(poly - x * x)
    return np.where(z < 0, 1.0 - tail, tail)


@lru_cache(maxsize=1)
def _strata() -> np.ndarray:
    inverse = NormalDist().inv_cdf
    return np.array([inverse((k + 0.5) / STRATA) for k in range(STRATA)])


def even_normals(rows: int, columns: int, seed: int) -> np.ndarray:
    """Normal points that fill the space more evenly than independent ones.

    An additive recurrence on the powers of the root of x^(columns + 1) = x + 1, from a random start.
    Any run of consecutive rows is spread evenly, too.
    """
    root = 2.0
    for _ in range(60):
        root = (1.0 + root) ** (1.0 / (columns + 1))
    steps = root ** -np.arange(1.0, columns + 1)
    start = np.random.default_rng(seed).random(columns)
    points = (start + np.arange(rows)[:, None] * steps) % 1.0
    return _strata()[(points * STRATA).astype(int)]
