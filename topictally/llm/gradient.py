"""Gradient ascent with adaptive rates, for the small models that are fitted on one machine."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def ascend(width: int, gradient: Callable[[np.ndarray], np.ndarray], steps: int, rate: float = 0.1, ridge: float = 1e-3) -> np.ndarray:
    """Parameters after ``steps`` steps up the gradient of a mean log likelihood, from zero, held small by ``ridge``."""
    value, mean, square = np.zeros(width), np.zeros(width), np.zeros(width)
    for step in range(1, steps + 1):
        slope = gradient(value) - ridge * value
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        value = value + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return value
