"""Full-batch gradient descent with a step size per parameter."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimise(
    gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 250, rate: float = 0.1
) -> np.ndarray:
    """Follow ``gradient`` downhill from ``start`` (Adam); steps shrink to nothing at the end."""
    at = start.astype(np.float32)
    mean, spread = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        slope = gradient(at)
        mean += 0.1 * (slope - mean)
        spread += 0.01 * (slope**2 - spread)
        size = rate * (1 - step / (steps + 1))
        at = at - size * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return at
