"""Special functions not provided by NumPy."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities. Results stay within [0, 1] even for extreme inputs."""
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-log_odds))


def digamma(values: np.ndarray | float) -> np.ndarray:
    """Compute the digamma function for values >= 1, accurate to about 1e-13.

    The recurrence relation shifts the argument into the range where the asymptotic series is accurate.
    """
    values = np.asarray(values, dtype=float)
    n_steps = 12
    shifted = values + n_steps
    inv_square = shifted**-2
    series = inv_square * (
        1 / 12 - inv_square * (1 / 120 - inv_square * (1 / 252 - inv_square / 240))
    )
    return (
        np.log(shifted)
        - 0.5 / shifted
        - series
        - sum(1.0 / (values + step) for step in range(n_steps))
    )
