"""Partial least squares: components chosen for their covariance with the label rather than their variance."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from widescore.operators.scaling import ScaledData


@dataclass(frozen=True)
class Pls:
    """Project onto up to ``n_components`` partial-least-squares components.

    With a single response, the components depend only on the covariances (Dayal and MacGregor, 1997),
    so the rows are read once instead of being deflated for each component. Extraction stops when the
    residual covariance with the label falls below ``tolerance`` times its initial norm. As is standard
    for PLS, the scores correspond to features scaled by their sample standard deviation.

    The components depend on the label, so they must be fitted within each fold to avoid leakage.
    """

    n_components: int = 100
    tolerance: float = 1e-6

    def rotations(self, datasets: Sequence[ScaledData]) -> list[np.ndarray]:
        return [self._rotation(data) for data in datasets]

    def _rotation(self, data: ScaledData) -> np.ndarray:
        covariance = data.covariance()
        cov_xx = covariance[:-1, :-1]
        cov_xy = covariance[:-1, -1]
        min_norm = self.tolerance * np.linalg.norm(cov_xy)
        rotation = loadings = np.empty((data.width, 0))
        for _ in range(min(self.n_components, data.width)):
            norm = np.linalg.norm(cov_xy)
            if norm == 0 or norm < min_norm:
                break
            weights = cov_xy / norm
            direction = weights - rotation @ (loadings.T @ weights)
            cov_x_score = cov_xx @ direction
            loading = cov_x_score / (direction @ cov_x_score)
            cov_xy = cov_xy - loading * (direction @ cov_xy)
            rotation = np.column_stack([rotation, direction])
            loadings = np.column_stack([loadings, loading])
        return rotation * np.sqrt(1 - 1 / data.moments.count)
