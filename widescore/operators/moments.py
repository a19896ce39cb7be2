"""Feature means, standard deviations and covariances, used to fit scaling, PCA and PLS.

Moments of disjoint row sets can be merged exactly (Chan, Golub and LeVeque, 1979), so a single pass
that computes them per fold is enough for every fit in a cross-validation.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql.functions import lit

from widescore.errors import CannotFitError
from widescore.operators.splits import ClassSizes
from widescore.plans.matrix import Matrix, summarize

# Up to this width a task can hold a covariance matrix for every fold at once.
MAX_ONE_PASS_WIDTH = 1024
STRIP_HEIGHT = 128


@dataclass(frozen=True)
class Moments:
    """Summary statistics of the features and the label. The label is an extra, final entry on every axis.

    ``squares`` and ``products`` are the mean-centred sums of squares and cross-products. ``products`` is optional.
    """

    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    squares: np.ndarray
    products: np.ndarray | None

    @classmethod
    def of(cls, columns: np.ndarray, pairwise: bool) -> Self:
        mean = columns.mean(axis=0)
        centred = columns - mean
        squares = np.einsum("ij,ij->j", centred, centred)
        products = centred.T @ centred if pairwise else None
        return cls(
            len(columns),
            mean,
            columns.min(axis=0),
            columns.max(axis=0),
            squares,
            products,
        )

    def __add__(self, other: Self) -> Self:
        count = self.count + other.count
        delta = other.mean - self.mean
        weight = self.count * other.count / count
        return type(self)(
            count,
            self.mean + delta * (other.count / count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.squares + other.squares + weight * delta**2,
            (
                None
                if self.products is None
                else self.products + other.products + weight * np.outer(delta, delta)
            ),
        )

    @property
    def varying(self) -> np.ndarray:
        """Boolean mask of non-constant features. Unlike a variance check, this is unaffected by rounding error."""
        return self.low[:-1] < self.high[:-1]

    @property
    def classes(self) -> ClassSizes:
        cases = round(self.mean[-1] * self.count)
        return ClassSizes(self.count - cases, cases)

    def keep(self, positions: Sequence[int]) -> Self:
        """Return the moments of the features at ``positions`` and of the label."""
        idx = [*positions, -1]
        products = None if self.products is None else self.products[np.ix_(idx, idx)]
        return type(self)(
            self.count,
            self.mean[idx],
            self.low[idx],
            self.high[idx],
            self.squares[idx],
            products,
        )


def compute_fold_moments(matrix: Matrix, pairwise: bool = False) -> dict[int, Moments]:
    """Compute the moments of each non-empty ``fold`` in one pass. ``pairwise`` is ignored for wide matrices."""
    pairwise = pairwise and matrix.width <= MAX_ONE_PASS_WIDTH

    # Pass moments between tasks as plain dictionaries so they can be deserialized without this package.
    def aggregate_by_fold(
        features: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> Iterator[tuple[int, dict]]:
        columns = np.column_stack([features, labels])
        for fold in np.unique(folds):
            yield fold, vars(Moments.of(columns[folds == fold], pairwise))

    def merge(left: dict, right: dict) -> dict:
        return vars(Moments(**left) + Moments(**right))

    summary_size = 8 * matrix.width * (matrix.width if pairwise else 4)
    merged = summarize(
        matrix, aggregate_by_fold, "label", "fold", numbers=summary_size, merge=merge
    )
    return {fold: Moments(**fields) for fold, fields in sorted(merged.items())}


def moments(matrix: Matrix, pairwise: bool = False) -> Moments:
    """Compute the moments of all rows in one pass."""
    fold_moments = compute_fold_moments(
        replace(matrix, rows=matrix.rows.withColumn("fold", lit(0))), pairwise
    )
    if not fold_moments:
        raise CannotFitError("No training row is usable")
    return fold_moments[0]


def compute_centred_products(matrix: Matrix, mean: np.ndarray) -> np.ndarray:
    """Compute ``products`` in a separate pass, for wide matrices whose moments omit it."""

    def compute_products(
        features: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        return compute_gram_strips(np.column_stack([features, labels]) - mean)

    return assemble_gram_matrix(
        summarize(matrix, compute_products, "label", numbers=len(mean) ** 2 // 2),
        len(mean),
    )


def compute_gram_strips(columns: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the upper triangle of ``columns.T @ columns`` in row strips that separate tasks can sum in parallel."""
    for start in range(0, columns.shape[1], STRIP_HEIGHT):
        yield start, columns[:, start : start + STRIP_HEIGHT].T @ columns[:, start:]


def assemble_gram_matrix(strips: dict[int, np.ndarray], size: int) -> np.ndarray:
    """Assemble the full symmetric matrix from the output of ``compute_gram_strips``."""
    gram = np.zeros((size, size))
    for start, strip in strips.items():
        gram[start : start + len(strip), start:] = strip
        gram[start:, start : start + len(strip)] = strip.T
    return gram
