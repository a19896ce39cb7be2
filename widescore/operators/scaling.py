"""Standardize features using statistics computed on training rows only."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, posexplode, when

from widescore.cohort import Cohort
from widescore.functions.arrays import map_lists
from widescore.functions.columns import (
    array_literal,
    is_in_set,
    is_finite,
    name_at,
    select_elements,
)
from widescore.operators.encoding import FeatureSpace
from widescore.operators.moments import Moments, compute_centred_products, moments
from widescore.plans.matrix import Matrix


@dataclass(frozen=True, eq=False)
class Projection:
    """A fitted transform from features to model inputs: select, centre, scale and optionally rotate."""

    positions: np.ndarray
    center: np.ndarray
    spread: np.ndarray
    rotation: np.ndarray | None = None

    @property
    def n_outputs(self) -> int:
        return len(self.positions) if self.rotation is None else self.rotation.shape[1]

    @property
    def n_loadings(self) -> int:
        return 0 if self.rotation is None else self.rotation.size

    def __call__(self, features: np.ndarray) -> np.ndarray:
        selected = (
            features
            if len(self.positions) == features.shape[1]
            else features.take(self.positions, axis=1)
        )
        if self.rotation is None and not self.center.any() and (self.spread == 1).all():
            return selected
        scaled = selected - self.center
        scaled /= self.spread
        return scaled if self.rotation is None else scaled @ self.rotation

    def rotated(self, rotation: np.ndarray) -> Self:
        return replace(self, rotation=rotation)

    def column(self, width: int) -> Column:
        """Return an expression that applies the projection to a ``features`` array column of length ``width``."""
        return map_lists(self, "features", width)


def precompute_projections(
    matrix: Matrix, projections: Sequence[Projection]
) -> tuple[Matrix, dict[Projection, Projection]]:
    """Return the concatenated outputs of ``projections`` and, for each one, a selector for its output columns."""
    selectors, width = {}, 0
    for projection in projections:
        n_outputs = projection.n_outputs
        selectors[projection] = Projection(
            width + np.arange(n_outputs), np.zeros(n_outputs), np.ones(n_outputs)
        )
        width += n_outputs
    outputs = map_lists(
        lambda block: np.hstack([project(block) for project in projections]),
        "features",
        matrix.width,
    )
    return matrix.with_features(outputs, width), selectors


@dataclass(frozen=True)
class ScaledData:
    """Training data for a reducer: the rows of ``source`` excluding fold ``held_out``, with their moments and scaler.

    ``moments`` and ``scaler`` cover only the selected features, while ``source`` contains all features.
    """

    source: Matrix
    held_out: int | None
    moments: Moments
    scaler: Projection

    @classmethod
    def from_moments(
        cls,
        source: Matrix,
        held_out: int | None,
        stats: Moments,
        positions: Sequence[int],
        standardize: bool,
    ) -> Self:
        """Centre the features and, if ``standardize`` is set, divide by their population standard deviation.

        A constant feature is centred on its own value and divided by 1, so it becomes exactly 0.
        """
        stats = stats if len(positions) == source.width else stats.keep(positions)
        center = np.where(stats.varying, stats.mean[:-1], stats.low[:-1])
        stddev = np.sqrt(stats.squares[:-1] / stats.count)
        scale = np.where(stats.varying & (stddev > 0) & standardize, stddev, 1.0)
        return cls(
            source, held_out, stats, Projection(np.array(positions, int), center, scale)
        )

    @property
    def width(self) -> int:
        return self.scaler.n_outputs

    def variances(self) -> np.ndarray:
        return self.moments.squares[:-1] / self.moments.count / self.scaler.spread**2

    def covariance(self) -> np.ndarray:
        """Return the population covariance matrix of the scaled features, with the label in the last row and column."""
        products = self.moments.products
        if products is None:
            train = self.source.outside(self.held_out)
            if self.width < train.width:
                train = train.with_features(
                    select_elements("features", self.scaler.positions), self.width
                )
            products = compute_centred_products(train, self.moments.mean)
        factor = np.append(self.moments.varying / self.scaler.spread, 1.0)
        covariance = products * factor
        covariance *= factor[:, None] / self.moments.count
        return covariance


def fit_scaler(
    matrix: Matrix, standardize: bool = True, pairwise: bool = False
) -> ScaledData:
    """Fit a scaler on all rows. Set ``pairwise`` if the covariance will be needed, to compute its moments up front."""
    return ScaledData.from_moments(
        matrix, None, moments(matrix, pairwise), range(matrix.width), standardize
    )


def compute_z_scores(
    cohort: Cohort, space: FeatureSpace, scaler: Projection
) -> DataFrame:
    """Standardize a cohort with the training means (``scaler.center``) and standard deviations (``scaler.spread``).

    Returns one row per feature and sample with a known ancestry; ``z`` is null for non-finite values.
    """
    samples_df = (
        cohort.with_scores(space.scores)
        .where(is_in_set("ancestry", space.levels))
        .people()
    )
    center, scale = (
        get(array_literal(values, "double"), "pos")
        for values in (scaler.center, scaler.spread)
    )
    z = when(is_finite("col"), (col("col") - center) / scale)
    exploded_df = samples_df.select("id", posexplode(space.features()))
    return exploded_df.select(
        "id", name_at(space.names, "pos").alias("feature"), z.alias("z")
    )
