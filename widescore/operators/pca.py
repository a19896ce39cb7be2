"""Principal component analysis: explained variance and reducers that project onto the components.

Spark aggregates the cross-products over all rows. Only the resulting matrix, whose size is bounded by
the number of features regardless of the sample count, is decomposed on the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from widescore.functions.arrays import iter_blocks, to_lists, to_matrix
from widescore.operators.moments import assemble_gram_matrix, compute_gram_strips
from widescore.operators.scaling import ScaledData, fit_scaler
from widescore.plans.matrix import Matrix, summarize
from widescore.session import create_local_dataframe

# Components with an explained variance ratio below this are treated as rounding noise.
MIN_VARIANCE_RATIO = 1e-12
VARIANCE_TARGETS = (80, 85, 90, 95)
TRANSPOSED_TASK_CELLS = 4_000_000


@dataclass(frozen=True)
class Spectrum:
    """Explained variance ratios of the principal components, in descending order."""

    ratios: np.ndarray

    @classmethod
    def of(cls, variances: np.ndarray) -> Self:
        if not variances.any():
            return cls(np.empty(0))
        ratios = np.sort(variances)[::-1] / variances.sum()
        return cls(np.where(ratios < MIN_VARIANCE_RATIO, 0.0, ratios))

    @property
    def cumulative_pct(self) -> np.ndarray:
        return np.minimum(100.0, 100 * np.cumsum(self.ratios))

    def explained_pct(self, n_components: int) -> float:
        """Return the cumulative percentage of variance explained by the top ``n_components`` components."""
        return float(self.cumulative_pct[:n_components].max(initial=0.0))

    def components_for(self, target_pct: float) -> int:
        """Return the minimum number of components that explain at least ``target_pct`` percent of the variance."""
        return min(
            int(np.searchsorted(self.cumulative_pct, target_pct)) + 1,
            int(np.count_nonzero(self.ratios)),
        )

    def frame(self, spark: SparkSession, step: int = 1) -> DataFrame:
        """Return one row for every ``step``-th component, starting at component 1."""
        rows = list(
            zip(range(1, len(self.ratios) + 1), self.ratios, self.cumulative_pct)
        )
        return create_local_dataframe(
            spark, rows[::step], "component int, ratio double, cumulative_pct double"
        )

    def targets_frame(
        self, spark: SparkSession, targets: Sequence[int] = VARIANCE_TARGETS
    ) -> DataFrame:
        """Return one row per target percentage, with the number of components needed and their explained variance."""
        counts = {target: self.components_for(target) for target in targets}
        rows = (
            (target, count, self.explained_pct(count))
            for target, count in counts.items()
            if count
        )
        return create_local_dataframe(
            spark, rows, "target_pct int, n_components int, cumulative_pct double"
        )


@dataclass(frozen=True)
class Pca:
    """Project onto the top ``n_components`` exact principal components, or all of them if there are fewer."""

    n_components: int

    def rotations(self, datasets: Sequence[ScaledData]) -> list[np.ndarray]:
        return [
            components[:, : self.n_components].copy()
            for _, components in map(decompose, datasets)
        ]


@dataclass(frozen=True)
class PcaByVariance:
    """Project onto the fewest exact principal components that explain ``target_pct`` percent of the variance."""

    target_pct: float = 95

    def rotations(self, datasets: Sequence[ScaledData]) -> list[np.ndarray]:
        decomposed = map(decompose, datasets)
        return [
            components[:, : pca_spectrum.components_for(self.target_pct)].copy()
            for pca_spectrum, components in decomposed
        ]


def spectrum(matrix: Matrix, standardize: bool = True) -> Spectrum:
    """Compute the exact spectrum, with min(row count, feature count) components.

    The spectrum is empty if all features are constant.
    """
    if not matrix.height:
        return Spectrum(np.empty(0))
    data = fit_scaler(matrix, standardize, pairwise=True)
    products = (
        _compute_gram_matrix(data)
        if _should_use_gram_matrix(data)
        else data.covariance()[:-1, :-1]
    )
    return Spectrum(
        Spectrum.of(np.linalg.eigvalsh(products)).ratios[: data.moments.count]
    )


def decompose(data: ScaledData) -> tuple[Spectrum, np.ndarray]:
    """Return the spectrum and the non-negligible components as columns. Constant features get exactly zero loadings."""
    if _should_use_gram_matrix(data):
        return _decompose_via_gram_matrix(data)
    varying = np.flatnonzero(data.moments.varying)
    eigenvalues, eigenvectors = np.linalg.eigh(
        data.covariance()[np.ix_(varying, varying)]
    )
    pca_spectrum = Spectrum.of(eigenvalues)
    components = np.zeros((data.width, np.count_nonzero(pca_spectrum.ratios)))
    components[varying] = normalize_signs(
        eigenvectors[:, ::-1][:, : components.shape[1]]
    )
    return pca_spectrum, components


def normalize_signs(components: np.ndarray) -> np.ndarray:
    """Make each component's largest-magnitude loading positive. For ties within rounding error, use the first."""
    if not components.size:
        return components
    magnitudes = np.abs(components)
    max_idx = np.argmax(magnitudes >= magnitudes.max(axis=0) - 1e-10, axis=0)
    return components * np.sign(components[max_idx, np.arange(components.shape[1])])


def _should_use_gram_matrix(data: ScaledData) -> bool:
    """Return whether the components are cheaper to compute from the sample Gram matrix than from the covariance."""
    return data.moments.products is None and data.moments.count < data.width


def _decompose_via_gram_matrix(data: ScaledData) -> tuple[Spectrum, np.ndarray]:
    """Compute each component as a weighted sum of the scaled rows, using an eigenvector of Z Z' as the weights."""
    eigenvalues, eigenvectors = np.linalg.eigh(_compute_gram_matrix(data))
    pca_spectrum = Spectrum.of(eigenvalues)
    train = data.source.outside(data.held_out)
    scaler = data.scaler
    weights = eigenvectors[:, ::-1][:, : np.count_nonzero(pca_spectrum.ratios)]
    string_id = col("id").cast("string")
    sorted_ids = np.sort(train.rows.select(string_id).toArrow()[0].to_numpy())

    def compute_weighted_sums(
        features: np.ndarray, ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        yield 0, scaler(features).T @ weights[sorted_ids.searchsorted(ids)]

    components = summarize(
        train, compute_weighted_sums, string_id, numbers=data.width * weights.shape[1]
    )[0]
    return pca_spectrum, normalize_signs(
        components / np.linalg.norm(components, axis=0)
    )


def _compute_gram_matrix(data: ScaledData) -> np.ndarray:
    """Z Z' for fewer people than features: it has the non-zero eigenvalues of Z'Z and is the smaller matrix.

    The table is transposed by a shuffle of column slabs, whose height is bounded by the number of features.
    """
    scaler = data.scaler
    width = data.source.width
    height = data.moments.count
    slab_width = max(1, min(width // 8, TRANSPOSED_TASK_CELLS // height))

    def split_into_slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, width):
            scaled = scaler(to_matrix(block["features"], width))
            ids = block["id"].combine_chunks()
            for start in range(0, scaled.shape[1], slab_width):
                cells = to_lists(scaled[:, start : start + slab_width])
                yield pa.record_batch(
                    {"slab": pa.repeat(start, len(ids)), "id": ids, "cells": cells}
                )

    def transpose(slab: pa.Table) -> pa.Table:
        cells = slab.sort_by("id")["cells"]
        return pa.table({"features": to_lists(to_matrix(cells, len(cells[0])).T)})

    train_df = data.source.outside(data.held_out).rows.select(
        col("id").cast("string"), "features"
    )
    slabs = train_df.mapInArrow(
        split_into_slabs, "slab long, id string, cells array<double>"
    ).groupBy("slab")
    n_tasks = math.ceil(height * width / TRANSPOSED_TASK_CELLS)
    transposed = Matrix(
        slabs.applyInArrow(transpose, "features array<double>").coalesce(n_tasks),
        height,
        width,
        n_tasks,
    )
    return assemble_gram_matrix(
        summarize(transposed, compute_gram_strips, numbers=height**2 // 2), height
    )
