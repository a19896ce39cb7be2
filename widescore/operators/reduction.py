"""Fit dimensionality reduction on a full table and report component loadings and scores."""

from collections.abc import Iterator, Mapping, Sequence
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nanvl, posexplode

from widescore.operators.auc import column_aucs
from widescore.operators.features import FeatureTable
from widescore.operators.pca import decompose
from widescore.operators.scaling import Projection, ScaledData, fit_scaler
from widescore.plans.matrix import batch_by_pass, summarize
from widescore.session import checkpointed, create_local_dataframe


class Reducer(Protocol):
    """Interface for dimensionality reduction on scaled features, implemented by ``Pca`` and ``Pls``."""

    def rotations(self, datasets: Sequence[ScaledData]) -> list[np.ndarray]:
        """Return a (features x components) rotation matrix for each dataset. All must share one source table."""


def fit_components(table: FeatureTable, reducer: Reducer) -> Projection:
    """Standardize the features of all rows and fit ``reducer`` on them."""
    data = fit_scaler(table, pairwise=True)
    return data.scaler.rotated(reducer.rotations([data])[0])


def component_loadings(table: FeatureTable, reducer: Reducer) -> DataFrame:
    """Return one loading per ``component`` (1-based) and feature. An empty table has no components."""
    components = fit_components(table, reducer).rotation.T if table.height else []
    rows = (
        (component, name, loading)
        for component, loadings in enumerate(components, start=1)
        for name, loading in zip(table.names, loadings)
    )
    return create_local_dataframe(
        table.spark, rows, "component int, feature string, loading double"
    )


def component_scores(table: FeatureTable, reducer: Reducer) -> DataFrame:
    """Return one ``score`` per ``id`` and ``component`` (1-based)."""
    scores = (
        fit_components(table, reducer).column(table.width)
        if table.height
        else col("features")
    )
    projected_df = checkpointed(table.rows.select("id", scores.alias("scores")))
    exploded_df = projected_df.select(
        "id", posexplode("scores").alias("component", "score")
    )
    return exploded_df.withColumn("component", col("component") + 1)


def separability(table: FeatureTable, target_pct: float = 95) -> DataFrame:
    """Return the explained variance ratio and AUC of each exact PCA component, up to ``target_pct`` of the variance.

    A component's sign is arbitrary, so the AUC is reported as max(AUC, 1 - AUC). It is null if a class is absent.
    """
    rows = []
    if table.height:
        data = fit_scaler(table, pairwise=True)
        spectrum, components = decompose(data)
        if n_components := spectrum.components_for(target_pct):
            scores = data.scaler.rotated(components[:, :n_components].copy()).column(
                table.width
            )
            with table.with_features(scores, n_components).cached() as projected:
                aucs = column_aucs(projected)
            rows = zip(
                range(1, n_components + 1), spectrum.ratios, np.maximum(aucs, 1 - aucs)
            )
    result_df = create_local_dataframe(
        table.spark, rows, "component int, ratio double, auc double"
    )
    return result_df.withColumn("auc", nanvl("auc", lit(None)))


def explained_variance_percentages(
    table: FeatureTable, held_out: Mapping[Projection, int | None]
) -> dict[Projection, float]:
    """Return the percentage of scaled variance each orthonormal projection explains, excluding its held-out fold."""
    batches = batch_by_pass(held_out.items(), lambda trial: trial[0].n_loadings)
    return {
        projection: pct
        for trials in batches
        for projection, pct in _compute_explained_variance(table, trials).items()
    }


def _compute_explained_variance(
    table: FeatureTable, trials: Sequence[tuple[Projection, int | None]]
) -> dict[Projection, float]:
    def sum_squares(
        features: np.ndarray, folds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        for idx, (projection, fold) in enumerate(trials):
            scaled = projection.rotated(None)(features[folds != fold])
            yield idx, np.array(
                [np.square(scaled @ projection.rotation).sum(), np.square(scaled).sum()]
            )

    sums = summarize(table, sum_squares, "fold", numbers=2 * len(trials))
    return {
        trials[idx][0]: 100 * min(explained / total, 1) if total else 100.0
        for idx, (explained, total) in sums.items()
    }
