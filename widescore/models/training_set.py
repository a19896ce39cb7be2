"""Training sets that exclude a held-out fold, with preprocessing fitted on the training rows only."""

import operator
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from widescore.errors import CannotFitError
from widescore.models.recipes import Inputs
from widescore.operators.features import FeatureTable
from widescore.operators.moments import compute_fold_moments
from widescore.operators.scaling import Projection, ScaledData
from widescore.operators.screening import screen_excluding_folds
from widescore.operators.splits import ClassSizes, by_label


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """The rows outside fold ``held_out``, or all rows if that is None, transformed by ``projection``.

    ``covariance`` covers the inputs followed by the label, and is None if the table is too wide to precompute it.
    ``variances`` gives a solver the scale of each input, and is 1 for components.
    """

    held_out: int | None
    classes: ClassSizes
    projection: Projection
    covariance: np.ndarray | None
    variances: np.ndarray

    @property
    def n_rows(self) -> int:
        return sum(self.classes)

    @property
    def n_inputs(self) -> int:
        return self.projection.n_outputs

    def weights(self, balanced: bool) -> tuple[float, float]:
        """Return the class weights, indexed by label."""
        return self.classes.balanced_weights() if balanced else (1.0, 1.0)

    def vectors(self, table: FeatureTable, balanced: bool) -> DataFrame:
        """Return the training rows in MLlib format: ``id``, ``label``, ``weight`` and a ``features`` vector."""
        return table.outside(self.held_out).rows.select(
            "id",
            col("label").cast("double"),
            by_label(*self.weights(balanced)).alias("weight"),
            array_to_vector(self.projection.column(table.width)).alias("features"),
        )


TrainingSetRequest = tuple[Inputs, int | None]


def prepare_training_sets(
    table: FeatureTable, requests: Iterable[TrainingSetRequest]
) -> dict[TrainingSetRequest, TrainingSet]:
    """Fit preprocessing for each (inputs, held-out fold) request. All share one pass, plus one for screening."""
    requests = list(dict.fromkeys(requests))
    moments_by_fold = compute_fold_moments(table, pairwise=True)
    screening_folds = list(
        dict.fromkeys(
            held_out for inputs, held_out in requests if inputs.screen is not None
        )
    )
    screens = (
        dict(zip(screening_folds, screen_excluding_folds(table, screening_folds)))
        if screening_folds
        else {}
    )

    def build_scaled_data(inputs: Inputs, held_out: int | None) -> ScaledData:
        fold_moments = [
            moments for fold, moments in moments_by_fold.items() if fold != held_out
        ]
        if not fold_moments:
            raise CannotFitError("A class is absent: no row is left to fit on")
        train_moments = reduce(operator.add, fold_moments)
        train_moments.classes.require_both()
        names = set(table.names if inputs.features is None else inputs.features)
        if inputs.screen is not None:
            names &= set(screens[held_out].passing(inputs.screen))
        if not names:
            raise CannotFitError(f"No feature is kept by {inputs}")
        return ScaledData.from_moments(
            table,
            held_out,
            train_moments,
            table.space.positions(names),
            inputs.standardize,
        )

    training_sets, request_groups = {}, {}
    for request in requests:
        request_groups.setdefault(_with_components(request[0], 0), []).append(request)
    for base_inputs, group in request_groups.items():
        scaled_by_fold = {
            held_out: build_scaled_data(base_inputs, held_out)
            for held_out in dict.fromkeys(fold for _, fold in group)
        }
        component_counts = [
            getattr(inputs.reducer, "n_components", None) for inputs, _ in group
        ]
        reducer = _with_components(
            base_inputs, max(n_components or 0 for n_components in component_counts)
        ).reducer
        rotations = (
            dict(zip(scaled_by_fold, reducer.rotations(list(scaled_by_fold.values()))))
            if reducer
            else {}
        )
        for (inputs, held_out), n_components in zip(group, component_counts):
            data = scaled_by_fold[held_out]
            rotation = rotations[held_out][:, :n_components] if reducer else None
            projection = data.scaler.rotated(rotation)
            covariance = _input_covariance(data, rotation)
            variances = (
                data.variances() if rotation is None else np.ones(projection.n_outputs)
            )
            training_sets[inputs, held_out] = TrainingSet(
                held_out, data.moments.classes, projection, covariance, variances
            )
    return training_sets


def _with_components(inputs: Inputs, n_components: int) -> Inputs:
    """Set the reducer's component count. Components are nested, so inputs differing only in count share one fit."""
    if hasattr(inputs.reducer, "n_components"):
        return replace(
            inputs, reducer=replace(inputs.reducer, n_components=n_components)
        )
    return inputs


def _input_covariance(
    data: ScaledData, rotation: np.ndarray | None
) -> np.ndarray | None:
    if data.moments.products is None:
        return None
    if rotation is None:
        return data.covariance()
    augmented_rotation = np.pad(rotation, (0, 1))
    augmented_rotation[-1, -1] = 1.0
    return augmented_rotation.T @ data.covariance() @ augmented_rotation
