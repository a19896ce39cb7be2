"""Fit recipes and evaluate them on held-out rows, running shared computation only once."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from widescore.functions.arrays import to_lists, to_matrix
from widescore.models.linear import fit_linear
from widescore.models.recipes import Boosting, Forest, Linear, Recipe
from widescore.models.risk_model import RiskModel
from widescore.models.training_set import TrainingSet, prepare_training_sets
from widescore.models.trees import fit_and_score, fit_ensemble, uses_binned_trainer
from widescore.operators.auc import subset_aucs
from widescore.operators.features import FeatureTable
from widescore.plans.matrix import Matrix
from widescore.session import map_concurrently

CONCURRENT_BATCHES = 4


class FitSpec(NamedTuple):
    """A recipe to fit and the fold to hold out, or None to train on all rows."""

    recipe: Recipe
    held_out: int | None = None


FitBatch = dict[FitSpec, TrainingSet]


@dataclass(frozen=True)
class Predictions:
    """Rows of ``id``, ``label``, ``fold`` and a ``features`` array of probabilities, indexed per fit by ``columns``.

    ``models`` contains only the fitted models that are small enough to retain.
    """

    table: FeatureTable
    rows: DataFrame
    columns: Mapping[FitSpec, int]
    models: Mapping[FitSpec, RiskModel]

    def of(self, spec: FitSpec) -> DataFrame:
        """Select ``id``, ``label``, ``fold`` and the ``probability`` from one fit's prediction column."""
        return self.rows.select(
            "id",
            "label",
            "fold",
            col("features")[self.columns[spec]].alias("probability"),
        )

    def fold_aucs(self) -> dict[FitSpec, np.ndarray]:
        """Compute the exact per-fold AUC of every fit's prediction column in a single shuffle."""
        if not self.columns:
            return {}
        n_columns = 1 + max(self.columns.values())
        with Matrix(
            self.rows, n_columns, self.table.height, self.table.partitions
        ).cached() as matrix:
            aucs = subset_aucs(
                matrix, col("fold"), np.eye(self.table.n_folds, dtype=bool)
            )
        return {spec: aucs[:, column] for spec, column in self.columns.items()}

    def held_out_aucs(self) -> dict[FitSpec, float]:
        return {
            spec: float(aucs[spec.held_out]) for spec, aucs in self.fold_aucs().items()
        }


def fit(table: FeatureTable, recipe: Recipe, held_out: int | None = None) -> RiskModel:
    """Fit one recipe."""
    return fit_all(table, [FitSpec(recipe, held_out)])[FitSpec(recipe, held_out)]


def fit_all(table: FeatureTable, specs: Iterable[FitSpec]) -> dict[FitSpec, RiskModel]:
    """Fit several recipes and return all the models."""
    return _run_in_batches(table, specs, lambda batch: _fit_batch(table, batch))


def evaluate[V](
    table: FeatureTable,
    specs: Iterable[FitSpec],
    evaluator: Callable[[Predictions], Mapping[FitSpec, V]],
    all_folds: bool = False,
) -> dict[FitSpec, V]:
    """Fit recipes, apply ``evaluator`` to each batch's predictions as soon as they are ready, and merge the results.

    Each fit predicts its held-out fold, or every fold with ``all_folds``. Trees are not retained, so a search of any
    size needs no more storage than one fit.
    """

    def evaluate_batch(batch: FitBatch) -> Mapping[FitSpec, V]:
        (recipe, held_out), training = next(iter(batch.items()))
        if isinstance(recipe.classifier, Linear):
            return evaluator(
                _predict_linear(table, _fit_batch(table, batch), all_folds)
            )
        eval_df = table.rows if all_folds else table.rows.where(col("fold") == held_out)
        ensembles = [spec.recipe.classifier for spec in batch]
        scored_df = fit_and_score(
            table,
            training,
            ensembles,
            eval_df.select("id", "label", "fold", "features"),
        )
        return evaluator(
            Predictions(
                table,
                scored_df,
                {spec: column for column, spec in enumerate(batch)},
                {},
            )
        )

    return _run_in_batches(table, specs, evaluate_batch)


def _run_in_batches[V](
    table: FeatureTable,
    specs: Iterable[FitSpec],
    run_batch: Callable[[FitBatch], Mapping[FitSpec, V]],
) -> dict[FitSpec, V]:
    """Run fits in concurrent batches. Linear fits share a batch, as do sub-forests of one forest on the same rows."""
    table.classes.require_both()
    # Schedule boosting first: its trees are built sequentially and cannot be parallelized.
    specs = sorted(
        dict.fromkeys(specs),
        key=lambda spec: not isinstance(spec.recipe.classifier, Boosting),
    )
    if not specs:
        return {}
    training_sets = prepare_training_sets(
        table, ((recipe.inputs, held_out) for recipe, held_out in specs)
    )
    batches: dict[object, FitBatch] = {}
    for spec in specs:
        training = training_sets[spec.recipe.inputs, spec.held_out]
        batches.setdefault(_batch_key(spec, training), {})[spec] = training
    results = map_concurrently(
        table.spark, run_batch, batches.values(), CONCURRENT_BATCHES + (None in batches)
    )
    return {spec: value for result in results for spec, value in result.items()}


def _fit_batch(table: FeatureTable, batch: FitBatch) -> dict[FitSpec, RiskModel]:
    problems = [(training, spec.recipe.classifier) for spec, training in batch.items()]
    is_linear = isinstance(problems[0][1], Linear)
    predictors = (
        fit_linear(table, problems)
        if is_linear
        else [fit_ensemble(table, *problem) for problem in problems]
    )
    models = (
        RiskModel(table.space, training.projection, predictor)
        for training, predictor in zip(batch.values(), predictors)
    )
    return dict(zip(batch, models))


def _predict_linear(
    table: FeatureTable, models: Mapping[FitSpec, RiskModel], all_folds: bool
) -> Predictions:
    """Score all models in one pass. For out-of-fold predictions, fits of the same recipe share a column."""
    n_features = table.width
    column_by_key = {}
    columns = {}
    scorers_by_fold: Sequence[list[tuple[int, Callable]]] = [
        [] for _ in range(table.n_folds)
    ]
    for spec, model in models.items():
        for fold in range(table.n_folds):
            if all_folds or fold == spec.held_out:
                columns[spec] = column_by_key.setdefault(
                    spec if all_folds else spec.recipe, len(column_by_key)
                )
                scorers_by_fold[fold].append((columns[spec], model.block_scorer()))
    n_columns = len(column_by_key)

    @arrow_udf("array<double>")
    def predict_probabilities(feature_arrays: pa.Array, fold_ids: pa.Array) -> pa.Array:
        features = to_matrix(feature_arrays, n_features)
        folds = fold_ids.to_numpy()
        result = np.full((len(folds), n_columns), np.nan)
        for fold in np.unique(folds):
            fold_mask = folds == fold
            block = features[fold_mask]
            for column, scorer in scorers_by_fold[fold]:
                result[fold_mask, column] = scorer(block)
        return to_lists(result)

    scored_df = table.rows.select(
        "id",
        "label",
        "fold",
        predict_probabilities("features", "fold").alias("features"),
    )
    return Predictions(table, scored_df, columns, models)


def _batch_key(spec: FitSpec, training: TrainingSet) -> tuple | None:
    """Return the grouping key for fits that are computed together, or None for linear fits."""
    match spec.recipe.classifier:
        case Forest() as forest:
            base_config = (
                replace(forest, max_depth=0, min_leaf=0)
                if uses_binned_trainer(training, forest)
                else forest
            )
            return replace(base_config, n_trees=0), spec.recipe.inputs, spec.held_out
        case Boosting():
            return spec
        case _:
            return None
