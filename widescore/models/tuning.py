"""Cross-validation and grid search."""

import logging
from collections.abc import Hashable, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, get, xxhash64

from widescore.errors import InputError
from widescore.functions.columns import array_literal
from widescore.models.recipes import (
    STANDARDIZED,
    UNSCALED,
    Forest,
    Inputs,
    Linear,
    Logistic,
    Recipe,
)
from widescore.models.risk_model import RiskModel
from widescore.models.training import FitSpec, Predictions, evaluate, fit
from widescore.operators.features import FeatureTable
from widescore.session import checkpointed, create_local_dataframe
from widescore.sources.folders import VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelComparison[K: Hashable]:
    """Held-out AUCs by candidate and fold. ``model`` is the best candidate refitted on all rows, if requested."""

    fold_aucs: Mapping[K, np.ndarray]
    n_features: int
    model: RiskModel | None = None

    def mean(self, candidate: K) -> float:
        """Return the unweighted mean of the fold AUCs, which is not the AUC of the pooled predictions."""
        return float(self.fold_aucs[candidate].mean())

    def std(self, candidate: K) -> float:
        """Return the population standard deviation of the fold AUCs."""
        return float(self.fold_aucs[candidate].std())

    @property
    def best(self) -> K:
        """The candidate with the highest mean AUC. Ties go to the first candidate."""
        return max(self.fold_aucs, key=self.mean)

    def frame(self, spark: SparkSession, key_schema: str) -> DataFrame:
        """Return one row per candidate. ``key_schema`` is the DDL schema of the key, with a field per tuple element."""
        rows, best = [], self.best
        for candidate_idx, key in enumerate(self.fold_aucs):
            key_values = key if isinstance(key, tuple) else (key,)
            rows.append(
                (
                    candidate_idx,
                    *key_values,
                    self.n_features,
                    self.mean(key),
                    self.std(key),
                    key == best,
                )
            )
        metrics_schema = (
            "n_features int, auc_mean double, auc_std double, is_best boolean"
        )
        return create_local_dataframe(
            spark, rows, f"candidate int, {key_schema}, {metrics_schema}"
        )


class SearchCheckpoint:
    """Persists the AUCs of completed fits so that a long search can be resumed.

    Entries include a fingerprint of the rows, features and folds. Entries with a different fingerprint are ignored.
    """

    SCHEMA = "fingerprint string, recipe string, fold int, auc double"

    def __init__(self, table: FeatureTable, path: str):
        self._folder = VersionedFolder(table.spark, path)
        digest = table.rows.agg(
            bit_xor(xxhash64("id", "label", "fold", "features"))
        ).first()[0]
        self._fingerprint = f"{table.height}x{table.width}:{digest}"

    def finished(self, specs: list[FitSpec]) -> dict[FitSpec, float]:
        """Return the checkpointed AUCs of the ``specs`` that have already completed."""
        specs_by_key = {(repr(spec.recipe), spec.held_out): spec for spec in specs}
        entries = (
            self._folder.read(self.SCHEMA)
            .where(col("fingerprint") == self._fingerprint)
            .collect()
        )
        return {
            specs_by_key[row.recipe, row.fold]: row.auc
            for row in entries
            if (row.recipe, row.fold) in specs_by_key
        }

    def record(self, aucs: Mapping[FitSpec, float]) -> None:
        entries = [
            (self._fingerprint, repr(recipe), fold, auc)
            for (recipe, fold), auc in aucs.items()
        ]
        self._folder.append(
            create_local_dataframe(self._folder.spark, entries, self.SCHEMA).coalesce(1)
        )


def cross_validate[K: Hashable](
    table: FeatureTable,
    candidates: Mapping[K, Recipe],
    refit: bool = False,
    journal_path: str | None = None,
) -> ModelComparison[K]:
    """Cross-validate every candidate, computing its AUC on each held-out fold.

    If ``journal_path`` is set, results are checkpointed as they complete, and a rerun skips the completed fits.
    """
    if table.n_folds < 2:
        raise InputError("Split the table with with_folds() before cross-validating")
    specs = [
        FitSpec(recipe, fold)
        for recipe in candidates.values()
        for fold in range(table.n_folds)
    ]
    checkpoint = SearchCheckpoint(table, journal_path) if journal_path else None
    aucs = checkpoint.finished(specs) if checkpoint else {}
    pending = [spec for spec in specs if spec not in aucs]
    log.info(
        "Cross-validating %d candidates: %d fits to run, %d recorded",
        len(candidates),
        len(pending),
        len(aucs),
    )
    # Linear fits share passes over the data, so refitting them all now is cheaper than refitting the best one later.
    early_refits = [
        FitSpec(recipe)
        for recipe, _ in pending
        if refit and isinstance(recipe.classifier, Linear)
    ]
    refitted = {}

    def score_predictions(predictions: Predictions) -> dict[FitSpec, float]:
        batch_aucs = predictions.held_out_aucs()
        if checkpoint:
            checkpoint.record(batch_aucs)
        refitted.update(
            {
                recipe: model
                for (recipe, held_out), model in predictions.models.items()
                if held_out is None
            }
        )
        return batch_aucs

    aucs |= evaluate(table, pending + early_refits, score_predictions)
    folds = range(table.n_folds)
    fold_aucs = {
        key: np.array([aucs[FitSpec(recipe, fold)] for fold in folds])
        for key, recipe in candidates.items()
    }
    if not refit:
        return ModelComparison(fold_aucs, table.width)
    best_recipe = candidates[ModelComparison(fold_aucs, table.width).best]
    return ModelComparison(
        fold_aucs, table.width, refitted.get(best_recipe) or fit(table, best_recipe)
    )


def predict_out_of_fold(table: FeatureTable, recipe: Recipe) -> DataFrame:
    """Return each person's out-of-fold ``probability`` and the AUC of their ``fold``."""

    def with_aucs(predictions: Predictions) -> dict[FitSpec, DataFrame]:
        materialized = replace(predictions, rows=checkpointed(predictions.rows))
        spec = next(iter(predictions.columns))
        fold_auc = get(
            array_literal(np.nan_to_num(materialized.fold_aucs()[spec]), "double"),
            "fold",
        )
        return {spec: materialized.of(spec).withColumn("fold_auc", fold_auc)}

    specs = (FitSpec(recipe, fold) for fold in range(table.n_folds))
    return reduce(DataFrame.unionByName, evaluate(table, specs, with_aucs).values())


def logistic_grid(
    c_values: Iterable[float], inputs: Inputs = STANDARDIZED
) -> dict[float, Recipe]:
    """Build a grid of class-balanced logistic regression recipes, keyed by C."""
    return {c: Recipe(Logistic(c), inputs) for c in c_values}


def forest_grid(
    max_depths: tuple[int, ...] = (10, 15),
    min_leaves: tuple[int, ...] = (2, 5),
    sizes: tuple[int, ...] = (200, 300),
) -> dict[tuple[int, int, int], Recipe]:
    """Build a grid of class-balanced forest recipes, keyed and iterated by (depth, leaf size, number of trees)."""
    return {
        (depth, leaf_size, n_trees): Recipe(
            Forest(n_trees=n_trees, max_depth=depth, min_leaf=leaf_size, min_split=2),
            UNSCALED,
        )
        for depth, leaf_size, n_trees in product(max_depths, min_leaves, sizes)
    }
