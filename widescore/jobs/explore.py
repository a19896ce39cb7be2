"""Exploratory analysis of a new cohort: data quality, predictive signal and score redundancy."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exists, isnan, lit

from widescore.models.recipes import UNSCALED, Forest, Logistic, Recipe
from widescore.models.risk_model import RiskModel
from widescore.models.training import FitSpec, fit_all
from widescore.models.tuning import ModelComparison, cross_validate
from widescore.operators.auc import grouped_auc
from widescore.operators.evaluation import prevalence_baseline
from widescore.operators.features import VALIDATION_FOLD, FeatureTable
from widescore.operators.pca import Spectrum, spectrum
from widescore.operators.screening import STRONG_THRESHOLD, screened
from widescore.operators.splits import ClassSizes
from widescore.operators.validation import is_ok
from widescore.session import create_local_dataframe

log = logging.getLogger(__name__)

BASELINE_MODELS = {
    "logistic": Recipe(Logistic(c=2.0), UNSCALED),
    "forest": Recipe(Forest(), UNSCALED),
}
SPECTRUM_STEP = 10


@dataclass(frozen=True)
class ExplorationResult:
    """Analysis results. ``label_counts`` and ``any_feature_missing`` cover all people; the rest, valid rows only."""

    label_counts: Mapping[int | None, int]
    any_feature_missing: bool
    classes: ClassSizes
    n_features: int
    baseline_auc: float
    holdout_models: Mapping[str, RiskModel]
    holdout_aucs: Mapping[str, float]
    comparison: ModelComparison[str]
    spectrum: Spectrum

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the summary metrics as a single-row DataFrame."""
        metrics = {
            "n_rows bigint": sum(self.classes),
            "n_cases bigint": self.classes.cases,
            "n_features int": self.n_features,
            "baseline_auc double": self.baseline_auc,
            "n_validation bigint": sum(self.classes.holdout_quotas()),
            "n_selected int": self.comparison.n_features,
        }
        for name in self.comparison.fold_aucs:
            metrics[f"{name}_auc_mean double"] = self.comparison.mean(name)
            metrics[f"{name}_auc_std double"] = self.comparison.std(name)
        metrics["components_95 int"] = self.spectrum.components_for(95)
        return create_local_dataframe(spark, [metrics.values()], ", ".join(metrics))


def explore(
    table: FeatureTable,
    threshold: float = STRONG_THRESHOLD,
    recipes: Mapping[str, Recipe] = BASELINE_MODELS,
) -> ExplorationResult:
    """Profile labels and missing values, compare baseline models on the strongest features, and run PCA."""
    label_counts, any_missing = _summarize_labels_and_missingness(table)
    log.info(
        "%d usable people by %d features, %s", table.height, table.width, table.classes
    )
    log.info(
        "People by label value: %s. Any feature missing: %s", label_counts, any_missing
    )
    with screened(table, threshold) as screened_table:
        comparison = cross_validate(screened_table.with_folds(), recipes)
        baseline_auc = prevalence_baseline(screened_table.rows).first().auc
        split_table = screened_table.with_holdout()
        fit_specs = {
            name: FitSpec(recipe, VALIDATION_FOLD) for name, recipe in recipes.items()
        }
        models = fit_all(split_table, fit_specs.values())
        aucs = {
            spec: _validation_auc(split_table, model) for spec, model in models.items()
        }
    for name, spec in fit_specs.items():
        mean = comparison.mean(name)
        std = comparison.std(name)
        log.info(
            "%s: AUC %.4f ± %.4f, on the holdout %.4f", name, mean, std, aucs[spec]
        )
    pca_spectrum = spectrum(table)
    for n_components in range(1, len(pca_spectrum.ratios) + 1, SPECTRUM_STEP):
        log.info(
            "%d components explain %.2f%% of the variance",
            n_components,
            pca_spectrum.explained_pct(n_components),
        )
    return ExplorationResult(
        label_counts,
        any_missing,
        table.classes,
        table.width,
        baseline_auc,
        {name: models[spec] for name, spec in fit_specs.items()},
        {name: aucs[spec] for name, spec in fit_specs.items()},
        comparison,
        pca_spectrum,
    )


def _validation_auc(split_table: FeatureTable, model: RiskModel) -> float:
    holdout_df = split_table.rows.where(col("fold") == VALIDATION_FOLD)
    scored_df = model.with_probability(
        holdout_df, col("features"), lit(True), "probability"
    )
    return grouped_auc(scored_df, ["fold"], "probability").first().auc


def _summarize_labels_and_missingness(
    table: FeatureTable,
) -> tuple[dict[int | None, int], bool]:
    """Return the number of people per label value and whether any feature value is missing."""
    label_counts = table.checked.groupBy("label").count().collect()
    has_missing_score = coalesce(
        exists("scores", lambda score: score.isNull() | isnan(score)), lit(True)
    )
    return (
        dict(label_counts),
        not table.checked.where(
            ~is_ok() & (col("ancestry").isNull() | has_missing_score)
        ).isEmpty(),
    )
