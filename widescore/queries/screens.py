"""Univariate feature screening queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from widescore.operators import long_form, screening
from widescore.operators.mutual_information import estimate_mutual_information
from widescore.operators.screening import (
    SCORING_THRESHOLD,
    TUNING_THRESHOLD,
    is_selected,
    screen,
)
from widescore.queries.inputs import panel_features, train_cohort, train_features
from widescore.sources.tables import read_table

INVERSE_THRESHOLD = 0.48


def univariate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact univariate AUC of each feature."""
    with train_features(spark, data_dir) as table:
        return screen(table).frame()


def auc_threshold_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features selected at each AUC screening threshold."""
    with train_features(spark, data_dir) as table:
        return screen(table).selections()


def top_k_by_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 features by univariate AUC."""
    return screening.top_features(univariate_auc(spark, data_dir), "auc")


def full_width_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the full panel by exact AUC and flag the inverse predictors that one-sided screening drops."""
    is_inverse = coalesce(col("auc") <= INVERSE_THRESHOLD, lit(False)).alias(
        "is_inverse"
    )
    with panel_features(spark, data_dir) as table:
        return (
            screen(table)
            .frame()
            .select(
                "feature",
                "feature_idx",
                "auc",
                is_selected(TUNING_THRESHOLD),
                is_inverse,
            )
        )


def approximate_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen features by histogram-based AUC, accurate to within 0.001 of the exact value."""
    with train_features(spark, data_dir) as table:
        auc_df = screening.approximate_screen(table).frame()
    return auc_df.select(
        "feature", "n_cases", "n_controls", "auc", is_selected(SCORING_THRESHOLD)
    )


def long_form_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen long-form scores by exact AUC, using the labelled samples available for each score."""
    return long_form.screen_scores(
        train_cohort(spark, data_dir), read_table(spark, data_dir, "score_results")
    )


def auc_by_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's AUC per ancestry group to check whether it generalizes across groups."""
    with train_features(spark, data_dir) as table:
        return screening.screen_by_ancestry(table)


def selection_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature selection stability by repeating the screening with each unshuffled fold held out."""
    with train_features(spark, data_dir) as table:
        return screening.compute_selection_stability(table.with_folds(seed=None))


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's mutual information with the outcome, which also captures non-monotonic signal."""
    with train_features(spark, data_dir) as table:
        return estimate_mutual_information(table).drop("feature_idx")


def top_k_by_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 features by mutual information with the outcome."""
    with train_features(spark, data_dir) as table:
        return screening.top_features(estimate_mutual_information(table), "mi")
