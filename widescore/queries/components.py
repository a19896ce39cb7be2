"""Queries for feature correlation, principal component analysis and partial least squares."""

from pyspark.sql import DataFrame, SparkSession

from widescore.operators.correlation import compute_correlations
from widescore.operators.pca import Pca, spectrum
from widescore.operators.pls import Pls
from widescore.operators.randomized_pca import RandomizedPca
from widescore.operators.reduction import (
    component_loadings,
    component_scores,
    separability,
)
from widescore.operators.screening import STRONG_THRESHOLD, screen
from widescore.queries.inputs import panel_features, train_features


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations."""
    with train_features(spark, data_dir) as table:
        return compute_correlations(table)


def pca_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance ratio of each principal component of the standardized cohort."""
    with train_features(spark, data_dir) as table:
        return spectrum(table).frame(spark)


def unscaled_pca_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PCA spectrum without standardization, showing how much scores on larger scales dominate."""
    with train_features(spark, data_dir) as table:
        return spectrum(table, standardize=False).frame(spark)


def cumulative_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative explained variance at every tenth principal component of the full panel."""
    with panel_features(spark, data_dir) as table:
        return spectrum(table).frame(spark, step=10).drop("ratio")


def components_for_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of principal components needed to explain 80, 85, 90 and 95% of the variance."""
    with train_features(spark, data_dir) as table:
        return spectrum(table).targets_frame(spark)


def full_width_variance_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of principal components needed to explain 80, 85, 90 and 95% of the full panel's variance."""
    with panel_features(spark, data_dir) as table:
        return spectrum(table).targets_frame(spark)


def component_separability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each full-panel component's explained variance ratio with its predictive power (univariate AUC)."""
    with panel_features(spark, data_dir, "full_train") as table:
        return separability(table)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature loadings of the top 15 principal components."""
    with train_features(spark, data_dir) as table:
        return component_loadings(table, Pca(15))


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the training cohort onto 15 principal components of the most predictive features."""
    with train_features(spark, data_dir) as table:
        return component_scores(screen(table).keep(STRONG_THRESHOLD), Pca(15))


def randomized_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the panel cohort onto the top 100 principal components, approximated with randomized PCA."""
    with panel_features(spark, data_dir) as table:
        return component_scores(table, RandomizedPca(100))


def pls_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the training cohort onto up to 100 partial least squares components."""
    with train_features(spark, data_dir) as table:
        return component_scores(table, Pls(100))
