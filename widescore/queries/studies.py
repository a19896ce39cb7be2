"""Cross-validation, hyperparameter search and model comparison on the training cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from widescore.cohort import DEFAULT_ROLES
from widescore.jobs import holdout_studies, reduction_studies, searches
from widescore.jobs.explore import explore
from widescore.models.recipes import Logistic, Recipe
from widescore.models.tuning import predict_out_of_fold
from widescore.operators.screening import STRONG_THRESHOLD, TUNING_THRESHOLD, screened
from widescore.queries.inputs import panel_features, train_features
from widescore.session import new_scratch_path


def explore_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exploration job's summary statistics as a single row."""
    with train_features(spark, data_dir) as table:
        return explore(table).frame(spark)


def cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's out-of-fold probability from the logistic model, along with its fold's AUC."""
    with train_features(spark, data_dir) as table, screened(
        table, TUNING_THRESHOLD
    ) as selected:
        return predict_out_of_fold(
            selected.with_folds(), Recipe(Logistic(c=2.0))
        ).withColumnRenamed("label", DEFAULT_ROLES.label)


def tune_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated AUC of the class-balanced logistic model at six regularization strengths."""
    with train_features(spark, data_dir) as table:
        return searches.tune_logistic(table).frame(spark, "c double")


def logistic_grid_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of the unscaled logistic model at seven regularization strengths, using unshuffled folds."""
    with train_features(spark, data_dir) as table:
        return (
            searches.tune_unscaled_logistic(table)
            .frame(spark, "c double")
            .drop("n_features", "auc_std")
        )


def sgd_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated AUC of the unweighted log-loss model at three regularization strengths."""
    with train_features(spark, data_dir) as table:
        return searches.tune_log_loss(table).frame(spark, "alpha double")


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated AUC of the random forest by depth, leaf size and number of trees."""
    with train_features(spark, data_dir) as table:
        return searches.tune_forest(table, new_scratch_path(spark, "journal")).frame(
            spark, searches.FOREST_KEY
        )


def forest_full_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated AUC of 27 random forest configurations, excluding the holdout set."""
    with train_features(spark, data_dir) as table:
        grid_df = searches.tune_forest_widely(
            table, new_scratch_path(spark, "journal")
        ).frame(spark, searches.FOREST_KEY)
    n_rows = (
        lit(table.height - sum(table.classes.holdout_quotas()))
        .cast("long")
        .alias("n_rows")
    )
    return grid_df.select(*grid_df.columns[:4], n_rows, *grid_df.columns[4:])


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tuned logistic, log-loss and random forest models on the same folds."""
    with train_features(spark, data_dir) as table:
        return searches.compare_families(table)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic model's cross-validated AUC at each screening threshold."""
    with train_features(spark, data_dir) as table:
        return searches.sweep_thresholds(table)


def forest_depth_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure random forest overfitting as the gap between training and holdout AUC by tree depth."""
    with train_features(spark, data_dir) as table, screened(
        table, STRONG_THRESHOLD
    ) as selected:
        return holdout_studies.forest_overfitting(selected.with_holdout())


def roc_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC curves and AUCs of three models on the same validation set, ready for plotting."""
    with train_features(spark, data_dir) as table, screened(
        table, STRONG_THRESHOLD
    ) as selected:
        return holdout_studies.compare_curves(selected.with_holdout())


def pca_linear_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate two linear models on 100 principal components."""
    with train_features(spark, data_dir) as table:
        return reduction_studies.linear_models_on_components(table)


def full_width_pca_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate two linear models on 100, 300 and 800 approximate principal components of all 5,460 scores."""
    with panel_features(spark, data_dir, "full_train") as table:
        return reduction_studies.linear_models_by_components(table)


def pca_tree_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a random forest with boosted trees on 15 principal components of the strongest features."""
    with train_features(spark, data_dir) as table:
        return reduction_studies.tree_models_on_components(table)


def component_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute explained variance and cross-validated AUC by number of principal components."""
    with train_features(spark, data_dir) as table:
        return reduction_studies.sweep_components(table)


def pls_logistic_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate logistic regression on partial least squares (PLS) components fitted within each fold."""
    with train_features(spark, data_dir) as table:
        return reduction_studies.logistic_on_pls(table)


def pca_versus_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predictive performance of PCA (95% explained variance) and feature screening."""
    with train_features(spark, data_dir) as table:
        return reduction_studies.components_versus_screening(table)


def screening_inside_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much label leakage from screening on the full dataset inflates cross-validation results."""
    with train_features(spark, data_dir) as table:
        return reduction_studies.screening_optimism(table)
