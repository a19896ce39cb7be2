"""Queries that evaluate and export risk predictions submitted by external groups."""

from pyspark.sql import DataFrame, SparkSession

from widescore.jobs.submissions import export_submissions
from widescore.operators import evaluation
from widescore.queries.inputs import train_cohort
from widescore.session import new_scratch_path
from widescore.sources.tables import read_table


def probability_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each model's predictions are valid probabilities and count the invalid values."""
    return evaluation.check_probability_range(_read_predictions(spark, data_dir))


def baseline_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence and the AUC of a baseline that predicts it for every sample."""
    return evaluation.prevalence_baseline(train_cohort(spark, data_dir).outcomes())


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC against the known outcomes."""
    return evaluation.model_aucs(
        _read_predictions(spark, data_dir), train_cohort(spark, data_dir)
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant points."""
    return evaluation.model_curves(
        _read_predictions(spark, data_dir), train_cohort(spark, data_dir)
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each model's AUC across the submitter's folds."""
    return evaluation.summarize_fold_aucs(
        _read_predictions(spark, data_dir), train_cohort(spark, data_dir)
    )


def submission_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accepted models' submissions to CSV and read back the written rows."""
    return export_submissions(
        _read_predictions(spark, data_dir), new_scratch_path(spark, "submissions")
    ).read_back()


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outside_predictions")
