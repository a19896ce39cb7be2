"""Evaluation of external predictions with columns ``id``, ``model_name``, ``fold_no`` and ``probability``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    count_if,
    isnan,
    lit,
    stddev_pop,
)

from widescore.cohort import Cohort
from widescore.functions.columns import is_finite, is_probability
from widescore.operators.auc import grouped_auc
from widescore.operators.roc import roc_points


def check_probability_range(predictions: DataFrame) -> DataFrame:
    """Count each model's predictions that are null, NaN, below 0 or above 1. ``passed`` is true if there are none."""
    probability = col("probability")
    return predictions.groupBy("model_name").agg(
        count("*").alias("n_rows"),
        count_if(probability.isNull()).alias("n_null"),
        count_if(isnan(probability)).alias("n_nan"),
        count_if(probability < 0).alias("n_below"),
        count_if((probability > 1) & ~isnan(probability)).alias("n_above"),
        bool_and(is_probability(probability)).alias("passed"),
    )


def with_outcomes(predictions: DataFrame, cohort: Cohort) -> DataFrame:
    """Deduplicate the finite predictions and inner join them to the known outcomes to add ``label``.

    Both sides of the join use a plain shuffle, so adaptive query execution can split partitions with skewed IDs.
    """
    finite_df = predictions.where(is_finite("probability")).select(
        "id", "model_name", "fold_no", "probability"
    )
    return finite_df.distinct().join(cohort.outcomes(), "id")


def model_aucs(predictions: DataFrame, cohort: Cohort) -> DataFrame:
    """Compute each model's exact AUC. AUC is rank-based, so the predictions need not be probabilities."""
    return grouped_auc(
        with_outcomes(predictions, cohort), ["model_name"], "probability"
    )


def model_curves(
    predictions: DataFrame, cohort: Cohort, drop_intermediate: bool = True
) -> DataFrame:
    """Compute each model's exact ROC curve."""
    return roc_points(
        with_outcomes(predictions, cohort),
        ["model_name"],
        "probability",
        drop_intermediate,
    )


def summarize_fold_aucs(predictions: DataFrame, cohort: Cohort) -> DataFrame:
    """Compute the unweighted mean and population standard deviation of each model's fold AUCs.

    Folds with only one class are excluded.
    """
    labeled_df = with_outcomes(predictions.dropna(subset="fold_no"), cohort)
    return (
        grouped_auc(labeled_df, ["model_name", "fold_no"], "probability")
        .groupBy("model_name")
        .agg(
            count("auc").cast("int").alias("n_folds"),
            avg("auc").alias("auc_mean"),
            stddev_pop("auc").alias("auc_std"),
        )
    )


def prevalence_baseline(outcomes: DataFrame) -> DataFrame:
    """Return one row with the AUC of a baseline that always predicts the prevalence. Any real model must beat it."""
    prevalence = outcomes.agg(avg("label")).first()[0]
    predictions = outcomes.withColumns(
        {name: lit(prevalence).cast("double") for name in ("prevalence", "probability")}
    )
    return grouped_auc(predictions, ["prevalence"], "probability")
