"""Validate samples for training and scoring, and report rejection reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    transform,
    when,
)

from widescore.cohort import Cohort
from widescore.functions.columns import all_finite, array_literal, is_in_set, is_finite
from widescore.operators.encoding import FeatureSpace

OK = "ok"


def is_ok() -> Column:
    return col("status") == OK


def training_status(cohort: Cohort) -> Column:
    """Return the first failed training check for each row of ``cohort``, or 'ok' if all checks pass."""
    return (
        when(col("id").isNull(), "bad_id")
        .when(col("label").isNull() | ~col("label").isin(0, 1), "bad_label")
        .when(col("ancestry").isNull(), "null_ancestry")
        .when(~all_finite("scores", len(cohort.score_names)), "bad_score")
        .otherwise(OK)
    )


def validate_training_cohort(cohort: Cohort) -> DataFrame:
    """Return one row per training sample with its validation ``status``."""
    return cohort.people().withColumn("status", training_status(cohort))


def validate_scoring_cohort(cohort: Cohort, space: FeatureSpace) -> DataFrame:
    """Return one row per sample to score, with the scores in ``space`` and the first failed check as ``status``.

    Scores are matched by name. Those not in ``space`` are dropped before any shuffle or validation.
    """
    status = (
        when(col("id").isNull(), "bad_id")
        .when(col("ancestry").isNull(), "null_ancestry")
        .when(~is_in_set("ancestry", space.levels), "unseen_ancestry")
        .when(~all_finite("scores", len(space.scores)), "bad_score")
        .otherwise(OK)
    )
    return cohort.with_scores(space.scores).people().withColumn("status", status)


def bad_column(space: FeatureSpace) -> Column:
    """Return the name of the input column that failed validation, based on ``status``; null for valid rows."""
    invalid_idx = (
        array_position(transform("scores", lambda score: is_finite(score)), False) - 1
    )
    missing_idx = coalesce(array_size("scores"), lit(0))
    score_name = get(
        array_literal(space.scores, "string"),
        when(invalid_idx >= 0, invalid_idx).otherwise(missing_idx),
    )
    status = col("status")
    return (
        when(status == "bad_id", space.roles.id)
        .when(status == "bad_label", space.roles.label)
        .when(status.isin("null_ancestry", "unseen_ancestry"), space.roles.ancestry)
        .when(status == "bad_score", score_name)
        .alias("bad_column")
    )
