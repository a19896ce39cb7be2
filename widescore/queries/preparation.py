"""Queries that prepare model inputs from raw cohorts: validation, encoding, scaling, weights and splits."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from widescore.cohort import DEFAULT_ROLES
from widescore.jobs.validate import validate_cohorts
from widescore.operators import encoding, long_form, splits
from widescore.operators.features import scorable_features, training_features
from widescore.operators.profiling import union_by_dataset
from widescore.operators.scaling import fit_scaler, compute_z_scores
from widescore.operators.screening import SCORING_THRESHOLD, screen
from widescore.queries.inputs import (
    both_cohorts,
    scoring_cohort,
    train_cohort,
    train_features,
)
from widescore.session import checkpointed, new_scratch_path, create_local_dataframe
from widescore.sources.tables import read_table


def cohort_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both cohorts into accepted and quarantined records and return each person's validation status."""
    return validate_cohorts(
        **both_cohorts(spark, data_dir), output=new_scratch_path(spark, "validated")
    )


def feature_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and ordered feature array of each valid training record."""
    return training_features(train_cohort(spark, data_dir)).withColumnRenamed(
        "label", DEFAULT_ROLES.label
    )


def one_hot_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training cohort's ancestry vocabulary, with its baseline level and indicator names."""
    return encoding.vocabulary(train_cohort(spark, data_dir))


def one_hot_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode ancestry in both cohorts using the training vocabulary."""
    cohorts = both_cohorts(spark, data_dir)
    levels = encoding.vocabulary(cohorts["train"])
    return union_by_dataset(
        {
            name: encoding.encode_ancestry(cohort, levels)
            for name, cohort in cohorts.items()
        }
    )


def attach_score_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate long-form scores into one block per person and join them to the training cohort on id."""
    return long_form.attach_score_blocks(
        train_cohort(spark, data_dir), read_table(spark, data_dir, "score_results")
    )


def project_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the features that pass screening from both cohorts, in the same order."""
    with train_features(spark, data_dir) as table:
        selected = table.keep(screen(table).passing(SCORING_THRESHOLD))
        test_df = scorable_features(scoring_cohort(spark, data_dir), selected.space)
        return union_by_dataset(
            {
                "train": checkpointed(selected.rows.select("id", "features")),
                "test": test_df,
            }
        )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize test records with a known ancestry using the training means and standard deviations."""
    with train_features(spark, data_dir) as table:
        if not table.height:
            return create_local_dataframe(
                spark, [], "id bigint, feature string, z double"
            )
        return compute_z_scores(
            scoring_cohort(spark, data_dir), table.space, fit_scaler(table).scaler
        )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled record so that cases and controls have equal total weight."""
    return _build_per_person_result(
        spark,
        data_dir,
        lambda _, class_sizes: {
            "weight": splits.by_label(*class_sizes.balanced_weights())
        },
    )


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 split of the labelled records with exact stratification by class."""

    def build_columns(
        labels_df: DataFrame, class_sizes: splits.ClassSizes
    ) -> dict[str, Column]:
        quota = splits.by_label(*class_sizes.holdout_quotas()).cast("bigint")
        return {
            "class_quota": quota,
            "is_validation": splits.is_holdout(labels_df, class_sizes),
        }

    return _build_per_person_result(spark, data_dir, build_columns)


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five equal-sized stratified folds using a seeded shuffle."""
    return _build_per_person_result(
        spark, data_dir, lambda *args: {"fold": splits.stratified_folds(*args)}
    )


def stratified_kfold_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five stratified folds, each covering a contiguous id range within each class."""
    return _build_per_person_result(
        spark,
        data_dir,
        lambda *args: {"fold": splits.stratified_folds(*args, seed=None)},
    )


def _build_per_person_result(
    spark: SparkSession,
    data_dir: str,
    build_columns: Callable[[DataFrame, splits.ClassSizes], dict[str, Column]],
) -> DataFrame:
    labels_df = checkpointed(train_cohort(spark, data_dir).outcomes())
    new_columns = build_columns(labels_df, splits.class_sizes(labels_df))
    return labels_df.withColumns(new_columns).withColumnRenamed(
        "label", DEFAULT_ROLES.label
    )
