"""Load the standard tables in a data directory as cohorts."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from widescore.cohort import PANEL_SCORES, Cohort
from widescore.operators.features import FeatureTable, feature_table
from widescore.sources.tables import read_table


def train_cohort(spark: SparkSession, data_dir: str) -> Cohort:
    """Load the labelled training cohort, which has one column per score."""
    return Cohort.from_columns(read_table(spark, data_dir, "cohort_train"))


def scoring_cohort(spark: SparkSession, data_dir: str) -> Cohort:
    """Load the test cohort for scoring."""
    return Cohort.from_columns(read_table(spark, data_dir, "cohort_test"))


def both_cohorts(spark: SparkSession, data_dir: str) -> dict[str, Cohort]:
    return {
        "train": train_cohort(spark, data_dir),
        "test": scoring_cohort(spark, data_dir),
    }


def train_features(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[FeatureTable]:
    return feature_table(train_cohort(spark, data_dir))


def panel_cohort(spark: SparkSession, data_dir: str, table_name: str) -> Cohort:
    """Load a full-panel cohort from a table that stores its scores in an array column."""
    return Cohort.from_lists(read_table(spark, data_dir, table_name), PANEL_SCORES)


def panel_features(
    spark: SparkSession, data_dir: str, table_name: str = "full_panel"
) -> AbstractContextManager[FeatureTable]:
    return feature_table(panel_cohort(spark, data_dir, table_name))
