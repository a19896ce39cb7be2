"""Data profiling queries: table sizes, labels, missing values and distributions."""

from pyspark.sql import DataFrame, SparkSession

from widescore.operators import long_form, profiling
from widescore.operators.profiling import union_by_dataset
from widescore.queries.inputs import both_cohorts, train_cohort
from widescore.sources.tables import read_table


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, labels and columns in both cohorts, before and after encoding with the training ancestries."""
    cohorts = both_cohorts(spark, data_dir)
    return union_by_dataset(
        {
            name: profiling.shape(cohort, cohorts["train"])
            for name, cohort in cohorts.items()
        }
    )


def distinct_id_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of distinct ids, duplicate ids and ids present in both cohorts."""
    return profiling.count_ids(both_cohorts(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people with each label value."""
    return profiling.label_counts(train_cohort(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and non-finite values per column in both cohorts."""
    return union_by_dataset(
        {
            name: profiling.count_missing_values(cohort)
            for name, cohort in both_cohorts(spark, data_dir).items()
        }
    )


def feature_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's exact mean, standard deviation, min, max and quartiles to check its normalization."""
    return profiling.summarize_distributions(train_cohort(spark, data_dir))


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case and control histograms for each score to show shape, tails and class separation."""
    return profiling.compute_histograms(train_cohort(spark, data_dir))


def score_moments_by_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's mean and standard deviation by ancestry group."""
    return profiling.moments_by_ancestry(train_cohort(spark, data_dir))


def approximate_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for each of the thousands of long-form scores."""
    return long_form.approximate_quantiles(read_table(spark, data_dir, "score_results"))


def approximate_score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many people have each long-form score to find those with enough coverage for screening."""
    return long_form.approximate_coverage(read_table(spark, data_dir, "score_results"))
