"""Queries that profile, ingest and score delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from widescore.cohort import COHORT_SCORES
from widescore.jobs.deliveries import ingest, score_deliveries
from widescore.session import new_scratch_path
from widescore.sources.deliveries import infer_column_types
from widescore.sources.tables import read_table


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type (integer, numeric or text) and count its non-numeric values."""
    return infer_column_types(read_table(spark, data_dir, "csv_lines"))


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or quarantine each CSV line and return its status and typed values."""
    return ingest(
        read_table(spark, data_dir, "csv_lines"),
        new_scratch_path(spark, "ingested"),
        COHORT_SCORES,
    )


def score_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's predicted probability for each valid line of the test CSV files."""
    test_lines = read_table(spark, data_dir, "csv_lines").where(
        col("file_name").startswith("test_")
    )
    model_terms = read_table(spark, data_dir, "model_terms")
    return score_deliveries(
        test_lines, model_terms, new_scratch_path(spark, "deliveries"), COHORT_SCORES
    )
