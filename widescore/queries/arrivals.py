"""Queries that run the streaming and merge jobs on all available input and return their output tables."""

from pyspark.sql import DataFrame, SparkSession

from widescore.cohort import COHORT_SCORES, DEFAULT_ROLES
from widescore.jobs.merge import merge_arrivals, store_cohort
from widescore.queries.inputs import scoring_cohort, train_cohort
from widescore.session import new_scratch_path
from widescore.sources.folders import VersionedFolder
from widescore.sources.tables import read_table, get_table_path
from widescore.streaming import monitoring, scoring
from widescore.streaming.feeds import read_arrivals_stream, read_cohort_stream


def stream_score_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrival exactly once, either scored with the current model or rejected."""
    output_path = new_scratch_path(spark, "arrivals")
    scoring.start_outcome_sink(
        _outcomes(spark, data_dir), output_path
    ).awaitTermination()
    return scoring.read_outcomes(spark, output_path).select(
        "arrival_id", "id", "status", "probability"
    )


def stream_latest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's risk from their latest successfully scored sample."""
    output_path = new_scratch_path(spark, "risks")
    scoring.start_latest_risk_upsert(
        _outcomes(spark, data_dir), output_path
    ).awaitTermination()
    return scoring.read_latest_risks(spark, output_path)


def stream_daily_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sample counts: total, invalid scores, unknown ancestry and late arrivals."""
    output_path = new_scratch_path(spark, "audit")
    monitoring.start_daily_audit(
        _arrivals(spark, data_dir), len(COHORT_SCORES), output_path
    ).awaitTermination()
    return VersionedFolder(spark, output_path).read(monitoring.AUDIT_SCHEMA)


def stream_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming score's running mean, standard deviation and drift from the training mean."""
    output_path = new_scratch_path(spark, "drift")
    train = train_cohort(spark, data_dir).with_scores(COHORT_SCORES)
    monitoring.start_drift_monitor(
        _arrivals(spark, data_dir), train, output_path
    ).awaitTermination()
    return VersionedFolder(spark, output_path).read(monitoring.DRIFT_SCHEMA)


def stream_feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the training cohort and return each score's running AUC and selection status."""
    output_path = new_scratch_path(spark, "screen")
    monitoring.start_feature_screening(
        read_cohort_stream(spark, get_table_path(data_dir, "cohort_train")), output_path
    ).awaitTermination()
    return VersionedFolder(spark, output_path).read(monitoring.SCREEN_SCHEMA)


def cohort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new samples into a stored copy of the test cohort and return the result."""
    path = new_scratch_path(spark, "cohort")
    store_cohort(scoring_cohort(spark, data_dir), path)
    merged = merge_arrivals(read_table(spark, data_dir, "sample_arrivals"), path)
    return merged.select("id", "action", "arrival_id", DEFAULT_ROLES.ancestry, "scores")


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_arrivals_stream(spark, get_table_path(data_dir, "sample_arrivals"))


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_arrivals(
        _arrivals(spark, data_dir),
        read_table(spark, data_dir, "model_terms"),
        COHORT_SCORES,
    )
