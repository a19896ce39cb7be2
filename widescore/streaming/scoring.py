"""Streaming inference on incoming samples using a stored model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from widescore.cohort import DEFAULT_ROLES, Roles
from widescore.functions.columns import checked_probability
from widescore.jobs.merge import recency_key
from widescore.models.stored_terms import (
    PRODUCTION_MODEL,
    model_probability,
    unscorable_reason,
)
from widescore.sources.folders import VersionedFolder
from widescore.streaming.feeds import deduplicate_stream, start

OUTCOME_SCHEMA = "arrival_id bigint, id bigint, sampled_at timestamp, probability double, reason string, status string"
RISK_SCHEMA = "id bigint, arrival_id bigint, sampled_at timestamp, probability double"
MAX_UNMERGED_BATCHES = 16


def score_arrivals(
    arrivals_df: DataFrame,
    terms: DataFrame,
    score_names: Sequence[str],
    model_name: str = PRODUCTION_MODEL,
    roles: Roles = DEFAULT_ROLES,
) -> DataFrame:
    """Mark each arrival as 'scored' with a validated probability, or 'rejected' with a reason (``OUTCOME_SCHEMA``)."""
    has_valid_length = array_size("scores").eqNullSafe(len(score_names))
    probability = col("probability")
    reason = when(~has_valid_length, "wrong_number_of_scores").otherwise(
        unscorable_reason()
    )
    risk = when(
        has_valid_length, model_probability(terms, score_names, model_name, roles)
    )
    return arrivals_df.withColumn("probability", risk).select(
        "arrival_id",
        "id",
        "sampled_at",
        when(probability.isNotNull(), checked_probability(probability)).alias(
            "probability"
        ),
        when(probability.isNull(), reason).alias("reason"),
        when(probability.isNull(), "rejected").otherwise("scored").alias("status"),
    )


def start_outcome_sink(
    outcomes_df: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each outcome from ``score_arrivals`` exactly once, even with late or duplicate arrivals.

    Predictions go to the ``status=scored`` partition of ``output`` and quarantined rows go to
    ``status=rejected``, so the file sink commits both atomically.
    """
    writer = (
        deduplicate_stream(outcomes_df, "arrival_id")
        .writeStream.format("parquet")
        .partitionBy("status")
    )
    return start(
        outcomes_df.sparkSession,
        writer.option("path", output),
        output,
        trigger_interval,
    )


def read_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read all outcomes committed by ``start_outcome_sink``."""
    return spark.read.schema(OUTCOME_SCHEMA).parquet(output)


def start_latest_risk_upsert(
    outcomes_df: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each person's latest scored sample from ``score_arrivals`` into a table keyed by id.

    Each micro-batch appends only its latest row per id, so append cost is independent of table size. Appends are
    compacted periodically. Reads select the latest sample regardless of batch order, so replays are idempotent.
    """
    spark = outcomes_df.sparkSession
    folder = VersionedFolder(spark, output)

    def upsert(batch_df: DataFrame, _: int) -> None:
        folder.append(_get_latest_samples(batch_df))
        if len(folder.current()) > MAX_UNMERGED_BATCHES:
            folder.replace(read_latest_risks(spark, output))
            folder.discard_own_history()

    return start(
        spark,
        outcomes_df.dropna(subset="probability").writeStream.foreachBatch(upsert),
        output,
        trigger_interval,
    )


def read_latest_risks(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by ``start_latest_risk_upsert``, returning one row per person."""
    return _get_latest_samples(VersionedFolder(spark, output).read(RISK_SCHEMA))


def _get_latest_samples(scored_df: DataFrame) -> DataFrame:
    latest_sample = max_by(
        struct("arrival_id", "sampled_at", "probability"), recency_key()
    )
    return (
        scored_df.groupBy("id")
        .agg(latest_sample.alias("sample"))
        .select("id", "sample.*")
    )
