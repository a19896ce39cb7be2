"""Upsert newly measured samples into a stored cohort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from widescore.cohort import DEFAULT_ROLES, NAMES_METADATA, Cohort, Roles
from widescore.functions.columns import all_finite
from widescore.sources.folders import VersionedFolder


def recency_key() -> Column:
    """Return a sort key that orders samples by ``sampled_at`` (null is oldest), then by ``arrival_id``."""
    return struct("sampled_at", "arrival_id")


def store_cohort(cohort: Cohort, path: str) -> None:
    """Write the deduplicated cohort as the target table for later merges."""
    cohort_df = cohort.people().select(
        *cohort.stored_columns(unique_ids=True),
        lit("kept").alias("action"),
        lit(None).cast("bigint").alias("arrival_id"),
        lit(None).cast("timestamp").alias("sampled_at"),
    )
    VersionedFolder(cohort.spark, path).replace(cohort_df)


def merge_arrivals(
    arrivals: DataFrame, path: str, roles: Roles = DEFAULT_ROLES
) -> DataFrame:
    """Upsert each person's latest complete sample into the stored cohort and return the updated table.

    A sample overwrites the ancestry and all scores only if it is newer than the stored one, so the
    merge is idempotent. ``action`` describes each row's change relative to the originally stored
    cohort. The previous version stays current until the new one is fully written.
    """
    folder = VersionedFolder(arrivals.sparkSession, path)
    target_df = folder.read()
    score_names = target_df.schema["scores"].metadata[NAMES_METADATA]
    update_columns = ("sampled_at", "arrival_id", roles.ancestry, "scores")
    is_complete = col(roles.ancestry).isNotNull() & all_finite(
        "scores", len(score_names)
    )
    latest_df = (
        arrivals.where(is_complete)
        .groupBy(roles.id)
        .agg(max_by(struct(*update_columns), recency_key()).alias("sample"))
    )

    is_newer = struct("sample.sampled_at", "sample.arrival_id") > recency_key()
    action = when(is_newer & (col("action") == "kept"), "updated").otherwise(
        coalesce("action", lit("inserted"))
    )
    update_exprs = {
        name: when(is_newer, col("sample")[name]).otherwise(col(name))
        for name in update_columns
    }
    merged_df = (
        target_df.join(latest_df, roles.id, "full")
        .withColumns({"action": action, **update_exprs})
        .drop("sample")
    )
    folder.replace(merged_df.to(target_df.schema))
    return folder.read(target_df.schema)
