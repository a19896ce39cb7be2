"""Operators for long-format scores, with columns ``id``, ``score_name``, ``score_value`` and ``computed_at``.

The data may be heavily skewed on score name, so every grouping by name pre-aggregates before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from widescore.cohort import Cohort
from widescore.functions.columns import is_finite
from widescore.operators.auc import grouped_auc
from widescore.operators.screening import SCORING_THRESHOLD, is_selected

PROFILE_QUANTILES = {"q01": 0.01, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}


def get_latest_scores(scores_df: DataFrame) -> DataFrame:
    """Return the latest finite value per id and score name, breaking timestamp ties by the larger value."""
    latest = F.max(struct("computed_at", "score_value")).getField("score_value")
    return (
        scores_df.where(is_finite("score_value"))
        .groupBy("id", "score_name")
        .agg(latest.alias("score_value"))
    )


def attach_score_blocks(cohort: Cohort, scores_df: DataFrame) -> DataFrame:
    """Join the latest scores to the cohort by id, as parallel name and value arrays sorted by name.

    The full outer join keeps unmatched ids from both sides. Each array has at most one entry per score name.
    """
    block = sort_array(collect_list(struct("score_name", "score_value"))).alias("block")
    samples_df = cohort.rows.groupBy("id").agg(
        first("label").alias("label"), lit(True).alias("in_cohort")
    )
    return samples_df.join(
        get_latest_scores(scores_df).groupBy("id").agg(block), "id", "full"
    ).select(
        "id",
        col("in_cohort").isNotNull().alias("in_cohort"),
        col("label").alias(cohort.roles.label),
        coalesce("block.score_name", array()).alias("score_names"),
        coalesce("block.score_value", array()).alias("score_values"),
    )


def screen_scores(
    cohort: Cohort, scores_df: DataFrame, threshold: float = SCORING_THRESHOLD
) -> DataFrame:
    """Compute each score's exact AUC over the labelled samples that have a value for it."""
    labelled_df = get_latest_scores(scores_df).join(cohort.outcomes(), "id")
    return grouped_auc(labelled_df, ["score_name"], "score_value").select(
        "*", is_selected(threshold)
    )


def approximate_quantiles(scores_df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute each score's exact count, min and max, and quantiles with relative rank error at most ``rank_error``."""
    estimates = percentile_approx(
        "score_value", list(PROFILE_QUANTILES.values()), round(2 / rank_error)
    )
    return (
        scores_df.where(is_finite("score_value"))
        .groupBy("score_name")
        .agg(
            count("*").alias("n_values"),
            F.min("score_value").alias("min_value"),
            *(estimates[i].alias(name) for i, name in enumerate(PROFILE_QUANTILES)),
            F.max("score_value").alias("max_value"),
        )
    )


def approximate_coverage(scores_df: DataFrame, register_bits: int = 13) -> DataFrame:
    """Compute each score's exact row count and a HyperLogLog estimate of its distinct ids with a finite value.

    Sketches for rare scores stay small. With 13 bits, estimates for common scores have a standard error of 1.15%.
    """
    n_ids = hll_sketch_estimate(
        hll_sketch_agg(when(is_finite("score_value"), col("id")), register_bits)
    )
    return scores_df.groupBy("score_name").agg(
        count("*").alias("n_rows"), n_ids.alias("approx_ids")
    )
