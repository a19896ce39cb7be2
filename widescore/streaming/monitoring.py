"""Streaming monitors for data quality, feature drift and feature selection."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    any_value,
    array_size,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    get,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    shiftright,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from widescore.cohort import KNOWN_ANCESTRIES, Cohort
from widescore.functions.columns import (
    all_finite,
    array_literal,
    count_mean_std,
    name_at,
)
from widescore.operators.profiling import explode_scores
from widescore.operators.screening import AUC_TOLERANCE, SCORING_THRESHOLD, is_selected
from widescore.operators.validation import OK, training_status
from widescore.streaming.feeds import deduplicate_stream, start_snapshot_sink

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000

AUDIT_SCHEMA = "sample_day date, n_arrivals bigint, n_bad_scores bigint, n_bad_ancestry bigint, n_late bigint"
DRIFT_SCHEMA = (
    "feature string, n_values bigint, mean double, std double, mean_shift double"
)
SCREEN_SCHEMA = (
    "feature string, n_cases bigint, n_controls bigint, auc double, selected boolean"
)


def start_daily_audit(
    arrivals_df: DataFrame,
    n_scores: int,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Count total, invalid and late (by over a day) arrivals per UTC sample date (``AUDIT_SCHEMA``).

    There is no watermark, so late data always updates the counts for its date.
    """
    sampled_micros = unix_micros("sampled_at")
    received_micros = unix_micros("received_at")
    event_micros = coalesce(sampled_micros, received_micros)
    quality_flags = {
        "n_bad_scores": ~all_finite("scores", n_scores),
        "n_bad_ancestry": col("ancestry").isNull()
        | ~col("ancestry").isin(*KNOWN_ANCESTRIES),
        "n_late": received_micros - sampled_micros > MICROS_PER_DAY,
    }
    sample_day = date_from_unix_date(
        (
            (event_micros - pmod(event_micros, lit(MICROS_PER_DAY))) / MICROS_PER_DAY
        ).cast("int")
    )
    flagged_df = arrivals_df.select(
        "arrival_id",
        sample_day.alias("sample_day"),
        *(quality_flags[name].alias(name) for name in quality_flags),
    )
    daily_counts_df = (
        deduplicate_stream(flagged_df, "arrival_id")
        .groupBy("sample_day")
        .agg(
            count("*").alias("n_arrivals"),
            *(count_if(name).alias(name) for name in quality_flags),
        )
    )
    return start_snapshot_sink(daily_counts_df, output, trigger_interval)


def start_drift_monitor(
    arrivals_df: DataFrame,
    train: Cohort,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Track each score's running mean, standard deviation and mean shift in training standard deviations (``DRIFT_SCHEMA``).

    Each sample must contain all the scores of ``train``, in the same order.
    """
    score_names = train.score_names
    train_stats_df = (
        explode_scores(train.people()).groupBy("pos").agg(*count_mean_std("value"))
    )
    baseline_by_position = {
        row.pos: {"center": row.mean, "spread": row.std or 1.0}
        for row in train_stats_df.collect()
    }
    ordered_baselines = [
        baseline_by_position.get(position) for position in range(len(score_names))
    ]
    baseline = get(
        array_literal(ordered_baselines, "struct<center: double, spread: double>"),
        "pos",
    )

    valid_length_df = arrivals_df.where(
        array_size("scores") == len(score_names)
    ).select("arrival_id", "scores")
    running_stats_df = (
        explode_scores(deduplicate_stream(valid_length_df, "arrival_id"))
        .dropna(subset="value")
        .groupBy("pos")
        .agg(*count_mean_std("value"))
        .withColumn(
            "mean_shift", (col("mean") - baseline["center"]) / baseline["spread"]
        )
    )
    return start_snapshot_sink(
        running_stats_df.select(name_at(score_names, "pos").alias("feature"), "*").drop(
            "pos"
        ),
        output,
        trigger_interval,
    )


def start_feature_screening(
    cohort: Cohort,
    output: str,
    trigger_interval: str | None = None,
    threshold: float = SCORING_THRESHOLD,
    tolerance: float = AUC_TOLERANCE,
) -> StreamingQuery:
    """Track each score's AUC to within ``tolerance`` as labelled records arrive (``SCREEN_SCHEMA``).

    The state is a mergeable quantile sketch per score and class, and the AUC is estimated from evenly
    spaced quantiles. The AUC error is bounded by the combined error of the two classes' CDFs, so the
    sketch and the quantile spacing each get a fifth of the tolerance.
    """
    n_quantiles = round(2.5 / tolerance)
    midpoints = array_literal((np.arange(n_quantiles) + 0.5) / n_quantiles, "double")
    summaries_df = (
        deduplicate_stream(cohort.rows, "id")
        .where(training_status(cohort) == OK)
        .select("label", posexplode("scores"))
        .groupBy((2 * col("pos") + col("label")).alias("stratum"))
        .agg(
            count("*").alias("n"),
            percentile_approx("col", midpoints, round(5 / tolerance)).alias(
                "quantiles"
            ),
        )
    )

    def compute_feature_aucs(batch_df: DataFrame) -> DataFrame:
        summary = struct("n", "quantiles")
        class_summaries = (
            any_value(when(col("stratum") % 2 == label, summary), True)
            for label in (1, 0)
        )
        paired_df = (
            batch_df.groupBy(shiftright("stratum", 1).alias("pos"))
            .agg(*class_summaries)
            .toDF("pos", "cases", "controls")
        )
        return paired_df.select(
            name_at(cohort.score_names, "pos").alias("feature"),
            zeroifnull("cases.n").alias("n_cases"),
            zeroifnull("controls.n").alias("n_controls"),
            arrow_udf(_compute_auc, "double")(
                "cases.quantiles", "controls.quantiles"
            ).alias("auc"),
        ).select("*", is_selected(threshold))

    return start_snapshot_sink(
        summaries_df, output, trigger_interval, compute_feature_aucs
    )


def _compute_auc(case_lists: pa.Array, control_lists: pa.Array) -> pa.Array:
    """Compute the AUC for each pair of ascending case and control lists, or null if either is null."""

    def compute_pair_auc(cases: np.ndarray, controls: np.ndarray) -> float:
        doubled_ranks = controls.searchsorted(cases, "left") + controls.searchsorted(
            cases, "right"
        )
        return doubled_ranks.mean() / (2 * len(controls))

    pairs = zip(case_lists, control_lists)
    aucs = [
        (
            compute_pair_auc(a.values.to_numpy(), b.values.to_numpy())
            if a.is_valid and b.is_valid
            else None
        )
        for a, b in pairs
    ]
    return pa.array(aucs, pa.float64())
