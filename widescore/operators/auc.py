"""Exact ROC AUC: the probability that a case has a higher value than a control, with ties counted as half.

Values are range-partitioned into segments. Concordant pairs are counted within each segment, and pairs that
span two segments are derived from the segments' class totals. All arithmetic before the final division
uses integers, so the result does not depend on how the rows were partitioned.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    try_divide,
    when,
)

from widescore.plans.matrix import Matrix
from widescore.plans.segments import sum_preceding
from widescore.plans.value_ranges import (
    map_ranges,
    choose_range_count,
    build_sorted_runs,
    merge_value_counts,
)

# Pair counts overflow 64-bit integers at a few billion rows.
PAIR_COUNT_TYPE = "decimal(38, 0)"


def count_classes_by_value(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count ``n_cases`` and ``n_controls`` per group and distinct value, with partial aggregation before the shuffle."""
    return df.groupBy(*keys, value_col).agg(
        F.sum("label").alias("n_cases"), F.sum(1 - col("label")).alias("n_controls")
    )


def grouped_auc(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``n_cases``, ``n_controls`` and ``auc`` per group. Expects a finite ``value_col`` and a 0/1 ``label``.

    The AUC is null for a group with only one class. Scales to many groups, skewed groups and heavily tied values.

    Uses one shuffle and no row-level window. Each case is emitted twice, sorting before and after the controls with
    the same value, so ties count as half. Its position in a sorted partition gives the number of controls below it.
    """
    tie_breaker = explode(
        when(col("label") == 1, lit([-1, 1])).otherwise(lit([0]))
    ).alias("side")
    exploded_df = df.select(
        *keys, value_col, tie_breaker, spark_partition_id().alias("source")
    )
    sorted_df = exploded_df.repartitionByRange(
        *exploded_df.columns
    ).sortWithinPartitions(*keys, value_col, "side")
    # The upper 31 bits of this ID are the partition ID, and the lower 33 are the row's position in the partition.
    indexed_df = sorted_df.withColumn("row_id", monotonically_increasing_id())
    is_case = col("side") != 0
    position = col("row_id") % (1 << 33)
    n_case_rows = count_if(is_case)
    rank_sum = F.sum(when(is_case, position).otherwise(0)) - n_case_rows * F.min(
        position
    )
    segments = indexed_df.groupBy(*keys, shiftright("row_id", 33).alias("stretch")).agg(
        n_case_rows.alias("n_cases"),
        count_if(~is_case).alias("n_controls"),
        (2 * rank_sum - n_case_rows * (n_case_rows - 1))
        .cast(PAIR_COUNT_TYPE)
        .alias("half_wins"),
    )
    return _finalize_auc(segments, keys, "stretch").withColumn(
        "n_cases", shiftright("n_cases", 1)
    )


def column_aucs(matrix: Matrix) -> np.ndarray:
    """The AUC of every column of a matrix whose rows have a 0/1 ``label``; NaN if a class is absent."""
    return subset_aucs(matrix, lit(0), np.ones((1, 1), bool))[0]


def subset_aucs(matrix: Matrix, group: Column, subsets: np.ndarray) -> np.ndarray:
    """Compute each column's AUC within each row subset in one shuffle. The result has shape (n_subsets, n_columns).

    ``group`` is a zero-based index of disjoint row groups, such as folds, and ``subsets[s, g]`` is true
    if subset ``s`` includes group ``g``. The AUC is NaN where a subset lacks a class.
    """
    n_strata = 2 * subsets.shape[1]
    groups_by_subset = [np.flatnonzero(subset) for subset in subsets]

    def count_pairs(range_key: dict, chunks: Iterator[np.ndarray]) -> Iterator[tuple]:
        _, counts = merge_value_counts(chunks, n_strata)
        for subset, groups in enumerate(groups_by_subset):
            cases = counts[:, 2 * groups + 1].sum(axis=1)
            controls = counts[:, 2 * groups].sum(axis=1)
            yield range_key["feature_idx"], range_key[
                "value_range"
            ], subset, *_count_concordant_pairs(cases, controls)

    runs = build_sorted_runs(
        matrix, choose_range_count(matrix, n_strata), 2 * group + col("label")
    )
    schema = f"feature_idx int, value_range int, subset long, n_cases long, n_controls long, half_wins {PAIR_COUNT_TYPE}"
    segments = map_ranges(runs, count_pairs, schema)
    result = _finalize_auc(segments, ["subset", "feature_idx"], "value_range").toArrow()
    aucs = np.full((len(subsets), matrix.width), np.nan)
    aucs[result["subset"].to_numpy(), result["feature_idx"].to_numpy()] = result[
        "auc"
    ].to_numpy()
    return aucs


def _count_concordant_pairs(
    cases: np.ndarray, controls: np.ndarray
) -> tuple[int, int, int]:
    """Return the class totals and twice the Mann-Whitney U statistic, given class counts in ascending value order."""
    n_cases = int(cases.sum())
    n_controls = int(controls.sum())
    dtype = np.int64 if n_cases * n_controls < 1 << 62 else object
    return (
        n_cases,
        n_controls,
        int(cases.astype(dtype) @ (2 * np.cumsum(controls) - controls).astype(dtype)),
    )


def _merge_segments(
    segments: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge each group's segments, counting every case as concordant with all controls in earlier segments."""
    preceding_controls = sum_preceding(
        "n_controls", Window.partitionBy(*keys).orderBy(order_col)
    )
    return (
        segments.withColumn(
            "half_wins",
            col("half_wins")
            + col("n_cases").cast(PAIR_COUNT_TYPE) * (2 * preceding_controls),
        )
        .groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_cases", "n_controls", "half_wins")
            )
        )
    )


def _finalize_auc(
    segments: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    doubled_pair_count = col("n_cases").cast(PAIR_COUNT_TYPE) * (2 * col("n_controls"))
    auc = try_divide(col("half_wins").cast("double"), doubled_pair_count.cast("double"))
    return _merge_segments(segments, keys, order_col).select(
        *keys, "n_cases", "n_controls", auc.alias("auc")
    )
