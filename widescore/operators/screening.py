"""Univariate feature selection by AUC.

With thousands of noisy scores, screening is what makes downstream model fitting feasible and accurate.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
)

from widescore.errors import CannotFitError
from widescore.functions.columns import array_literal, name_at
from widescore.operators.auc import column_aucs, grouped_auc, subset_aucs
from widescore.operators.features import FeatureTable
from widescore.plans.matrix import summarize
from widescore.plans.value_ranges import boundaries
from widescore.session import checkpointed, create_local_dataframe

# AUC screening thresholds for the scoring model, tuning and exploration, respectively.
SCORING_THRESHOLD = 0.5175
TUNING_THRESHOLD = 0.52
STRONG_THRESHOLD = 0.6
THRESHOLDS = (SCORING_THRESHOLD, TUNING_THRESHOLD, STRONG_THRESHOLD)

TOP_K = 30
AUC_TOLERANCE = 0.001


@dataclass(frozen=True)
class ScreenResult:
    """The AUC of every feature of a table, in feature order; NaN if a class is absent."""

    table: FeatureTable
    aucs: np.ndarray

    def passing(self, threshold: float, two_sided: bool = False) -> tuple[str, ...]:
        """Return the names of features with AUC >= ``threshold``, using max(AUC, 1 - AUC) if ``two_sided``."""
        effective_aucs = (
            np.maximum(self.aucs, 1 - self.aucs) if two_sided else self.aucs
        )
        return tuple(compress(self.table.names, effective_aucs >= threshold))

    def keep(self, threshold: float, two_sided: bool = False) -> FeatureTable:
        """Select the passing features for fitting. Raises ``CannotFitError`` if none pass or a class is absent."""
        self.table.classes.require_both()
        if not (names := self.passing(threshold, two_sided)):
            raise CannotFitError(
                f"No feature is kept: none reaches an AUC of {threshold}"
            )
        return self.table.keep(names)

    def frame(self) -> DataFrame:
        """Return one row per feature with its index, its AUC and the class sizes."""
        controls, cases = self.table.classes
        rows = (
            (name, feature_idx, _nan_to_none(auc), cases, controls)
            for feature_idx, (name, auc) in enumerate(zip(self.table.names, self.aucs))
        )
        schema = "feature string, feature_idx int, auc double, n_cases bigint, n_controls bigint"
        return create_local_dataframe(self.table.spark, rows, schema)

    def selections(self, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
        """Return the features selected at each threshold, with their 0-based position in that selection."""
        window = Window.partitionBy("threshold")
        return (
            self.frame()
            .withColumn("threshold", explode(array_literal(thresholds, "double")))
            .where(col("auc") >= col("threshold"))
            .select(
                "threshold",
                "feature",
                (row_number().over(window.orderBy("feature_idx")) - 1).alias(
                    "position"
                ),
                "auc",
                count("*").over(window).cast("int").alias("n_selected"),
            )
        )


def is_selected(threshold: float) -> Column:
    """Return whether the ``auc`` column is at least ``threshold``; false for a null AUC."""
    return coalesce(col("auc") >= threshold, lit(False)).alias("selected")


def screen(table: FeatureTable) -> ScreenResult:
    """Compute the exact AUC of every feature."""
    return ScreenResult(table, column_aucs(table))


def screened(
    table: FeatureTable, threshold: float
) -> AbstractContextManager[FeatureTable]:
    """Select the features with AUC >= ``threshold`` and cache the result for the duration of a ``with`` block."""
    return screen(table).keep(threshold).cached()


def screen_excluding_folds(
    table: FeatureTable, held_out: Sequence[int | None]
) -> list[ScreenResult]:
    """Compute exact AUCs with each fold in ``held_out`` excluded in turn; a None entry uses all rows."""
    fold_masks = np.array(
        [[fold != excluded for fold in range(table.n_folds)] for excluded in held_out]
    )
    return [
        ScreenResult(table, aucs)
        for aucs in subset_aucs(table, col("fold"), fold_masks)
    ]


def approximate_screen(
    table: FeatureTable, tolerance: float = AUC_TOLERANCE
) -> ScreenResult:
    """Estimate every feature's AUC to within ``tolerance``, shuffling only histograms.

    All rows are counted by class in buckets between, and exactly at, each feature's approximate quantiles.
    Only case-control pairs between the same two quantiles have an unknown order. They count as ties, so their
    number bounds the error. The rare feature whose bound exceeds ``tolerance`` falls back to the exact AUC.
    """
    if not all(table.classes) or not table.width:
        return ScreenResult(table, np.full(table.width, np.nan))
    n_ranges = math.ceil(1 / tolerance)
    serialized_edges = dict(boundaries(table, n_ranges, by_rows=True).collect())
    bucket_edges = [
        np.frombuffer(serialized_edges.get(feature_idx, b""))
        for feature_idx in range(table.width)
    ]

    def build_histograms(
        features: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        sorted_by_class = [
            np.sort(features[labels == label].T.copy()) for label in (0, 1)
        ]
        for feature_idx, edges in enumerate(bucket_edges):
            yield feature_idx, np.array(
                [
                    _count_by_bucket(values[feature_idx], edges)
                    for values in sorted_by_class
                ]
            )

    histograms = summarize(
        table, build_histograms, "label", numbers=4 * n_ranges * table.width
    )
    aucs = np.empty(table.width)
    needs_exact = np.zeros(table.width, bool)
    for feature_idx, counts in histograms.items():
        controls, cases = counts / counts.sum(axis=1, keepdims=True)
        aucs[feature_idx] = min(1.0, cases @ (np.cumsum(controls) - controls / 2))
        needs_exact[feature_idx] = cases[::2] @ controls[::2] / 2 > tolerance
    if needs_exact.any():
        aucs[needs_exact] = column_aucs(
            table.keep(tuple(compress(table.names, needs_exact)))
        )
    return ScreenResult(table, aucs)


def screen_by_ancestry(table: FeatureTable) -> DataFrame:
    """Compute each score's exact AUC per ancestry group, removing the effect of shifts between groups."""
    scores = table.keep(table.space.scores)
    auc_df = grouped_auc(
        scores.rows.select("ancestry", "label", posexplode("features")),
        ["pos", "ancestry"],
        "col",
    )
    named_df = auc_df.select(name_at(scores.names, "pos").alias("feature"), "*").drop(
        "pos"
    )
    return checkpointed(
        named_df.withColumnRenamed("ancestry", table.space.roles.ancestry)
    )


def compute_selection_stability(
    table: FeatureTable, threshold: float = SCORING_THRESHOLD
) -> DataFrame:
    """Return each feature's AUC range and selection count when each fold is held out in turn."""
    aucs = np.array(
        [result.aucs for result in screen_excluding_folds(table, range(table.n_folds))]
    )
    rows = zip(
        table.names, aucs.min(axis=0), aucs.max(axis=0), (aucs >= threshold).sum(axis=0)
    )
    return create_local_dataframe(
        table.spark,
        rows,
        "feature string, auc_min double, auc_max double, n_folds_selected int",
    )


def top_features(metrics_df: DataFrame, metric: str, k: int = TOP_K) -> DataFrame:
    """Rank the top ``k`` features by descending ``metric``, breaking ties by ``feature_idx``."""
    top_df = (
        metrics_df.dropna(subset=metric)
        .orderBy(desc(metric), "feature_idx")
        .limit(k)
        .select("feature", metric)
    )
    rows = ((rank, *row) for rank, row in enumerate(top_df.collect(), start=1))
    return create_local_dataframe(
        metrics_df.sparkSession, rows, f"rank int, feature string, {metric} double"
    )


def _count_by_bucket(ascending: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Count sorted values in alternating buckets: below the first edge, equal to it, between it and the next, etc."""
    offsets = np.column_stack(
        [ascending.searchsorted(edges, "left"), ascending.searchsorted(edges, "right")]
    )
    return np.diff(offsets.ravel(), prepend=0, append=len(ascending))


def _nan_to_none(auc: float) -> float | None:
    return None if math.isnan(auc) else auc
