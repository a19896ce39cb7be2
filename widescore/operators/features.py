"""Build the feature table used for screening, dimensionality reduction and training."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when

from widescore.cohort import Cohort
from widescore.errors import MissingColumnError
from widescore.functions.columns import select_elements
from widescore.operators.encoding import FeatureSpace, learn_levels
from widescore.operators.splits import (
    N_FOLDS,
    SEED,
    ClassSizes,
    is_holdout,
    stratified_folds,
)
from widescore.operators.validation import (
    OK,
    validate_scoring_cohort,
    validate_training_cohort,
    is_ok,
    training_status,
)
from widescore.plans.matrix import Matrix
from widescore.session import cached, checkpointed

MIN_TASK_CELLS = 250_000
# Above this many scores, one file split may decompress to gigabytes, so rows are repartitioned based on cell count.
MAX_SCORES_WITHOUT_REPARTITION = 1000
MAX_PARTITION_CELLS = 16_000_000
# Inputs with more columns than this are checkpointed: even when cached, their query plan slows down every later job.
MAX_PLANNED_COLUMNS = 1000
VALIDATION_FOLD = 0
FITTED_FOLD = 1


@dataclass(frozen=True)
class FeatureTable(Matrix):
    """Valid samples of a training cohort, with columns ``id``, ``ancestry``, ``label``, ``features`` and ``fold``.

    All rows are in fold 0 until the table is split. ``checked`` also includes the rows that failed validation.
    """

    space: FeatureSpace
    classes: ClassSizes
    checked: DataFrame
    n_folds: int = 1

    @property
    def names(self) -> tuple[str, ...]:
        return self.space.names

    def keep(self, names: Sequence[str]) -> Self:
        """Select the named features, preserving their existing order."""
        positions = self.space.positions(names)
        if len(positions) == self.width:
            return self
        rows = self.rows.withColumn("features", select_elements("features", positions))
        return replace(
            self, rows=rows, width=len(positions), space=self.space.keep(names)
        )

    def with_folds(self, n_folds: int = N_FOLDS, seed: int | None = SEED) -> Self:
        """Assign stratified folds, shuffled by ``seed`` or in id order if ``seed`` is None."""
        fold = stratified_folds(self.rows, self.classes, n_folds, seed)
        return replace(self, rows=self.rows.withColumn("fold", fold), n_folds=n_folds)

    def with_holdout(self, seed: int = SEED) -> Self:
        """Assign a stratified 20% holdout to ``VALIDATION_FOLD`` and the remaining rows to ``FITTED_FOLD``."""
        fold = when(
            is_holdout(self.rows, self.classes, seed=seed), VALIDATION_FOLD
        ).otherwise(FITTED_FOLD)
        return replace(self, rows=self.rows.withColumn("fold", fold), n_folds=2)

    def without_holdout(self, seed: int = SEED) -> Self:
        """Return only the training rows of the ``with_holdout`` split, as a single-fold table."""
        classes = ClassSizes(
            *(
                size - quota
                for size, quota in zip(self.classes, self.classes.holdout_quotas())
            )
        )
        rows = self.rows.where(
            ~is_holdout(self.rows, self.classes, seed=seed)
        ).withColumn("fold", lit(0))
        return replace(self, rows=rows, height=sum(classes), classes=classes, n_folds=1)


@contextmanager
def feature_table(cohort: Cohort) -> Iterator[FeatureTable]:
    """Validate and encode a training cohort, caching it for the duration of the ``with`` block.

    A sample is valid if it has a label of 0 or 1, an ancestry and only finite scores. The job that
    materializes the cache also collects the ancestry levels and the class sizes.
    """
    if not cohort.labelled:
        raise MissingColumnError([cohort.roles.label])
    checked_df = _repartition_wide_cohort(validate_training_cohort(cohort), cohort)
    if cohort.n_input_columns > MAX_PLANNED_COLUMNS:
        checked_df = checkpointed(checked_df)
    with cached(checked_df):
        valid_df = checked_df.where(is_ok())
        counts_df = valid_df.groupBy("ancestry").agg(
            count("*").alias("n"), F.sum("label").alias("cases")
        )
        ancestry_counts = sorted(counts_df.collect())
        height = sum(row.n for row in ancestry_counts)
        cases = sum(row.cases for row in ancestry_counts)
        levels = tuple(row.ancestry for row in ancestry_counts)
        space = FeatureSpace(cohort.score_names, levels, levels[1:], cohort.roles)
        width = len(space.names)
        partitions = task_count(checked_df, height * width)
        rows = valid_df.select(
            "id", "ancestry", "label", space.features(), lit(0).alias("fold")
        ).coalesce(partitions)
        yield FeatureTable(
            rows,
            width,
            height,
            partitions,
            space,
            ClassSizes(height - cases, cases),
            checked_df,
        )


def training_features(cohort: Cohort) -> DataFrame:
    """Return the ``id``, ``label`` and ``features`` of valid samples as a plain, uncached projection."""
    valid_cohort = cohort.where(training_status(cohort) == OK)
    levels = learn_levels(valid_cohort)
    space = FeatureSpace(cohort.score_names, levels, levels[1:], cohort.roles)
    return valid_cohort.people().select("id", "label", space.features())


def task_count(cached_df: DataFrame, n_cells: int) -> int:
    """Return the partition count of a cached DataFrame, capped so that task startup overhead does not dominate."""
    return max(
        1,
        min(
            cached_df.select().rdd.getNumPartitions(),
            math.ceil(n_cells / MIN_TASK_CELLS),
        ),
    )


def scorable_features(cohort: Cohort, space: FeatureSpace) -> DataFrame:
    """Return the ``id`` and ``features`` of samples with an ancestry in ``space`` and finite values for its scores."""
    return (
        validate_scoring_cohort(cohort, space)
        .where(is_ok())
        .select("id", space.features())
    )


def _repartition_wide_cohort(df: DataFrame, cohort: Cohort) -> DataFrame:
    """Repartition a wide cohort to bound partition size, shuffling only if its input splits are too large."""
    if len(cohort.score_names) <= MAX_SCORES_WITHOUT_REPARTITION:
        return df
    n_partitions = math.ceil(
        cohort.rows.count() * len(cohort.score_names) / MAX_PARTITION_CELLS
    )
    return (
        df.repartition(n_partitions, "id")
        if n_partitions > cohort.rows.select().rdd.getNumPartitions()
        else df
    )
