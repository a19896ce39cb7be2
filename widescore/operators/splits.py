"""Exact stratified splits and class weights.

Ranking samples within a class would send each class to a single task. Instead, only the sort keys at
the split boundaries are looked up, so a sample's split becomes a column expression over id and label.
The expression needs no join or shuffle and is deterministic across task retries.
"""

import math
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when, xxhash64
from pyspark.sql.types import IntegralType

from widescore.errors import CannotFitError, InputError
from widescore.plans.ranks import find_keys_at_ranks

SEED = 42
N_FOLDS = 5
HOLDOUT_SHARE = Fraction(1, 5)


class ClassSizes(NamedTuple):
    """Sample counts per class, indexed by label."""

    controls: int
    cases: int

    def require_both(self) -> None:
        if not all(self):
            raise CannotFitError(
                f"A class is absent: {self.cases} cases and {self.controls} controls are usable"
            )

    def require_folds(self, n_folds: int) -> None:
        if min(self) < n_folds:
            raise CannotFitError(
                f"A class has fewer rows than folds: {self.cases} cases and {self.controls} controls "
                f"are usable for {n_folds} folds"
            )

    def balanced_weights(self) -> tuple[float, float]:
        """Return weights by label that give non-empty classes equal total weight, summing to the sample count."""
        n_classes = sum(size > 0 for size in self)
        return tuple(sum(self) / (n_classes * size) if size else 0.0 for size in self)

    def holdout_quotas(self, fraction: Fraction = HOLDOUT_SHARE) -> tuple[int, int]:
        """Allocate ``ceil(total * fraction)`` holdout samples to classes by largest remainder; ties go to controls."""
        total = sum(self)
        n_holdout = math.ceil(total * fraction)
        cases, remainder = divmod(n_holdout * self.cases, max(1, total))
        cases += 2 * remainder > total
        return n_holdout - cases, cases


def class_sizes(df: DataFrame) -> ClassSizes:
    """Count samples per class. Expects one row per sample and a ``label`` of 0 or 1."""
    return ClassSizes(
        *df.agg(count_if(col("label") == 0), count_if(col("label") == 1)).first()
    )


def by_label(control_value: object, case_value: object) -> Column:
    return when(col("label") == 1, case_value).otherwise(control_value)


def stratified_folds(
    df: DataFrame, classes: ClassSizes, n_folds: int = N_FOLDS, seed: int | None = SEED
) -> Column:
    """Assign each sample to a fold so that fold sizes differ by at most one, both overall and per class.

    Fold slots are allocated round-robin, controls first. Each class then fills its slots fold by
    fold, in a pseudorandom order set by ``seed``, or by ascending id if ``seed`` is None.
    """
    if n_folds < 2:
        raise InputError("Cross-validation needs at least two folds")
    classes.require_folds(n_folds)
    class_slots = (range(classes.controls), range(classes.controls, sum(classes)))
    split_sizes = [
        [
            len(slots[(fold - slots.start) % n_folds :: n_folds])
            for fold in range(n_folds)
        ]
        for slots in class_slots
    ]
    return _assign_splits(df, _hash_sort_key(df, "folds", seed), split_sizes)


def is_holdout(
    df: DataFrame,
    classes: ClassSizes,
    fraction: Fraction = HOLDOUT_SHARE,
    seed: int = SEED,
) -> Column:
    """Return whether each sample is held out for validation. Each class contributes exactly its quota."""
    split_sizes = [
        [size - quota, quota]
        for size, quota in zip(classes, classes.holdout_quotas(fraction))
    ]
    return _assign_splits(df, _hash_sort_key(df, "holdout", seed), split_sizes) == 1


def _hash_sort_key(df: DataFrame, salt: str, seed: int | None) -> Column:
    """Return a 64-bit sort key. Distinct integer ids hash to distinct keys, so ties cannot affect split sizes."""
    if seed is not None:
        return xxhash64(lit(f"{salt}:{seed}"), "id")
    if not isinstance(df.schema["id"].dataType, IntegralType):
        raise InputError("Unshuffled folds need integer ids")
    return col("id")


def _assign_splits(
    df: DataFrame, sort_key: Column, split_sizes: list[list[int]]
) -> Column:
    """Assign split indices within each class in ``sort_key`` order, with ``split_sizes[label][split]`` rows in each."""
    start_ranks = [
        [rank for rank in accumulate(sizes) if rank < sum(sizes)]
        for sizes in split_sizes
    ]
    target_ranks = [
        (label, rank) for label, ranks in enumerate(start_ranks) for rank in ranks
    ]
    boundary_keys = find_keys_at_ranks(df, col("label"), sort_key, target_ranks)
    return by_label(
        *(
            sum(
                (
                    (sort_key >= boundary_keys[label, rank]).cast("int")
                    for rank in ranks
                ),
                lit(0),
            )
            for label, ranks in enumerate(start_ranks)
        )
    )
