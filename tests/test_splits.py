import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit

from tests import brute_force
from widescore import CannotFitError, InputError
from widescore.operators.splits import (
    ClassSizes,
    class_sizes,
    is_holdout,
    stratified_folds,
)
from widescore.plans.ranks import find_keys_at_ranks
from widescore.queries import preparation


@pytest.fixture
def people(spark):
    """Return labelled rows with ids clustered at several magnitudes, including the int64 minimum and maximum."""
    rng = np.random.default_rng(3)
    ids = np.concatenate(
        [[-(2**63), 2**63 - 1], np.arange(-20, 80), 4 * 10**9 + 7 * np.arange(101)]
    )
    return spark.createDataFrame(
        pa.table({"id": rng.permutation(ids), "label": (rng.random(203) < 0.3) * 1})
    )


def collect_split_assignments(df, split_col):
    return (
        df.withColumn("part", split_col).toPandas().sort_values("id", ignore_index=True)
    )


def test_find_keys_at_ranks_handles_duplicate_keys(spark, at_any_size):
    keys = np.sort(np.random.default_rng(4).integers(-30, 30, 200) ** 9)
    df = spark.createDataFrame(pa.table({"key": keys}))
    targets = [(0, rank) for rank in (0, 1, 77, 78, 150, 199)]
    assert find_keys_at_ranks(df, lit(0), col("key"), targets) == {
        (0, rank): keys[rank] for _, rank in targets
    }


def test_ordered_folds_are_assigned_in_id_order(people, at_any_size):
    folds = collect_split_assignments(
        people, stratified_folds(people, class_sizes(people), seed=None)
    )
    assert list(folds.part) == list(brute_force.ordered_folds(folds.label.to_numpy()))


@pytest.mark.parametrize("n_folds", [3, 5])
def test_shuffled_folds_are_balanced_and_depend_only_on_data_and_seed(people, n_folds):
    classes = class_sizes(people)
    folds = collect_split_assignments(
        people, stratified_folds(people, classes, n_folds)
    )
    for rows in (folds, folds[folds.label == 0], folds[folds.label == 1]):
        assert np.ptp(np.bincount(rows.part, minlength=n_folds)) <= 1
    assert abs(np.corrcoef(folds.index, folds.part)[0, 1]) < 0.2
    shuffled_df = people.repartition(5)
    assert folds.equals(
        collect_split_assignments(
            shuffled_df, stratified_folds(shuffled_df, classes, n_folds)
        )
    )
    assert not folds.equals(
        collect_split_assignments(
            people, stratified_folds(people, classes, n_folds, seed=7)
        )
    )


def test_string_ids_support_shuffled_but_not_ordered_folds(people):
    df = people.withColumn("id", concat(lit("person "), "id"))
    assert (
        np.ptp(
            np.bincount(
                collect_split_assignments(
                    df, stratified_folds(df, class_sizes(df))
                ).part
            )
        )
        <= 1
    )
    with pytest.raises(InputError, match="integer ids"):
        stratified_folds(df, class_sizes(df), seed=None)


def test_stratified_folds_rejects_class_with_fewer_rows_than_folds(people):
    with pytest.raises(CannotFitError, match="fewer rows than folds"):
        stratified_folds(people, ClassSizes(controls=100, cases=4))


@given(st.integers(0, 10**12), st.integers(1, 10**12))
def test_holdout_quotas_are_proportional(controls, cases):
    total = controls + cases
    quotas = ClassSizes(controls, cases).holdout_quotas()
    assert sum(quotas) == -(-total // 5)
    assert 2 * abs(quotas[1] * total - sum(quotas) * cases) <= total


def test_holdout_quotas_assign_tied_remainder_to_controls():
    assert ClassSizes(controls=2, cases=2).holdout_quotas() == (1, 0)


@pytest.mark.parametrize("labels", [[], [1], [0, 0, 0], [0, 1], [0] * 20 + [1]])
def test_holdout_matches_quotas_for_small_cohorts(spark, labels):
    people_df = spark.createDataFrame(list(enumerate(labels)), "id long, label int")
    classes = class_sizes(people_df)
    holdout_df = people_df.where(is_holdout(people_df, classes))
    assert class_sizes(holdout_df) == classes.holdout_quotas()


def test_balanced_weights():
    assert ClassSizes(5, 3).balanced_weights() == pytest.approx((0.8, 4 / 3))
    assert ClassSizes(5, 0).balanced_weights()[0] == 1


def test_sample_cohort_splits_are_stratified_and_uncorrelated(spark, data_dir):
    split = preparation.stratified_holdout(spark, data_dir).toPandas().set_index("id")
    assert split.index.is_unique
    assert split.is_validation.sum() == np.ceil(len(split) / 5)
    assert all(
        rows.is_validation.sum() == quota
        for quota, rows in split.groupby("class_quota")
    )
    folds = (
        preparation.stratified_kfold(spark, data_dir)
        .toPandas()
        .set_index("id")
        .loc[split.index]
    )
    assert all(
        np.ptp(np.bincount(rows.fold)) <= 1
        for _, rows in folds.groupby("breast_cancer")
    )
    assert abs(np.corrcoef(folds.fold, split.is_validation)[0, 1]) < 0.1
