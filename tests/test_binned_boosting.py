"""Tests for histogram-based gradient boosting (used for large tables) on synthetic cohorts."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests import brute_force
from tests.brute_force import Dense
from tests.support import make_cohort, generate_people, generate_noise_cohort
from tests.test_trees import predicted
from widescore import Boosting, Recipe, RiskModel, feature_table, fit
from widescore.models import binned_boosting, binned_forest, trees

PEOPLE = generate_people(3000)
BOOSTING = Boosting(n_trees=4, max_depth=4)


@pytest.fixture(scope="module")
def table(spark):
    with feature_table(make_cohort(spark, PEOPLE)) as prepared_table:
        yield prepared_table


@pytest.fixture
def as_if_tall(monkeypatch):
    monkeypatch.setattr(trees, "MAX_MLLIB_BOOSTING_ROWS", 0)
    monkeypatch.setattr(trees, "GBTClassifier", None)


@pytest.mark.parametrize("balanced", [False, True])
def test_probabilities_match_mllib_without_subsampling(spark, request, balanced):
    rng = np.random.default_rng(0)
    a, b = rng.integers(0, 12, (2, 4000)) * 1.0
    y = (rng.random(4000) < 0.3 + 0.2 * np.sin(a) + 0.02 * b) * 1
    boosting = replace(
        BOOSTING,
        learning_rate=0.2,
        row_fraction=1,
        feature_fraction=1,
        min_leaf=150,
        balanced=balanced,
    )
    with feature_table(
        make_cohort(
            spark, generate_noise_cohort(4000, 0) | {"a": a, "b": b, "breast_cancer": y}
        )
    ) as table:
        (expected,) = predicted(table, boosting)
        request.getfixturevalue("as_if_tall")
        assert predicted(table, boosting)[0] == pytest.approx(expected, abs=1e-5)


def test_predictions_are_independent_of_row_order_and_partitioning(
    spark, table, as_if_tall, monkeypatch
):
    (expected,) = predicted(table, BOOSTING)
    assert brute_force.auc(expected, Dense.of(PEOPLE).y) > 0.85
    monkeypatch.setattr(binned_forest, "MAX_BLOCK_ROWS", 500)
    monkeypatch.setattr(binned_boosting, "MIN_TASK_CELLS", 1)
    monkeypatch.setattr(binned_boosting, "MERGE_FAN_IN", 2)
    monkeypatch.setattr(binned_boosting, "CHECKPOINT_ROUNDS", 2)
    with feature_table(make_cohort(spark, PEOPLE[::-1])) as reversed_table:
        assert predicted(reversed_table, BOOSTING)[0].tolist() == expected.tolist()


def test_save_and_load_preserves_predictions(
    spark, table, as_if_tall, tmp_path, monkeypatch
):
    (expected,) = predicted(table, BOOSTING)
    monkeypatch.setattr(binned_boosting, "MAX_WAVE_NODES", 100)
    fit(table, Recipe(BOOSTING)).save(spark, str(tmp_path))
    model = RiskModel.load(spark, str(tmp_path))
    assert len(model.predictor.waves) == 2
    scored = (
        model.with_probability(table.rows, col("features"), lit(True), "risk")
        .toArrow()
        .sort_by("id")
    )
    assert scored["risk"].to_numpy() == pytest.approx(expected)


def test_runs_one_stage_per_tree_level_and_leaks_no_cached_rdds(
    spark, table, as_if_tall
):
    sc, stage_counts = spark.sparkContext, []
    cached_before = set(sc._jsc.getPersistentRDDs())
    for n_trees in (2, 5):
        sc.setLocalProperty("spark.jobGroup.id", f"boosting {n_trees}")
        predicted(table, replace(BOOSTING, n_trees=n_trees))
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_ids = sc.statusTracker().getJobIdsForGroup(f"boosting {n_trees}")
        stage_counts.append(
            sum(
                len(sc.statusTracker().getJobInfo(job_id).stageIds)
                for job_id in job_ids
            )
        )
    assert stage_counts[1] - stage_counts[0] == 3 * BOOSTING.max_depth
    assert set(sc._jsc.getPersistentRDDs()) <= cached_before
