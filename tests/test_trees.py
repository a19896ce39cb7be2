from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, lit
from tests.support import make_cohort, generate_people, generate_noise_cohort
from widescore import (
    Boosting,
    Forest,
    Logistic,
    Recipe,
    cross_validate,
    feature_table,
    fit,
)
from widescore.jobs import explore
from widescore.models import trees
from widescore.models.training import FitSpec, evaluate
from widescore.models.tuning import forest_grid

PEOPLE = generate_people(600)
SMALL_FOREST = Forest(n_trees=12, max_depth=4)
SMALL_BOOSTING = Boosting(n_trees=6, max_depth=2)


@pytest.fixture(scope="module")
def table(spark):
    with feature_table(make_cohort(spark, PEOPLE)) as features:
        yield features


def predicted(table, *classifiers) -> list[np.ndarray]:
    """Return each classifier's predicted probabilities for all rows, sorted by id."""

    def collect_probabilities(scored) -> dict:
        return {
            spec: scored.of(spec).toArrow().sort_by("id")["probability"].to_numpy()
            for spec in scored.columns
        }

    specs = [FitSpec(Recipe(classifier)) for classifier in classifiers]
    return list(
        map(evaluate(table, specs, collect_probabilities, all_folds=True).get, specs)
    )


@pytest.mark.parametrize("classifier", [SMALL_FOREST, SMALL_BOOSTING])
def test_fitted_model_batched_predictions_match_single_batch(
    table, classifier, monkeypatch
):
    monkeypatch.setattr(trees, "PART_SIZES", (5,))
    (single_batch_probabilities,) = predicted(table, classifier)
    monkeypatch.setattr(trees, "MAX_WAVE_PARTS", 2)
    model = fit(table, Recipe(classifier))
    assert model.predictor.waves == ([2, 1] if classifier is SMALL_FOREST else [1])
    scored = (
        model.with_probability(table.rows, col("features"), lit(True), "risk")
        .toArrow()
        .sort_by("id")
    )
    assert scored.column_names == [*table.rows.columns, "risk"]
    assert scored["risk"].to_numpy() == pytest.approx(single_batch_probabilities)


def test_smaller_forest_is_prefix_of_larger_forest(table, monkeypatch):
    monkeypatch.setattr(trees, "PART_SIZES", (6,))
    smaller_forest = replace(SMALL_FOREST, n_trees=6)
    prefix_probabilities, full_probabilities = predicted(
        table, smaller_forest, SMALL_FOREST
    )
    assert prefix_probabilities == pytest.approx(predicted(table, smaller_forest)[0])
    assert prefix_probabilities != pytest.approx(full_probabilities)


def test_forest_predicts_weighted_class_prior_when_min_split_exceeds_row_count(table):
    forests = [
        replace(SMALL_FOREST, min_split=10_000, balanced=balanced)
        for balanced in (True, False)
    ]
    for probabilities, prior in zip(
        predicted(table, *forests), (0.5, table.classes.cases / table.height)
    ):
        assert np.ptp(probabilities) == 0
        assert probabilities[0] == pytest.approx(prior, abs=0.03)


def test_boosting_detects_rare_high_risk_group(spark):
    people = generate_noise_cohort(20_000, 3)
    carrier = np.arange(20_000) % 50 == 0
    outcome = np.random.default_rng(0).random(20_000) < np.where(carrier, 0.95, 0.2)
    with feature_table(
        make_cohort(
            spark, people | {"carrier": carrier * 1.0, "breast_cancer": outcome * 1}
        )
    ) as table:
        (risk,) = predicted(table, Boosting(n_trees=5))
    assert risk[carrier].mean() > risk[~carrier].mean() + 0.5


def test_forest_is_independent_of_row_order_and_parallelism(spark, table, monkeypatch):
    monkeypatch.setattr(trees, "SMALLEST_TASK_ROWS", 50)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    (expected,) = predicted(table, SMALL_FOREST)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    with feature_table(make_cohort(spark, PEOPLE[::-1])) as reordered:
        assert predicted(reordered, SMALL_FOREST)[0] == pytest.approx(expected)


def test_task_count_scales_with_training_rows():
    tasks = [
        trees.task_count(SimpleNamespace(n_rows=n_rows, n_inputs=100))
        for n_rows in (1000, 15_000, 10**6, 10**9)
    ]
    assert tasks == [1, 2, 16, 6250]


def test_search_on_large_data_fits_one_forest_per_fold_and_checkpoints_all_candidates(
    table, tmp_path, monkeypatch
):
    held_out_folds = []
    original_grow_forest = trees.grow_forest

    def grow_forest_spy(table, training_set, *args):
        held_out_folds.append(training_set.held_out)
        return original_grow_forest(table, training_set, *args)

    monkeypatch.setattr(trees, "MAX_MLLIB_FOREST_ROWS", 0)
    monkeypatch.setattr(trees, "grow_forest", grow_forest_spy)
    cv_table = table.with_folds(2)
    grid = forest_grid(max_depths=(3, 6), min_leaves=(2, 20), sizes=(4, 8))
    first_run, second_run = (
        cross_validate(cv_table, grid, journal_path=str(tmp_path)) for _ in range(2)
    )
    assert sorted(held_out_folds) == [0, 1]
    assert len(set(map(first_run.mean, grid))) == len(grid)
    assert list(map(second_run.mean, grid)) == list(map(first_run.mean, grid))


def test_explore_reports_every_label_value(spark):
    people = generate_noise_cohort(400, 2) | {
        "breast_cancer": [*range(150), *[0, 1] * 125]
    }
    with feature_table(make_cohort(spark, people)) as table:
        report = explore.explore(
            table, threshold=0, recipes={"logistic": Recipe(Logistic())}
        )
    assert sorted(report.label_counts) == list(range(150))
