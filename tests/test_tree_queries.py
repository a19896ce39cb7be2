"""Tests for the queries that fit tree models, using synthetic cohorts.

Full-size ensembles take minutes to train, so each requested ensemble is recorded and a scaled-down version is fitted
instead. Distinct depths and tree counts remain distinct after scaling.
"""

from dataclasses import replace
from itertools import product

import pyarrow.parquet as pq
import pytest
from tests.support import generate_people, run_concurrently
from widescore import Boosting, Forest
from widescore.models import training, trees
from widescore.queries import studies

QUERIES = (
    studies.forest_full_grid,
    studies.forest_grid_search,
    studies.explore_cohort,
    studies.pca_tree_study,
    studies.compare_models,
    studies.forest_depth_study,
    studies.roc_comparison,
)
TEST_PEOPLE = generate_people(200, seed=1, dirty=False).sort_by("id")


@pytest.fixture(scope="module")
def requested() -> set:
    return set()


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory, requested):
    def record_and_scale_down(ensemble):
        requested.add(ensemble)
        return replace(
            ensemble,
            n_trees=ensemble.n_trees // 50,
            max_depth=1 + ensemble.max_depth // 5,
        )

    def fit_and_score(table, training_set, ensembles, rows):
        return trees.fit_and_score(
            table, training_set, list(map(record_and_scale_down, ensembles)), rows
        )

    def fit_ensemble(table, training_set, ensemble):
        return trees.fit_ensemble(table, training_set, record_and_scale_down(ensemble))

    tables_dir = tmp_path_factory.mktemp("tables")
    pq.write_table(generate_people(600), tables_dir / "cohort_train.parquet")
    pq.write_table(
        TEST_PEOPLE.drop_columns("breast_cancer"), tables_dir / "cohort_test.parquet"
    )
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(training, "fit_and_score", fit_and_score)
        monkeypatch.setattr(training, "fit_ensemble", fit_ensemble)
        return run_concurrently(spark, QUERIES, str(tables_dir))


def test_queries_request_full_size_ensembles(result_of, requested):
    assert {ensemble for ensemble in requested if isinstance(ensemble, Boosting)} == {
        Boosting(400, 7, 0.05, 0.8, 0.8)
    }
    assert (
        Forest(n_trees=300, max_depth=10, min_leaf=2, min_split=5, balanced=False)
        in requested
    )
    assert {
        Forest(n_trees=300, max_depth=depth) for depth in (5, 10, 15, 20)
    } <= requested


@pytest.mark.parametrize(
    ("query", "grid"),
    [
        (studies.forest_grid_search, [(10, 15), (2, 5), (200, 300)]),
        (studies.forest_full_grid, [(5, 10, 20), (1, 2, 5), (200, 300, 500)]),
    ],
)
def test_grid_search_returns_ordered_distinct_candidates_and_flags_best(
    result_of, query, grid
):
    rows = result_of(query).collect()
    params = product(*grid)
    assert [
        (row.candidate, (row.max_depth, row.min_leaf, row.n_trees)) for row in rows
    ] == list(enumerate(params))
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.auc_mean)
    ]
    assert len({row.auc_mean for row in rows if row.min_leaf == 2}) == len(
        grid[0]
    ) * len(grid[2])


def test_full_grid_excludes_holdout_rows(result_of):
    assert {row.n_rows for row in result_of(studies.forest_full_grid).collect()} == {
        480
    }


def test_train_auc_does_not_decrease_with_depth(result_of):
    train_auc = (
        result_of(studies.forest_depth_study)
        .toPandas()
        .sort_values("max_depth")
        .train_auc
    )
    assert train_auc.diff().min() >= -0.005
    assert train_auc.iloc[-1] > train_auc.iloc[0] + 0.02


@pytest.mark.parametrize(
    ("query", "measure", "n_rows"),
    [
        (studies.forest_grid_search, "auc_mean", 8),
        (studies.explore_cohort, "forest_auc_mean", 1),
        (studies.pca_tree_study, "auc_mean", 2),
        (studies.compare_models, "auc_mean", 3),
        (studies.forest_depth_study, "validation_auc", 4),
        (studies.roc_comparison, "auc", 303),
    ],
)
def test_studies_detect_synthetic_signal(result_of, query, measure, n_rows):
    result = result_of(query).toPandas()
    assert len(result) == n_rows
    assert result[measure].between(0.75, 0.95).all()
