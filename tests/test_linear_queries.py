"""Compare linear model queries on the sample tables against dense reference implementations."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.brute_force import Dense, fold_aucs, standardize
from tests.support import run_concurrently
from widescore import CannotFitError
from widescore.queries import studies
from widescore.queries.inputs import panel_features, train_features

QUERIES = (
    studies.full_width_pca_study,
    studies.component_sweep,
    studies.cross_validated_auc,
    studies.logistic_grid_ordered,
    studies.pca_linear_study,
    studies.pca_versus_screening,
    studies.pls_logistic_study,
    studies.screening_inside_folds,
    studies.sgd_grid_search,
    studies.threshold_sweep,
    studies.tune_logistic_model,
)

# Swapping the ranks of one case-control pair changes a fold's AUC by about 6e-5 on the sample cohort.
AUC_TOLERANCE = 1e-6


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    return run_concurrently(spark, QUERIES, data_dir)


@pytest.fixture(scope="module")
def cohort(data_dir) -> Dense:
    return Dense.of(pq.read_table(f"{data_dir}/cohort_train.parquet"))


@pytest.fixture(scope="module")
def shuffled_folds(spark, data_dir) -> np.ndarray:
    with train_features(spark, data_dir) as table:
        return (
            table.with_folds()
            .rows.orderBy("id")
            .select("fold")
            .toArrow()["fold"]
            .to_numpy()
        )


@pytest.fixture(scope="module")
def full_width(spark, data_dir) -> tuple[Dense, np.ndarray]:
    with panel_features(spark, data_dir, "full_train") as table:
        folds = (
            table.with_folds()
            .rows.orderBy("id")
            .select("fold")
            .toArrow()["fold"]
            .to_numpy()
        )
    return Dense.of(pq.read_table(f"{data_dir}/full_train.parquet")), folds


def log_loss_aucs(
    x: np.ndarray, y: np.ndarray, folds: np.ndarray, alpha: float, **options
) -> np.ndarray:
    def compute_fold_auc(held_out: np.ndarray) -> float:
        c = 1 / (alpha * (~held_out).sum())
        return brute_force.auc(
            brute_force.held_out_probabilities(
                x, y, held_out, c, balanced=False, **options
            ),
            y[held_out],
        )

    return np.array([compute_fold_auc(folds == fold) for fold in range(5)])


def coefficients(result_df, names) -> np.ndarray:
    terms = result_df.toPandas().set_index("term")
    assert set(terms.index) == {*names, "intercept"}
    return terms.coefficient[[*names, "intercept"]].to_numpy()


def test_out_of_fold_probabilities_match_reference(result_of, cohort):
    screened = cohort.screened(0.52)
    actual = result_of(studies.cross_validated_auc).toPandas().sort_values("id")
    assert list(actual.id) == list(screened.ids)
    for fold, rows in actual.groupby("fold"):
        expected = brute_force.held_out_probabilities(
            screened.x, screened.y, actual.fold.to_numpy() == fold, 2
        )
        assert rows.probability.to_numpy() == pytest.approx(expected, abs=1e-7)
        assert set(rows.fold_auc) == {
            brute_force.auc(rows.probability.to_numpy(), rows.breast_cancer.to_numpy())
        }


def test_grid_searches_match_reference(result_of, cohort, shuffled_folds):
    screened = cohort.screened(0.52)
    high_auc = cohort.screened(0.6)
    rows = result_of(studies.tune_logistic_model).collect()
    assert [row.c for row in rows] == [0.01, 0.1, 0.5, 1, 2, 5]
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.auc_mean)
    ]
    for row in rows:
        expected = fold_aucs(screened.x, screened.y, shuffled_folds, row.c)
        assert (row.auc_mean, row.auc_std) == pytest.approx(
            (expected.mean(), expected.std()), abs=AUC_TOLERANCE
        )
    for row in result_of(studies.logistic_grid_ordered).collect():
        expected = fold_aucs(
            high_auc.x,
            high_auc.y,
            brute_force.ordered_folds(high_auc.y),
            row.c,
            scale=False,
        )
        assert row.auc_mean == pytest.approx(expected.mean(), abs=AUC_TOLERANCE)
    for row in result_of(studies.sgd_grid_search).collect():
        expected = log_loss_aucs(screened.x, screened.y, shuffled_folds, row.alpha)
        assert row.auc_mean == pytest.approx(np.mean(expected), abs=AUC_TOLERANCE)
    for row in result_of(studies.threshold_sweep).collect():
        x = cohort.screened(row.threshold).x
        assert row.n_features == x.shape[1]
        assert row.auc_mean == pytest.approx(
            fold_aucs(x, cohort.y, shuffled_folds, 2).mean(), abs=AUC_TOLERANCE
        )


def test_pca_and_pls_studies_match_reference(result_of, cohort, shuffled_folds):
    ratios, _ = brute_force.principal_components(standardize(cohort.x))
    sweep = {
        row.n_components: row for row in result_of(studies.component_sweep).collect()
    }
    for count, row in sweep.items():
        expected = fold_aucs(
            cohort.x, cohort.y, shuffled_folds, 0.01, balanced=False, n_components=count
        )
        assert (row.auc_mean, row.explained_pct) == pytest.approx(
            (expected.mean(), 100 * ratios[:count].sum())
        )
    models = {
        row.model_name: row for row in result_of(studies.pca_linear_study).collect()
    }
    assert models["logistic"].auc_mean == pytest.approx(sweep[100].auc_mean)
    assert models["sgd"].n_screened == len(cohort.screened(0.6).names)
    expected = log_loss_aucs(cohort.x, cohort.y, shuffled_folds, 1e-4, n_components=100)
    assert (models["sgd"].auc_mean, models["sgd"].auc_std) == pytest.approx(
        (expected.mean(), expected.std())
    )
    all_features_auc = fold_aucs(
        cohort.x, cohort.y, shuffled_folds, 0.5, balanced=False
    ).mean()
    assert result_of(studies.pls_logistic_study).first().auc_mean == pytest.approx(
        all_features_auc, abs=0.01
    )


def test_per_fold_comparisons_match_reference(result_of, cohort):
    x = cohort.x
    y = cohort.y
    folds = brute_force.ordered_folds(cohort.y)

    def compute_fold_auc(features, fold, **options):
        held_out = folds == fold
        return brute_force.auc(
            brute_force.held_out_probabilities(features, y, held_out, 2, **options),
            y[held_out],
        )

    for row in result_of(studies.screening_inside_folds).collect():
        row_mask = (folds != row.fold) | (row.screen == "global")
        selected = brute_force.aucs(x[row_mask], y[row_mask]) >= 0.5175
        assert (row.n_features, row.auc) == pytest.approx(
            (selected.sum(), compute_fold_auc(x[:, selected], row.fold))
        )
    screened = cohort.screened(0.52).x
    for row in result_of(studies.pca_versus_screening).collect():
        if row.route == "screening":
            assert (row.n_inputs, row.auc) == pytest.approx(
                (screened.shape[1], compute_fold_auc(screened, row.fold))
            )
        else:
            ratios, _ = brute_force.principal_components(
                standardize(x[folds != row.fold])
            )
            count = 1 + (ratios.cumsum() < 0.95).sum()
            assert (row.n_inputs, row.auc) == pytest.approx(
                (count, compute_fold_auc(x, row.fold, n_components=count))
            )


def test_full_width_pca_study_matches_reference(result_of, full_width):
    people, folds = full_width
    spectra = [
        brute_force.principal_components(standardize(people.x[folds != fold]))[0]
        for fold in range(5)
    ]
    rows = result_of(studies.full_width_pca_study).collect()
    max_components = 4 * len(folds) // 5 - 1
    settings = [
        (name, count, min(count, max_components))
        for name in ("logistic", "sgd")
        for count in (100, 300, 800)
    ]
    assert [row[:3] for row in rows] == settings
    for row in rows:
        exact_ratio = np.mean([ratios[: row.n_components].sum() for ratios in spectra])
        assert row.explained_pct == pytest.approx(100 * exact_ratio)
    logistic = fold_aucs(
        people.x, people.y, folds, 0.01, balanced=False, n_components=100
    )
    log_loss = log_loss_aucs(people.x, people.y, folds, 1e-4, n_components=100)
    assert [rows[0].auc_mean, rows[3].auc_mean] == pytest.approx(
        [logistic.mean(), log_loss.mean()], abs=0.002
    )


@pytest.mark.parametrize("query", [studies.full_width_pca_study])
def test_full_width_jobs_reject_class_with_fewer_rows_than_folds(
    spark, data_dir, tmp_path, query
):
    people = (
        pq.read_table(f"{data_dir}/full_train.parquet")
        .drop_null()
        .sort_by("breast_cancer")
    )
    for name in ("full_train", "full_test"):
        pq.write_table(
            people.take([*range(20), *range(len(people) - 4, len(people))]),
            tmp_path / f"{name}.parquet",
        )
    with pytest.raises(CannotFitError, match="fewer rows than folds"):
        query(spark, str(tmp_path))
