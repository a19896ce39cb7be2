import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import Dense, standardize
from tests.support import TINY_COHORT, make_cohort, generate_people
from widescore import (
    CannotFitError,
    Inputs,
    Logistic,
    LogLoss,
    Pca,
    Recipe,
    cross_validate,
    feature_table,
    fit,
)
from widescore.models import linear
from widescore.models.recipes import UNSCALED
from widescore.models.tuning import logistic_grid


@pytest.mark.parametrize(
    ("classifier", "expected"),
    [
        (Logistic(c=1), [0.825497, 0.481573, -0.183081]),
        (Logistic(c=2), [1.108950, 0.675606, -0.280254]),
        (Logistic(c=1, balanced=False), [0.800278, 0.446678, -0.625328]),
        (LogLoss(alpha=0.125), [0.800278, 0.446678, -0.625328]),
    ],
)
def test_coefficients_match_known_values(spark, classifier, expected):
    with feature_table(make_cohort(spark, TINY_COHORT)) as table:
        model = fit(table, Recipe(classifier, Inputs(features=("a", "d"))))
    assert list(model.coefficients(standardized=True).values()) == pytest.approx(
        expected, abs=1e-6
    )


def test_unscaled_fit_handles_duplicate_and_constant_features(spark, at_any_size):
    people = generate_people()
    dense = Dense.of(people)
    with feature_table(make_cohort(spark, people)) as table:
        actual = fit(table, Recipe(Logistic(), UNSCALED)).coefficients()
    assert list(actual.values()) == pytest.approx(
        brute_force.logistic(dense.x, dense.y, 2, True), rel=1e-6, abs=1e-7
    )
    assert actual["strong"] == pytest.approx(actual["strong_copy"], abs=1e-10)
    assert actual["constant"] == 0


def test_fit_converges_on_separable_classes_with_weak_regularization(spark):
    dense = Dense.of(generate_people(12, seed=2, dirty=False))
    with feature_table(
        make_cohort(spark, generate_people(12, seed=2, dirty=False))
    ) as table:
        model = fit(table, Recipe(LogLoss(alpha=1e-7)))
    z = model.projection(dense.x)
    residuals = model.block_scorer()(dense.x) - dense.y
    assert np.abs(residuals).max() < 1e-3
    assert residuals @ z / 12 == pytest.approx(
        -1e-7 * model.predictor.coefficients, abs=1e-9
    )


def test_wide_and_narrow_fits_converge_to_same_optimum(spark, request):
    people = generate_people()
    recipe = Recipe(Logistic(c=0.05), Inputs(screen=0.5, reducer=Pca(4)))
    with feature_table(make_cohort(spark, people)) as table:
        cv_table = table.with_folds()
        narrow_coefs = fit(cv_table, recipe, held_out=1).coefficients(standardized=True)
        request.getfixturevalue("as_if_wide")
        assert fit(cv_table, recipe, held_out=1).coefficients(
            standardized=True
        ) == pytest.approx(narrow_coefs, abs=1e-5)


@pytest.mark.parametrize("wide", [False, True])
def test_fit_raises_when_not_converged(spark, wide, request):
    if wide:
        request.getfixturevalue("as_if_wide")
    with feature_table(make_cohort(spark, generate_people())) as table, pytest.raises(
        CannotFitError, match="converge"
    ):
        fit(table, Recipe(Logistic(max_iterations=1)))


def test_held_out_rows_do_not_leak_into_fit(spark):
    people = generate_people(dirty=False).sort_by("id").to_pandas()
    held_out = brute_force.ordered_folds(people.breast_cancer.to_numpy()) == 2
    leaky_feature = np.where(held_out, 100.0 * people.breast_cancer, people.inverse)
    modified_people = people.assign(inverse=leaky_feature, weak=people.weak * ~held_out)
    coefficients = []
    for rows in (people, modified_people):
        with feature_table(make_cohort(spark, rows)) as table:
            recipe = Recipe(Logistic(), Inputs(screen=0.52, reducer=Pca(3)))
            coefficients.append(
                fit(table.with_folds(seed=None), recipe, held_out=2).coefficients()
            )
    assert coefficients[0] == pytest.approx(coefficients[1])


def test_grid_search_shares_data_passes_across_fits(spark, monkeypatch):
    fits_per_pass = []
    original_take_step = linear._take_step

    def take_step_spy(table, active_fits):
        fits_per_pass.append(len(active_fits))
        original_take_step(table, active_fits)

    monkeypatch.setattr(linear, "_take_step", take_step_spy)
    people = generate_people()
    with feature_table(make_cohort(spark, people)) as table:
        cv_result = cross_validate(
            table.with_folds(), logistic_grid([0.01, 0.1, 1.0, 10.0]), refit=True
        )
    assert fits_per_pass[0] == 4 * 6
    assert len(fits_per_pass) <= 10
    dense = Dense.of(people)
    expected = brute_force.logistic(standardize(dense.x), dense.y, cv_result.best, True)
    assert list(
        cv_result.model.coefficients(standardized=True).values()
    ) == pytest.approx(expected, abs=1e-6)


def test_fit_requires_both_classes(spark):
    with feature_table(
        make_cohort(spark, TINY_COHORT | {"breast_cancer": [0] * 8})
    ) as table:
        with pytest.raises(CannotFitError, match="class is absent"):
            fit(table, Recipe(Logistic()))


def test_wide_fit_iterates_over_cached_packed_blocks(spark, as_if_wide, monkeypatch):
    observed_inputs = set()
    original_take_step = linear._take_step

    def take_step_spy(matrix, active_fits):
        observed_inputs.add(
            (dict(matrix.rows.dtypes)["features"], matrix.rows.is_cached)
        )
        original_take_step(matrix, active_fits)

    monkeypatch.setattr(linear, "_take_step", take_step_spy)
    monkeypatch.setattr("widescore.plans.matrix.PACKED_BLOCK_CELLS", 6)
    with feature_table(make_cohort(spark, TINY_COHORT)) as table:
        actual = fit(table.keep(["a", "d"]), Recipe(LogLoss(alpha=0.125))).coefficients(
            standardized=True
        )
    assert observed_inputs == {("binary", True)}
    assert list(actual.values()) == pytest.approx(
        [0.800278, 0.446678, -0.625328], abs=1e-5
    )
