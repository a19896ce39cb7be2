import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.brute_force import Dense, principal_components, standardize
from tests.support import (
    TINY_COHORT,
    make_cohort,
    generate_people,
    generate_noise_cohort,
)
from widescore import Pca, Pls, feature_table
from widescore.operators import pca
from widescore.operators.correlation import compute_correlations
from widescore.operators.reduction import (
    component_loadings,
    component_scores,
    fit_components,
    separability,
)
from widescore.queries import components


@pytest.fixture(scope="module")
def cohort(data_dir) -> Dense:
    return Dense.of(pq.read_table(f"{data_dir}/cohort_train.parquet"))


@pytest.fixture(scope="module")
def panel(data_dir) -> Dense:
    return Dense.of(pq.read_table(f"{data_dir}/full_panel.parquet"))


def score_matrix(scores_df) -> np.ndarray:
    return (
        scores_df.toPandas()
        .pivot(index="id", columns="component", values="score")
        .to_numpy()
    )


def test_pca_and_first_pls_direction_match_known_values(spark):
    with feature_table(make_cohort(spark, TINY_COHORT)) as table:
        assert pca.spectrum(table.keep(["a", "b"])).ratios == pytest.approx(
            [0.941298, 0.058702], abs=1e-6
        )
        rotation = fit_components(table.keep(["a", "b"]), Pca(2)).rotation
        direction = fit_components(table.keep(["a", "d"]), Pls(1)).rotation[:, 0]
    assert rotation * np.sqrt(2) == pytest.approx(np.array([[1, 1], [-1, 1]]))
    assert direction / np.linalg.norm(direction) == pytest.approx(
        [0.892857, 0.450340], abs=1e-6
    )


@pytest.mark.parametrize(
    "n", [7, 300], ids=["fewer people than features", "more people than features"]
)
def test_wide_table_spectrum_matches_reference(spark, n, as_if_wide, as_if_large):
    people = generate_people(n)
    with feature_table(make_cohort(spark, people)) as table:
        actual = pca.spectrum(table).ratios
    assert actual == pytest.approx(
        principal_components(standardize(Dense.of(people).x))[0], abs=1e-9
    )
    assert actual[-1] == 0


@pytest.mark.parametrize(
    "value", [3.0, np.nan], ids=["nothing varies", "nobody is usable"]
)
@pytest.mark.parametrize("wide", [False, True])
def test_zero_variance_returns_no_components(spark, value, wide, request):
    if wide:
        request.getfixturevalue("as_if_wide")
    people = (
        TINY_COHORT
        | {name: [value] * 8 for name in "abcd"}
        | {"predicted_ancestry": ["EUR"] * 8}
    )
    with feature_table(make_cohort(spark, people)) as table:
        assert pca.spectrum(table).frame(spark).isEmpty()
        assert pca.spectrum(table).targets_frame(spark).isEmpty()
        assert component_loadings(table, Pca(15)).isEmpty()
        assert separability(table).isEmpty()
        assert component_scores(table, Pls()).isEmpty()
        assert [row.correlation for row in compute_correlations(table).collect()] == [
            None
        ] * 6


def test_single_class_returns_null_aucs_and_no_pls_components(spark):
    with feature_table(
        make_cohort(spark, TINY_COHORT | {"breast_cancer": [1] * 8})
    ) as table:
        assert {row.auc for row in separability(table).collect()} == {None}
        assert component_scores(table, Pls()).isEmpty()


def test_sample_cohort_spectra_match_reference(spark, data_dir, cohort):
    ratios, _ = principal_components(standardize(cohort.x))
    actual = components.pca_spectrum(spark, data_dir).toPandas()
    assert actual.ratio.to_numpy() == pytest.approx(ratios, abs=1e-12)
    for row in components.components_for_variance(spark, data_dir).collect():
        assert (
            ratios[: row.n_components - 1].sum()
            < row.target_pct / 100
            <= ratios[: row.n_components].sum()
        )
        assert row.cumulative_pct == pytest.approx(
            100 * ratios[: row.n_components].sum()
        )
    unscaled = components.unscaled_pca_spectrum(spark, data_dir).toPandas()
    assert unscaled.ratio.to_numpy() == pytest.approx(
        principal_components(cohort.x - cohort.x.mean(0))[0], abs=1e-12
    )


def test_sample_cohort_loadings_and_projection_match_reference(spark, data_dir, cohort):
    actual = (
        components.pca_loadings(spark, data_dir)
        .toPandas()
        .pivot(index="feature", columns="component")
    )
    loadings = actual.loc[cohort.names].to_numpy()
    assert loadings == pytest.approx(
        principal_components(standardize(cohort.x))[1][:, :15], abs=1e-9
    )
    assert not loadings[np.ptp(cohort.x, axis=0) == 0].any()
    z = standardize(cohort.screened(0.6).x)
    expected = z @ principal_components(z)[1][:, :15]
    np.testing.assert_allclose(
        score_matrix(components.pca_project(spark, data_dir)), expected, atol=1e-9
    )


def test_sample_cohort_pls_scores_match_reference(spark, data_dir, cohort):
    scores = score_matrix(components.pls_project(spark, data_dir))
    np.testing.assert_allclose(
        scores, brute_force.pls_scores(cohort.x, cohort.y), atol=1e-7
    )


def test_sample_panel_components_match_reference(spark, data_dir, panel):
    z = standardize(panel.x)
    ratios, _ = principal_components(z)
    actual = dict(components.cumulative_variance(spark, data_dir).collect())
    assert actual == pytest.approx(
        {count: 100 * ratios[:count].sum() for count in range(1, len(z) + 1, 10)}
    )
    scores = score_matrix(components.randomized_pca(spark, data_dir))
    assert scores.var(axis=0) == pytest.approx(
        z.var(axis=0).sum() * ratios[: len(z) - 1]
    )
    assert np.abs(scores.mean(axis=0)).max() < 1e-9
    for row in components.full_width_variance_targets(spark, data_dir).collect():
        assert (
            ratios[: row.n_components - 1].sum()
            < row.target_pct / 100
            <= ratios[: row.n_components].sum()
        )


def test_randomized_pca_approximates_exact_variance_with_more_rows_than_components(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(500, 5460)) + rng.normal(size=(500, 5)) @ rng.normal(
        0, 0.2, (5, 5460)
    )
    pq.write_table(
        pa.table(generate_noise_cohort(500, 0) | {"scores": list(scores)}),
        tmp_path / "full_panel.parquet",
    )
    variances = score_matrix(components.randomized_pca(spark, str(tmp_path))).var(
        axis=0
    )
    exact = 5460 * principal_components(standardize(scores))[0][:100]
    assert variances.sum() >= 0.97 * exact.sum() and variances[0] >= 0.99 * exact[0]
    assert (variances.cumsum() <= exact.cumsum() + 1e-6).all()


def test_full_width_component_variance_and_auc_match_reference(spark, data_dir):
    people = Dense.of(pq.read_table(f"{data_dir}/full_train.parquet"))
    z = standardize(people.x)
    ratios, directions = principal_components(z)
    count = 1 + (ratios.cumsum() < 0.95).sum()
    actual = components.component_separability(spark, data_dir).toPandas()
    assert actual.ratio.to_numpy() == pytest.approx(ratios[:count])
    assert actual.auc.to_numpy() == pytest.approx(
        0.5 + abs(brute_force.aucs(z @ directions[:, :count], people.y) - 0.5)
    )
