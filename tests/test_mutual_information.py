import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.brute_force import Dense
from tests.support import TINY_COHORT, make_cohort, generate_people, physical_plan
from widescore import feature_table
from widescore.functions.special import digamma
from widescore.operators import mutual_information
from widescore.operators.mutual_information import estimate_mutual_information
from widescore.queries import screens


def compute_mi_estimates(spark, people) -> dict[str, float]:
    with feature_table(make_cohort(spark, people)) as table:
        return dict(
            estimate_mutual_information(table).select("feature", "mi").collect()
        )


def test_digamma_of_positive_integers():
    harmonic = np.concatenate([[0], np.cumsum(1 / np.arange(1, 500))])
    assert digamma(np.arange(1, 501)) == pytest.approx(
        harmonic - np.euler_gamma, abs=1e-12
    )


@pytest.mark.parametrize("n_cases", [2, 3, 7, 60])
def test_mi_matches_reference_without_ties(spark, n_cases, at_any_size):
    rng = np.random.default_rng(n_cases)
    y = (np.arange(150) < n_cases).astype(int)
    columns = {
        "separated": rng.normal(size=150) + 50 * y,
        "one_stray_case": rng.normal(size=150) + 50 * y - 120 * (np.arange(150) == 0),
        "cases_at_both_ends": rng.normal(size=150) * (1 + 30 * y),
        "overlapping": rng.normal(size=150) + 2 * y,
        "minute_differences": 1e-200 * (rng.normal(size=150) + 3 * y),
    }
    actual = compute_mi_estimates(
        spark,
        {
            "id": np.arange(150),
            "predicted_ancestry": ["EUR"] * 150,
            "breast_cancer": y,
            **columns,
        },
    )
    expected = {
        name: brute_force.mutual_information(values, y)
        for name, values in columns.items()
    }
    assert actual == pytest.approx(expected, abs=1e-10)


def test_tie_breaking_is_independent_of_partitioning_and_row_order(spark, request):
    people = generate_people()
    baseline = compute_mi_estimates(spark, people)
    request.getfixturevalue("as_if_large")
    assert compute_mi_estimates(spark, people[::-1]) == pytest.approx(
        baseline, abs=1e-10
    )


def test_mi_with_ties_matches_analytical_value(spark):
    rng = np.random.default_rng(5)
    y = rng.integers(0, 2, 20_000)
    noisy_label = np.where(rng.random(len(y)) < 0.9, y, 1 - y) * 1.0
    people = {
        "id": np.argsort(np.argsort(y)),
        "predicted_ancestry": ["EUR"] * len(y),
        "breast_cancer": y,
    }
    actual = compute_mi_estimates(
        spark,
        people | {"mostly_right": noisy_label, "constant": np.full(len(y), 250.0)},
    )
    expected_mi = np.log(2) + 0.9 * np.log(0.9) + 0.1 * np.log(0.1)
    assert actual == pytest.approx(
        {"mostly_right": expected_mi, "constant": 0.0}, abs=0.012
    )


def test_singleton_class_is_ignored(spark):
    with feature_table(
        make_cohort(spark, TINY_COHORT | {"breast_cancer": [0] * 7 + [1]})
    ) as table:
        assert {
            (row.n_rows, row.mi) for row in estimate_mutual_information(table).collect()
        } == {(7, 0.0)}


def test_sample_cohort_mi_matches_reference(spark, data_dir):
    dense = Dense.of(pq.read_table(f"{data_dir}/cohort_train.parquet"))
    actual = dict(
        screens.mutual_information(spark, data_dir).select("feature", "mi").collect()
    )
    jittered = dense.x + 1e-10 * np.random.default_rng(0).normal(size=dense.x.shape)
    expected = {
        name: brute_force.mutual_information(values, dense.y)
        for name, values in zip(dense.names, jittered.T)
    }
    assert actual == pytest.approx(expected, abs=1.5 / np.sqrt(len(dense.y)))
    top_rows = (
        screens.top_k_by_mutual_information(spark, data_dir).orderBy("rank").collect()
    )
    assert [row.feature for row in top_rows] == sorted(
        dense.names, key=lambda name: -actual[name]
    )[:30]


def test_values_are_shuffled_once_with_few_ranges(spark, monkeypatch):
    people = generate_people()
    plans = []
    resolve_boundaries = mutual_information._settle_rims
    baseline = compute_mi_estimates(spark, people)

    def capture_plans(runs_df, *args):
        counts_df = resolve_boundaries(runs_df, *args)
        plans.extend(
            physical_plan(df).partition("InMemoryTableScan")[0]
            for df in (runs_df, counts_df)
        )
        return counts_df

    monkeypatch.setattr(mutual_information, "_settle_rims", capture_plans)
    monkeypatch.setattr("widescore.plans.value_ranges.RANGE_CELLS", 400)
    assert compute_mi_estimates(spark, people) == pytest.approx(baseline, abs=1e-10)
    assert not re.search(r"\bExchange", plans[0])
    assert "BroadcastHashJoin" in plans[1]
