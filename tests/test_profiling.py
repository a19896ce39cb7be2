import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import TINY_COHORT, make_cohort, generate_people
from widescore.operators import profiling
from widescore.queries import profiles


@pytest.mark.parametrize("n", [3, 4, 302])
def test_distribution_statistics_are_exact(spark, n, at_any_size):
    people = generate_people(n)
    people = people.append_column("empty", pa.nulls(len(people), pa.float64()))
    summary = {
        row.feature: row[1:]
        for row in profiling.summarize_distributions(
            make_cohort(spark, people)
        ).collect()
    }
    assert summary.pop("empty") == (0, *[None] * 7)
    assert summary["constant"][1:] == (0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1)
    for name, stats in summary.items():
        values = people.to_pandas().drop_duplicates("id")[name].to_numpy()
        values = values[np.isfinite(values)]
        expected = (
            len(values),
            values.mean(),
            values.std(),
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
        )
        assert stats == pytest.approx(expected, rel=1e-9)


def test_histogram_bins_include_their_lower_edge(spark):
    values = [-1e308, -4.001, -4.0, -0.0, 0.2499, 3.999, 4.0, 1e308]
    cohort = make_cohort(spark, TINY_COHORT | {"a": values, "breast_cancer": [0] * 8})
    bins = dict(
        profiling.compute_histograms(cohort)
        .where("feature = 'a'")
        .select("bin", "n_values")
        .collect()
    )
    assert bins == {-17: 2, -16: 1, 0: 2, 15: 1, 16: 2}


def test_empty_cohort_returns_zero_counts(spark):
    empty = make_cohort(spark, pa.table(TINY_COHORT).slice(0, 0))
    assert sorted(profiling.label_counts(empty).collect()) == [
        (0, 0, None, True),
        (1, 0, None, True),
    ]
    assert profiling.count_ids(
        {"train": empty, "test": make_cohort(spark, TINY_COHORT)}
    ).collect() == [
        ("train", 0, 0, 0, 0),
        ("test", 8, 0, 0, 0),
    ]
    assert {row[1:] for row in profiling.count_missing_values(empty).collect()} == {
        (0, 0, 0, False, False)
    }
    assert [
        row.n_values for row in profiling.summarize_distributions(empty).collect()
    ] == [0] * 4
    assert [
        row.n_missing for row in profiling.compute_control_totals(empty).collect()
    ] == [0] * 4


def test_null_labels_and_infinite_scores_are_not_flagged_as_missing_features(spark):
    cohort = make_cohort(
        spark, TINY_COHORT | {"breast_cancer": [None] + [1] * 7, "a": [np.inf] * 8}
    )
    audit = {
        row.column_name: row for row in profiling.count_missing_values(cohort).collect()
    }
    assert audit["breast_cancer"].has_missing
    assert audit["a"].n_infinite == 8
    assert not any(row.any_feature_missing for row in audit.values())


@pytest.fixture
def dominated_dir(tmp_path) -> str:
    """Write skewed long-format scores, with every row duplicated: a hot key, a score with ties and a non-finite one."""
    rng = np.random.default_rng(7)
    values = {
        "hot": np.exp(rng.normal(size=60_000)),
        "HOT ": rng.integers(0, 3, 50),
        "bad": [np.nan, np.inf],
    }
    names = np.repeat(list(values), [len(scores) for scores in values.values()])
    ids = rng.integers(0, 50_000, len(names))
    results = pa.table(
        {
            "id": ids,
            "score_name": names,
            "score_value": np.concatenate(list(values.values())),
        }
    )
    pq.write_table(
        pa.concat_tables([results, results]), tmp_path / "score_results.parquet"
    )
    return str(tmp_path)


@pytest.mark.parametrize("tables", ["data_dir", "dominated_dir"])
def test_approximate_profiles_of_long_format_scores_are_within_tolerance(
    spark, tables, request
):
    data_dir = request.getfixturevalue(tables)
    results = pq.read_table(f"{data_dir}/score_results.parquet").to_pandas()
    finite = results[np.isfinite(results.score_value)]

    coverage = (
        profiles.approximate_score_coverage(spark, data_dir)
        .toPandas()
        .set_index("score_name")
    )
    assert coverage.n_rows.to_dict() == results.score_name.value_counts().to_dict()
    exact_counts = (
        finite.groupby("score_name").id.nunique().reindex(coverage.index, fill_value=0)
    )
    assert ((coverage.approx_ids - exact_counts).abs() <= 0.05 * exact_counts + 2).all()

    sorted_values = {
        name: np.sort(values)
        for name, values in finite.groupby("score_name").score_value
    }
    quantile_rows = profiles.approximate_score_quantiles(spark, data_dir).collect()
    assert len(quantile_rows) == len(sorted_values)
    for row in quantile_rows:
        values = sorted_values[row.score_name]
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for percentile in (1, 25, 50, 75, 99):
            ranks = 1 + np.flatnonzero(values == row[f"q{percentile:02d}"])
            assert (
                np.abs(ranks - percentile / 100 * len(values)).min()
                <= 0.001 * len(values) + 1
            )
