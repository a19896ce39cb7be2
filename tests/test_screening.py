import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests import brute_force
from tests.brute_force import Dense
from tests.support import TINY_COHORT, make_cohort, generate_people
from widescore import CannotFitError, feature_table, screen
from widescore.operators import screening
from widescore.plans import value_ranges
from widescore.queries import screens


def test_screen_matches_hand_computed_values(spark):
    with feature_table(make_cohort(spark, TINY_COHORT)) as table:
        result = screen(table)
    indicators = tuple(f"predicted_ancestry_{level}" for level in ("AMR", "EAS", "EUR"))
    assert table.names == ("a", "b", "c", "d", *indicators)
    assert result.aucs * 30 == pytest.approx([24, 0, 15, 19, 12, 17, 19])
    assert result.passing(0.6) == ("a", "d", "predicted_ancestry_EUR")
    assert result.passing(0.8) == ("a",)
    assert result.passing(0.8, two_sided=True) == ("a", "b")
    assert [
        row.feature
        for row in screening.top_features(result.frame(), "auc", k=2).collect()
    ] == ["a", "d"]
    with pytest.raises(CannotFitError, match="No feature is kept"):
        result.keep(0.9)


def test_overall_fold_and_ancestry_screens_match_brute_force(spark, at_any_size):
    people = generate_people()
    dense = Dense.of(people)
    with feature_table(make_cohort(spark, people)) as table:
        assert list(screen(table).aucs) == list(brute_force.aucs(dense.x, dense.y))
        fold_screens = screening.screen_excluding_folds(
            table.with_folds(seed=None), [3, None]
        )
        by_ancestry = screening.screen_by_ancestry(table).collect()
    train_mask = brute_force.ordered_folds(dense.y) != 3
    assert list(fold_screens[0].aucs) == list(
        brute_force.aucs(dense.x[train_mask], dense.y[train_mask])
    )
    assert list(fold_screens[1].aucs) == list(brute_force.aucs(dense.x, dense.y))
    assert len(by_ancestry) == 3 * len(table.space.scores)
    for row in by_ancestry:
        group_mask = dense.ancestries == row.predicted_ancestry
        assert row.auc == brute_force.auc(
            dense.x[group_mask, table.names.index(row.feature)], dense.y[group_mask]
        )


def test_value_range_partitions_are_not_skewed(spark, as_if_large):
    with feature_table(make_cohort(spark, generate_people(1200))) as table:
        runs_df = value_ranges.build_sorted_runs(
            table, value_ranges.choose_range_count(table)
        )
        sizes_df = runs_df.groupBy(*value_ranges.RANGE_KEYS).agg(
            F.sum("n_cells").alias("n")
        )
        per_feature = {
            row[0]: row[1:]
            for row in sizes_df.groupBy("feature_idx")
            .agg(F.sum("n"), F.max("n"))
            .collect()
        }
    assert {total for total, _ in per_feature.values()} == {1200}
    for name in ("far_from_zero", "skewed", "strong"):
        assert per_feature[table.names.index(name)][1] < 240


def test_screen_without_valid_rows_returns_null_aucs_and_empty_selection(spark):
    with feature_table(make_cohort(spark, TINY_COHORT | {"a": [np.nan] * 8})) as table:
        for result in (screen(table), screening.approximate_screen(table)):
            assert [(row.auc, row.n_cases) for row in result.frame().collect()] == [
                (None, 0)
            ] * 4
            assert result.selections().isEmpty()
        assert screening.screen_by_ancestry(table).isEmpty()
    with pytest.raises(CannotFitError, match="class is absent"):
        result.keep(0.5)


@pytest.mark.parametrize("tolerance", [0.05, 0.001])
def test_approximate_screen_is_within_tolerance(spark, tolerance, at_any_size):
    people = generate_people(3000)
    dense = Dense.of(people)
    with feature_table(make_cohort(spark, people)) as table:
        estimates = screening.approximate_screen(table, tolerance).aucs
    assert estimates == pytest.approx(brute_force.aucs(dense.x, dense.y), abs=tolerance)


def test_approximate_screen_falls_back_to_exact_when_quantiles_are_too_coarse(
    spark, monkeypatch
):
    single_boundary_df = spark.range(100).select("id", lit(np.zeros(1).tobytes()))
    monkeypatch.setattr(screening, "boundaries", lambda *_, **__: single_boundary_df)
    people = generate_people()
    dense = Dense.of(people)
    with feature_table(make_cohort(spark, people)) as table:
        estimates = screening.approximate_screen(table).aucs
    assert estimates == pytest.approx(brute_force.aucs(dense.x, dense.y), abs=0.001)


def test_approximate_screen_matches_brute_force_on_sample_cohort(spark, data_dir):
    dense = Dense.of(pq.read_table(f"{data_dir}/cohort_train.parquet"))
    result = (
        screens.approximate_auc_screen(spark, data_dir)
        .toPandas()
        .set_index("feature")
        .loc[dense.names]
    )
    assert result.auc.to_numpy() == pytest.approx(
        brute_force.aucs(dense.x, dense.y), abs=0.001
    )
    assert (result.selected == (result.auc >= 0.5175)).all()
    assert set(result.n_cases) == {dense.y.sum()}


def test_screen_handles_special_characters_in_column_names_and_mixed_types(spark):
    columns = {name: TINY_COHORT[name] for name in ("id", "predicted_ancestry")}
    columns |= {
        "a.b `c`": pa.array(TINY_COHORT["a"], pa.float32()),
        "text": list(map(str, TINY_COHORT["b"])),
    }
    with feature_table(
        make_cohort(spark, columns | {"breast_cancer": [0.0] * 5 + [1.0, 1.0, 0.5]})
    ) as table:
        assert table.classes == (5, 2)
        assert list(screen(table).aucs[:2]) == [0.7, 0.0]
