"""Tests for histogram-based random forests (used for large tables) on synthetic cohorts."""

import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, xxhash64

from tests import brute_force
from tests.brute_force import Dense
from tests.support import make_cohort, generate_people, generate_noise_cohort
from tests.test_trees import predicted
from widescore import Forest, Recipe, RiskModel, feature_table, fit, session
from widescore.models import binned_forest, tree_nodes, trees

PEOPLE = generate_people(6000)
FOREST = Forest(n_trees=8, max_depth=8)


@pytest.fixture(scope="module")
def table(spark):
    with feature_table(make_cohort(spark, PEOPLE)) as prepared_table:
        yield prepared_table


@pytest.fixture(autouse=True)
def without_mllib_forests(monkeypatch):
    monkeypatch.setattr(trees, "RandomForestRegressor", None)


def test_predictions_match_for_distributed_and_local_node_splits(
    spark, table, monkeypatch
):
    (expected,) = predicted(table, FOREST)
    assert brute_force.auc(expected, Dense.of(PEOPLE).y) > 0.9
    monkeypatch.setattr("widescore.operators.features.MIN_TASK_CELLS", 1)
    monkeypatch.setattr(binned_forest, "MAX_BLOCK_ROWS", 500)
    monkeypatch.setattr(binned_forest, "MAX_WAVE_NODES", 3000)
    with feature_table(make_cohort(spark, PEOPLE[::-1])) as reversed_table:
        for subtree_cells in (1, 8000):
            monkeypatch.setattr(binned_forest, "MAX_SUBTREE_CELLS", subtree_cells)
            assert predicted(reversed_table, FOREST)[0].tolist() == expected.tolist()


def test_tree_matches_exhaustive_split_search(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 20, 5000) * 1.0
    y = (rng.random(5000) < 0.3 + 0.25 * np.sin(x)) * 1
    forest = Forest(n_trees=1, max_depth=4, min_leaf=300, min_split=900)
    with feature_table(
        make_cohort(
            spark, generate_noise_cohort(5000, 0) | {"x": x, "breast_cancer": y}
        )
    ) as table:
        (actual,) = predicted(table, forest)
        hashes = (
            table.rows.orderBy("id")
            .select(xxhash64(lit("draws:42"), "id"))
            .toArrow()[0]
            .to_numpy()
        )
    (tree_seed,) = np.random.SeedSequence(42).generate_state(1, np.uint64)
    bootstrap_counts = binned_forest.POISSON_LOOKUP[
        hashes.view(np.uint64) * (tree_seed | 1) >> 48
    ]
    assert (bootstrap_counts.mean(), bootstrap_counts.var()) == pytest.approx(
        (1, 1), abs=0.08
    )
    weights = bootstrap_counts / np.bincount(y)[y]
    expected = np.empty(5000)

    def impurity(mask):
        case_rate = np.average(y[mask], weights=weights[mask])
        return weights[mask].sum() * case_rate * (1 - case_rate)

    def split_node(mask, depth):
        expected[mask] = np.average(y[mask], weights=weights[mask])
        splits = [
            (mask & (x <= threshold), mask & (x > threshold)) for threshold in range(20)
        ]
        splits = [
            children
            for children in splits
            if min(bootstrap_counts[child].sum() for child in children)
            >= forest.min_leaf
        ]
        if (
            splits
            and depth < forest.max_depth
            and bootstrap_counts[mask].sum() >= forest.min_split
        ):
            for child in min(splits, key=lambda children: sum(map(impurity, children))):
                split_node(child, depth + 1)

    split_node(np.ones(5000, bool), 0)
    assert actual == pytest.approx(expected)


def test_save_and_load_preserves_predictions_with_multiple_waves(
    spark, table, tmp_path, monkeypatch
):
    (expected,) = predicted(table, FOREST)
    monkeypatch.setattr(binned_forest, "MAX_WAVE_NODES", 3000)
    fit(table, Recipe(FOREST)).save(spark, str(tmp_path))
    model = RiskModel.load(spark, str(tmp_path))
    assert len(model.predictor.waves) > 1
    scored = (
        model.with_probability(table.rows, col("features"), lit(True), "risk")
        .toArrow()
        .sort_by("id")
    )
    assert scored.column_names == [*table.rows.columns, "risk"]
    assert scored["risk"].to_numpy() == pytest.approx(expected)


def test_root_below_min_split_predicts_weighted_case_rate(table):
    root_only_forests = [
        replace(FOREST, min_split=10_000, balanced=balanced)
        for balanced in (True, False)
    ]
    for probabilities, case_rate in zip(
        predicted(table, *root_only_forests), (0.5, table.classes.cases / table.height)
    ):
        assert probabilities == pytest.approx(np.full(6000, case_rate), abs=0.01)


def test_forests_with_different_depths_and_sizes_share_one_training_run(
    table, monkeypatch
):
    calls = []
    original_grow_forest = trees.grow_forest

    def spy_grow_forest(table, training, forest):
        calls.append(forest)
        return original_grow_forest(table, training, forest)

    monkeypatch.setattr(trees, "grow_forest", spy_grow_forest)
    forests = replace(FOREST, max_depth=2), replace(FOREST, n_trees=3)
    joint_predictions = predicted(table, *forests)
    assert calls == [FOREST]
    for forest, probabilities in zip(forests, joint_predictions):
        assert probabilities.tolist() == predicted(table, forest)[0].tolist()


def test_skips_row_shuffle_when_histograms_are_cheaper(table, monkeypatch):
    has_pending_nodes = []
    original_subtrees = binned_forest._subtrees

    def spy_subtrees(binned, partial_trees, rule):
        has_pending_nodes.append(any(tree["open_rows"].any() for tree in partial_trees))
        return original_subtrees(binned, partial_trees, rule)

    monkeypatch.setattr(binned_forest, "_subtrees", spy_subtrees)
    for depth in (6, 8):
        predicted(table, replace(FOREST, max_depth=depth))
    assert has_pending_nodes == [False, True]


def test_checkpoint_between_waves_stores_one_byte_per_feature(table, monkeypatch):
    array_dtypes = []
    original_checkpointed = binned_forest.checkpointed

    def spy_checkpointed(df):
        array_dtypes.append(
            {name: dtype for name, dtype in df.dtypes if dtype.startswith("array")}
        )
        return original_checkpointed(df)

    monkeypatch.setattr(binned_forest, "checkpointed", spy_checkpointed)
    monkeypatch.setattr(binned_forest, "MAX_WAVE_NODES", 1)
    predicted(table, replace(FOREST, n_trees=2))
    assert array_dtypes == [
        {binned_forest.INPUTS: "array<tinyint>", binned_forest.TOTALS: "array<double>"}
    ]


def test_small_node_shuffle_uses_less_than_one_byte_per_cell(table, monkeypatch):
    shuffle_sizes = []
    dataframe_cls = type(table.rows)
    original_repartition = dataframe_cls.repartition

    def spy_repartition(df, *args):
        if args[1:] == ("tree", "node"):
            shuffle_sizes.append(df.agg(F.sum(length("content"))).first()[0])
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartition", spy_repartition)
    predicted(table, FOREST)
    sampled_cells = FOREST.n_trees * table.height * (1 - 1 / np.e) * (table.width + 2)
    assert 0 < sum(shuffle_sizes) < 0.85 * sampled_cells


@pytest.mark.parametrize("subtree_cells", [2_000_000, 20_000])
def test_joint_training_across_leaf_sizes_matches_separate_training(
    table, monkeypatch, subtree_cells
):
    forests = [
        replace(FOREST, max_depth=12, min_leaf=1),
        replace(FOREST, n_trees=5),
        replace(FOREST, min_leaf=900),
    ]
    separate_predictions = [predicted(table, forest)[0].tolist() for forest in forests]
    calls = []
    original_grow_forest = trees.grow_forest

    def spy_grow_forest(table, training, forest, *larger_leaf_sizes):
        calls.append((forest.min_leaf, *larger_leaf_sizes))
        return original_grow_forest(table, training, forest, *larger_leaf_sizes)

    monkeypatch.setattr(trees, "grow_forest", spy_grow_forest)
    monkeypatch.setattr(binned_forest, "MAX_SUBTREE_CELLS", subtree_cells)
    assert [
        probabilities.tolist() for probabilities in predicted(table, *forests)
    ] == separate_predictions
    assert calls == [(1, 2, 900)]


@pytest.mark.parametrize("depth", [0, 3, 12])
def test_columnar_traversal_matches_training_leaf_assignments(depth):
    cells = np.random.default_rng(0).integers(
        0, tree_nodes.N_BINS, (5000, 11), np.uint8
    )
    cells[:, 0], cells[:, 1] = 1, cells[:, 1:].mean(axis=1) > 15
    root = tree_nodes.create_leaves(np.ones(1, np.uint64))
    root["open_rows"] = len(cells)
    tree, leaf_indices = tree_nodes.SplitRule(9, (1.0, 1.0), depth, 1, 2).finished(
        root, np.zeros(len(cells), int), cells
    )
    row_indices = np.arange(0, len(cells), 3)
    assert tree["depth"].max() == depth
    assert (
        tree_nodes.find_leaves(tree, cells[:, 2:].T.copy(), row_indices).tolist()
        == leaf_indices[row_indices].tolist()
    )


def test_extra_waves_add_no_passes_for_upper_tree_levels(table, monkeypatch):
    trees_per_pass = []
    original_split_large_nodes = binned_forest._split_large_nodes

    def spy_split_large_nodes(binned, partial_trees, *args):
        trees_per_pass.append(len(partial_trees))
        return original_split_large_nodes(binned, partial_trees, *args)

    forest = replace(FOREST, n_trees=3)
    (expected,) = predicted(table, forest)
    monkeypatch.setattr(binned_forest, "_split_large_nodes", spy_split_large_nodes)
    monkeypatch.setattr(binned_forest, "MAX_WAVE_NODES", 1)
    assert predicted(table, forest)[0].tolist() == expected.tolist()
    assert trees_per_pass == [3]
    monkeypatch.setattr(binned_forest, "MAX_TOP_NODES", 40)
    assert predicted(table, forest)[0].tolist() == expected.tolist()
    assert trees_per_pass[1:] == [2, 1]


def test_next_wave_trains_concurrently_with_scoring(table, monkeypatch):
    waves_started = threading.Semaphore(0)
    overlapped = []
    original_subtrees = binned_forest._subtrees

    def spy_subtrees(*args):
        waves_started.release()
        return original_subtrees(*args)

    def wait_for_next_wave(df):
        overlapped.append(
            waves_started.acquire(timeout=20) and waves_started.acquire(timeout=20)
        )
        return df

    monkeypatch.setattr(binned_forest, "_subtrees", spy_subtrees)
    monkeypatch.setattr(binned_forest, "checkpointed", wait_for_next_wave)
    monkeypatch.setattr(binned_forest, "MAX_WAVE_NODES", 1)
    predicted(table, replace(FOREST, n_trees=2))
    assert overlapped == [True]


def test_prefetch_buffers_one_item_closes_source_and_propagates_errors(spark):
    produced = []
    source = (produced.append(number) for number in range(5))
    items = session.prefetch(spark, source)
    next(items)
    items.close()
    assert (produced, list(source)) == ([0, 1], [])
    with pytest.raises(ZeroDivisionError):
        list(session.prefetch(spark, (1 / number for number in (1, 0))))


@pytest.mark.parametrize("n_nodes", [1, 3, 4, 5, 1023, 1024, 1025])
def test_histograms_sum_bootstrap_counts_for_any_node_count(n_nodes):
    rng = np.random.default_rng(0)
    row_indices = np.arange(0, 40_000, 2)
    columns = rng.integers(0, tree_nodes.N_BINS, (9, 40_000), np.uint8)
    candidate_features = rng.integers(0, 9, (3, n_nodes))
    node_indices = rng.integers(0, n_nodes, len(row_indices))
    labels, bootstrap_counts = (
        rng.integers(0, high, len(row_indices), np.uint8) for high in (2, 5)
    )
    expected = np.zeros((tree_nodes.N_BINS, 2, *candidate_features.shape), int)
    for candidate_index, features in enumerate(candidate_features):
        np.add.at(
            expected,
            (
                columns[features[node_indices], row_indices],
                labels,
                candidate_index,
                node_indices,
            ),
            bootstrap_counts,
        )
    assert np.array_equal(
        tree_nodes.compute_histograms(
            candidate_features,
            node_indices,
            columns,
            row_indices,
            labels,
            bootstrap_counts,
        ),
        expected,
    )


@pytest.mark.parametrize("left", [1, 255, 65_535])
def test_child_indices_do_not_overflow_narrow_dtypes(left):
    node = np.array([(300, 30, left, 0.5)], tree_nodes.NODE_DTYPE)
    cells = np.zeros((2, 301), np.int8)
    cells[:, 300] = 30, 31
    child_indices = tree_nodes.descend_one_level(
        tree_nodes.to_split_arrays(node, binned=True),
        np.zeros(2, int),
        cells,
        np.array([0, 301]),
    )
    assert child_indices.tolist() == [left, left + 1]
