"""Tests for execution plan properties that only matter at scale and are not visible in query results."""

import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext, TaskContext
from pyspark.sql.functions import col, spark_partition_id

from tests import brute_force
from tests.support import (
    TINY_COHORT,
    make_cohort,
    generate_people,
    generate_noise_cohort,
    physical_plan,
)
from widescore import (
    CannotFitError,
    Cohort,
    InputError,
    Logistic,
    Recipe,
    cross_validate,
    feature_table,
    screened,
)
from widescore.operators.auc import count_classes_by_value, column_aucs, grouped_auc
from widescore.operators.evaluation import with_outcomes
from widescore.plans import value_ranges
from widescore.plans.matrix import Matrix, summarize
from widescore.queries import delivered, preparation, profiles, screens, submitted
from widescore.queries.inputs import scoring_cohort, train_features
from widescore.session import CHECKPOINT_SETTING, new_scratch_path, get_shared_dir


def columns_read(df) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df))
    return set(re.findall(r"(\w+):", ",".join(schemas)))


def test_scans_prune_unused_columns(spark, data_dir):
    pruned_cohort = scoring_cohort(spark, data_dir).with_scores(
        ["prs_0100", "prs_0007"]
    )
    assert columns_read(pruned_cohort.people()) == {
        "id",
        "predicted_ancestry",
        "prs_0007",
        "prs_0100",
    }
    assert columns_read(profiles.distinct_id_count(spark, data_dir)) == {"id"}
    queries = (
        submitted.roc_auc,
        preparation.attach_score_block,
        preparation.one_hot_apply,
        screens.long_form_screen,
    )
    for query in queries:
        assert not any(
            name.startswith("prs_") for name in columns_read(query(spark, data_dir))
        )


@pytest.mark.parametrize(
    "query",
    [
        delivered.schema_profile,
        submitted.roc_curve,
        submitted.cv_summary,
        profiles.null_audit,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, data_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow", physical_plan(query(spark, data_dir))
    )


def test_filters_are_pushed_down_and_only_duplicate_ids_are_shuffled(spark, data_dir):
    assert "In(breast_cancer, [0,1])" in physical_plan(
        profiles.score_histograms(spark, data_dir)
    )
    assert "IsNotNull(predicted_ancestry)" in physical_plan(
        profiles.score_moments_by_ancestry(spark, data_dir)
    )
    plan_tree = physical_plan(
        preparation.feature_label_split(spark, data_dir)
    ).partition("\n\n")[0]
    unique_branch, duplicate_branch = plan_tree.split("SortAggregate", 1)
    assert (
        "Scan parquet" in unique_branch
        and "LeftAnti" in unique_branch
        and not re.search(r"Sort|\bExchange", unique_branch)
    )
    assert "LeftSemi" in duplicate_branch


def test_sorted_runs_are_not_fragmented_when_ranges_outnumber_block_rows(
    spark, monkeypatch
):
    monkeypatch.setattr("widescore.functions.arrays.BLOCK_CELLS", 3 * 10)
    monkeypatch.setattr(value_ranges, "RANGE_CELLS", 400)
    x = np.random.default_rng(0).normal(size=(4000, 3))
    y = np.arange(4000) % 2
    matrix = Matrix(
        spark.createDataFrame(pa.table({"features": list(x), "label": y})).repartition(
            20
        ),
        3,
        4000,
        20,
    )
    assert value_ranges.choose_range_count(matrix, n_strata=2) == 20
    runs = (
        value_ranges.build_sorted_runs(matrix, 20, col("label"))
        .select("value_range", "n_cells")
        .toPandas()
    )
    assert (runs.n_cells.sum(), runs.value_range.nunique()) == (x.size, 20)
    assert runs.n_cells.mean() >= 10
    assert column_aucs(matrix).tolist() == brute_force.aucs(x, y).tolist()


def test_skewed_prediction_id_triggers_skew_join_optimization(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    predictions_df = spark.range(20_000).selectExpr(
        "if(id < 100, id % 8, 8) AS id",
        "'m' AS model_name",
        "0 AS fold_no",
        "id / 20000 AS probability",
    )
    counts_df = count_classes_by_value(
        with_outcomes(predictions_df, make_cohort(spark, TINY_COHORT)),
        ["model_name"],
        "probability",
    )
    counts_df.collect()
    assert "skew=true" in physical_plan(counts_df)


def test_cross_validation_is_deterministic_after_cache_eviction(spark):
    candidates = {"logistic": Recipe(Logistic())}
    with feature_table(make_cohort(spark, generate_people())) as table:
        cv_table = table.with_folds(3)
        baseline = cross_validate(cv_table, candidates).fold_aucs["logistic"]
        table.checked.unpersist(blocking=True)
        assert cross_validate(cv_table, candidates).fold_aucs[
            "logistic"
        ] == pytest.approx(baseline)


def test_failed_job_unpersists_cached_data(spark, data_dir):
    with pytest.raises(CannotFitError), train_features(spark, data_dir) as table:
        assert table.checked.storageLevel.useDisk
        screened(table, 0.99)
    assert not table.checked.storageLevel.useDisk


def test_scratch_paths_are_unique_and_under_configured_dir(spark):
    assert spark.conf.get(
        CHECKPOINT_SETTING, get_shared_dir(spark)
    ) in new_scratch_path(spark, "test")
    assert new_scratch_path(spark, "test") != new_scratch_path(spark, "test")


def test_cluster_requires_configured_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match=CHECKPOINT_SETTING):
        get_shared_dir(cluster_session)


def test_full_block_is_sorted_in_column_batches(spark, monkeypatch):
    original_entries_of = value_ranges._entries_of

    def enforce_size_limit(cells, *args):
        if cells.size > 250_000:
            raise MemoryError(f"{cells.size} cells are sorted at once")
        return original_entries_of(cells, *args)

    monkeypatch.setattr(value_ranges, "_entries_of", enforce_size_limit)
    x = np.random.default_rng(0).normal(size=(600, 1000))
    y = np.arange(600) % 2
    matrix = Matrix(
        spark.createDataFrame(pa.table({"features": list(x), "label": y})).coalesce(1),
        1000,
        600,
        1,
    )
    assert column_aucs(matrix).tolist() == brute_force.aucs(x, y).tolist()


def test_large_aggregation_caps_input_size_per_task(spark, monkeypatch):
    def count_rows_per_task(features):
        yield TaskContext.get().partitionId(), len(features)

    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr("widescore.plans.matrix.MAX_TASK_CELLS", 20)
    df = spark.range(0, 80, 1, 8).selectExpr("array(double(id)) AS features")
    assert (
        list(
            summarize(Matrix(df, 1, 80, 8), count_rows_per_task, numbers=1000).values()
        )
        == [20] * 4
    )


def test_wide_cohort_with_oversized_partition_is_repartitioned(spark, monkeypatch):
    monkeypatch.setattr("widescore.operators.features.MIN_TASK_CELLS", 1)
    monkeypatch.setattr("widescore.operators.features.MAX_PARTITION_CELLS", 20 * 1200)
    people_df = spark.createDataFrame(
        pa.table(generate_noise_cohort(100, 0) | {"scores": list(np.ones((100, 1200)))})
    ).coalesce(1)
    with feature_table(Cohort.from_frame(people_df)) as table:
        partition_sizes = [
            size
            for _, size in table.rows.groupBy(spark_partition_id()).count().collect()
        ]
    assert (len(partition_sizes), sum(partition_sizes)) == (5, 100)
    assert max(partition_sizes) < 35
