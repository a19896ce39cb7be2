"""Training and scoring of random forests and gradient-boosted trees with MLlib.

A deep forest trained on many rows does not fit in one process's memory. It is therefore split into *parts*, each an
MLlib model with a few trees, which are trained or loaded in bounded batches (``waves``). Each batch adds its
predictions to a per-row running total, or is saved to shared storage, and is then released.

MLlib merges a histogram per node from every task, so forests on large datasets use ``binned_forest`` instead.
It also accesses one object per row at every tree level, so boosting on large datasets uses ``binned_boosting``.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, pairwise

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, greatest, least, lit

from widescore.models.binned_boosting import margin_to_probability, fit_boosted_trees
from widescore.models.binned_forest import (
    SubEnsemble,
    TreeBatch,
    grow_forest,
    load_tree_batch,
    save_tree_batch,
    with_forest_predictions,
)
from widescore.models.recipes import Boosting, Forest
from widescore.models.training_set import TrainingSet
from widescore.operators.features import FeatureTable
from widescore.session import checkpointed, map_concurrently, new_scratch_path

# Trees per part; the largest size within MAX_PART_NODES is used. Typical forest sizes are multiples of each.
PART_SIZES = (100, 50, 25, 10, 5, 2, 1)
MAX_PART_NODES = 160_000
MAX_WAVE_NODES = 2_000_000
MAX_WAVE_PARTS = 6
SMALLEST_TASK_ROWS = 4_000
MAX_TASK_CELLS = 16_000_000
MAX_MLLIB_FOREST_ROWS = 4_000
MAX_MLLIB_BOOSTING_ROWS = 50_000

VECTOR = "_tree_inputs"
TOTAL = "_tree_total"
SHARE = "_tree_share"

MllibTreeModel = RandomForestRegressionModel | GBTClassificationModel


@dataclass(frozen=True)
class Ensemble:
    """A fitted forest or boosted model stored in parts under ``folder``. ``waves`` holds each batch's part count."""

    folder: str
    waves: Sequence[int]
    n_trees: int
    boosted: bool
    binned: bool = False

    def with_probability(
        self, rows: DataFrame, features: Column, output: str
    ) -> DataFrame:
        batches = self._loaded(rows.sparkSession)
        if self.binned and self.boosted:
            scored = _with_boosted_probability(
                rows, features, batches, self.n_trees, output
            )
        elif self.binned:
            scored = with_forest_predictions(
                rows,
                features,
                batches,
                [SubEnsemble(range(self.n_trees), math.inf)],
                output,
            )
        else:
            scored = _with_mean_predictions(
                rows, features, batches, [self.n_trees], output
            )
        return scored.withColumn(output, col(output)[0])

    def copy_to(self, spark: SparkSession, folder: str) -> None:
        _save_tree_batches(spark, self._loaded(spark), folder, self.binned)

    def _loaded(
        self, spark: SparkSession
    ) -> Iterator[list[MllibTreeModel] | TreeBatch]:
        model_cls = (
            GBTClassificationModel if self.boosted else RandomForestRegressionModel
        )
        for batch_idx, n_parts in enumerate(self.waves):
            paths = _part_paths(self.folder, batch_idx, n_parts)
            if self.binned:
                yield load_tree_batch(spark, *paths)
            else:
                yield map_concurrently(spark, model_cls.load, paths, n_parts)


def uses_binned_trainer(training: TrainingSet, config: Forest | Boosting) -> bool:
    """Return whether the training set is large enough to use ``binned_forest`` or ``binned_boosting`` over MLlib."""
    return training.n_rows > (
        MAX_MLLIB_FOREST_ROWS if isinstance(config, Forest) else MAX_MLLIB_BOOSTING_ROWS
    )


def fit_ensemble(
    table: FeatureTable, training: TrainingSet, config: Forest | Boosting
) -> Ensemble:
    """Fit one ensemble and save it to shared scratch storage."""
    folder = new_scratch_path(table.spark, "trees")
    binned = uses_binned_trainer(training, config)
    fit_binned = grow_forest if isinstance(config, Forest) else fit_boosted_trees
    batches = (
        fit_binned(table, training, config).unbinned()
        if binned
        else _fit_mllib_batches(table, training, [config])
    )
    part_counts = _save_tree_batches(table.spark, batches, folder, binned)
    return Ensemble(
        folder, part_counts, config.n_trees, isinstance(config, Boosting), binned
    )


def fit_and_score(
    table: FeatureTable,
    training: TrainingSet,
    configs: Sequence[Forest | Boosting],
    rows: DataFrame,
) -> DataFrame:
    """Fit the ensembles and replace ``features`` in ``rows`` with one probability per ensemble, discarding the trees.

    Multiple forests must differ only in tree count; the smaller ones reuse the first parts of the largest.
    Binned forests may also differ in depth and leaf size; all are derived from the deepest with the smallest leaves.
    """
    features = training.projection.column(table.width)
    sizes = [config.n_trees for config in configs]
    if uses_binned_trainer(training, configs[0]):
        if isinstance(configs[0], Boosting):
            model = fit_boosted_trees(table, training, configs[0])
            return checkpointed(
                _with_boosted_probability(
                    rows, model.bins(features), model.waves, sizes[0], "features"
                )
            )
        leaf_sizes = sorted({config.min_leaf for config in configs})
        tree_ids = {
            min_leaf: range(i, max(sizes) * len(leaf_sizes), len(leaf_sizes))
            for i, min_leaf in enumerate(leaf_sizes)
        }
        sub_ensembles = [
            SubEnsemble(tree_ids[config.min_leaf][: config.n_trees], config.max_depth)
            for config in configs
        ]
        max_depth = max(sub_ensemble.depth for sub_ensemble in sub_ensembles)
        largest_config = replace(
            configs[0], n_trees=max(sizes), max_depth=max_depth, min_leaf=leaf_sizes[0]
        )
        model = grow_forest(table, training, largest_config, *leaf_sizes[1:])
        return checkpointed(
            with_forest_predictions(
                rows, model.bins(features), model.waves, sub_ensembles, "features"
            )
        )
    return checkpointed(
        _with_mean_predictions(
            rows,
            features,
            _fit_mllib_batches(table, training, configs),
            sizes,
            "features",
        )
    )


def _with_boosted_probability(
    rows: DataFrame,
    features: Column,
    waves: Iterable[TreeBatch],
    n_trees: int,
    output: str,
) -> DataFrame:
    """Add ``output``, a single-element array column with the boosted model's predicted probability."""
    means = with_forest_predictions(
        rows, features, waves, [SubEnsemble(range(n_trees), math.inf)], output
    )
    return means.withColumn(
        output, array(margin_to_probability(n_trees * col(output)[0]))
    )


def _with_mean_predictions(
    rows: DataFrame,
    features: Column,
    waves: Iterable[list[MllibTreeModel]],
    sizes: list[int],
    output: str,
) -> DataFrame:
    """Add ``output``, an array column with the mean prediction of the first n trees for each n in ``sizes``."""
    mean_cols = {size: f"{TOTAL}_{size}" for size in sizes}
    rows = rows.withColumns({VECTOR: array_to_vector(features), TOTAL: lit(0.0)})
    n_trees = 0
    for batch in waves:
        for part in batch:
            n_trees += part.getNumTrees
            rows = (
                _with_part_prediction(rows, part)
                .withColumn(TOTAL, col(TOTAL) + part.getNumTrees * col(SHARE))
                .drop(SHARE)
            )
            if n_trees in mean_cols:
                rows = rows.withColumn(
                    mean_cols[n_trees],
                    greatest(least(col(TOTAL) / n_trees, lit(1)), lit(0)),
                )
        if n_trees < max(sizes) and not rows.isStreaming:
            rows = checkpointed(rows)
    return rows.withColumn(output, array(*map(mean_cols.get, sizes))).drop(
        VECTOR, TOTAL, *mean_cols.values()
    )


def _with_part_prediction(rows: DataFrame, part: MllibTreeModel) -> DataFrame:
    part.setFeaturesCol(VECTOR)
    if isinstance(part, RandomForestRegressionModel):
        return part.setPredictionCol(SHARE).transform(rows)
    scored = (
        part.setPredictionCol("")
        .setRawPredictionCol("")
        .setProbabilityCol(SHARE)
        .transform(rows)
    )
    return scored.withColumn(SHARE, vector_to_array(SHARE)[1])


def _save_tree_batches(
    spark: SparkSession, waves: Iterable[list], folder: str, binned: bool
) -> list[int]:
    part_counts = []
    for batch_idx, batch in enumerate(waves):
        paths = _part_paths(folder, batch_idx, 1 if binned else len(batch))
        if binned:
            save_tree_batch(spark, batch, *paths)
        else:
            map_concurrently(
                spark, lambda pair: pair[0].save(pair[1]), zip(batch, paths), len(batch)
            )
        part_counts.append(len(paths))
    return part_counts


def _part_paths(folder: str, batch_idx: int, n_parts: int) -> list[str]:
    return [f"{folder}/wave-{batch_idx}-part-{part}" for part in range(n_parts)]


def _fit_mllib_batches(
    table: FeatureTable, training: TrainingSet, configs: Sequence[Forest | Boosting]
) -> Iterator[list[MllibTreeModel]]:
    """Fit the largest ensemble in batches. Rows are partitioned and sorted by ID because MLlib samples by position."""
    base_config = configs[0]
    sizes = [config.n_trees for config in configs]
    vectors = training.vectors(table, base_config.balanced).repartition(
        task_count(training), "id"
    )
    vectors = checkpointed(vectors.sortWithinPartitions("id"))
    if isinstance(base_config, Boosting):
        yield [_build_gbt_classifier(base_config).fit(vectors)]
        return
    nodes_per_tree = min(
        2 ** (base_config.max_depth + 1),
        math.ceil(training.n_rows / base_config.min_leaf),
    )
    part_size = next(
        (size for size in PART_SIZES if size * nodes_per_tree <= MAX_PART_NODES), 1
    )
    batch_size = min(
        max(MAX_WAVE_NODES // (part_size * nodes_per_tree), 1), MAX_WAVE_PARTS
    )
    for batch in batched(
        pairwise(sorted({*range(0, max(sizes), part_size), *sizes})), batch_size
    ):
        yield map_concurrently(
            table.spark,
            lambda bounds: _build_forest_regressor(base_config, *bounds).fit(vectors),
            batch,
            batch_size,
        )


def _build_forest_regressor(
    forest: Forest, start: int, end: int
) -> RandomForestRegressor:
    """Build the estimator for trees ``start`` to ``end`` (exclusive).

    Regression on the 0/1 label is equivalent to splitting by Gini impurity and stores each leaf's fraction of cases.
    MLlib has no minimum split size, so it is enforced by requiring leaves of at least half that size.
    """
    return RandomForestRegressor(
        numTrees=end - start,
        maxDepth=forest.max_depth,
        minInstancesPerNode=max(forest.min_leaf, math.ceil(forest.min_split / 2)),
        minInfoGain=1e-12,
        featureSubsetStrategy="sqrt",
        weightCol="weight",
        cacheNodeIds=True,
        checkpointInterval=25,
        seed=int(np.random.SeedSequence([forest.seed, start]).generate_state(1)[0]),
    )


def _build_gbt_classifier(boosting: Boosting) -> GBTClassifier:
    return GBTClassifier(
        maxIter=boosting.n_trees,
        maxDepth=boosting.max_depth,
        stepSize=boosting.learning_rate,
        subsamplingRate=boosting.row_fraction,
        featureSubsetStrategy=str(float(boosting.feature_fraction)),
        minInstancesPerNode=boosting.min_leaf,
        weightCol="weight",
        seed=boosting.seed,
    )


def task_count(training: TrainingSet) -> int:
    """Return the number of training tasks. It depends only on the data because MLlib samples per partition.

    More tasks speed up the scan, but each returns a histogram for every active node. The best trade-off scales
    with the square root of the row count, unless the per-task memory limit requires more tasks.
    """
    optimal_tasks = math.sqrt(training.n_rows / SMALLEST_TASK_ROWS)
    return math.ceil(
        max(optimal_tasks, training.n_rows * training.n_inputs / MAX_TASK_CELLS)
    )
