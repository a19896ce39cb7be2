"""Distributed training of gradient-boosted trees on large datasets.

Follows MLlib's algorithm: fit the first regression tree to labels encoded as -1 and 1, then fit later trees to the
log-loss residuals with shrinkage. Rows are subsampled per tree and features per node. Each pass grows one level.

Rows are cached in blocks, at one byte per feature. Histograms are computed only for the smaller of two siblings; the
other's is derived by subtraction from the parent's. Sampling is determined by row id and sums are integers, so trees
are independent of partitioning. The thousands of passes use an RDD because planning a query for each would take
longer than running it.
"""

import math
import operator
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, Row
from pyspark.sql.functions import exp

from widescore.models.binned_forest import (
    MAX_WAVE_NODES,
    BinnedTrees,
    compute_bin_edges,
    build_binned_blocks,
    freeze_gc,
)
from widescore.models.recipes import Boosting
from widescore.models.training_set import TrainingSet
from widescore.models.tree_nodes import (
    N_BINS,
    NODE_DTYPE,
    match_rows_to_nodes,
    find_leaves,
    create_leaves,
)
from widescore.plans.matrix import MERGE_FAN_IN, Matrix
from widescore.session import get_shared_dir

MIN_TASK_CELLS = 4_000_000
MAX_TASK_CELLS = 64_000_000
CHECKPOINT_ROUNDS = 20
# Residuals lie in [-4, 4] and are quantized to this unit. Each is offset by ROW_COUNT_UNIT, so that a single sum
# of doubles encodes both the row count and the residual sum. This is exact for blocks of up to 65,536 rows.
RESIDUAL_UNIT = 2.0**-16
ROW_COUNT_UNIT = 2.0**36

# Bin indices of shape (n_features, n_rows), then each row's label, hash and margin (half its log-odds).
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def fit_boosted_trees(
    table: Matrix, training: TrainingSet, boosting: Boosting
) -> BinnedTrees:
    """Fit gradient-boosted trees. A leaf's ``share`` is its contribution to the margin."""
    train_matrix = table.outside(training.held_out)
    edges = compute_bin_edges(train_matrix, training, boosting.seed)
    batch_size = max(1, MAX_WAVE_NODES >> (boosting.max_depth + 1))
    return BinnedTrees(
        edges,
        map(
            list,
            batched(
                _run_boosting_rounds(train_matrix, training, boosting, edges),
                batch_size,
            ),
        ),
    )


def margin_to_probability(margin: Column) -> Column:
    return 1 / (1 + exp(-2 * margin))


def _run_boosting_rounds(
    train_matrix: Matrix, training: TrainingSet, boosting: Boosting, edges: np.ndarray
) -> Iterator[np.ndarray]:
    n_cells = training.n_rows * training.n_inputs
    n_cores = train_matrix.spark.sparkContext.defaultParallelism
    n_partitions = max(
        min(n_cores, math.ceil(n_cells / MIN_TASK_CELLS)),
        math.ceil(n_cells / MAX_TASK_CELLS),
    )
    weights = np.array(training.weights(True) if boosting.balanced else [1.0])
    rng = np.random.default_rng(boosting.seed)
    get_shared_dir(train_matrix.spark)
    blocks = (
        build_binned_blocks(train_matrix, training, edges, boosting.seed)
        .repartition(n_partitions)
        .rdd.map(_decode_block)
    )
    cached_rdds = []
    try:
        for round_idx in range(boosting.n_trees):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if round_idx % CHECKPOINT_ROUNDS == 0:
                blocks.checkpoint()
            tree = _fit_residual_tree(blocks, training.n_inputs, boosting, weights, rng)
            # Halve the first tree, because at a margin of 0 the residuals are twice the labels.
            tree["share"] *= boosting.learning_rate if round_idx else 0.5
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            blocks = blocks.map(partial(_update_margins, tree))
            yield tree[list(NODE_DTYPE.names)].astype(NODE_DTYPE)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _fit_residual_tree(
    blocks: RDD,
    width: int,
    boosting: Boosting,
    weights: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit a regression tree to the residuals. ``weights`` has one entry per class, or a single one for both."""
    tree, nodes = create_leaves(
        rng.integers(1 << 32, size=1, dtype=np.uint64)
    ), np.zeros(1, int)
    n_candidates = math.ceil(boosting.feature_fraction * width)

    def aggregate_histograms(target_nodes: np.ndarray) -> np.ndarray:
        partials = blocks.mapPartitions(
            partial(
                _compute_residual_histograms,
                tree,
                target_nodes,
                boosting.row_fraction,
                len(weights),
            )
        )
        return (
            partials.treeReduce
            if blocks.getNumPartitions() > MERGE_FAN_IN
            else partials.reduce
        )(operator.add)

    histograms = aggregate_histograms(nodes)
    weight_sum, residual_sum = histograms[0, 0].sum(axis=-1) @ weights
    tree["share"] = RESIDUAL_UNIT * residual_sum / weight_sum if weight_sum else 0.0
    for depth in range(1, boosting.max_depth + 1):
        feature_mask = rng.random((len(nodes), width)).argsort(axis=1) < n_candidates
        split_indices, features, thresholds, sizes, means = _best_splits(
            histograms, feature_mask, weights, boosting.min_leaf
        )
        parents = nodes[split_indices]
        children = create_leaves(np.zeros(sizes.size, np.uint64), len(tree))
        nodes, children["depth"], children["share"] = (
            children["left"],
            depth,
            RESIDUAL_UNIT * means.ravel(),
        )
        tree["feature"][parents], tree["cut"][parents], tree["left"][parents] = (
            features,
            thresholds,
            nodes[::2],
        )
        tree = np.concatenate([tree, children])
        if depth == boosting.max_depth or not len(parents):
            break
        smaller_side = sizes.argmin(axis=1)
        nodes = np.concatenate([nodes[::2] + smaller_side, nodes[1::2] - smaller_side])
        smaller_histograms = aggregate_histograms(nodes[: len(parents)])
        histograms = np.concatenate(
            [smaller_histograms, histograms[split_indices] - smaller_histograms]
        )
    return tree


def _best_splits(
    histograms: np.ndarray, feature_mask: np.ndarray, weights: np.ndarray, min_leaf: int
) -> tuple[np.ndarray, ...]:
    """Find the best split for each node where splitting reduces variance.

    Return the indices of those nodes, with each split's feature, threshold, child sizes and child means.
    """
    left_stats = histograms.cumsum(axis=-1)
    child_stats = np.stack([left_stats, left_stats[..., -1:] - left_stats])
    sizes = child_stats[:, :, :, 0].sum(axis=-2)
    weight_sum, residual_sum = np.moveaxis(
        (child_stats * weights[:, None]).sum(axis=-2), 3, 0
    )
    means = residual_sum / np.maximum(weight_sum, 1e-30)
    gain = (
        weight_sum[0]
        * weight_sum[1]
        * np.square(means[0] - means[1])
        * (sizes.min(axis=0) >= min_leaf)
        * feature_mask[:, :, None]
    )
    gain = gain.reshape(len(histograms), -1)
    split_indices = np.flatnonzero(gain.any(axis=1))
    features, thresholds = np.divmod(gain.argmax(axis=1)[split_indices], N_BINS)
    return (
        split_indices,
        features,
        thresholds,
        sizes[:, split_indices, features, thresholds].T,
        means[:, split_indices, features, thresholds].T,
    )


def _decode_block(row: Row) -> Block:
    hashes = np.frombuffer(row.hashes, np.uint64).astype(np.uint32)
    cells = np.frombuffer(row.cells, np.uint8).reshape(len(hashes), -1)
    return (
        cells[:, 2:].T.copy(),
        cells[:, 1].copy(),
        hashes,
        np.zeros(len(hashes), np.float32),
    )


def _update_margins(tree: np.ndarray, block: Block) -> Block:
    columns, labels, hashes, margins = block
    return (
        columns,
        labels,
        hashes,
        margins
        + tree["share"].take(find_leaves(tree, columns, np.arange(len(labels)))),
    )


def _compute_residual_histograms(
    tree: np.ndarray,
    nodes: np.ndarray,
    row_fraction: float,
    n_classes: int,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Yield the counts and residual sums of a partition's sampled rows, by node, feature, class and bin."""
    freeze_gc()
    histogram_size = len(nodes) * n_classes * N_BINS
    counts = 0
    sums = 0
    for columns, labels, hashes, margins in blocks:
        rows = np.flatnonzero(
            hashes * np.uint32(tree["key"][0] | 1) < int(row_fraction * 2**32)
        )
        matched, node_slots = match_rows_to_nodes(
            tree, nodes, find_leaves(tree, columns, rows)
        )
        rows = rows.take(matched)
        labels = labels.take(rows)
        residuals = 4.0 * labels - 2 - 2 * np.tanh(margins.take(rows))
        packed_values, bin_offsets = (
            np.rint(residuals / RESIDUAL_UNIT) + ROW_COUNT_UNIT,
            (node_slots * n_classes + labels % n_classes) * N_BINS,
        )
        packed_sums = np.array(
            [
                np.bincount(
                    bin_offsets + column.take(rows), packed_values, histogram_size
                )
                for column in columns
            ]
        )
        n_rows = np.rint(packed_sums / ROW_COUNT_UNIT)
        counts = counts + n_rows
        sums = sums + (packed_sums - n_rows * ROW_COUNT_UNIT)
    if np.ndim(counts):
        yield np.stack([counts, sums]).reshape(
            2, -1, len(nodes), n_classes, N_BINS
        ).swapaxes(0, 2).copy()
