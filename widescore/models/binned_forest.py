"""Distributed training of random forests on large datasets.

Merging per-node histograms across tasks is efficient near the root, but deep trees have far more nodes than a task
has rows. Only large nodes (the "top" of each tree) are split that way, one level of many trees per pass. Rows in
smaller nodes are then packed at five bits per feature and shuffled by tree and node, so each subtree is built locally.

Every tree draws its bootstrap sample from all rows. Sampling is determined by row id and counts are integers, so a
tree is independent of partitioning and of where a node was split, and a shallow tree equals a truncated deeper one.
Trees with a larger minimum leaf size are derived from those with a smaller one by regrowing only where they differ.
"""

import gc
import math
from collections.abc import Generator, Iterable, Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, arrow_udf, col, lit, pmod, xxhash64

from widescore.functions.arrays import iter_blocks, to_lists, to_matrix
from widescore.models.recipes import Forest
from widescore.models.training_set import TrainingSet
from widescore.models.tree_nodes import (
    BIN_BITS,
    GROWING_NODE_DTYPE,
    N_BINS,
    NODE_DTYPE,
    SplitRule,
    match_rows_to_nodes,
    find_leaves,
    gather,
    compute_histograms,
    create_leaves,
    to_split_arrays,
    descend_one_level,
)
from widescore.plans.matrix import Matrix
from widescore.plans.value_ranges import (
    map_ranges,
    build_sorted_runs,
    merge_value_counts,
)
from widescore.session import cached, checkpointed, prefetch, create_local_dataframe

# As in MLlib, bin edges are estimated from a sample of this size. Histograms then use all rows.
EDGE_SAMPLE_ROWS = 10_000
MAX_BLOCK_ROWS = 50_000
MAX_SUBTREE_CELLS = 2_000_000
SHUFFLE_CELLS_PER_TASK = 64_000_000
# Subtree sizes are skewed, so with one task per core, most cores would wait for stragglers.
TASKS_PER_CORE = 2
MAX_WAVE_NODES = 2_000_000
# The top levels of later tree batches are grown in the same passes, up to this many nodes in total.
MAX_TOP_NODES = 100_000

# Poisson(1) quantiles, used to look up how many times a row appears in a bootstrap sample.
POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)

INPUTS = "_forest_inputs"
TOTALS = "_forest_totals"
BINS_TYPE = "array<tinyint>"
TREE_CHUNK_SCHEMA = "tree long, node long, content binary"

TreeBatch = list[np.ndarray]


class SubEnsemble(NamedTuple):
    """A subset of an ensemble: the indices of its ``trees`` and the ``depth`` at which they are truncated."""

    trees: range
    depth: float


class BinnedTrees(NamedTuple):
    """Trees whose thresholds are indices into the upper bin ``edges``. ``waves`` yields lazily grown tree batches."""

    edges: np.ndarray
    waves: Iterator[TreeBatch]

    def bins(self, features: Column) -> Column:
        """Convert feature values to the one-byte bin indices that these trees expect."""
        edges = self.edges

        @arrow_udf(BINS_TYPE)
        def bin_features(feature_lists: pa.Array) -> pa.Array:
            return to_lists(
                assign_bins(to_matrix(feature_lists, len(edges)), edges).T.astype(
                    np.int8
                )
            )

        return bin_features(features)

    def unbinned(self) -> Iterator[TreeBatch]:
        """Yield tree batches with thresholds converted to feature values, so scoring does not need the bin edges."""
        for tree_batch in self.waves:
            for tree in tree_batch:
                internal_nodes = np.flatnonzero(np.isfinite(tree["cut"]))
                tree["cut"][internal_nodes] = self.edges[
                    tree["feature"][internal_nodes],
                    tree["cut"][internal_nodes].astype(int),
                ]
            yield tree_batch


def grow_forest(
    table: Matrix, training: TrainingSet, forest: Forest, *larger_leaves: int
) -> BinnedTrees:
    """Grow a random forest in tree batches of up to roughly ``MAX_WAVE_NODES`` nodes.

    Each tree is followed by one variant per minimum leaf size in ``larger_leaves``, which must be ascending.
    The next batch is prefetched while the caller applies or saves the current one.
    """
    train_matrix = table.outside(training.held_out)
    weights = training.weights(forest.balanced)
    rule = SplitRule(
        training.n_inputs, weights, forest.max_depth, forest.min_leaf, forest.min_split
    )
    rules = [rule, *(replace(rule, min_leaf=size) for size in larger_leaves)]
    edges = compute_bin_edges(train_matrix, training, forest.seed)
    return BinnedTrees(
        edges,
        prefetch(
            table.spark,
            _grow_tree_batches(train_matrix, training, forest, rules, edges),
        ),
    )


def _grow_tree_batches(
    train_matrix: Matrix,
    training: TrainingSet,
    forest: Forest,
    rules: Sequence[SplitRule],
    edges: np.ndarray,
) -> Generator[TreeBatch]:
    rule = rules[0]
    seeds = np.random.SeedSequence(forest.seed).generate_state(
        forest.n_trees, np.uint64
    )
    n_cells = training.n_rows * rule.width
    n_cores = train_matrix.spark.sparkContext.defaultParallelism
    n_partitions = min(
        train_matrix.partitions,
        max(n_cores, math.ceil(n_cells / SHUFFLE_CELLS_PER_TASK)),
    )
    # With many rows, shuffling all of a shallow tree's histograms (which compress well) is cheaper than shuffling rows.
    histogram_bytes = n_partitions * 2**forest.max_depth * rule.n_tried * N_BINS * 8
    subtree_rows = (
        0 if histogram_bytes < 2 * n_cells else MAX_SUBTREE_CELLS // rule.width
    )
    nodes_per_tree = sum(
        min(
            2 ** (forest.max_depth + 1),
            math.ceil(training.n_rows / split_rule.min_leaf),
        )
        for split_rule in rules
    )
    n_large_nodes = (forest.max_depth + 1) * math.ceil(
        training.n_rows / max(1, subtree_rows)
    )
    nodes_per_top = 2 * min(2**forest.max_depth, n_large_nodes)
    tops = []
    with cached(
        build_binned_blocks(train_matrix, training, edges, forest.seed).coalesce(
            n_partitions
        )
    ) as binned:
        while tops or len(seeds):
            batch_size = max(1, MAX_WAVE_NODES // nodes_per_tree)
            if len(tops) < batch_size:
                next_seeds, seeds = np.split(
                    seeds, [max(batch_size, MAX_TOP_NODES // nodes_per_top) - len(tops)]
                )
                tops += _grow_top_levels(
                    binned, next_seeds, rule, training.n_rows, subtree_rows
                )
            variants_by_tree, tops = (
                _trees(binned, tops[:batch_size], rules, training.n_rows, subtree_rows),
                tops[batch_size:],
            )
            nodes_per_tree = max(
                sum(map(len, variants)) for variants in variants_by_tree
            )
            yield [tree for variants in variants_by_tree for tree in variants]


def _grow_top_levels(
    binned: DataFrame,
    seeds: np.ndarray,
    rule: SplitRule,
    n_rows: int,
    subtree_rows: int,
) -> TreeBatch:
    """Grow one tree per seed until every open node has at most ``subtree_rows`` rows."""
    tops = [create_leaves(seed) for seed in seeds[:, None]]
    for root in tops:
        root["open_rows"] = max(n_rows, subtree_rows + 1)
    while any(top["open_rows"].max() > subtree_rows for top in tops):
        tops = _split_large_nodes(binned, tops, rule, subtree_rows)
    return tops


def _trees(
    binned: DataFrame,
    tops: TreeBatch,
    rules: Sequence[SplitRule],
    n_rows: int,
    subtree_rows: int,
) -> list[list[np.ndarray]]:
    """Complete each top into one tree per rule. Rules share a top unless it violates a rule's minimum leaf size."""
    variants_by_tree = [
        [_attach_subtrees(top, subtrees) for subtrees in by_rule]
        for top, by_rule in zip(tops, _subtrees(binned, tops, rules))
    ]
    regrow_indices = [
        tree_idx
        for tree_idx, top in enumerate(tops)
        if (top["n_rows"][1:] < rules[-1].min_leaf).any()
    ]
    if regrow_indices:
        regrown_tops = _grow_top_levels(
            binned,
            np.array([tops[tree_idx]["key"][0] for tree_idx in regrow_indices]),
            rules[1],
            n_rows,
            subtree_rows,
        )
        for tree_idx, variants in zip(
            regrow_indices,
            _trees(binned, regrown_tops, rules[1:], n_rows, subtree_rows),
        ):
            variants_by_tree[tree_idx][1:] = variants
    return variants_by_tree


def with_forest_predictions(
    rows: DataFrame,
    features: Column,
    tree_batches: Iterable[TreeBatch],
    ensembles: Sequence[SubEnsemble],
    output: str,
) -> DataFrame:
    """Add the array column ``output``, containing the mean tree prediction for each of ``ensembles``.

    Rows are checkpointed between tree batches, so any existing ``output`` column is dropped first.
    """
    rows = rows.withColumns(
        {INPUTS: features, TOTALS: array_repeat(lit(0.0), len(ensembles))}
    ).drop(output)
    n_trees = 0
    is_binned = rows.schema[INPUTS].dataType.simpleString() == BINS_TYPE
    for tree_batch in tree_batches:
        rows = rows.withColumn(
            TOTALS, _accumulate_predictions(tree_batch, n_trees, ensembles, is_binned)
        )
        n_trees += len(tree_batch)
        if (
            n_trees <= max(ensemble.trees[-1] for ensemble in ensembles)
            and not rows.isStreaming
        ):
            rows = checkpointed(rows)
    means = (
        col(TOTALS)[ensemble_idx] / len(ensemble.trees)
        for ensemble_idx, ensemble in enumerate(ensembles)
    )
    return rows.withColumn(output, F.array(*means)).drop(INPUTS, TOTALS)


def save_tree_batch(spark: SparkSession, wave: TreeBatch, path: str) -> None:
    chunks = ((tree_idx, 0, tree.tobytes()) for tree_idx, tree in enumerate(wave))
    create_local_dataframe(spark, chunks, TREE_CHUNK_SCHEMA).write.parquet(path)


def load_tree_batch(spark: SparkSession, path: str) -> TreeBatch:
    chunks = (
        spark.read.schema(TREE_CHUNK_SCHEMA).parquet(path).toArrow().sort_by("tree")
    )
    return [
        np.frombuffer(content, NODE_DTYPE) for _, _, content in _iter_chunks(chunks)
    ]


def compute_bin_edges(
    train_matrix: Matrix, training: TrainingSet, seed: int
) -> np.ndarray:
    """Return upper bin edges of shape (n_features, N_BINS), each midway between two values near a quantile."""

    def compute_feature_edges(
        range_info: dict, pieces: Iterator[np.ndarray]
    ) -> Iterator[tuple]:
        values, counts = merge_value_counts(pieces)
        edge_indices = np.arange(len(values) - 1)
        ranks = counts.cumsum()
        if len(values) > N_BINS:
            edge_indices = np.unique(
                np.interp(
                    np.arange(1, N_BINS) * ranks[-1] / N_BINS, ranks[:-1], edge_indices
                )
                .round()
                .astype(int)
            )
        yield range_info["feature_idx"], (
            values[edge_indices] / 2 + values[edge_indices + 1] / 2
        ).tolist()

    is_sampled = (
        pmod(xxhash64(lit(f"bins:{seed}"), "id"), lit(training.n_rows))
        < EDGE_SAMPLE_ROWS
    )
    sample = replace(train_matrix, rows=train_matrix.rows.where(is_sampled))
    runs = build_sorted_runs(
        sample.with_features(
            training.projection.column(train_matrix.width), training.n_inputs
        ),
        1,
    )
    edges = np.full((training.n_inputs, N_BINS), np.inf)
    for feature_idx, feature_edges in map_ranges(
        runs, compute_feature_edges, "feature_idx int, edges array<double>"
    ).collect():
        edges[feature_idx, : len(feature_edges)] = feature_edges
    return edges


def assign_bins(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the bin index of each value, with shape (n_features, n_rows)."""
    return np.array(
        [
            feature_edges.searchsorted(values).astype(np.uint8)
            for feature_edges, values in zip(edges, features.T)
        ]
    )


def build_binned_blocks(
    train_matrix: Matrix, training: TrainingSet, edges: np.ndarray, seed: int
) -> DataFrame:
    """Bin the training rows and encode them in blocks.

    ``hashes`` holds the row id hashes. ``cells`` holds one byte each for a row's bootstrap count, label and bins.
    """
    width = train_matrix.width
    projection = training.projection
    max_rows = MAX_BLOCK_ROWS

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, width):
            cells = np.zeros((len(block), 2 + len(edges)), np.uint8)
            cells[:, 1] = block["label"].to_numpy()
            cells[:, 2:] = assign_bins(
                projection(to_matrix(block["features"], width)), edges
            ).T
            n_chunks = math.ceil(len(block) / max_rows)
            for hashes, chunk in zip(
                np.array_split(block["hash"].to_numpy(), n_chunks),
                np.array_split(cells, n_chunks),
            ):
                yield pa.record_batch(
                    {"hashes": [hashes.tobytes()], "cells": [chunk.tobytes()]}
                )

    hashed_df = train_matrix.rows.select(
        "features", "label", xxhash64(lit(f"draws:{seed}"), "id").alias("hash")
    )
    return hashed_df.mapInArrow(encode_blocks, "hashes binary, cells binary")


def freeze_gc() -> None:
    """Exclude a worker's existing objects from garbage collection.

    Workers collect garbage after every task, and scanning all imported objects takes longer than a training pass.
    """
    if gc.get_freeze_count() < len(gc.get_objects()):
        gc.freeze()


def _decode_blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each block's hashes and cells, along with a columnar copy of its bin indices."""
    for hashes, cells in zip(batch["hashes"], batch["cells"]):
        hashes = np.frombuffer(hashes.as_buffer(), np.uint64)
        cells = np.frombuffer(cells.as_buffer(), np.uint8).reshape(len(hashes), -1)
        yield hashes, cells, cells[:, 2:].T.copy()


def _select_bootstrap_rows(
    tree: np.ndarray, nodes: np.ndarray, hashes: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Select a block's rows that are in the tree's bootstrap sample and reach one of ``nodes``.

    Return each row's index, its bootstrap count and the position of its node in ``nodes``.
    """
    bootstrap_counts = gather(
        POISSON_LOOKUP, (hashes * (tree["key"][0] | 1) >> 48).view(np.int64)
    )
    rows = np.flatnonzero(bootstrap_counts > 0)
    matched, node_slots = match_rows_to_nodes(
        tree, nodes, find_leaves(tree, columns, rows)
    )
    rows = gather(rows, matched)
    return rows, gather(bootstrap_counts, rows), node_slots


def _pack_cells(cells: np.ndarray) -> np.ndarray:
    """Bit-pack three cells into each uint16, because shuffle compression is ineffective on bin indices."""
    thirds = np.split(
        np.pad(cells, ((0, 0), (0, -cells.shape[1] % 3))).astype(np.uint16), 3, axis=1
    )
    return thirds[0] | thirds[1] << BIN_BITS | thirds[2] << 2 * BIN_BITS


def _unpack_cells(packed: np.ndarray) -> np.ndarray:
    """Unpack cells in column-major order, matching the access pattern of subtree training."""
    columns = packed.T.copy()
    return np.vstack(
        [
            (columns >> third * BIN_BITS).astype(np.uint8) & (N_BINS - 1)
            for third in range(3)
        ]
    ).T


def _split_large_nodes(
    binned: DataFrame, tops: TreeBatch, rule: SplitRule, subtree_rows: int
) -> TreeBatch:
    """Split open nodes with more than ``subtree_rows`` rows in one pass, using histograms merged per tree."""
    large_nodes = [np.flatnonzero(top["open_rows"] > subtree_rows) for top in tops]
    candidate_features = {
        tree_idx: rule.tried(tops[tree_idx]["key"][nodes])
        for tree_idx, nodes in enumerate(large_nodes)
        if len(nodes)
    }

    def compute_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freeze_gc()
        for batch in batches:
            blocks = [
                (hashes, cells[:, 1].copy(), columns)
                for hashes, cells, columns in _decode_blocks(batch)
            ]
            for tree_idx, features in candidate_features.items():
                counts = 0
                for hashes, labels, columns in blocks:
                    rows, bootstrap_counts, node_slots = _select_bootstrap_rows(
                        tops[tree_idx], large_nodes[tree_idx], hashes, columns
                    )
                    counts += compute_histograms(
                        features,
                        node_slots,
                        columns,
                        rows,
                        gather(labels, rows),
                        bootstrap_counts,
                    )
                yield _serialize_chunks(tree_idx, [0], [counts])

    def merge_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = {}
        for batch in batches:
            for tree_idx, _, content in _iter_chunks(batch):
                histograms[tree_idx] = histograms.get(
                    tree_idx, np.int64(0)
                ) + np.frombuffer(content, np.int32)
        for tree_idx, histogram in histograms.items():
            counts = histogram.reshape(N_BINS, 2, rule.n_tried, -1)
            yield _serialize_chunks(
                tree_idx,
                [0],
                [
                    rule.split(
                        tops[tree_idx],
                        large_nodes[tree_idx],
                        candidate_features[tree_idx],
                        counts,
                    )
                ],
            )

    n_partitions = math.ceil(
        sum(features.size for features in candidate_features.values())
        * N_BINS
        * 16
        / SHUFFLE_CELLS_PER_TASK
    )
    updated_df = (
        binned.mapInArrow(compute_partial_histograms, TREE_CHUNK_SCHEMA)
        .repartition(n_partitions, "tree")
        .mapInArrow(merge_and_split, TREE_CHUNK_SCHEMA)
    )
    updated_tops = {
        tree_idx: np.frombuffer(content, GROWING_NODE_DTYPE)
        for tree_idx, _, content in _iter_chunks(updated_df.toArrow())
    }
    return [updated_tops.get(tree_idx, top) for tree_idx, top in enumerate(tops)]


def _subtrees(
    binned: DataFrame, tops: TreeBatch, rules: Sequence[SplitRule]
) -> list[list[dict[int, np.ndarray]]]:
    """Grow the subtree below each open node. The result is indexed by tree, rule and node."""
    width = rules[0].width
    # Thresholds are still bin indices or infinity, which float16 represents exactly.
    compact_dtype = np.dtype(
        [
            ("feature", np.min_scalar_type(width)),
            ("cut", "<f2"),
            ("left", "<i4"),
            ("share", "<f4"),
        ]
    )

    def group_rows_by_node(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for hashes, cells, columns in (
            block for batch in batches for block in _decode_blocks(batch)
        ):
            packed = _pack_cells(cells)
            for tree_idx, top in enumerate(tops):
                if not len(nodes := np.flatnonzero(top["open_rows"])):
                    continue
                rows, bootstrap_counts, node_slots = _select_bootstrap_rows(
                    top, nodes, hashes, columns
                )
                order = node_slots.astype(np.min_scalar_type(len(nodes))).argsort(
                    kind="stable"
                )
                sorted_rows = packed.take(rows.take(order), axis=0)
                sizes = np.bincount(node_slots, minlength=len(nodes))
                sorted_rows[:, 0] |= bootstrap_counts.take(order)
                if len(rows):
                    yield _serialize_chunks(
                        tree_idx,
                        nodes[sizes > 0],
                        np.split(sorted_rows, sizes[sizes > 0].cumsum()[:-1]),
                    )

    def grow_subtree(group: pa.Table) -> pa.Table:
        tree_idx = group["tree"][0].as_py()
        node = group["node"][0].as_py()
        packed = np.frombuffer(b"".join(group["content"].to_pylist()), np.uint16)
        tree = tops[tree_idx][[node]]
        cells = _unpack_cells(packed.reshape(-1, math.ceil((width + 2) / 3)))
        node_by_row = np.zeros(len(cells), int)
        results = []
        tree["left"] = 0
        for rule_idx, rule in enumerate(rules):
            if rule_idx:
                tree, node_by_row = rule.reopened(tree, node_by_row)
            tree, node_by_row = rule.finished(tree, node_by_row, cells)
            results.append(
                _serialize_chunks(
                    tree_idx * len(rules) + rule_idx,
                    [node],
                    [tree[list(NODE_DTYPE.names)].astype(compact_dtype)],
                )
            )
        return pa.Table.from_batches(results)

    subtrees = [[{} for _ in rules] for _ in tops]
    if n_cells := sum(int(top["open_rows"].sum()) for top in tops) * width:
        target_parallelism = (
            TASKS_PER_CORE * binned.sparkSession.sparkContext.defaultParallelism
        )
        n_partitions = max(
            min(target_parallelism, math.ceil(n_cells / MAX_SUBTREE_CELLS)),
            math.ceil(n_cells / SHUFFLE_CELLS_PER_TASK),
        )
        groups = (
            binned.mapInArrow(group_rows_by_node, TREE_CHUNK_SCHEMA)
            .repartition(n_partitions, "tree", "node")
            .groupBy("tree", "node")
        )
        for variant_idx, node, content in _iter_chunks(
            groups.applyInArrow(grow_subtree, TREE_CHUNK_SCHEMA).toArrow()
        ):
            subtrees[variant_idx // len(rules)][variant_idx % len(rules)][node] = (
                np.frombuffer(content, compact_dtype)
            )
    return subtrees


def _attach_subtrees(top: np.ndarray, subtrees: dict[int, np.ndarray]) -> np.ndarray:
    """Attach ``subtrees`` to their nodes in ``top`` and return the complete tree."""
    parts = [top[list(NODE_DTYPE.names)].astype(NODE_DTYPE)]
    n_nodes = len(top)
    for node in sorted(subtrees):
        subtree = subtrees[node].astype(NODE_DTYPE)
        subtree["left"] += n_nodes - 1
        if len(subtree) > 1:
            parts[0][node] = subtree[0]
            parts.append(subtree[1:])
            n_nodes += len(subtree) - 1
    return np.concatenate([part.view(np.uint8) for part in parts]).view(NODE_DTYPE)


def _accumulate_predictions(
    wave: TreeBatch, first_tree_idx: int, ensembles: Sequence[SubEnsemble], binned: bool
) -> Column:
    """Add the predictions of each ensemble's trees in this batch to that ensemble's running total."""
    trees = [(to_split_arrays(tree, binned), tree["share"].copy()) for tree in wave]
    ensembles_by_depth = sorted(
        (ensemble.depth, ensemble_idx, ensemble.trees)
        for ensemble_idx, ensemble in enumerate(ensembles)
    )

    @arrow_udf("array<double>")
    def add_predictions(feature_lists: pa.Array, previous_totals: pa.Array) -> pa.Array:
        cells = to_matrix(feature_lists, len(feature_lists[0]))
        totals = to_matrix(previous_totals, len(ensembles_by_depth)).T.copy()
        row_offsets = np.arange(len(cells)) * cells.shape[1]
        for tree_idx, (splits, node_values) in enumerate(trees, first_tree_idx):
            nodes = np.zeros(len(cells), int)
            level = 0
            is_descending = True
            for depth, ensemble_idx, tree_indices in ensembles_by_depth:
                if tree_idx in tree_indices:
                    while is_descending and level < depth:
                        previous_nodes = nodes
                        nodes = descend_one_level(splits, nodes, cells, row_offsets)
                        level = level + 1
                        is_descending = (nodes != previous_nodes).any()
                    totals[ensemble_idx] += gather(node_values, nodes)
        return to_lists(totals.T)

    return add_predictions(INPUTS, TOTALS)


def _serialize_chunks(
    tree: int, nodes: Sequence[int], arrays: Sequence[np.ndarray]
) -> pa.RecordBatch:
    key_columns = {"tree": np.full(len(nodes), tree), "node": np.asarray(nodes)}
    return pa.record_batch(
        key_columns
        | {"content": pa.array([array.tobytes() for array in arrays], pa.binary())}
    )


def _iter_chunks(pieces: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
    return zip(
        pieces["tree"].to_pylist(),
        pieces["node"].to_pylist(),
        (content.as_py() for content in pieces["content"]),
    )
