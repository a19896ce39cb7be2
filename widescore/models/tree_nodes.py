"""Array-based decision trees and the vectorized operations that each task runs on its rows.

A row goes to a node's ``left`` child, or to ``left + 1`` if its ``feature`` value exceeds the ``cut`` threshold.
A leaf is its own left child and has an infinite threshold. ``share`` is a node's weighted fraction of cases.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

BIN_BITS = 5
N_BINS = 1 << BIN_BITS
# Small enough for the split gains of a whole batch to fit in the CPU cache.
NODE_BATCH_SIZE = 96
# Up to this node index, scanning a full column per split is faster than looking up the split for each row.
MAX_SCANNED_NODE = 62
NODE_DTYPE = np.dtype(
    [("feature", "<i4"), ("cut", "<f8"), ("left", "<i4"), ("share", "<f4")]
)
# During training, thresholds are bin indices. ``open_rows`` is 0 for a node that will not be split further.
GROWING_NODE_DTYPE = np.dtype(
    [
        *NODE_DTYPE.descr,
        ("key", "<u8"),
        ("depth", "<i4"),
        ("n_rows", "<i8"),
        ("open_rows", "<i8"),
    ],
    align=True,
)

SplitArrays = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SplitRule:
    """Splits nodes by class-weighted Gini impurity, sampling sqrt(``width``) candidate features per node."""

    width: int
    weights: tuple[float, float]
    max_depth: int
    min_leaf: int
    min_split: int

    @property
    def n_tried(self) -> int:
        return math.ceil(math.sqrt(self.width))

    def tried(self, keys: np.ndarray) -> np.ndarray:
        """Sample candidate features, shaped (n_tried, n_nodes). A node's key gives the same sample on any worker."""
        hashes = _splitmix64(
            keys[:, None] + np.arange(2, self.width + 2, dtype=np.uint64)
        )
        return hashes.argsort(axis=1)[:, : self.n_tried].T.copy()

    def split(
        self,
        tree: np.ndarray,
        nodes: np.ndarray,
        candidates: np.ndarray,
        histograms: np.ndarray,
    ) -> np.ndarray:
        """Return the tree with the best split applied to each of ``nodes``. Nodes with no useful split become leaves.

        ``histograms`` comes from ``compute_histograms`` and is overwritten in place with its cumulative sums.
        """
        for prev_bin, next_bin in pairwise(cum_counts := histograms):
            next_bin += prev_bin
        batches = (
            cum_counts[..., start : start + NODE_BATCH_SIZE]
            for start in range(0, len(nodes), NODE_BATCH_SIZE)
        )
        totals = cum_counts[-1, :, 0]
        best = np.concatenate([self._best_splits(batch) for batch in batches])
        allowed = (tree["depth"][nodes] < self.max_depth) & (
            totals.sum(axis=0) >= self.min_split
        )
        to_split = np.flatnonzero(allowed & (best >= 0))
        candidate_idx, threshold = np.divmod(best[to_split], N_BINS)

        parents = nodes[to_split]
        left_counts = cum_counts[threshold, :, candidate_idx, to_split].T
        child_counts = np.stack(
            [left_counts, totals[:, to_split] - left_counts], axis=2
        ).reshape(2, -1)
        children = create_leaves(
            _splitmix64(
                tree["key"][parents, None] + np.arange(2, dtype=np.uint64)
            ).ravel(),
            len(tree),
        )
        children["depth"], children["share"] = tree["depth"][parents].repeat(
            2
        ) + 1, self._share(*child_counts)
        children["n_rows"] = sizes = child_counts.sum(axis=0)
        splittable = child_counts.all(axis=0) & (
            sizes >= max(self.min_split, 2 * self.min_leaf)
        )
        children["open_rows"] = sizes * (
            splittable & (children["depth"] < self.max_depth)
        )
        tree = np.concatenate([tree.view(np.uint8), children.view(np.uint8)]).view(
            GROWING_NODE_DTYPE
        )
        tree["open_rows"][nodes], tree["share"][nodes] = 0, self._share(*totals)
        tree["feature"][parents], tree["cut"][parents] = (
            candidates[candidate_idx, to_split],
            threshold,
        )
        tree["left"][parents] = children["left"][::2]
        return tree

    def finished(
        self, tree: np.ndarray, leaf_ids: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Finish growing a tree from all its rows and their current leaves. Return the tree and the new leaf IDs."""
        rows = np.arange(len(data))
        node_ids = leaf_ids
        leaf_ids = leaf_ids.copy()
        columns = np.ascontiguousarray(data.T)
        sample_counts = columns[0]
        labels = columns[1]
        columns = columns[2:]
        while len(nodes := np.flatnonzero(tree["open_rows"] > 0)):
            active, slots = match_rows_to_nodes(tree, nodes, node_ids)
            rows = gather(rows, active)
            candidates = self.tried(tree["key"][nodes])
            histograms = compute_histograms(
                candidates,
                slots,
                columns,
                rows,
                gather(labels, rows),
                gather(sample_counts, rows),
            )
            tree = self.split(tree, nodes, candidates, histograms)
            leaf_ids[rows] = node_ids = _apply_jump_table(
                *_build_jump_table(tree.take(nodes), len(data)), slots, columns, rows
            )
        return tree, leaf_ids

    def reopened(
        self, tree: np.ndarray, leaf_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune splits that violate ``min_leaf`` and reopen their nodes. Return the tree and the remapped leaf IDs.

        The other splits can be reused: one that was best under a smaller ``min_leaf`` is still best if it is valid.
        """
        is_internal = np.isfinite(tree["cut"])
        left = tree["left"]
        sizes = tree["n_rows"]
        node_ids = np.arange(len(tree))
        pruned = is_internal & (
            np.minimum(sizes[left], sizes[left + is_internal]) < self.min_leaf
        )
        merged_into = node_ids.copy()
        depths = np.where(is_internal, tree["depth"], -1)
        for depth in range(depths.max() + 1):
            parents = np.flatnonzero(depths == depth)
            parents = parents[pruned[merged_into[parents]]]
            merged_into[left[parents]] = merged_into[left[parents] + 1] = merged_into[
                parents
            ]
        retained_ids = np.flatnonzero(merged_into == node_ids)
        new_ids = np.cumsum(merged_into == node_ids) - 1
        tree = tree.take(retained_ids)
        pruned = pruned[retained_ids]
        tree["left"] = new_ids[np.where(pruned, retained_ids, tree["left"])]
        tree["feature"][pruned], tree["cut"][pruned] = 0, np.inf
        tree["open_rows"] = tree["n_rows"] * (
            pruned & (tree["n_rows"] >= 2 * self.min_leaf)
        )
        return tree, new_ids[merged_into].take(leaf_ids)

    def _best_splits(self, cum_counts: np.ndarray) -> np.ndarray:
        """Return the flat (candidate feature, bin) index of each node's best split, or -1 if none has positive gain."""
        cum_counts = cum_counts.transpose(1, 2, 0, 3).reshape(
            2, -1, cum_counts.shape[3]
        )
        left_size, (controls, cases) = cum_counts[0] + cum_counts[1], cum_counts.astype(
            float
        )
        weight, (n_controls, n_cases) = self._weight(controls, cases), cum_counts[
            :, -1
        ].astype(float)
        # Reuse these buffers in place; more arrays of this size would not fit in the CPU cache.
        gain = np.multiply(cases, n_controls, out=cases)
        gain -= np.multiply(controls, n_cases, out=controls)
        gain *= gain
        gain *= (left_size >= self.min_leaf) & (
            left_size <= left_size[-1] - self.min_leaf
        )
        weight *= np.subtract(weight[-1], weight, out=controls)
        weight += 1e-30
        gain /= weight
        best = gain.argmax(axis=0)
        return np.where(gain[best, np.arange(len(best))] > 0, best, -1)

    def _weight(self, controls: np.ndarray, cases: np.ndarray) -> np.ndarray:
        return self.weights[0] * controls + self.weights[1] * cases

    def _share(self, controls: np.ndarray, cases: np.ndarray) -> np.ndarray:
        return self.weights[1] * cases / self._weight(controls, cases)


def create_leaves(keys: np.ndarray, start_index: int = 0) -> np.ndarray:
    """Create leaf nodes with the given random keys, numbered from ``start_index``."""
    nodes = np.zeros(len(keys), GROWING_NODE_DTYPE)
    nodes["key"], nodes["cut"], nodes["left"] = (
        keys,
        np.inf,
        start_index + np.arange(len(keys)),
    )
    return nodes


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values`` at flat ``indices``, which must be in bounds. NumPy's checked mode is up to 3x slower."""
    return values.take(indices, mode="wrap")


def to_split_arrays(nodes: np.ndarray, binned: bool) -> SplitArrays:
    """Return the nodes' features, thresholds and left children in compact dtypes. ``binned`` thresholds are uint8."""
    features, left = (
        nodes[name].astype(np.min_scalar_type(nodes[name].max() + 1))
        for name in ("feature", "left")
    )
    return (
        features,
        (
            np.minimum(nodes["cut"], N_BINS).astype(np.uint8)
            if binned
            else nodes["cut"].copy()
        ),
        left,
    )


def descend_one_level(
    splits: SplitArrays, node_ids: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each row's next node, given its current node and its start offset in the flat ``values`` array."""
    features, thresholds, left = splits
    return (
        gather(left, node_ids)
        + (
            gather(values, offsets + gather(features, node_ids))
            > gather(thresholds, node_ids)
        )
    ).astype(int)


def find_leaves(tree: np.ndarray, columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the leaf IDs of ``rows`` in a tree being trained. ``columns`` holds bins, shaped (n_features, n_rows)."""
    internal_nodes = np.flatnonzero(np.isfinite(tree["cut"]))
    n_rows = columns.shape[1]
    is_scanned = tree["left"][internal_nodes] < MAX_SCANNED_NODE
    node_ids = np.zeros(n_rows, np.uint8)
    scanned_nodes = internal_nodes[is_scanned]
    for node, (feature, threshold, left, *_) in zip(
        scanned_nodes.tolist(), tree.take(scanned_nodes).tolist()
    ):
        node_ids += (
            (columns[feature] > int(threshold)).view(np.uint8) + (left - node)
        ) * (node_ids == node).view(np.uint8)
    node_ids = gather(node_ids, rows).astype(int)
    if not is_scanned.all():
        jumps, offsets = _build_jump_table(tree, n_rows)
        for _ in range(
            tree["depth"][internal_nodes[~is_scanned]].min(), tree["depth"].max()
        ):
            node_ids = _apply_jump_table(jumps, offsets, node_ids, columns, rows)
    return node_ids


def match_rows_to_nodes(
    tree: np.ndarray, nodes: np.ndarray, row_node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the rows assigned to any of ``nodes``, and each row's slot (its index into ``nodes``)."""
    slot_by_node = np.full(len(tree), -1)
    slot_by_node[nodes] = np.arange(len(nodes))
    slots = gather(slot_by_node, row_node_ids)
    rows = np.flatnonzero(slots >= 0)
    return rows, gather(slots, rows)


def compute_histograms(
    candidates: np.ndarray,
    slots: np.ndarray,
    columns: np.ndarray,
    rows: np.ndarray,
    labels: np.ndarray,
    sample_counts: np.ndarray,
) -> np.ndarray:
    """Sum the ``sample_counts`` of ``rows`` by bin, label, candidate feature and node."""
    n_nodes = candidates.shape[1]
    sample_counts = np.asarray(sample_counts, float)
    size = N_BINS * 2 * n_nodes
    index_type = np.min_scalar_type(size).type
    base = slots.astype(index_type) + labels * index_type(n_nodes)
    counts = np.empty((N_BINS, 2, *candidates.shape), np.int32)
    for candidate_idx, offsets in enumerate(candidates * columns.shape[1]):
        indices = gather(offsets, slots)
        indices += rows
        indices[:] = gather(columns, indices) * index_type(2 * n_nodes) + base
        counts[:, :, candidate_idx] = np.bincount(indices, sample_counts, size).reshape(
            N_BINS, 2, n_nodes
        )
    return counts


def _build_jump_table(nodes: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's jump value and the offset of its split feature in the flattened columns.

    The high bits of a jump value hold the left child's index. Adding a bin above the threshold carries into
    those bits, which selects the right child.
    """
    jumps = (nodes["left"].astype(int) << BIN_BITS) + np.maximum(
        N_BINS - 1 - nodes["cut"], 0
    ).astype(int)
    return jumps, nodes["feature"].astype(int) * n_rows


def _apply_jump_table(
    jumps: np.ndarray,
    offsets: np.ndarray,
    node_ids: np.ndarray,
    columns: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    return (
        gather(jumps, node_ids) + gather(columns, gather(offsets, node_ids) + rows)
    ) >> BIN_BITS


def _splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash ``keys`` to deterministic pseudorandom 64-bit integers with SplitMix64."""
    bits = keys * 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> shift)) * factor
    return bits ^ (bits >> 31)
